"""Query plans: each public function takes (spark, data_dir) and returns a DataFrame.

Lower-level functions of the same modules take DataFrames, so the loads, the refresh
and the streams reuse them over freshly loaded tables.
"""
