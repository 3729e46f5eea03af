"""coinlens: Spark-native analytics for polled digital-asset market feeds.

Raw API responses are parsed into typed tables, maintained with upsert, replace and
append loads, and summarised by five analytical views, per-run and per-coin analytics,
and data-quality checks, in batch or as Structured Streaming refreshes.
"""

__version__ = "0.1.0"
