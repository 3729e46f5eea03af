"""Global market statistics: history maintenance and time-series summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.functions.time import hour_start
from coinlens.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def global_history(global_batches: DataFrame) -> DataFrame:
    """One row per run: verbatim repeats of a run's row collapse."""
    return global_batches.dropDuplicates()


def global_hourly_view(global_batches: DataFrame) -> DataFrame:
    rows = global_history(global_batches)
    return rows.groupBy(hour_start("extracted_at").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("total_market_cap_usd").alias("avg_total_market_cap"),
        F.avg("btc_dominance").alias("avg_btc_dominance"),
        F.min("market_cap_change_percentage_24h").alias("min_change_24h"),
        F.max("market_cap_change_percentage_24h").alias("max_change_24h"))


def global_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_hourly_view(read_table(spark, data_dir, "global_batches"))


GLOBAL_HOURLY_SQL = """
SELECT date_trunc('hour', extracted_at) AS hour, count(*)::BIGINT AS rows,
  avg(total_market_cap_usd) AS avg_total_market_cap, avg(btc_dominance) AS avg_btc_dominance,
  min(market_cap_change_percentage_24h) AS min_change_24h,
  max(market_cap_change_percentage_24h) AS max_change_24h
FROM (SELECT DISTINCT * FROM global_batches) GROUP BY ALL
"""


def global_change_rolling_view(global_batches: DataFrame) -> DataFrame:
    """Trailing one-hour mean of total market cap, over (t - 1 hour, t].

    A time-ordered window over the whole history would run in one task. Instead each
    row is placed in its own hour bucket and, as context only, in the next one; a window
    partitioned by bucket then sees every row of the trailing hour while sorting at most
    two hours of rows.
    """
    base = global_history(global_batches).select(
        "load_id", "extracted_at", "total_market_cap_usd",
        F.unix_micros("extracted_at").alias("_t"))
    bucket = F.floor(F.col("_t") / HOUR_MICROS)
    own = base.withColumn("_b", bucket).withColumn("_own", F.lit(True))
    context = base.withColumn("_b", bucket + 1).withColumn("_own", F.lit(False))
    w = (Window.partitionBy("_b").orderBy("_t")
         .rangeBetween(-(HOUR_MICROS - 1), Window.currentRow))
    return (own.unionByName(context)
            .withColumn("rolling_mean_1h", F.avg("total_market_cap_usd").over(w))
            .withColumn("rolling_rows", F.count(F.lit(1)).over(w).cast("bigint"))
            .where(F.col("_own"))
            .select("load_id", "extracted_at", "total_market_cap_usd", "rolling_mean_1h",
                    "rolling_rows"))


def global_change_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_change_rolling_view(read_table(spark, data_dir, "global_batches"))


GLOBAL_CHANGE_ROLLING_SQL = """
WITH g AS (SELECT DISTINCT * FROM global_batches)
SELECT a.load_id, a.extracted_at, a.total_market_cap_usd,
  avg(b.total_market_cap_usd) AS rolling_mean_1h, count(*)::BIGINT AS rolling_rows
FROM g a JOIN g b ON b.extracted_at <= a.extracted_at
  AND b.extracted_at > a.extracted_at - INTERVAL 1 HOUR
GROUP BY a.load_id, a.extracted_at, a.total_market_cap_usd
"""
