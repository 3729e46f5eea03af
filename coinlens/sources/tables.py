"""Table scans by name below a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlens.session import prepare

# Tables of the feed: the stored keyed coin state, the staged ranked-list, trending and
# global rows of each run, and the raw API responses.
TABLES = ["market_current", "market_batches", "trending_batches", "global_batches",
          "api_payloads"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table. Filters and projections applied later reach the Parquet scan."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))
