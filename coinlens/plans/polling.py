"""One poll of the market API, loaded and published in the same job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlens.plans.ingest import MarketDataset, refresh
from coinlens.sources.rest import fetch_responses


def poll_and_refresh(spark: SparkSession, base_url: str, dataset: MarketDataset, staging: str,
                     **options) -> tuple[DataFrame, DataFrame]:
    """Fetch one run from ``base_url`` and refresh ``dataset`` with it.

    ``options`` are those of the ``market_api`` source. The responses are written below
    ``staging``, a fresh folder, before they are loaded, so each request is made for one load.
    A run with a response that failed to the end is quarantined and loads nothing. Returns the
    load summary and the health of the views.
    """
    fetch_responses(spark, base_url, **options).write.parquet(f"{staging}/responses")
    return refresh(spark, spark.read.parquet(f"{staging}/responses"), dataset, staging)
