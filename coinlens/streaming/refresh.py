"""The continuous refresh: raw responses in, loaded tables and republished views out.

Every micro-batch is one refresh (load, gate, publish, check). Responses first land in a raw
folder, one part per micro-batch; each run the batch touches is then judged and loaded again from
everything landed for it so far. A run whose responses are spread over several micro-batches is
thus loaded whole once its last response arrives. Loads are idempotent and order-aware (hidden
order keys), so loading a run again changes nothing, and a late run never overrides a newer one.

A late response can also undo what was loaded: it may get a loaded run rejected, or show that the
run began earlier and so comes before others. The tables are then rebuilt from all landed
responses. Either way they end as if all responses had come at once. A batch is marked done once
its checks are written, and a done batch is skipped on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.operators.storage import exists, read_version, write_version
from coinlens.plans.ingest import SUMMARY_SCHEMA, MarketDataset, refresh
from coinlens.session import new_workspace
from coinlens.sources.payloads import checked_responses, run_verdicts
from coinlens.sources.tables import read_table
from coinlens.streaming.source import run_to_end, table_stream


def _undoes_loads(landed: DataFrame, summary: DataFrame, batch_id: int) -> bool:
    """Whether a batch gets loaded runs rejected, or shows that they began earlier.

    ``landed`` holds all responses of the runs that the batch touches.
    """
    loaded = landed.join(summary.select("load_id").distinct(), "load_id", "left_semi")
    is_new = F.col("batch_id") == batch_id
    earlier = loaded.groupBy("load_id").agg(
        F.min(F.when(is_new, F.col("fetched_at"))).alias("new"),
        F.min(F.when(~is_new, F.col("fetched_at"))).alias("known")).where("new < known")
    rejected = run_verdicts(checked_responses(loaded.drop("batch_id"))).where("reason is not null")
    return not earlier.isEmpty() or not rejected.isEmpty()


def refresh_batch(dataset: MarketDataset, work: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{work}/batches/batch_id={batch_id}"
        if exists(spark, f"{marker}/_SUCCESS"):
            return
        batch.dropDuplicates().write.mode("overwrite").parquet(f"{work}/landing/batch_id={batch_id}")
        landing = spark.read.parquet(f"{work}/landing")
        runs = landing.where(F.col("batch_id") == batch_id).select("load_id").distinct()
        first, last = runs.agg(F.min("load_id"), F.max("load_id")).first()
        if first is None:
            return
        # The range lets the scan skip the files of other runs, the join does the rest.
        landed = landing.where(F.col("load_id").between(first, last)).join(
            runs, "load_id", "left_semi")
        known = read_summary(spark, work)
        afresh = _undoes_loads(landed, known, batch_id)
        payloads = (landing if afresh else landed).drop("batch_id").dropDuplicates()
        summary, health = refresh(spark, payloads, dataset, f"{work}/staging/{batch_id}", afresh)
        if not afresh:
            summary = known.join(runs, "load_id", "left_anti").unionByName(summary)
        write_version(summary, f"{work}/summary")
        health.write.mode("overwrite").parquet(marker)
    return apply


def start_refresh_stream(spark: SparkSession, payload_folder: str, market: DataFrame,
                         work: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Start (or resume, from the same ``work`` folder) the refresh stream."""
    dataset = MarketDataset(spark, f"{work}/dataset")
    if dataset.manifest() is None:
        dataset.initialise(market)
    source = table_stream(spark, payload_folder, "api_payloads", max_files_per_trigger)
    writer = source.writeStream.foreachBatch(refresh_batch(dataset, work))
    return run_to_end(writer, f"{work}/checkpoints/refresh", available_now)


def read_summary(spark: SparkSession, work: str) -> DataFrame:
    """Rows loaded per accepted run and table."""
    summary = read_version(spark, f"{work}/summary")
    return spark.createDataFrame([], SUMMARY_SCHEMA) if summary is None else summary


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_workspace(spark, "stream_refresh")
    start_refresh_stream(spark, data_dir, read_table(spark, data_dir, "market_current"), work)
    return read_summary(spark, work)
