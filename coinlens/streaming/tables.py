"""Streams that maintain one stored table each: market upsert, global append, trending
replacement and hourly OHLC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.operators.dedupe import fingerprint
from coinlens.operators.merge import to_stored_rows
from coinlens.operators.snapshot import BATCH_ORDER, last_by
from coinlens.operators.storage import (
    exists, read_version, version_path, write_partitions, write_version,
)
from coinlens.plans.coins import ohlc
from coinlens.plans.loads import append_runs, read_appended
from coinlens.plans.views import current_trending
from coinlens.schemas import STORED_COLUMNS, TRENDING_COLUMNS
from coinlens.session import new_workspace
from coinlens.sources.tables import read_table
from coinlens.streaming.source import run_to_end, table_stream

ORDER = "_order"
BATCH_ORDER_TYPE = ("struct<extracted_at:timestamp,load_id:bigint,page:bigint,"
                     "position:bigint>")


def _applied(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    return exists(spark, f"{version_path(table_dir, batch_id + 1)}/_SUCCESS")


# ---------------------------------------------------------------- market upsert

def market_merge_batch(table_dir: str):
    """foreachBatch handler: upsert staged rows into versioned market state.

    Version ``batch_id + 1`` holds the state after that batch; a batch whose version is
    complete is skipped, so each upsert applies at most once. Rows keep their
    (extracted_at, load_id, page, position) order, and a late row never replaces a row
    later by it; rows of the starting table have no order and always yield.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _applied(spark, table_dir, batch_id):
            return
        current = read_version(spark, table_dir)
        rows = batch.where(F.col("id").isNotNull()).withColumn(
            ORDER, F.struct(*[F.col(c) for c in BATCH_ORDER]))
        newest = last_by(rows, ["id"], [ORDER])
        newest = to_stored_rows(newest).select(*STORED_COLUMNS, ORDER)
        merged = last_by(current.unionByName(newest), ["id"], [ORDER])
        write_version(merged, table_dir, version=batch_id + 1)
    return apply


def stream_market_merge_into(spark: SparkSession, stored: DataFrame, source: DataFrame,
                             work: str, available_now: bool = True):
    table_dir = f"{work}/market_data"
    if read_version(spark, table_dir) is None:
        start = stored.select(*STORED_COLUMNS).withColumn(
            ORDER, F.lit(None).cast(BATCH_ORDER_TYPE))
        write_version(start, table_dir, version=0)
    writer = source.writeStream.foreachBatch(market_merge_batch(table_dir))
    return run_to_end(writer, f"{work}/checkpoints/market_data", available_now)


def stream_market_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_workspace(spark, "stream_market_merge")
    stream_market_merge_into(spark, read_table(spark, data_dir, "market_current"),
                             table_stream(spark, data_dir, "market_batches"), work)
    return read_version(spark, f"{work}/market_data").select(*STORED_COLUMNS)


# ---------------------------------------------------------------- global append

def global_append_batch(table_dir: str):
    """foreachBatch handler: one row per load_id; a replayed batch adds nothing."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        append_runs(batch.dropDuplicates(), table_dir)
    return apply


def stream_global_append(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_workspace(spark, "stream_global_append")
    table_dir = f"{work}/global_stats"
    writer = table_stream(spark, data_dir, "global_batches").writeStream \
        .foreachBatch(global_append_batch(table_dir))
    run_to_end(writer, f"{work}/checkpoints/global_stats")
    return read_appended(spark, table_dir)


# ---------------------------------------------------------------- trending replace

def trending_latest_batch(table_dir: str):
    """foreachBatch handler: keep the rows of every run, each batch in a folder of its own.

    A run's rows can arrive in several batches, before or after those of newer runs, so which
    list is the newest is decided on reading.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.select("load_id", *TRENDING_COLUMNS).dropDuplicates()
         .write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}"))
    return apply


def read_latest_trending(spark: SparkSession, table_dir: str) -> DataFrame:
    """The list of the run whose latest row is latest."""
    return current_trending(spark.read.parquet(table_dir).drop("batch_id"))


def stream_trending_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_workspace(spark, "stream_trending_latest")
    table_dir = f"{work}/trending_coins"
    writer = table_stream(spark, data_dir, "trending_batches").writeStream \
        .foreachBatch(trending_latest_batch(table_dir))
    run_to_end(writer, f"{work}/checkpoints/trending_coins")
    return read_latest_trending(spark, table_dir).select(*TRENDING_COLUMNS)


# ---------------------------------------------------------------- hourly OHLC

HOUR_MICROS = 3_600_000_000


def _hour_key(c: str = "extracted_at"):
    return F.floor(F.unix_micros(F.col(c)) / HOUR_MICROS).cast("bigint")


def ohlc_batch(history_dir: str, ohlc_dir: str):
    """foreachBatch handler: exact hourly OHLC with late rows and repeats.

    New distinct rows are appended to an hour-partitioned history unless the history
    already holds them (a repeat delivery or a replayed batch); then only the hours the
    batch touched are recomputed from the history and their OHLC partitions replaced.
    State is therefore the history on the shared file system, read per touched hour.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.where(F.col("id").isNotNull() & F.col("current_price").isNotNull())
                .dropDuplicates()
                .withColumn("hour_key", _hour_key())
                .withColumn("_h", F.concat_ws(" ", *fingerprint(batch))))
        keys = [r["hour_key"] for r in rows.select("hour_key").distinct().collect()]
        if not keys:
            return
        if exists(spark, history_dir):
            known = (spark.read.parquet(history_dir)
                     .where(F.col("hour_key").isin(keys)).select("_h"))
            fresh = rows.join(known, "_h", "left_anti")
        else:
            fresh = rows
        fresh.write.mode("append").partitionBy("hour_key").parquet(history_dir)
        hist = (spark.read.parquet(history_dir).where(F.col("hour_key").isin(keys))
                .dropDuplicates(["_h"]))
        result = ohlc(hist.drop("hour_key", "_h")).withColumn("hour_key", _hour_key("hour"))
        write_partitions(result, ohlc_dir, ["hour_key"])
    return apply


def read_ohlc(spark: SparkSession, ohlc_dir: str) -> DataFrame:
    return spark.read.parquet(ohlc_dir).select(
        "id", "hour", "open", "high", "low", "close", "samples")


def stream_ohlc_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_workspace(spark, "stream_ohlc_windows")
    writer = table_stream(spark, data_dir, "market_batches").writeStream \
        .foreachBatch(ohlc_batch(f"{work}/history", f"{work}/ohlc"))
    run_to_end(writer, f"{work}/checkpoints/ohlc")
    return read_ohlc(spark, f"{work}/ohlc")
