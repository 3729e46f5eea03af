"""Streams equal their batch counterparts, also when stopped and restarted midway with
rows split over many files and arriving out of order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from coinlens.operators.storage import read_version, write_version
from coinlens.plans.coins import coin_ohlc_hourly_view
from coinlens.plans.loads import read_appended
from coinlens.plans.views import current_trending
from coinlens.schemas import STORED_COLUMNS, TRENDING_COLUMNS
from coinlens.session import new_workspace
from coinlens.sources.tables import read_table
from coinlens.streaming.source import run_to_end, table_stream
from coinlens.streaming.tables import (
    BATCH_ORDER_TYPE, ORDER, global_append_batch, market_merge_batch, ohlc_batch,
    read_latest_trending, read_ohlc, trending_latest_batch,
)
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(df, folder: str, name: str, parts: int, seed: int) -> list[str]:
    """Write ``df`` as ``parts`` files in random row order; return them in write order."""
    shuffled = df.orderBy(F.rand(seed)).withColumn("_part", (F.rand(seed + 1) * parts).cast("int"))
    paths = []
    for i in range(parts):
        path = f"{folder}/staging/{name}/part{i:03d}"
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, src: str, dest: str) -> None:
    """Move one written part into the watched folder (a new file appears)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    fs = s.getFileSystem(conf)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(dest))
    for st in fs.listStatus(s):
        if st.getPath().getName().endswith(".parquet"):
            fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(dest, src.split("/")[-1] + ".parquet"))


def test_replayed_merge_batch_is_skipped(spark):
    d = data_dir("sf0.001")
    stored = read_table(spark, d, "market_current")
    batches = read_table(spark, d, "market_batches")
    work = new_workspace(spark, "test_stream_replay")
    table = f"{work}/market_data"
    start = stored.select(*STORED_COLUMNS).withColumn(ORDER, F.lit(None).cast(BATCH_ORDER_TYPE))
    write_version(start, table, version=0)
    apply = market_merge_batch(table)
    apply(batches, 0)
    first = _rows(read_version(spark, table))
    apply(batches.limit(3), 0)
    assert _rows(read_version(spark, table)) == first


def test_ohlc_stream_with_late_and_repeated_rows(spark):
    d = data_dir("odd")
    batches = read_table(spark, d, "market_batches")
    work = new_workspace(spark, "test_stream_ohlc")
    parts = _split(batches.unionAll(batches.limit(50)), work, "market_batches", 4, 5)
    watched = f"{work}/in/market_batches.parquet"

    def run():
        writer = table_stream(spark, f"{work}/in", "market_batches", 1).writeStream \
            .foreachBatch(ohlc_batch(f"{work}/history", f"{work}/ohlc"))
        run_to_end(writer, f"{work}/checkpoint")

    for p in parts[:2]:
        _land(spark, p, watched)
    run()
    for p in parts[2:]:
        _land(spark, p, watched)
    run()
    got = read_ohlc(spark, f"{work}/ohlc")
    assert _rows(got) == _rows(coin_ohlc_hourly_view(batches))


def test_global_append_stream_restarts_without_repeats(spark):
    d = data_dir("odd")
    glob = read_table(spark, d, "global_batches")
    work = new_workspace(spark, "test_stream_global")
    parts = _split(glob.unionAll(glob.limit(5)), work, "global_batches", 3, 9)
    watched = f"{work}/in/global_batches.parquet"

    def run():
        writer = table_stream(spark, f"{work}/in", "global_batches", 1).writeStream \
            .foreachBatch(global_append_batch(f"{work}/global_stats"))
        run_to_end(writer, f"{work}/checkpoint")

    _land(spark, parts[0], watched)
    run()
    for p in parts[1:]:
        _land(spark, p, watched)
    run()
    assert _rows(read_appended(spark, f"{work}/global_stats")) == _rows(glob.dropDuplicates())


def test_trending_stream_ignores_late_older_lists(spark):
    d = data_dir("odd")
    trending = read_table(spark, d, "trending_batches")
    work = new_workspace(spark, "test_stream_trending")
    runs = [r["load_id"] for r in trending.groupBy("load_id").agg(F.max("extracted_at").alias("t"))
            .orderBy(F.col("t").desc()).collect()]
    watched = f"{work}/in/trending_batches.parquet"
    for i, run in enumerate(runs):  # newest list lands first, older ones after it
        trending.where(F.col("load_id") == run).coalesce(1).write.parquet(f"{work}/staging/t{i}")
        _land(spark, f"{work}/staging/t{i}", watched)
    writer = table_stream(spark, f"{work}/in", "trending_batches", 3).writeStream \
        .foreachBatch(trending_latest_batch(f"{work}/trending_coins"))
    run_to_end(writer, f"{work}/checkpoint")
    got = read_latest_trending(spark, f"{work}/trending_coins").select(*TRENDING_COLUMNS)
    assert _rows(got) == _rows(current_trending(trending))


def test_trending_run_split_around_a_newer_one_is_complete(spark):
    trending = read_table(spark, data_dir("sf0.001"), "trending_batches").limit(3).collect()
    stamp = dt.datetime(2024, 3, 4, 12)
    early, other, late = (r.asDict() for r in trending)
    early |= {"load_id": 1, "rank": 1, "extracted_at": stamp}
    other |= {"load_id": 2, "rank": 1, "extracted_at": stamp + dt.timedelta(minutes=1)}
    late |= {"load_id": 1, "rank": 2, "extracted_at": stamp + dt.timedelta(minutes=2)}
    schema = read_table(spark, data_dir("sf0.001"), "trending_batches").schema
    folder = f"{new_workspace(spark, 'test_split_trending')}/trending_coins"
    apply = trending_latest_batch(folder)
    for batch_id, row in enumerate([early, other, late]):
        apply(spark.createDataFrame([row], schema), batch_id)
    assert {r["rank"] for r in read_latest_trending(spark, folder).collect()} == {1, 2}


def test_ohlc_counts_rows_a_fraction_of_a_millisecond_apart(spark):
    batches = read_table(spark, data_dir("sf0.001"), "market_batches")
    row = batches.where("id is not null and current_price is not null").first().asDict()
    stamp = dt.datetime(2024, 3, 4, 12, 0, 0, 100)
    rows = [row | {"extracted_at": stamp}, row | {"extracted_at": stamp + dt.timedelta(microseconds=800)}]
    work = new_workspace(spark, "test_ohlc_micros")
    ohlc_batch(f"{work}/history", f"{work}/ohlc")(spark.createDataFrame(rows, batches.schema), 0)
    assert [r["samples"] for r in read_ohlc(spark, f"{work}/ohlc").collect()] == [2]
