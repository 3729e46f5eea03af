"""Price alerts: a coin raises one whenever its price has moved far enough since its last alert.

Whether a row raises an alert depends on the alert before it, so each coin is followed in order.
A task reads its coins' rows sorted and holds one reference price at a time, however long the
history. Past alerts are the points to resume from: a micro-batch re-reads a coin's rows only from
its last alert before the earliest new row, so late rows correct the alerts they affect.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.operators.snapshot import BATCH_ORDER
from coinlens.operators.storage import exists, read_version, version_path, write_version
from coinlens.session import new_workspace
from coinlens.streaming.source import run_to_end, table_stream

ROW_ORDER = [*BATCH_ORDER, "current_price"]
ALERT_COLUMNS = ["id", "alert_number", "alerted_at", "reference_price", "current_price",
                 "change_pct"]
ALERT_SCHEMA = ("id string, alert_number bigint, extracted_at timestamp, load_id bigint, "
                "page bigint, position bigint, reference_price double, current_price double, "
                "change_pct double")


def follow_prices(threshold: float):
    """Turn rows sorted by coin and time into alerts.

    The first row of a coin sets its reference price and, in ``alerts_before``, the number of
    alerts it has had.
    """
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coin, reference, number = None, 0.0, 0
        for rows in batches:
            raised, numbers, references, changes = [], [], [], []
            for i, (row_coin, price, before) in enumerate(
                    zip(rows["id"], rows["current_price"], rows["alerts_before"])):
                if row_coin != coin:
                    coin, reference, number = row_coin, price, before
                    continue
                change = (price / reference - 1) * 100
                if change > threshold or change < -threshold:
                    number += 1
                    raised.append(i)
                    numbers.append(number)
                    references.append(reference)
                    changes.append(change)
                    reference = price
            yield rows.iloc[raised].assign(alert_number=numbers, reference_price=references,
                                           change_pct=changes).drop(columns="alerts_before")
    return follow


def alerts_of(rows: DataFrame, threshold: float) -> DataFrame:
    """The alerts of ``rows`` (id, the row order and ``alerts_before``)."""
    ordered = rows.repartition("id").sortWithinPartitions("id", *ROW_ORDER)
    return ordered.mapInPandas(follow_prices(threshold), ALERT_SCHEMA)


def alert_batch(history_dir: str, alerts_dir: str, threshold: float = 5.0):
    """foreachBatch handler: add the batch to the history and bring the alerts up to date.

    Each batch has a history folder and an alert version of its own, so a replayed batch
    rewrites the one and is skipped by the other.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if exists(spark, f"{version_path(alerts_dir, batch_id)}/_SUCCESS"):
            return
        (batch.where(F.col("id").isNotNull() & (F.col("current_price") > 0))
         .select("id", *ROW_ORDER).dropDuplicates()
         .write.mode("overwrite").parquet(f"{history_dir}/batch_id={batch_id}"))
        history = spark.read.parquet(history_dir)
        position = F.struct(*ROW_ORDER)
        since = (history.where(F.col("batch_id") == batch_id).groupBy("id")
                 .agg(F.min(position).alias("since")))
        alerts = read_version(spark, alerts_dir)
        if alerts is None:
            alerts = spark.createDataFrame([], ALERT_SCHEMA)
        kept = (alerts.join(since, "id", "left")
                .where(F.col("since").isNull() | (position < F.col("since"))))
        resume = (kept.where(F.col("since").isNotNull()).groupBy("id")
                  .agg(F.max(position).alias("resume"), F.max("alert_number").alias("alerts_before")))
        rows = (history.join(since.select("id"), "id", "left_semi").join(resume, "id", "left")
                .where(F.col("resume").isNull() | (position >= F.col("resume")))
                .select("id", *ROW_ORDER, F.coalesce("alerts_before", F.lit(0)).alias("alerts_before")))
        write_version(kept.drop("since").unionByName(alerts_of(rows, threshold)), alerts_dir,
                      version=batch_id)
    return apply


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return (read_version(spark, alerts_dir).withColumnRenamed("extracted_at", "alerted_at")
            .select(*ALERT_COLUMNS))


def watch_prices(source: DataFrame, work: str, threshold: float = 5.0, available_now: bool = True):
    """Start, or resume from the same ``work`` folder, the alerts of a stream of staged rows."""
    writer = source.writeStream.foreachBatch(
        alert_batch(f"{work}/history", f"{work}/alerts", threshold))
    return run_to_end(writer, f"{work}/checkpoints/alerts", available_now)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_workspace(spark, "stream_price_alerts")
    watch_prices(table_stream(spark, data_dir, "market_batches"), work)
    return read_alerts(spark, f"{work}/alerts")
