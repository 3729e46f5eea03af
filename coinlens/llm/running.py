"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlens.llm.staging import staged


def running_totals(rows: DataFrame, group: str, order: list[str], **amounts: Column) -> DataFrame:
    """``rows`` with, for each named amount, its sum over the rows of the group up to this one.

    ``lit(1)`` thus numbers the rows of each group from 1. Rows are dealt out by group and
    order, so a large group spreads over many tasks. Each task's part of a group is added up by
    itself, and then raised by the totals of the parts before it: at most one group per part
    continues from an earlier part, which bounds what is broadcast. Nulls sort first.
    """
    amounts = {name: amount.alias(name) for name, amount in amounts.items()}
    dealt = staged(rows.select("*", *amounts.values()).repartitionByRange(group, *order)
                   .withColumn("_part", F.spark_partition_id()), "running-totals")
    up_to = (Window.partitionBy("_part", group).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("_part", group).agg(*[F.sum(name).alias(name) for name in amounts])
    earlier = parts.select("_part", group, *[F.sum(name).over(before).alias(f"_{name}")
                                             for name in amounts])
    earlier = earlier.where(F.col(f"_{next(iter(amounts))}").isNotNull())
    return (dealt.select("_part", *rows.columns, *[F.sum(name).over(up_to).alias(name)
                                                   for name in amounts])
            .join(F.broadcast(earlier), ["_part", group], "left")
            .select(*rows.columns, *[(F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name)
                                     for name in amounts]))
