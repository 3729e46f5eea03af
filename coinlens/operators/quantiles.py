"""Exact interpolated percentiles of a whole table in two reads.

Spark's exact ``percentile`` merges every distinct value of a group in one task. That suits
groups of bounded size, but not a whole table. Here a quantile sketch, computed beside the
other aggregates, first brackets the wanted rank: ``percentile_approx`` with accuracy A is off
by n / A ranks at most. The second read counts the rows on either side of the bracket and those
of each value inside it, so neither the bulk of the table nor many equal values meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def agg_with_percentile(df: DataFrame, aggregates: Sequence[Column], value: str, q: float = 0.5,
                        accuracy: int = 100_000, name: str = "percentile") -> DataFrame:
    """One row: ``aggregates`` over ``df``, and the ``q`` percentile of the non-NULL ``value``s.

    Equals ``percentile(value, q)``: position q * (n - 1) in ascending order, linear between
    its neighbours; NULL without values.
    """
    reach = 3.0 / accuracy
    number = F.col(value).cast("double")
    stats = df.agg(*aggregates, F.count(value).alias("_n"), F.percentile_approx(
        number, [max(0.0, q - reach), min(1.0, q + reach)], accuracy).alias("_ends"))

    # The added row keeps the aggregates where there are no values.
    values = df.select(number.alias("_v")).where("_v IS NOT NULL").union(
        df.sparkSession.range(1).select(F.lit(None).cast("double")))
    beside = values.crossJoin(F.broadcast(stats.select(F.struct("*").alias("_stats"))))
    # Rounding can put the wanted rank one beyond the bracket, so the nearest values stay too.
    side = (F.when(F.col("_v") < F.col("_stats._ends")[0], -1)
            .when(F.col("_v") > F.col("_stats._ends")[1], 1).otherwise(0))
    counted = (beside.groupBy(side.alias("_side"), F.when(side == 0, F.col("_v")).alias("_inside"))
               .agg(F.count("_v").alias("_rows"), F.min("_v").alias("_least"),
                    F.max("_v").alias("_most"), F.first("_stats").alias("_stats")))
    counted = counted.select(
        "_stats", F.when(F.col("_side") < 0, F.col("_most")).otherwise(F.col("_least")).alias("_v"),
        F.sum("_rows").over(Window.orderBy("_side", "_inside")).alias("_upto"))

    position = F.lit(q) * (F.col("_stats._n") - 1)

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, F.col("_v")))

    found = counted.agg(F.first("_stats").alias("_stats"), at(F.floor(position)).alias("_v1"),
                        at(F.ceil(position)).alias("_v2"))
    between = F.col("_v1") + (position - F.floor(position)) * (F.col("_v2") - F.col("_v1"))
    return found.select("_stats.*", between.alias(name)).drop("_n", "_ends")
