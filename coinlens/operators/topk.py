"""Top performers: the best and worst coins by 24-hour and 7-day change.

Four numberings (gainers and losers over two horizons) select at most ``top_n`` coins
each; a coin listed by several keeps the first category in priority order. For one
snapshot the numberings are four top-k scans (``TakeOrderedAndProject``: a bounded heap
per partition), never a global sort. Per run, they are windows partitioned by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlens.functions.labels import CATEGORIES
from coinlens.session import shared_root

CHANGE_24H = "price_change_percentage_24h"
CHANGE_7D = "price_change_percentage_7d_in_currency"


def _orderings() -> list[tuple[str, str, Column]]:
    # (category, change, sort key): gainers descending with NULLs first, losers ascending with
    # NULLs last, as a NULL-last-ascending database sorts them.
    return [
        (CATEGORIES[0], CHANGE_24H, F.col(CHANGE_24H).desc_nulls_first()),
        (CATEGORIES[1], CHANGE_24H, F.col(CHANGE_24H).asc_nulls_last()),
        (CATEGORIES[2], CHANGE_7D, F.col(CHANGE_7D).desc_nulls_first()),
        (CATEGORIES[3], CHANGE_7D, F.col(CHANGE_7D).asc_nulls_last()),
    ]


def top_performers(candidates: DataFrame, top_n: int = 10,
                   skip_null_changes: bool = False) -> DataFrame:
    """Candidates listed by any numbering, with performance_category and category_rank.

    Ties are broken by id ascending. Later categories are not refilled when a coin
    already took an earlier one. With ``skip_null_changes`` a coin takes no place by a
    change that is not known.
    """
    branches = []
    for priority, (category, change, key) in enumerate(_orderings()):
        known = candidates.where(F.col(change).isNotNull()) if skip_null_changes else candidates
        top = known.orderBy(key, F.col("id").asc()).limit(top_n)
        numbered = top.withColumn(
            "category_rank",
            F.row_number().over(Window.orderBy(key, F.col("id").asc())).cast("bigint"))
        branches.append(numbered.withColumn("_priority", F.lit(priority))
                        .withColumn("performance_category", F.lit(category)))
    union = branches[0]
    for b in branches[1:]:
        union = union.unionByName(b)
    cols = [c for c in union.columns if c not in ("id", "_priority", "category_rank")]
    best = union.groupBy("id").agg(
        F.min(F.struct("_priority", "category_rank", *cols)).alias("_b"))
    return best.select("id", "_b.category_rank", *[F.col(f"_b.{c}") for c in cols])


def top_performers_by_group(candidates: DataFrame, group: str, top_n: int = 10) -> DataFrame:
    """top_performers computed independently within each ``group`` value."""
    ranked = candidates
    names = []
    for i, (_, _, key) in enumerate(_orderings()):
        w = Window.partitionBy(group).orderBy(key, F.col("id").asc())
        name = f"_r{i}"
        ranked = ranked.withColumn(name, F.row_number().over(w))
        names.append(name)
    ranked = ranked.where(F.least(*[F.col(n) for n in names]) <= top_n)
    category = None
    position = None
    for n, label in zip(names, CATEGORIES):
        cond = F.col(n) <= top_n
        category = F.when(cond, label) if category is None else category.when(cond, label)
        position = F.when(cond, F.col(n)) if position is None else position.when(cond, F.col(n))
    return (ranked.withColumn("performance_category", category)
            .withColumn("category_rank", position.cast("bigint"))
            .drop(*names))


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows 1..n by ``order`` without funnelling them into one task.

    A range-partitioned sort spreads the rows; each row's position inside its sorted
    partition comes from ``monotonically_increasing_id`` (partition index in the high
    bits, position in the low 33 bits), and each partition's offset from a prefix sum
    over the per-partition counts, one row per partition. The sorted rows are
    checkpointed to the shared checkpoint folder first, so both uses see the very same
    partitions.
    """
    shared_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (sorted_rows.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))
