"""As-of join: each left row meets the last right row of its key at or before its time.

Spark has no native as-of join. A range condition on the key alone would pair each left
row with every earlier right row of the key, which explodes on a hot key. Here the right
side is cut into (key, time bucket) groups:

* candidates in the left row's own bucket are joined on (key, bucket) and filtered by
  time, so pairs are bounded by the rows of one bucket;
* the fallback is the last right row of an earlier bucket, found by a window over one
  summary row per (key, bucket) interleaved with the left rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str,
              left_id: Sequence[str], right_order: Sequence[str],
              right_cols: Sequence[str], bucket: str = "hour",
              prefix: str = "match_") -> DataFrame:
    """Left rows with ``prefix + c`` for each ``right_cols`` of the matching right row.

    ``left_id`` columns identify each left row uniquely.

    The match has the same ``key`` and ``right_order[0] <= left_time``, and is last by
    ``right_order``. Left rows without a match, or with a NULL key, get NULLs.
    ``right_order[0]`` must be the right side's time column.
    """
    right_order = list(right_order)
    right_cols = list(right_cols)
    rtime = right_order[0]

    def bkt(c: str) -> Column:
        return F.date_trunc(bucket, F.col(c))

    lrow = left.withColumn("_lid", F.struct(*left_id))
    lkeyed = lrow.where(F.col(key).isNotNull()).select(
        "_lid", F.col(key).alias("_k"), F.col(left_time).alias("_lt"),
        bkt(left_time).alias("_b"))
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(right_order)],
                      *[F.col(c).alias(c) for c in right_cols])
    r = right.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), bkt(rtime).alias("_b"), F.col(rtime).alias("_rt"),
        packed.alias("_r"))

    # Same-bucket candidates: pairs bounded by one bucket's rows of one key.
    same = (lkeyed.join(r, ["_k", "_b"])
            .where(F.col("_rt") <= F.col("_lt"))
            .groupBy("_lid").agg(F.max("_r").alias("_same")))

    # Earlier buckets: one summary row per (key, bucket), ordered before left rows of
    # the same bucket, so a running last() sees only strictly earlier buckets.
    summary = r.groupBy("_k", "_b").agg(F.max("_r").alias("_r"))
    events = (summary.select("_k", "_b", F.lit(1).alias("_kind"),
                             F.lit(None).cast(lrow.schema["_lid"].dataType).alias("_lid"), "_r")
              .unionByName(lkeyed.select("_k", "_b", F.lit(0).alias("_kind"), "_lid",
                                         F.lit(None).cast(summary.schema["_r"].dataType)
                                         .alias("_r"))))
    w = (Window.partitionBy("_k").orderBy("_b", "_kind", "_lid")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (events.withColumn("_prior", F.last("_r", ignorenulls=True).over(w))
              .where(F.col("_kind") == 0).select("_lid", "_prior"))

    matched = (lkeyed.select("_lid").join(same, "_lid", "left").join(before, "_lid", "left")
               .select("_lid", F.coalesce("_same", "_prior").alias("_m")))
    out = lrow.join(matched, "_lid", "left")
    return out.select(*left.columns,
                      *[F.col(f"_m.{c}").alias(prefix + c) for c in right_cols])
