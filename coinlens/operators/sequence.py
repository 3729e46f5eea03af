"""Previous-row lookups per key without one sorted partition per key.

A window partitioned by coin alone would put every row of the leading coin, a large
share of the feed, into one task. Instead rows are numbered within (key, time bucket);
the first row of a bucket takes the last row of the key's previous non-empty bucket,
found by a window over one summary row per (key, bucket). Only bucket-sized groups and
per-key bucket lists are ever sorted, and both are bounded by time, not by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``carry``: its value on the previous row of
    the same key by ``order`` (NULL for the key's first row).

    ``bucket`` must not decrease along ``order``, e.g. the hour of the leading time
    column, so that buckets split each key's sequence into consecutive runs.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_pos", F.row_number().over(inner))
    for c in carry:
        b = b.withColumn(f"_lag_{c}", F.lag(c).over(inner))
    last = b.groupBy(*keys, "_bucket").agg(
        F.max(F.struct(*[F.col(o).alias(f"_o_{o}") for o in order],
                       *[F.col(c).alias(c) for c in carry])).alias("_last"))
    outer = Window.partitionBy(*keys).orderBy("_bucket")
    last = last.select(*keys, "_bucket", F.lag("_last").over(outer).alias("_before"))
    out = b.join(last, [*keys, "_bucket"], "left")
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_pos") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")))
    return out.drop("_bucket", "_pos", "_before", *[f"_lag_{c}" for c in carry])
