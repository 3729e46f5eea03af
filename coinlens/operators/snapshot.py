"""Latest-row selection: one row per key, chosen by an ordering, without a window.

A grouped ``max`` over a struct whose leading fields are the ordering keeps the whole
winning row. It aggregates map-side before the shuffle, so a key that holds a large
share of all rows costs one small buffer per task instead of one huge sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            first: bool = False) -> DataFrame:
    """One row per ``keys``: the greatest (or least) by ``order``.

    Remaining columns break exact ties, so the choice is deterministic. Columns keep
    their names and order.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    agg = F.min(packed) if first else F.max(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_row"))
    out = picked.select(
        *keys,
        *[F.col(f"_row._o{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_row.{c}").alias(c) for c in rest],
    )
    return out.select(*df.columns)


# Order of rows within a run: read time, then page, then position in the page.
RUN_ORDER = ["extracted_at", "page", "position"]
# Order of rows across runs.
BATCH_ORDER = ["extracted_at", "load_id", "page", "position"]


def run_snapshot(batches: DataFrame) -> DataFrame:
    """Each run's view of the coin list: per (load_id, id) its last row.

    Rows with a NULL id are dropped. Verbatim repeats need no separate pass: they are
    identical, so keeping the last of them keeps one.
    """
    return last_by(batches.where(F.col("id").isNotNull()), ["load_id", "id"], RUN_ORDER)
