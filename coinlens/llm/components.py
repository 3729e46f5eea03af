"""Connected components over links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlens.llm.staging import staged


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at the least node among it and them.

    ``larger_only`` moves only neighbours above the node (the links of a node below all of
    them are left as they are); otherwise only neighbours below it, and the node itself.

    Both steps are written, so each plan stays small however many moves there are. The join is
    a merge join: the driver would have to hold what it broadcasts, which grows with the links.
    """
    both = links.union(links.select("b", "a")).toDF("node", "other")
    if not larger_only:
        both = both.where(F.col("other") < F.col("node"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = staged(least.select("node", F.least("node", "least").alias("least")),
                   "components-least")
    moved = both.where(F.col("other") > F.col("node")) if larger_only else both
    out = moved.join(least.hint("merge"), "node").select("least", "other")
    if not larger_only:
        out = out.union(least.select("least", "node"))
    return staged(out.where("least < other").toDF("a", "b").distinct(), "components")


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the pairs (a, b): the smallest id it is linked to,
    over any number of links.

    Two moves alternate until the links no longer change: larger neighbours, then smaller
    ones, are linked to the least neighbour. Each keeps what is connected and shortens the
    ways, so that every component ends as a star around its least id after a number of
    passes that grows with the logarithm of its size. No neighbourhood is ever gathered in
    one place; a node with very many links is one aggregated row and one skewed join key.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = staged(ordered.where("a < b").distinct(), "components")
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        if (now := tuple(found.first())) == state or not now[0]:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component"))
        state = now
        links = _to_least(_to_least(links, True), False)
