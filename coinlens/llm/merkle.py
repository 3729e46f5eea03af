"""A Merkle manifest: one hash that stands for a whole dataset, and for every row a proof.

Each row is a leaf, the SHA-256 hash of its columns. The leaves of a source stand in the order
of their ids; every three neighbours are hashed into one parent, level by level, until one hash
is left for the source. The hashes of the sources are joined in the same way into the root.
Whoever holds the root can check a single row: its leaf, hashed with the siblings on its path,
must give the root again.

On every level, lag and lead columns supply a node's siblings, and the first of each three
hashes them into their parent. The windows cover aligned blocks of the level, so a source of
any size spreads over many tasks.

Null columns count as such, not as empty ones. Rows without a source form the first source,
rows without an id stand first in theirs, and repeated rows are leaves of their own. No rows
give no manifest. Columns beyond those asked for never enter a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlens.llm.running import running_totals
from coinlens.llm.staging import staged

CHILDREN = 3
_BLOCK = CHILDREN ** 6  # nodes to a window


def row_hash(*columns: Column) -> Column:
    """The hash of a row: every value behind its length in bytes, ``-`` for null."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                          F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, hash) with the joined hashes of the siblings to their left and
    right, and whether a node is the last one left of its tree."""
    block = Window.partitionBy("tree", F.floor(F.col("place") / _BLOCK)).orderBy("place")
    slot = F.col("place") % CHILDREN
    # Where a run ends early, lead finds nothing, and what is null is left out.
    left = [F.when(slot >= by, F.lag("hash", by).over(block)) for by in range(CHILDREN - 1, 0, -1)]
    right = [F.when(slot < CHILDREN - by, F.lead("hash", by).over(block))
             for by in range(1, CHILDREN)]
    return nodes.select("*", F.concat_ws("", *left).alias("left"),
                        F.concat_ws("", *right).alias("right"),
                        ((F.col("place") == 0) & F.lead("hash").over(block).isNull()).alias("top"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The levels of all trees at once, from the leaves up, each written once."""
    levels = []
    while True:
        levels.append(level := staged(_with_siblings(nodes), "merkle-level"))
        if level.where("not top").isEmpty():
            return levels
        nodes = level.where(~F.col("top") & (F.col("place") % CHILDREN == 0)).select(
            "tree", F.floor(F.col("place") / CHILDREN).alias("place"),
            F.sha2(F.concat("hash", "right"), 256).alias("hash"))


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their siblings on every level, from the leaf up.

    ``above`` (tree, subroot, path) holds for each tree its last hash and that hash's own path.
    """
    # The last node of a tree finds its path at place -1, any other that of its parent.
    above = above.withColumn("up", F.lit(-1).cast("long"))
    paths = above.limit(0)
    for level in reversed(levels):
        up = F.when(F.col("top"), F.lit(-1)).otherwise(F.floor(F.col("place") / CHILDREN))
        step = F.array(F.struct("left", "right"))
        found = level.withColumn("up", up).join(paths.unionByName(above), ["tree", "up"])
        found = found.select(
            "tree", "place", "hash", "subroot",
            F.when(F.col("top"), F.col("path")).otherwise(F.concat(step, "path")).alias("path"))
        paths = found.select("tree", F.col("place").alias("up"), "subroot", "path")
    return found


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, source, leaf, and any further columns) with subroot, the hash of the
    source, root, the hash of the whole, and path, an array of the siblings to the left and right
    on every level."""
    # Behind a sign, a source's name sorts as before, and after the missing one.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    row = F.struct(*leaves.columns)
    placed = staged(running_totals(
        leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("hash"), row.alias("row")),
        "tree", ["doc_id", "hash", "row"], place=F.lit(1)).withColumn("place", F.col("place") - 1),
        "merkle-leaves")
    levels = _levels(placed.select("tree", "place", "hash"))
    tops = levels[0].where("top")
    for level in levels[1:]:
        tops = tops.unionByName(level.where("top"))
    sources = staged(running_totals(
        tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash"),
        "tree", ["source"], place=F.lit(1)).withColumn("place", F.col("place") - 1),
        "merkle-sources")
    upper = _levels(sources.select("tree", "place", "hash"))
    end = upper[-1].where("top").select("tree", F.col("hash").alias("subroot"), F.from_json(
        F.lit("[]"), "array<struct<left:string,right:string>>").alias("path"))
    above = staged(_paths(upper, end).withColumnRenamed("subroot", "root").join(
        sources.select("place", "source"), "place"), "merkle-paths")
    root = above.select("root").first()
    found = _paths(levels, above.select(F.col("source").alias("tree"), F.col("hash").alias("subroot"),
                                        "path"))
    return (placed.select("tree", "place", "row").join(found, ["tree", "place"])
            .select("row.*", "subroot", F.lit(root and root[0]).alias("root"), "path"))


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf gives with the siblings on its path."""
    return F.aggregate(path, F.col(leaf), lambda below, step: F.sha2(
        F.concat(step["left"], below, step["right"]), 256))


def proof_hash(path: str = "path") -> Column:
    """One hash for all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(
        step["left"], step["right"])), ""), 256)
