"""The prefix tree of conversations: which openings they share, and what sharing would save.

Conversations often begin alike: with the same system prompt, the same first question, or as
branches of one chat. Each different beginning is a node of the tree, and a model that keeps its
state at every node has to read the text of that node once instead of once a conversation.

Identical conversations are first collapsed into one weighted sequence. Sequences that begin
another one are told apart from the leaves, and every figure of a node is then a sum over the
sequences that pass through it. So each beginning that a third of all conversations share is a
partially aggregated group, never a gathered one.

Turns count in the order of their numbers, missing numbers first, and turns of one number in the
order of role and text. Missing roles and texts count as empty. Turns without a conversation are
left out. Conversations without turns end at the root. No conversations give no tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlens.llm.running import running_totals
from coinlens.llm.staging import staged

_IDS_A_BLOCK = 500


def beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: conv_id, depth (its turns), node (which tells it
    from different beginnings), chars (of its last text) and upto (of all its texts).

    A beginning is known by two sums of 64-bit hashes of its turns with their places.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(F.lit(seed), role, text) for seed in (1, 2)]
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"))
    placed = running_totals(rows, "conv_id", ["turn", "role", "text"], depth=F.lit(1))
    placed = placed.select("conv_id", "depth", F.char_length("text").cast("long").alias("chars"),
                           *[h.alias(f"hash_{i}") for i, h in enumerate(hashes)])
    sums = [F.xxhash64("depth", f"hash_{i}").cast("decimal(20,0)") for i in range(2)]
    found = running_totals(placed, "conv_id", ["depth"], upto=F.col("chars"),
                           sum_0=sums[0], sum_1=sums[1])
    return found.select("conv_id", "depth", F.struct("depth", "sum_0", "sum_1").alias("node"),
                        "chars", "upto")


def _joined_ids(ends: DataFrame) -> DataFrame:
    """node and ends_sha256, the hash of its ascending conv_ids, joined by commas.

    The ids of a node are joined in blocks, and the blocks hashed one after the other, so a
    node at which very many conversations end needs no more memory than others.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if key == node:
                    state.update(b"," + ids.encode())
                else:
                    done.append((node, state))
                    node, state = key, hashlib.sha256(ids.encode())
            yield packed(done)
        yield packed([(node, state)])

    def packed(done: list) -> pa.RecordBatch:
        done = [(key, state.hexdigest()) for key, state in done if state]
        return pa.RecordBatch.from_arrays(
            [pa.array([d[i] for d in done], pa.string()) for i in range(2)], ["key", "ends_sha256"])

    key = F.concat_ws(" ", "node.*")
    placed = running_totals(ends.select(key.alias("key"), "conv_id"), "key", ["conv_id"],
                            place=F.lit(1))
    blocks = placed.groupBy("key", F.floor(F.col("place") / _IDS_A_BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")),
                                 lambda i: i.cast("string")), ",").alias("ids"))
    return (blocks.repartition("key").sortWithinPartitions("key", "block")
            .mapInArrow(digests, "key string, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per different beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` the conv_id of every
    conversation, also of those without turns. Members of a node are the conversations that
    begin so. conv_id is the smallest of them, depth the turns of the beginning, parent_conv_id
    the conv_id of the beginning one turn shorter. n_convs counts the members, n_children the
    nodes one turn longer, n_leaves the nodes below (or the node itself) that nothing continues.
    saved_tokens are the characters that need not be read again below the node and in it, and
    ends_sha256 the hash of the ids of the members that end here.
    """
    steps = staged(beginnings(turns), "prefix-steps")
    root = F.struct(F.lit(0).cast("long").alias("depth"),
                    *[F.lit(0).cast("decimal(30,0)").alias(f"sum_{i}") for i in range(2)])
    whole = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node", "upto")).alias("last"))
    ids = conversations.select("conv_id").where("conv_id is not null").distinct()
    ends = staged(ids.join(whole, "conv_id", "left").select(
        "conv_id", F.coalesce("last.node", root).alias("node"),
        F.coalesce("last.upto", F.lit(0)).alias("total")), "prefix-ends")

    # Identical conversations become one sequence, that of the smallest id.
    sequences = ends.groupBy("node", "total").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    begun = steps.join(sequences.select("conv_id"), "conv_id", "left_semi")
    nothing = sequences.select("conv_id", F.lit(0).alias("depth"), root.alias("node"),
                               F.lit(0).alias("chars"), F.lit(0).alias("upto"))
    begun = staged(begun.unionByName(nothing), "prefix-sequences")
    sequences = staged(sequences, "prefix-weights")
    continued = begun.join(sequences.select("conv_id", F.col("node.depth").alias("length")),
                           "conv_id").where("depth < length").select("node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").select(
        "conv_id", F.lit(1).alias("leaf"))
    weighted = sequences.join(leaves, "conv_id", "left").select(
        "conv_id", "weight", "total", F.col("node.depth").alias("length"),
        F.coalesce("leaf", F.lit(0)).alias("leaf"))

    # A node belongs to its smallest member. From its first own node on, all of a sequence's
    # nodes are its own; it branches off at the last one that is not.
    owners = staged(begun.groupBy("node").agg(F.min("conv_id").alias("owner")), "prefix-owners")
    owned = staged(begun.join(owners, "node"), "prefix-owned")
    branches = owned.where("owner != conv_id").groupBy("conv_id").agg(
        F.max(F.struct("depth", "upto", "owner")).alias("branch"))
    rows = owned.join(weighted.join(branches, "conv_id", "left"), "conv_id")

    branch = F.coalesce("branch.depth", F.lit(-1))
    own = F.col("depth") > branch
    left = F.col("total") - F.col("upto") + F.col("chars")  # from this turn to the end
    own_left = F.when(own, left).otherwise(F.col("total") - F.col("branch.upto"))
    parent = F.when(F.col("depth") - 1 > branch, F.col("conv_id")).otherwise(F.col("branch.owner"))
    nodes = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.when(own & (F.col("depth") > 0), parent)).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count_if((F.col("depth") >= branch) & (F.col("depth") < F.col("length")))
        .alias("n_children"),
        F.sum("leaf").cast("long").alias("n_leaves"),
        F.sum(F.col("weight") * left - own_left).alias("saved_tokens"))
    nodes = nodes.withColumn("key", F.concat_ws(" ", "node.*")).join(
        _joined_ids(ends), "key", "left")
    return nodes.select(
        "conv_id", "node.depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
        .alias("ends_sha256"))
