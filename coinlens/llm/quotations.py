"""Conversations from messages that quote each other, as in mail.

A message's lines have as many quote levels as ``>`` signs before them. Neighbouring lines of
one level form a passage, which is hashed after putting case and white space aside. A quoted
passage belongs to the first message of the conversation that said it unquoted. If nobody said
all of it in one passage, as where a quotation was trimmed or is answered line by line, its
single lines and sentences are looked up in the same way. A message replies to the one it
quotes at the lowest level, the latest if there are several. Following replies back gives each
message its thread. The result holds every message without its
quotations, after the one it replies to.

Null texts are empty. Repeated rows are one message. A message without a turn can't be placed
in time: it neither replies nor is replied to, and comes first. A null conversation is one of
its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlens.llm.staging import staged

_SIGNS = r"^(?:[ \t]*>)+"
_SENTENCE_END = r"(?<=[.!?]) "


def _passages() -> Column:
    """(level, hash, pieces) of each run of neighbouring lines of one level; blank lines end a
    run. pieces are the hashes of its lines and sentences."""
    def edge(i: Column, step: int) -> Column:
        here, there = F.get("lines", i), F.get("lines", i + step)
        outside = (i == 0) if step < 0 else (i == F.size("lines") - 1)
        return (here["body"] != "") & (outside | (there["body"] == "")
                                       | (there["level"] != here["level"]))

    places = F.sequence(F.lit(0), F.size("lines") - 1)
    runs = F.arrays_zip(F.filter(places, lambda i: edge(i, -1)).alias("first"),
                        F.filter(places, lambda i: edge(i, 1)).alias("last"))

    def plain(text: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))

    def passage(run: Column) -> Column:
        lines = F.slice("lines", run["first"] + 1, run["last"] - run["first"] + 1)["body"]
        text = plain(F.array_join(lines, " "))
        # A sentence may run over several lines, or a line without a full stop come before it.
        parts = F.concat(F.transform(lines, plain), F.array(text))
        sentences = F.flatten(F.transform(parts, lambda part: F.split(part, _SENTENCE_END)))
        pieces = F.array_distinct(F.concat(parts, sentences))
        return F.struct(F.get("lines", run["first"])["level"].alias("level"),
                        F.sha2(text, 256).alias("hash"),
                        F.transform(pieces, lambda piece: F.xxhash64(piece)).alias("pieces"))

    return F.transform(runs, passage)


def parse(messages: DataFrame) -> DataFrame:
    """Each different message with an id, its own text and its passages."""
    line = F.split(F.coalesce("text", F.lit("")), "\r?\n")

    def parsed(text: Column) -> Column:
        signs = F.regexp_extract(text, _SIGNS, 0)
        return F.struct((F.length(signs) - F.length(F.replace(signs, F.lit(">")))).alias("level"),
                        F.trim(F.regexp_replace(text, _SIGNS, "")).alias("body"),
                        text.alias("line"))

    rows = messages.select("conv_id", "turn", "role", "text").distinct()
    rows = rows.select("conv_id", "turn", "role", F.transform(line, parsed).alias("lines"),
                       F.sha2(F.to_json(F.struct("conv_id", "turn", "role", "text")), 256).alias("id"))
    own = F.array_join(F.filter("lines", lambda x: x["level"] == 0)["line"], "\n")
    return rows.select("conv_id", "turn", "role", "id", F.trim(own, F.lit("\n ")).alias("text"),
                       _passages().alias("passages"))


def _first_said(quoted: DataFrame, own: DataFrame, key: str) -> DataFrame:
    """``quoted`` with the first message of the conversation that said the same, if it is earlier."""
    first = own.groupBy("conv_id", key).agg(F.min(F.struct("turn", "id"))).toDF("_conv", "_key", "_first")
    found = quoted.join(first, F.col("conv_id").eqNullSafe(F.col("_conv"))
                        & (F.col(key) == F.col("_key")), "left")
    return found.select(*quoted.columns, F.when(
        F.col("_first.turn") < F.col("turn"), F.col("_first")).alias("original"))


def replies(parsed: DataFrame) -> DataFrame:
    """(id, parent) of each message that quotes an earlier one; parent is (turn, id)."""
    said = parsed.where("turn is not null").select(
        "conv_id", "turn", "id", F.explode("passages").alias("passage")).select(
        "conv_id", "turn", "id", "passage.*")
    own = said.where("level = 0")
    whole = staged(_first_said(said.where("level > 0"), own, "hash"), "quotation-sources")
    trimmed = whole.where("original is null").drop("original")
    # Only conversations with such quotations have their messages taken to pieces.
    asked = trimmed.select(F.col("conv_id").alias("_conv")).distinct()
    own = own.join(asked, F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi")
    parts = _first_said(*[rows.select("conv_id", "turn", "id", "level", F.explode("pieces").alias("piece"))
                          for rows in (trimmed, own)], "piece")
    sources = whole.select("id", "level", "original").union(parts.select("id", "level", "original"))
    return sources.where("original is not null").groupBy("id").agg(
        F.max(F.struct(-F.col("level"), F.col("original")))["original"].alias("parent"))


def threads(links: DataFrame) -> DataFrame:
    """(id, parent, root, depth): the message at the start of each one's thread.

    Every pass doubles the distance that each message looks back, so even a thread of a
    million replies takes twenty passes.
    """
    moving = staged(links.select("id", "parent", F.col("parent").alias("root"),
                                 F.lit(1).cast("long").alias("depth")), "quotation-threads")
    there = []
    while not moving.isEmpty():
        known = reduce(DataFrame.union, there, moving)
        further = known.select(F.col("id").alias("_id"), F.col("root").alias("_root"),
                               F.col("depth").alias("_depth"))
        after = staged(moving.join(further, F.col("root.id") == F.col("_id"), "left").select(
            "id", "parent", F.coalesce("_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.col("_id").isNotNull().alias("moved")), "quotation-threads")
        # What has reached the start of its thread is looked up from now on, but not moved.
        there.append(after.where("not moved").drop("moved"))
        moving = after.where("moved").drop("moved")
    return reduce(DataFrame.union, there, moving)


def conversations(messages: DataFrame) -> DataFrame:
    """Messages (conv_id, turn, role, text) without quotations, sorted by conversation, thread
    and turn. thread is the turn that began it, reply_to the turn replied to (else null), and
    depth the number of replies in between."""
    parsed = staged(parse(messages), "quotation-messages")
    placed = threads(replies(parsed))
    return (parsed.join(placed, "id", "left")
            .select("conv_id", F.coalesce("root.turn", "turn").alias("thread"), "turn",
                    F.col("parent.turn").alias("reply_to"),
                    F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "role", "text")
            .orderBy("conv_id", "thread", "turn", "role", "text"))
