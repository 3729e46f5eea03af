"""Near-duplicates by SimHash, found with multi-index hashing.

Each text gets a 64-bit fingerprint. Two fingerprints that differ in at most r bits differ
in at most one bit within at least one of r // 2 + 1 equal segments (two at least), so every fingerprint
is stored once under each of its segments and looked up under the segment's own value and
all values one bit away. Matches count once their complete distance is verified. Equal
fingerprints are one entry, so a thousand copies cost a thousand rows in one partial
aggregation and no pairs. All joins are merge joins: every side grows with the documents, and
the driver would have to hold whole what it broadcasts.

Null texts and texts without words have the fingerprint zero and link like any other, as do rows
without an id. A class has the smallest id that any of its rows has, and null if none has one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm.components import components
from coinlens.llm.staging import staged, table
from coinlens.llm.text import LOWER, blank_words, utf8

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# For each byte value its bits, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_BYTE_PLACES = np.arange(8) * 256


def _fingerprint(text: bytes, width: int) -> int:
    words = blank_words(text.translate(LOWER))
    if not words:
        return 0
    if len(words) < width:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*[words[i:] for i in range(width)]))
    n = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", n)
    # How often each byte value stands at each of the eight places gives the count per bit.
    places = hashes.view(np.uint8).reshape(n, 8) + _BYTE_PLACES
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * counts.ravel() > n, bitorder="little").view("<u8")[0])


def fingerprint(column: str, width: int = SHINGLE_WORDS) -> Column:
    """The SimHash over runs of ``width`` lower-case words, as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([_fingerprint(t, width) for t in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return simhash(utf8(column))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment."""
    n = max(2, max_bits // 2 + 1)
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def links(entries: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in 1 to ``max_bits`` bits.

    ``entries`` has one row (id, fp) for each different fingerprint.
    """
    def segment(i: int, first: int, width: int) -> Column:
        value = F.shiftrightunsigned("fp", first).bitwiseAND((1 << width) - 1)
        return F.struct(F.lit(i).alias("segment"), value.alias("value"))

    cut = [(i, *s) for i, s in enumerate(_segments(max_bits))]
    stored = entries.select("id", "fp", F.explode(F.array(*[segment(*s) for s in cut])).alias("at"))
    flips = F.array(*[
        F.array(F.lit(0).cast("long"), *[F.lit(1 << bit).cast("long") for bit in range(width)])
        for _, _, width in cut])
    probes = stored.select(
        F.col("id").alias("a"), F.col("fp").alias("fp_a"), F.col("at.segment").alias("segment"),
        F.explode(F.transform(F.element_at(flips, F.col("at.segment") + 1),
                              lambda flip: F.col("at.value").bitwiseXOR(flip))).alias("value"))
    near = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp"))) <= max_bits
    stored = stored.select(F.col("id").alias("b"), "fp", "at.segment", "at.value")
    return (probes.join(stored.hint("merge"), ["segment", "value"])
            .where((F.col("fp_a") < F.col("fp")) & near).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (signed) and component_id, the smallest doc_id reachable over links
    of at most ``max_bits`` bits; text_hash, which tells rows of one id apart; and class, which
    names the documents linked also where none of them has an id."""
    prints = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                fingerprint("text", width).alias("fp")), "simhash")
    entries = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "simhash-entries")
    classes = components(links(entries.select(F.col("fp").alias("id"), "fp"), max_bits))
    classes = classes.withColumnRenamed("id", "fp").hint("merge")
    classes = entries.join(classes, "fp", "left").select(
        "fp", "id", F.coalesce("component", "fp").alias("class"))
    least = classes.groupBy("class").agg(F.min("id").alias("component_id"))
    # Written, so that Spark can split the rows of a fingerprint that very many texts share.
    classes = staged(classes.join(least.hint("merge"), "class").drop("id"), "simhash-components")
    return (prints.join(classes.hint("merge"), "fp")
            .select("doc_id", F.col("fp").alias("fingerprint"), "component_id", "text_hash", "class"))


def one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each class: that of the smallest doc_id, or any where no row has an id."""
    found = staged(near_duplicates(docs, width, max_bits), "simhash-classes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    chosen = found.groupBy("class").agg(first.alias("first")).select(
        "first.doc_id", "first.text_hash")
    several = found.groupBy("doc_id", "text_hash").count().where("count > 1").drop("count")

    def rows(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        # Packed, the columns of the documents cannot clash with those of the keys.
        packed = df.select(F.struct("*").alias("row"))
        keys = keys.toDF("id", "hash").hint("merge")
        return packed.join(keys, F.col("row.doc_id").eqNullSafe(F.col("id"))
                           & (F.xxhash64("row.text") == F.col("hash")), how).select("row.*")

    # Whole rows are compared only where id and text occur more than once.
    both = found.select("doc_id", "text_hash", F.lit(False).alias("chosen")).union(
        chosen.withColumn("chosen", F.lit(True)))
    rejected = both.groupBy("doc_id", "text_hash").agg(F.bool_or("chosen").alias("chosen")).where(
        "not chosen").drop("chosen")
    kept = rows(docs, rejected, "left_anti")
    again = rows(kept, several, "left_semi").dropDuplicates(["doc_id", "text"])
    return rows(kept, several, "left_anti").unionByName(again)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")
