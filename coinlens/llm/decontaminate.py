"""Benchmark decontamination: which documents contain passages of benchmark items.

A benchmark item is a set of windows of ten words, and a window a sequence of shingles of
five. All shingles of a window must stand in a document that contains it, so by the prefix
filter it is enough to join on one, and the rarest one in the corpus finds the fewest false
candidates. A candidate must fit into the document's length, and counts once all shingles
stand in their places, which compares every word.

The corpus is read once per block of windows; only places that hold a shingle of the
benchmark leave that pass. Blocks have a fixed size, so what each task needs to know of the
benchmark is bounded however large it is.

Null texts and texts without words contain nothing; items without words are never found.
Items of fewer than ten words are one window. Repeated rows each get the same result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm.staging import staged, table
from coinlens.llm.text import plain_words, portions, utf8

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# Windows looked for in one pass over the corpus; about 20 MB in each task.
BLOCK_WINDOWS = 200_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_REACH = WINDOW_WORDS - 1


class Shingles:
    """Finds the places in texts where given shingles stand."""

    def __init__(self, shingles: list[tuple[int, str]]):
        """``shingles``: (number, words joined by spaces), of any lengths."""
        split = [(number, words.encode().split()) for number, words in shingles]
        # Words get numbers from 1; 0 stands for a word that no shingle has.
        self.words = {w: i for i, w in enumerate(sorted({w for _, ws in split for w in ws}), 1)}
        self.factors = np.random.default_rng(0).integers(
            1, 1 << 63, WINDOW_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
        self.by_length = []
        for length in sorted({len(ws) for _, ws in split}):
            own = [(number, ws) for number, ws in split if len(ws) == length]
            ids = np.array([[self.words[w] for w in ws] for _, ws in own], np.int64)
            codes = self._codes(ids.T)
            order = np.argsort(codes)
            self.by_length.append((length, codes[order], ids[order],
                                   np.array([number for number, _ in own])[order]))

    def _codes(self, columns) -> np.ndarray:
        return sum(c.astype(np.uint64) * f for c, f in zip(columns, self.factors))

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Word counts, and (text, place, shingle number) of all finds by text and length."""
        documents = [plain_words(t) for t in texts]
        counts = np.array([len(d) for d in documents], np.int64)
        starts = np.concatenate([[0], np.cumsum(counts)])
        number = self.words.get
        ids = np.fromiter((number(w, 0) for d in documents for w in d), np.int64, starts[-1])
        found = []
        for length, codes, known, numbers in self.by_length:
            n = len(ids) - length + 1
            if n <= 0:
                continue
            columns = [ids[i:i + n] for i in range(length)]
            code = self._codes(columns)
            first = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            at = np.flatnonzero(codes[first] == code)
            for i, column in enumerate(columns):
                at = at[column[at] == known[first[at], i]]
            text = np.searchsorted(starts, at, "right") - 1
            inside = at + length <= starts[text + 1]
            at, text = at[inside], text[inside]
            found.append(np.stack([text, at - starts[text], numbers[first[at]]]))
        return counts, found


def _found(column: str, shingles: Shingles) -> Column:
    """n_words and hits (place, shingle), by shingle length and then place."""

    def find(texts: pa.Array) -> pa.Array:
        counts, found = np.empty(0, np.int64), [np.empty((3, 0), np.int64)]
        for portion in portions(texts):
            words, places = shingles.find(portion)
            found += [p + [[len(counts)], [0], [0]] for p in places]
            counts = np.concatenate([counts, words])
        text, place, shingle = np.concatenate(found, axis=1)
        order = np.argsort(text, kind="stable")
        offsets = np.searchsorted(text[order], np.arange(len(counts) + 1))
        hits = pa.StructArray.from_arrays(
            [pa.array(place[order], pa.int32()), pa.array(shingle[order], pa.int32())],
            ["place", "shingle"])
        return pa.StructArray.from_arrays(
            [pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), hits)],
            ["n_words", "hits"])

    return F.arrow_udf(find, "struct<n_words:bigint,hits:array<struct<place:int,shingle:int>>>")(
        utf8(column))


def windows(items: DataFrame) -> DataFrame:
    """The different windows of all items: their words, and the items (as strings) they are in."""
    lower = F.translate("text", _UPPER, _UPPER.lower())
    words = items.select(F.col("item_id").cast("string").alias("item"), F.regexp_extract_all(
        lower, F.lit(_WORD), F.lit(0)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    each = words.select("item", F.explode(F.transform(
        starts, lambda i: F.slice("words", i, F.lit(WINDOW_WORDS)))).alias("words"))
    return each.groupBy("words").agg(F.collect_set("item").alias("items"))


def _occurrences(docs: DataFrame, block: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word counts (row, n_words, ...) and the places (row, start, length, items) of a block."""
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    cut = F.transform(F.sequence(F.lit(1), F.size("words") - width + 1),
                      lambda i: F.array_join(F.slice("words", i, width), " "))
    block = block.select("items", F.size("words").alias("length"), cut.alias("texts"))
    texts = sorted({r[0] for r in block.select(F.explode("texts")).distinct().toLocalIterator()})
    numbered = list(enumerate(texts))
    read = staged(docs.select("*", _found("text", Shingles(numbered)).alias("found"))
                  .select(*[c for c in docs.columns if c != "text"], "found.*"), "decontaminate")
    numbers = docs.sparkSession.createDataFrame(numbered, "shingle int, text string")
    with_hits = read.where("size(hits) > 0")
    frequency = with_hits.select(F.explode("hits.shingle").alias("shingle")).groupBy(
        "shingle").count()

    # The rarest shingle of each window, and where in the window it stands.
    keyed = (block.withColumn("window", F.xxhash64("texts"))
             .select("*", F.posexplode("texts").alias("offset", "text"))
             .join(numbers, "text").join(frequency, "shingle"))
    rarest = keyed.groupBy("texts").agg(
        F.min(F.struct("count", "shingle", "offset")).alias("key"), F.first("length").alias("length"),
        F.first("items").alias("items"),
        F.transform(F.array_sort(F.collect_list(F.struct("offset", "shingle"))),
                    lambda s: s["shingle"]).alias("shingles"))
    rarest = rarest.where(F.size("shingles") == F.size("texts")).select(
        "key.shingle", "key.offset", "length", "items", "shingles")

    # Each hit with its neighbours, as far as a window around it can reach.
    near = F.transform("hits", lambda hit, i: F.struct(
        hit["place"].alias("place"), hit["shingle"].alias("shingle"),
        F.least(i, F.lit(_REACH)).alias("own"),
        F.slice("hits", F.greatest(i - _REACH, F.lit(0)) + 1, F.lit(2 * _REACH + 1)).alias("near")))
    hits = with_hits.select("row", "n_words", F.explode(near).alias("hit")).select(
        "row", "n_words", "hit.*")
    start = F.col("place") - F.col("offset")
    stretch = F.slice("near", F.col("own") - F.col("offset") + 1, F.size("shingles"))
    fits = ((F.col("own") >= F.col("offset")) & (start >= 0)
            & (start + F.col("length") <= F.col("n_words")))
    in_place = F.when(fits, (stretch["shingle"] == F.col("shingles"))
                      & (stretch["place"] == F.sequence(start, start + F.size("shingles") - 1)))
    found = hits.join(rarest, "shingle").where(in_place)
    return read, found.select("row", start.alias("start"), "length", "items")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit (words inside windows found) and items (whose windows were found,
    sorted as strings) for every document; and text_hash, which tells rows of one id apart."""
    looked_for = staged(windows(items), "benchmark-windows")
    blocks = max(1, -(-looked_for.count() // BLOCK_WINDOWS))
    # Rows are named by what they hold, which stays the same however often the corpus is read.
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"),
                       F.xxhash64(F.isnull("doc_id"), "doc_id", "text").alias("row"))
    parts = [_occurrences(rows, looked_for.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == i))
             for i in range(blocks)]
    counted = parts[0][0].select("row", "doc_id", "text_hash", "n_words")
    by_row = reduce(DataFrame.union, [places for _, places in parts]).groupBy("row").agg(
        F.collect_set(F.struct("start", "length")).alias("places"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(
        p["start"], p["start"] + p["length"] - 1)))))
    none = F.array().cast("array<string>")
    return counted.join(by_row.select("row", hit.cast("long").alias("n_hit"), "items"),
                        "row", "left").select("doc_id", "n_words", F.coalesce(
                            "n_hit", F.lit(0)).cast("long").alias("n_hit"),
                            F.coalesce("items", none).alias("items"), "text_hash")


def clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any passage of an item."""
    found = contamination(docs, items).where("n_hit > 0").select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    # Packed, the columns of the documents cannot clash with those found.
    return docs.select(F.struct("*").alias("row")).join(
        found, F.col("row.doc_id").eqNullSafe(F.col("id"))
        & (F.xxhash64("row.text") == F.col("hash")), "left_anti").select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
