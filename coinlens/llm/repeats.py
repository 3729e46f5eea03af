"""Passages that several documents share, found at places chosen by content.

A sparse suffix array sorts the texts that begin at such places and compares neighbours. These
share the most words behind a place, not before it, so where many documents have a common phrase,
a passage that begins before the phrase can be missed. Here equal stretches around the places
are grouped by hash instead. A place is the least hash (minimiser) among each stretch of
neighbouring word groups. Every window of ``MIN_WORDS`` words has one such place, which is
followed by at least ``KEY_WORDS`` words of it, so equal windows meet at equal keys.

Around a place lies a block that holds all windows of that place. Documents with the same
block are linked at once. Where a key is shared but a block is not, as at the ends of a passage
or in a short common phrase, the windows themselves are compared, those of a block that many
have only once or twice. So every shared window is found, whatever else its documents share
with others. Windows that follow each other at the same distance are joined to passages.

Where a text repeats a few words over and over, its places have equal blocks and stay as one
run with a period. It is compared with the longest run of its kind and, if that is shorter,
covered with it several times.

Each place is linked to one other document, never to all. Passages repeated only within one
document don't count, nor do verbatim repeats of a row. Null texts have no words. Documents
without shared passages give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.llm.staging import staged, table
from coinlens.llm.text import blank_words, portions, utf8

MIN_WORDS = 50
# A place is chosen among this many neighbouring groups of words.
STRETCH = 24
GROUP_WORDS = 4
KEY_WORDS = MIN_WORDS - STRETCH + 1

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_KEPT_HASHES = 1 << 19


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = xxhash.xxh3_64_intdigest(word)
        return self[word]


class _Blocks(NamedTuple):
    """Hashes of the words after each chosen place and of its block, and where the block lies.
    Blocks of a repetitive run are one, with the run's period; others have period 0."""

    key: np.ndarray
    block: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class _Text:
    """Blocks and window hashes of a text of at least ``MIN_WORDS`` words."""

    def __init__(self, words: list[bytes], hashes: _WordHashes) -> None:
        n = len(words)
        each = np.fromiter(map(hashes.__getitem__, words), np.uint64, n)
        groups = each[:n - GROUP_WORDS + 1].copy()
        for i in range(1, GROUP_WORDS):
            groups = groups * _FACTOR + each[i:n - GROUP_WORDS + 1 + i]
        groups ^= groups >> np.uint64(29)
        groups *= _FACTOR
        stretches = np.lib.stride_tricks.sliding_window_view(groups, STRETCH)[:n - MIN_WORDS + 1]
        places, window, windows = np.unique(stretches.argmin(1) + np.arange(len(stretches)),
                                            return_index=True, return_counts=True)
        # Sums of hashes times powers give the hash of any stretch from two of them.
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(each * np.cumprod(np.full(n, _FACTOR)))])
        self._back = np.cumprod(np.full(n, _INVERSE))
        start, end = np.maximum(places - STRETCH + 1, 0), np.minimum(places + MIN_WORDS, n)
        block = self._hash(start, end) + (places - start).astype(np.uint64) * _FACTOR
        first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        last = np.append(first[1:], len(places)) - 1
        self._window, self._windows = window[first], windows[first]
        self.blocks = _Blocks(
            self._hash(places, places + KEY_WORDS)[first], block[first], start[first],
            end[last] - start[first],
            np.where(last > first, places[np.minimum(first + 1, last)] - places[first], 0))

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._back[start]

    def windows(self, chosen: np.ndarray) -> _Blocks:
        """The different windows of the chosen blocks; one of a run keeps what follows it there."""
        _, _, start, length, period = (part[chosen] for part in self.blocks)
        count = np.where(period > 0, period, self._windows[chosen])
        owner = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        at = np.where(period > 0, start, self._window[chosen])[owner] + nth
        return _Blocks(self.blocks.key[chosen][owner], self._hash(at, at + MIN_WORDS), at,
                       np.where(period[owner] > 0, length[owner] - nth, MIN_WORDS), period[owner])


_FIELDS = {"key": pa.int64(), "block": pa.int64(), "start": pa.int32(), "length": pa.int32(),
           "period": pa.int32()}
_STRUCT = "struct<key:bigint,block:bigint,start:int,length:int,period:int>"


def _structs(found: list[_Blocks | None]) -> pa.Array:
    """One list of structs for each text."""
    ends = np.cumsum([0] + [len(blocks.key) if blocks else 0 for blocks in found])
    parts = list(zip(*filter(None, found))) or [[np.empty(0, np.int64)]] * len(_FIELDS)
    columns = [np.concatenate(part) for part in parts]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(column.view(np.int64)).cast(kind) for column, kind in zip(columns, _FIELDS.values())],
        list(_FIELDS)))


def blocks(column: str) -> Column:
    """The blocks of each text."""

    def choose(texts: pa.Array) -> pa.Array:
        hashes, found = _WordHashes(), []
        for portion in portions(texts):
            for text in portion:
                words = blank_words(text)
                found.append(_Text(words, hashes).blocks if len(words) >= MIN_WORDS else None)
            if len(hashes) > _KEPT_HASHES:
                hashes.clear()
        return _structs(found)

    return F.arrow_udf(choose, f"array<{_STRUCT}>")(utf8(column))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the blocks asked for, given as start and length, in each text."""
    hashes = _WordHashes()
    for batch in batches:
        for doc, text, asked in zip(batch["doc"], batch["text"], batch["asked"]):
            found = _Text(blank_words(text.as_py()), hashes)
            wanted = asked.values.field("start").to_numpy().astype(np.int64) << 32
            wanted |= asked.values.field("length").to_numpy()
            own = found.blocks.start << 32 | found.blocks.length
            rows = _structs([found.windows(np.flatnonzero(np.isin(own, wanted)))]).values
            yield pa.RecordBatch.from_arrays([pa.repeat(doc, len(rows)), *rows.flatten()],
                                             ["doc", *_FIELDS])
            if len(hashes) > _KEPT_HASHES:
                hashes.clear()


def _classes(rows: DataFrame, job: str) -> DataFrame:
    """Who has each block: the first and last document, and the one with the longest run."""
    at = F.struct("doc", "start", "length")
    return staged(rows.groupBy("key", "block").agg(
        F.min(at).alias("low"), F.max(at).alias("high"),
        F.max(F.struct("length", at.alias("at")))["at"].alias("longest")), job)


def _matches(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """(doc, other, shift, start, end) for blocks that another document has too."""
    other = (F.when(F.col("longest.doc") != F.col("doc"), F.col("longest"))
             .when(F.col("high.doc") != F.col("doc"), F.col("high")).otherwise(F.col("low")))
    linked = rows.join(classes.where("low.doc < high.doc"), ["key", "block"]).select(
        "doc", "start", "length", F.greatest("period", F.lit(1)).alias("period"), other.alias("other"))
    # A run longer than the other one is covered with it at multiples of the period.
    step = F.expr("other.length div period * period").cast("int")
    last = F.expr(f"(length - {MIN_WORDS}) div period * period").cast("int")
    offsets = F.when(F.col("length") <= F.col("other.length"), F.array(F.lit(0))).otherwise(
        F.array_union(F.sequence(F.lit(0), last, step), F.array(last)))
    placed = linked.withColumn("offset", F.explode(offsets))
    start = F.col("start") + F.col("offset")
    return placed.select(
        "doc", F.col("other.doc").alias("other"), (F.col("other.start") - start).alias("shift"),
        start.alias("start"),
        F.least(F.col("start") + F.col("length"), start + F.col("other.length")).alias("end"))


def _joined(matches: DataFrame) -> DataFrame:
    """Matches that overlap or touch at the same distance in both documents, as one."""
    along = Window.partitionBy("doc", "other", "shift").orderBy("start", "end")
    before = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > before, F.lit(False)).cast("int")
    numbered = matches.withColumn("begins", begins).withColumn("part", F.sum("begins").over(along))
    return numbered.groupBy("doc", "other", "shift", "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end")).drop("part")


def shared_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, other_doc_id, other_start) for passages of at least ``MIN_WORDS``
    white-space separated words that another document has too. Places count words from 0;
    ends are exclusive. Together the rows of a document cover all that it shares."""
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")
    every = staged(keyed.select("doc", F.explode(blocks("text")).alias("b")).select("doc", "b.*"),
                   "repeat-blocks")
    keys = staged(every.groupBy("key").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
                  .where("low < high").select("key"), "repeat-keys")
    rows = staged(every.join(keys, "key", "left_semi"), "repeat-candidates")
    classes = _classes(rows, "repeat-classes")

    # Only keys with a block that no other document has need a closer look.
    alone = F.col("low.doc") == F.col("high.doc")
    unsettled = staged(classes.where(alone).select("key").distinct(), "repeat-unsettled")
    near = classes.join(unsettled, "key", "left_semi")
    asked = rows.join(near.where(alone).select("key", "block"), ["key", "block"], "left_semi").select(
        "doc", "start", "length").union(
        near.where(~alone).select(F.explode(F.array("low", "high")).alias("at")).select("at.*"))
    asked = asked.groupBy("doc").agg(F.collect_set(F.struct("start", "length")).alias("asked"))
    windows = staged(keyed.select("doc", utf8("text").alias("text")).join(asked, "doc").mapInArrow(
        _windows, "doc long, key long, block long, start int, length int, period int"),
        "repeat-windows")

    spans = _joined(_matches(rows, classes).union(
        _matches(windows, _classes(windows, "repeat-window-classes"))))
    ids = keyed.select("doc", "doc_id").distinct()
    others = ids.select(F.col("doc").alias("other"), F.col("doc_id").alias("other_doc_id"))
    return spans.join(ids, "doc").join(others, "other").select(
        "doc_id", "start", "end", "other_doc_id", (F.col("start") + F.col("shift")).alias("other_start"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share."""
    return shared_passages(table(spark, data_dir, "documents"))
