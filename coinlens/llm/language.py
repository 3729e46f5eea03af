"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. A run of three letters is the product of
their vectors, each rotated by its place, so that ``abc`` and ``cba`` differ; a text is the sum
over its runs, and a language the sum over the unit vectors of its texts. A text is in the
language whose vector has the largest cosine with its own.

Null texts and texts without a letter are ``und`` (undetermined) with score 0, as is every
text when nothing was learned. Ties go to the first language by name. Texts and languages
that are null teach nothing.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm.staging import table
from coinlens.llm.text import utf8

DIMENSIONS = 1024
UNDETERMINED = "und"
# Different texts learned from, per language: a sample by hash, so that rare languages count
# fully and a text with very many copies counts once.
SAMPLE = 10_000
# Language codes are few; more than this many (20 MB of profiles) is a sign of a wrong column.
MOST_LANGUAGES = 5_000
FOLDS = 5

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_TEXTS, _RUNS = 256, 4096  # texts and letter runs turned into vectors at once


class _Letters(dict):
    """The vector of each letter, made from its code point when first needed."""

    def __missing__(self, code: int) -> np.ndarray:
        bits = np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8)
        self[code] = bits * np.int8(2) - np.int8(1)
        return self[code]


def _runs(text: bytes) -> np.ndarray:
    """Every three neighbouring letters as one number; words are set off by single blanks."""
    plain = _NOT_LETTERS.sub(" ", text.decode("utf-8", "replace").lower()).strip()
    # Signs such as ½ count as parts of words, but are no letters.
    if not any(map(str.isalpha, plain)):
        return np.empty(0, np.int64)
    codes = np.frombuffer(f" {plain} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    return codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]


def vectors(texts: list[bytes]) -> np.ndarray:
    """A unit vector for each text; zero if it has no letter."""
    letters, out = _Letters(), np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(texts), _TEXTS):
        counted = [np.unique(_runs(t), return_counts=True) for t in texts[first:first + _TEXTS]]
        owner = np.repeat(np.arange(len(counted)), [len(runs) for runs, _ in counted])
        known, column = np.unique(np.concatenate([runs for runs, _ in counted]),
                                  return_inverse=True)
        count = np.concatenate([n for _, n in counted])
        for low in range(0, len(known), _RUNS):
            runs = known[low:low + _RUNS]
            bound = np.ones((len(runs), DIMENSIONS), np.int8)
            for shift, turn in ((42, 2), (21, 1), (0, 0)):
                codes, place = np.unique(runs >> shift & 0x1FFFFF, return_inverse=True)
                bound *= np.stack([np.roll(letters[int(c)], turn) for c in codes])[place]
            own = (column >= low) & (column < low + _RUNS)
            share = np.zeros((len(counted), len(runs)), np.float32)
            share[owner[own], column[own] - low] = count[own]
            out[first:first + len(counted)] += share @ bound.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages by name and their unit vectors, from rows (text, lang)."""
    labelled = labelled.where("text is not null and lang is not null")
    different = labelled.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = different.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    if not sizes:
        return [], np.empty((0, DIMENSIONS))
    sizes = labelled.sparkSession.createDataFrame(
        [(r["lang"], SAMPLE / r["count"]) for r in sizes], "lang string, share double")
    chance = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    sample = (labelled.join(F.broadcast(sizes), "lang").where(chance < F.col("share"))
              .select("lang", "text").distinct())

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            found = vectors(batch["text"].to_pylist())
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + found[langs == lang].sum(0, np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                 pa.array(total, pa.float64())], ["lang", "dimension", "value"])

    bundled = sample.select("lang", utf8("text").alias("text")).mapInArrow(
        bundle, "lang string, dimension int, value double")
    profiles = {r["lang"]: r["profile"] for r in bundled.groupBy("lang", "dimension").agg(
        F.sum("value").alias("value")).groupBy("lang").agg(F.transform(F.array_sort(
            F.collect_list(F.struct("dimension", "value"))), lambda v: v["value"])
            .alias("profile")).toLocalIterator()}
    names = sorted(profiles)
    found = np.array([profiles[n] for n in names]).reshape(len(names), DIMENSIONS)
    return names, found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def language(column: str, names: list[str], profiles: np.ndarray) -> Column:
    """lang_pred and score (the cosine, not below 0) for each text."""

    def predict(texts: pa.Array) -> pa.Array:
        own = vectors(texts.to_pylist())
        near = own @ profiles.T if names else np.zeros((len(own), 1))
        best = near.argmax(1) if len(own) else np.empty(0, int)
        known = own.any(1) & bool(names)
        score = np.where(known, near[np.arange(len(own)), best].clip(0, 1), 0)
        return pa.StructArray.from_arrays(
            [pa.array([names[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
             pa.array(score, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(predict, "struct<lang_pred:string,score:double>")(utf8(column))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    known = learn(docs.where(~held_out).select("text", "lang"))
    return (docs.select("doc_id", held_out.alias("held_out"), language("text", *known).alias("found"))
            .select("doc_id", "held_out", "found.*"))
