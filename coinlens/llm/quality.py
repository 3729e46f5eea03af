"""Quality rules whose limits follow the data.

A share of repeated words that is normal for song texts is alarming in news, so no fixed
cutoff fits all sources. Each measure of a text is compared with a limit taken from the
quantiles of its own language and source, however few documents those have: other groups say
nothing about what is normal in this one. Quantiles come from KLL sketches. A limit lies far
outside the bulk of its group, so in a clean group nearly everything stays.

Null and empty texts have no words and are rejected as too short. A null language or source
forms a group of its own. Sketches of groups beyond a few thousand documents are estimates
(rank error below 0.1 %), so a document exactly at a limit may be judged differently when
limits are computed anew.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm.staging import staged, table
from coinlens.llm.text import blank_words, utf8

MIN_WORDS = 50
MAX_REPEATED = 0.5
SKETCH_SIZE = 4096
# Limits lie this many quartile distances above the upper quartile; the distance counts as
# the slack at least, since most texts have no symbols or repeated lines at all.
REACH = 3.0
SLACK = {"symbol_share": 0.1, "repeated_lines": 0.2, "repeated_words": 0.1, "word_length": 0.75}

_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in _SYMBOLS)
_BLANKS_AND_TAILS = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found twice or more."""
    runs = Counter(zip(words, words[1:], words[2:]))
    if len(runs) == max(0, len(words) - 2):
        return 0
    total, covered = 0, 0
    for at, run in enumerate(zip(words, words[1:], words[2:])):
        if runs[run] > 1:
            total += at + 3 - max(at, covered)
            covered = at + 3
    return total


def _measure(text: bytes) -> tuple[int, ...]:
    words = blank_words(text)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text.translate(None, _BLANKS_AND_TAILS)),
            len(text.translate(None, _NOT_SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            _repeated_words(words))


def _measures(texts: pa.Array) -> pa.Array:
    rows = [_measure(t) for t in texts.to_pylist()]
    columns = zip(*rows) if rows else [()] * len(_COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(_COUNTS))


def measures(column: str) -> Column:
    """Counts of a text: words, code points in words, symbols, lines with a word, lines equal
    to an earlier one, and words in repeated runs of three."""
    result = "struct<" + ",".join(f"{name}:bigint" for name in _COUNTS) + ">"
    return F.arrow_udf(_measures, result)(utf8(column))


def _shares() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbol_share": F.col("n_symbols") / words,
            "repeated_lines": F.col("n_dup_lines") / lines,
            "repeated_words": F.col("n_repeat_words") / words,
            "word_length": F.col("word_chars") / words}


def limits(measured: DataFrame) -> DataFrame:
    """The highest accepted value of each share, per language and source."""
    own = measured.where(F.col("n_words") >= MIN_WORDS).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(share, F.lit(SKETCH_SIZE)).alias(name)
          for name, share in _shares().items()])
    own = staged(own, "quality-sketches")

    def limit(name: str) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.5, 0.75))
        # Of fewer than four texts the upper quartile is the highest: an odd one would pass itself.
        upper = F.when(F.col("n") < 4, middle).otherwise(upper)
        return upper + REACH * F.greatest(upper - middle, F.lit(SLACK[name]))

    # As a written table its size is known, so Spark sends it to the texts if it is small.
    return staged(own.select("lang", "source", *[limit(name).alias(name) for name in SLACK]),
                  "quality-limits")


def judge(measured: DataFrame, highest: DataFrame) -> DataFrame:
    """``measured`` with base_failed (too short, or mostly repeated) and kept."""
    highest = highest.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                               *[F.col(name).alias(f"_{name}") for name in SLACK])
    within = reduce(lambda a, b: a & b, [share <= F.coalesce(F.col(f"_{name}"), share)
                                         for name, share in _shares().items()])
    failed = ((F.col("n_words") < MIN_WORDS)
              | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    return (measured.join(highest, F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(measured["*"], failed.alias("base_failed"), (~failed & within).alias("kept")))


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every text, written once for both the limits
    and the verdicts."""
    found = docs.select("doc_id", "lang", "source", measures("text").alias("found"))
    return staged(found.select("doc_id", "lang", "source", "found.*"), "quality-measures")


def accepted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass."""
    found = docs.select(F.struct("*").alias("row"), "lang", "source", measures("text").alias("found"))
    judged = judge(found.select("row", "lang", "source", "found.*"), limits(measure_documents(docs)))
    return judged.where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    measured = measure_documents(table(spark, data_dir, "documents"))
    return judge(measured, limits(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lang", "source")
