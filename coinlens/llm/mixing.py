"""Mixing sources to target weights.

Sources take turns at the weights 1, 2 and 3 in the order of their names and share the words
of the whole corpus by weight. No source is repeated more than three times: its target stops
there, and what is left over goes to the others by weight. The target over the source's size
is its repetition rate. Each document is taken as often as the whole part of the rate, plus
once more with the remaining fraction as its chance, drawn from a hash of the document, so
every run draws alike.

A null source is a source of its own, the last. Null texts have no words; they are taken
like the other documents of their source and add nothing. Repeated rows are numbered, and each
draws by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm.running import running_totals
from coinlens.llm.staging import staged, table
from coinlens.operators.topk import global_row_number

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(column: str) -> Column:
    return F.coalesce(F.regexp_count(column, F.lit(_WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame) -> DataFrame:
    """``sources`` (source, source_size) with the words to take from each, as target.

    The share per weight rises each time a source stops at its most, until no further one
    does. Each pass is one aggregate over the sources.
    """
    numbered = global_row_number(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                          ((F.col("place") - 1) % len(WEIGHTS) + 1).cast("int"))
    weighed = staged(numbered.select("source", "source_size", weight.alias("weight"),
                                     (F.col("source_size") * MOST_REPEATS).alias("most")), "mixing")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        stopped = F.col("most") <= F.lit(share) * F.col("weight")
        n, taken, rest = weighed.agg(
            F.count_if(stopped), F.coalesce(F.sum(F.when(stopped, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~stopped, F.col("weight"))), F.lit(0))).first()
        if n == full or not rest:
            break
        share, full = (total - taken) / rest, n
    return weighed.select("source", "source_size", F.least(
        F.col("most").cast("double"), F.lit(share) * F.col("weight")).alias("target"))


def _with_copies(rows: DataFrame, planned: DataFrame, seed: Column) -> DataFrame:
    """``rows`` with source_size, target and how often each row is taken."""
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"),
                                                    F.lit(float(MOST_REPEATS)))).otherwise(1.0)
    # The upper 53 bits of the hash as a number from 0 to below 1.
    chance = F.shiftrightunsigned(seed, 11) / float(1 << 53)
    planned = planned.select(F.struct("source", "source_size", "target", rate.alias("rate"))
                             .alias("_plan"))
    copies = F.floor("_plan.rate") + (chance < F.col("_plan.rate") % 1).cast("long")
    return (rows.join(planned, rows["source"].eqNullSafe(F.col("_plan.source")))
            .select(*[rows[f"`{c}`"] for c in rows.columns], "_plan.source_size", "_plan.target",
                    copies.alias("copies")))


def _repeats(sized: DataFrame) -> DataFrame:
    """The seeds that several rows share. As a written table its size is known, so Spark sends
    it to the documents if it is small."""
    return staged(sized.groupBy("seed").count().where("count > 1").select("seed"), "mixing-repeats")


def _own_seeds(rows: DataFrame, repeats: DataFrame) -> DataFrame:
    """``rows`` with a seed of its own for each of several equal rows."""
    again = running_totals(rows.join(repeats, "seed", "left_semi"), "seed", ["source"],
                           place=F.lit(1))
    again = again.withColumn("seed", F.xxhash64("seed", "place")).drop("place")
    return rows.join(repeats, "seed", "left_anti").unionByName(again)


def _sizes(docs: DataFrame) -> DataFrame:
    return staged(docs.select("doc_id", "source", word_count("text").alias("size"),
                              F.xxhash64("doc_id", "text").alias("seed")), "mixing-sizes")


def _plan(sized: DataFrame) -> DataFrame:
    return targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))


def draws(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and copies, the times the document is taken."""
    sized = _sizes(docs)
    return _with_copies(_own_seeds(sized, _repeats(sized)), _plan(sized), F.col("seed")).drop(
        "source", "seed")


def mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix: each row as often as it is taken."""
    row = docs.select(F.struct("*").alias("row"), "source",
                      F.xxhash64("doc_id", "text").alias("seed"))
    sized = _sizes(docs)
    row = _own_seeds(row, _repeats(sized))
    taken = _with_copies(row, _plan(sized), F.col("seed")).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    found = draws(table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")
