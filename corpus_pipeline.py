"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that go on. ``run`` writes
what a stage returns and reads it back as the next one's input, so that a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlens.llm import decontaminate, mixing, quality, secret_scan, simhash
from coinlens.llm.staging import staged, table
from coinlens.session import new_workspace


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unusual for their source."""
    return quality.accepted(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return decontaminate.clean(docs, table(spark, data_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts."""
    return secret_scan.without_secrets(docs, new_workspace(spark, "secret-ledger"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret masking", secret_masking),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the folder's documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
