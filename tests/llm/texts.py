"""Rows for tests of text operations, with the odd cases every operation must take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts, lang="en", source="web") -> DataFrame:
    """One row per text, numbered from 0."""
    rows = [(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty, blank and very long texts, ties and repeated rows."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [
        (1, None, "en", "web", None), (2, "", "en", "web", 0), (3, " \t\n\x0b ", "en", None, 5),
        (4, long, "en", "web", len(long)), (5, long, None, "web", len(long)),
        (6, "Zwölf Boxkämpfer jagen Viktor", "de", None, None), (7, "12345 --- 678", None, None, 0),
        (8, "the same row", "en", "web", 12), (8, "the same row", "en", "web", 12),
        (None, "no id here", "en", "web", 10), (None, None, None, None, None),
        (9, "emoji 🙂 and   wide space", "en", "", 20), (10, "a\x00b\x1cc", "en", "web", 5),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def save(df: DataFrame, folder, name: str) -> str:
    """Write ``df`` as a table of the folder; returns the folder."""
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
