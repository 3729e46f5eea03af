"""Intermediate results kept as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlens.session import new_workspace


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps start from the written rows, so they neither repeat the work nor depend
    on an executor that has gone.
    """
    path = new_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
