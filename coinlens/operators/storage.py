"""Atomic table versions and idempotent partition writes on a shared file system.

Parquet has no transactional upsert, and overwriting a path that the same plan reads
destroys it. Each write therefore goes to a new version folder, and a version counts
only once Spark's commit has left its ``_SUCCESS`` marker, so readers never see a
half-written table and the previous version stays readable until the next is done.
Partitioned tables overwrite only the partitions that a write holds rows for, so that
repeating it duplicates nothing.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling process wrote itself."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers of the subfolders named ``prefix`` and a number, ascending."""
    fs, hpath, _ = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Completed version numbers of a table, ascending."""
    return [v for v in numbered(spark, table_dir, "v=")
            if exists(spark, f"{version_path(table_dir, v)}/_SUCCESS")]


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    vs = versions(spark, table_dir)
    return vs[-1] if vs else None


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/v={version:012d}"


def write_version(df: DataFrame, table_dir: str, version: int | None = None) -> int:
    """Write ``df`` as a new complete version (the next number unless given)."""
    spark = df.sparkSession
    if version is None:
        latest = latest_version(spark, table_dir)
        version = 0 if latest is None else latest + 1
    df.write.mode("overwrite").parquet(version_path(table_dir, version))
    return version


def read_version(spark: SparkSession, table_dir: str, schema=None,
                 version: int | None = None) -> DataFrame | None:
    """The given or newest complete version, or None when there is none."""
    if version is None:
        version = latest_version(spark, table_dir)
        if version is None:
            return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(table_dir, version))


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned, replacing only the partitions it holds rows for.

    Rows are first clustered by the partition columns, so each partition is written by
    one task as one file instead of one small file per task.
    """
    (df.repartition(*partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def listed(spark: SparkSession, folder: str) -> list[str]:
    """The names of what a folder holds; none where there is no folder."""
    fs, hpath, _ = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_file(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole, in one step; fails if it is there already."""
    fs, hpath, jvm = _fs(spark, path)
    unfinished = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(unfinished)
    stream.write(text.encode())
    stream.close()
    hadoop = jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    never_replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    context.rename(fs.makeQualified(unfinished), fs.makeQualified(hpath), never_replace)


def _table_name(path: str) -> str:
    return f"files_{hashlib.sha256(path.encode()).hexdigest()[:32]}"


def file_table(spark: SparkSession, path: str, columns: str) -> str:
    """The name of a catalog table over the Parquet files of a folder.

    Queries over it need not open the files to learn their columns, which takes a job each time.
    """
    name = _table_name(path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'")
    return name


def forget_files(spark: SparkSession, path: str) -> None:
    """Drop the catalog table over a folder; its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_table_name(path)}")
