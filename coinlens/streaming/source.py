"""File-stream sources over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlens.session import prepare


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder``.

    Files are matched as ``name.parquet`` or inside a ``name.parquet`` / ``name``
    subfolder; the schema is taken from the files present when the stream starts.
    """
    prepare(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_to_end(writer, checkpoint: str, available_now: bool = True,
               processing_time: str = "5 minutes"):
    """Start ``writer`` with its checkpoint; with ``available_now`` process everything
    present and stop, else trigger every ``processing_time``. Returns the query."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time).start()
