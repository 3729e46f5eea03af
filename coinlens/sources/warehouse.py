"""Copy a stored table to a relational warehouse over JDBC and read it back in parallel.

The caller supplies the connection URL, table name and properties (driver, user,
password); nothing is assumed about the database. The copy carries one extra integer
column, a hash bucket of the key, so the read back can split into ``num_partitions``
ranges of that column: every row is read by exactly one task, whatever the database's
collation or key type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "row_bucket"


def export_table(df: DataFrame, url: str, table: str, properties: dict, key: str = "id",
                 num_partitions: int = 8) -> None:
    """Replace ``table`` with ``df`` plus the bucket column; tasks write in parallel."""
    out = df.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int"))
    out.repartition(num_partitions, BUCKET).write.mode("overwrite").jdbc(
        url, table, properties=properties)


def read_back(spark: SparkSession, url: str, table: str, properties: dict,
              num_partitions: int = 8) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range scans of the bucket column."""
    return spark.read.jdbc(url, table, column=BUCKET, lowerBound=0,
                           upperBound=num_partitions, numPartitions=num_partitions,
                           properties=properties).drop(BUCKET)


def warehouse_export(stored: DataFrame, url: str, table: str, properties: dict,
                     key: str = "id", num_partitions: int = 8) -> DataFrame:
    """Write ``stored`` to the warehouse, replacing any earlier copy, and read it back."""
    export_table(stored, url, table, properties, key, num_partitions)
    back = read_back(stored.sparkSession, url, table, properties, num_partitions)
    return back.select(*stored.columns)
