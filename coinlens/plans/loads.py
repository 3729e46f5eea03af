"""Table maintenance: upsert, replace, append and history loads of the staged rows.

Every job writes below a fresh folder of the shared root (``spark.checkpoint.dir``) and
returns the table read back from what it wrote, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.functions.time import ISO8601_PATTERN, hour_start, parse_iso8601
from coinlens.operators.manifest import TableVersions
from coinlens.operators.merge import merge_batches
from coinlens.operators.snapshot import BATCH_ORDER
from coinlens.operators.storage import (
    latest_version, numbered, read_version, remove, version_path, versions, write_version,
)
from coinlens.plans.global_stats import global_history
from coinlens.plans.views import current_trending
from coinlens.schemas import BATCH_COLUMNS, GLOBAL_COLUMNS, STORED_COLUMNS, TRENDING_COLUMNS
from coinlens.session import new_workspace
from coinlens.sources.tables import read_table

# The table of a run history, its column with the append that brought a row, and how many states
# of it stay readable.
RUNS = "runs"
DELIVERY = "_delivery"
KEPT_APPENDS = 24

DEFAULT_POINT_IN_TIME = dt.datetime(2024, 3, 4, 12, 0, 0)  # UTC


def merge_into_version(stored: DataFrame, batches: DataFrame, table_dir: str) -> DataFrame:
    """Upsert ``batches`` into ``stored`` and commit the result as a new version.

    The previous version stays readable until the new one's commit marker exists.
    """
    version = write_version(merge_batches(stored, batches), table_dir)
    return read_version(stored.sparkSession, table_dir, version=version)


def merge_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    table = f"{new_workspace(spark, 'merge_market_history')}/market_data"
    stored = read_table(spark, data_dir, "market_current")
    write_version(stored.select(*STORED_COLUMNS), table)  # the starting version
    merged = merge_into_version(read_version(spark, table), read_table(
        spark, data_dir, "market_batches"), table)
    return merged.select(*STORED_COLUMNS)


MERGE_MARKET_HISTORY_SQL = f"""
WITH latest AS (SELECT * FROM (SELECT DISTINCT * FROM market_batches WHERE id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY extracted_at DESC, load_id DESC, page DESC, position DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in BATCH_COLUMNS
               if c not in ("load_id", "id", "extracted_at", "page", "position"))}) = 1),
conv AS (SELECT {", ".join(
    "CASE WHEN regexp_matches(last_updated, "
    f"'{ISO8601_PATTERN}') "
    f"THEN CAST(last_updated AS TIMESTAMPTZ) END AS {c}" if c in ("last_updated", "last_updated_dt")
    else f"roi.{c[5:]} AS {c}" if c.startswith("roi__") else c
    for c in STORED_COLUMNS)} FROM latest)
SELECT * FROM conv
UNION ALL
SELECT * FROM market_current m WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = m.id)
"""


def point_in_time_state_view(stored: DataFrame, batches: DataFrame,
                             as_of: dt.datetime = DEFAULT_POINT_IN_TIME) -> DataFrame:
    """The stored table as it stood at ``as_of`` (UTC): only rows read by then apply.

    The time filter reaches the Parquet scan as a pushed predicate.
    """
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    limit = F.lit(as_of.isoformat(sep=" ")).cast("timestamp")
    return merge_batches(stored, batches.where(F.col("extracted_at") <= limit))


def point_in_time_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_in_time_state_view(read_table(spark, data_dir, "market_current"),
                                    read_table(spark, data_dir, "market_batches"))


POINT_IN_TIME_STATE_SQL = MERGE_MARKET_HISTORY_SQL.replace(
    "FROM market_batches WHERE id IS NOT NULL",
    "FROM market_batches WHERE id IS NOT NULL "
    "AND extracted_at <= TIMESTAMPTZ '2024-03-04 12:00:00+00'")


def replace_into_version(trending: DataFrame, table_dir: str) -> DataFrame:
    version = write_version(trending.select(*TRENDING_COLUMNS), table_dir)
    return read_version(trending.sparkSession, table_dir, version=version)


def replace_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    table = f"{new_workspace(spark, 'replace_trending')}/trending_coins"
    newest = current_trending(read_table(spark, data_dir, "trending_batches"))
    return replace_into_version(newest, table).select(*TRENDING_COLUMNS)


def _run_history(spark: SparkSession, table_dir: str) -> TableVersions:
    return TableVersions(spark, table_dir, {RUNS: "load_id"}, DELIVERY)


def append_runs(rows: DataFrame, table_dir: str) -> None:
    """Append the rows of runs, one per load_id, to a history that stays in few files.

    A run delivered again replaces its row, and rows that the history already holds add nothing.
    Small appends are merged as they come in, so after any number of one-row appends the number
    of files a reader opens grows only with its logarithm. Files that only older states need are
    removed if this process wrote them; the last ``KEPT_APPENDS`` states stay for their readers.
    """
    history = _run_history(rows.sparkSession, table_dir)
    before = history.manifest()
    rows = rows.select(*GLOBAL_COLUMNS)
    if before:
        rows = rows.subtract(read_appended(rows.sparkSession, table_dir))
    delivered = rows.withColumn(DELIVERY, F.lit(before["version"] + 1 if before else 0).cast("long"))
    parts = history.upserted(RUNS, delivered, before)
    if not before or parts != before["tables"][RUNS]:
        history.commit(before, {RUNS: parts})
        history.expire(KEPT_APPENDS)


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    return _run_history(spark, table_dir).read(RUNS).select(*GLOBAL_COLUMNS)


def append_global(spark: SparkSession, data_dir: str) -> DataFrame:
    table = f"{new_workspace(spark, 'append_global')}/global_stats"
    append_runs(global_history(read_table(spark, data_dir, "global_batches")), table)
    return read_appended(spark, table)


APPEND_GLOBAL_SQL = "SELECT DISTINCT * FROM global_batches"


HISTORY_COLUMNS = [*BATCH_COLUMNS, "last_updated_dt", "snapshot_date"]


def history_rows(batches: DataFrame) -> DataFrame:
    return batches.dropDuplicates().select(
        *BATCH_COLUMNS, parse_iso8601("last_updated").alias("last_updated_dt"),
        F.to_date("extracted_at").alias("snapshot_date"))


# History parts written by this process, which it may remove once they are superseded.
_written_parts: set[str] = set()


def _generation(spark: SparkSession, table_dir: str) -> int:
    """The newest generation of a history that holds a complete part."""
    complete = [g for g in numbered(spark, table_dir, "g=") if versions(spark, f"{table_dir}/g={g}")]
    return complete[-1] if complete else 0


def _write_part(rows: DataFrame, part: str) -> None:
    # Rebalancing gives a day few files, and splits it over tasks when it is large.
    (rows.hint("rebalance", F.col("snapshot_date")).write.mode("overwrite")
     .partitionBy("snapshot_date").parquet(part))
    _written_parts.add(part)


def write_history(rows: DataFrame, table_dir: str) -> None:
    """Add ``rows`` to a day-partitioned history, as one more complete part of it.

    Of each load, readers take the rows of its latest part, so a load that is delivered again
    replaces all it had before, also on days it no longer has rows for.
    """
    spark = rows.sparkSession
    folder = f"{table_dir}/g={_generation(spark, table_dir)}"
    latest = latest_version(spark, folder)
    _write_part(rows, version_path(folder, 0 if latest is None else latest + 1))


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    folder = f"{table_dir}/g={_generation(spark, table_dir)}"
    parts = [version_path(folder, v) for v in versions(spark, folder)]
    df = spark.read.option("basePath", folder).parquet(*parts)
    newest = df.groupBy("load_id").agg(F.max("v").alias("v"))
    kept = df.join(newest, ["load_id", "v"], "left_semi")
    return kept.select(*[F.col(c).cast("date") if c == "snapshot_date" else F.col(c)
                         for c in HISTORY_COLUMNS])


def thinned(history: DataFrame, cutoff: str) -> DataFrame:
    """All rows from ``cutoff`` (UTC) on, and before it each coin's last row per hour.

    Rows that tie for last all stay; older rows without an id go. The last places come from a
    partial aggregate and are joined by place, so no coin or hour gathers in one task.
    """
    recent = F.col("extracted_at") >= F.to_timestamp(F.lit(f"{cutoff}+00:00"))
    last = (history.where(~recent & F.col("id").isNotNull())
            .groupBy("id", hour_start("extracted_at").alias("hour"))
            .agg(F.max(F.struct(*BATCH_ORDER)).alias("last")).select("id", "last.*"))
    older = history.where(~recent).join(last, ["id", *BATCH_ORDER], "left_semi")
    return history.where(recent).unionByName(older.select(*history.columns))


def thin_history(spark: SparkSession, table_dir: str, cutoff: str) -> None:
    """Replace a stored history by its thinned rows.

    They form a new generation, which readers see once it is complete. The parts it supersedes
    are then removed if this process wrote them. Those of earlier jobs stay in the older ``g=``
    folders, for the storage's own retention rules to remove.
    """
    generation = _generation(spark, table_dir)
    old = f"{table_dir}/g={generation}"
    superseded = [version_path(old, v) for v in versions(spark, old)]
    _write_part(thinned(read_history(spark, table_dir), cutoff),
                version_path(f"{table_dir}/g={generation + 1}", 0))
    for part in _written_parts.intersection(superseded):
        remove(spark, part)
        _written_parts.discard(part)


WRITE_MARKET_HISTORY_SQL = f"""
SELECT *, CASE WHEN regexp_matches(last_updated, '{ISO8601_PATTERN}')
               THEN CAST(last_updated AS TIMESTAMPTZ) END AS last_updated_dt,
  CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date
FROM (SELECT DISTINCT * FROM market_batches)
"""


def write_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    table = f"{new_workspace(spark, 'write_market_history')}/market_history"
    write_history(history_rows(read_table(spark, data_dir, "market_batches")), table)
    return read_history(spark, table)


THIN_MARKET_HISTORY_SQL = f"""
WITH h AS ({WRITE_MARKET_HISTORY_SQL}),
cut AS (SELECT TIMESTAMPTZ '2024-03-04 18:00:00+00' AS t)
SELECT h.* FROM h, cut WHERE extracted_at >= t
UNION ALL
SELECT * FROM (SELECT h.* FROM h, cut WHERE extracted_at < t AND id IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY id, date_trunc('hour', extracted_at)
    ORDER BY extracted_at DESC, load_id DESC, page DESC, position DESC) = 1)
"""


def thin_market_history(spark: SparkSession, data_dir: str,
                        cutoff: str = "2024-03-04 18:00:00") -> DataFrame:
    table = f"{new_workspace(spark, 'thin_market_history')}/market_history"
    write_history(history_rows(read_table(spark, data_dir, "market_batches")), table)
    thin_history(spark, table, cutoff)
    return read_history(spark, table)
