"""Data-quality checks and reports over the stored and staged tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.functions.time import ISO8601_PATTERN, parse_iso8601
from coinlens.operators.dedupe import distinct_projection, repeat_counts, with_copies
from coinlens.plans.views import priced, stored_tables, view_frames
from coinlens.sources.tables import TABLES, read_table

log = logging.getLogger(__name__)

DEFAULT_AS_OF = dt.datetime(2024, 3, 4, 0, 0, 0)  # UTC
DEFAULT_EXEMPT = ("crypto_market_overview",)


class GateError(RuntimeError):
    """Raised when the stored market table is empty after a load."""


# ---------------------------------------------------------------- stored-table checks

def null_price_check_view(market: DataFrame) -> DataFrame:
    return market.agg(
        F.count_if(F.col("current_price").isNull()).cast("bigint").alias("null_prices"),
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
    ).withColumn("passed", F.col("null_prices") == 0)


def null_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_price_check_view(read_table(spark, data_dir, "market_current"))


NULL_PRICE_CHECK_SQL = """
SELECT count(*) FILTER (WHERE current_price IS NULL)::BIGINT AS null_prices,
  count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE current_price IS NULL) = 0 AS passed
FROM market_current
"""


def freshness_check_view(market: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                         max_age: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Newest update among priced coins, and whether it is older than as_of - max_age.

    ``as_of`` is a UTC wall time (naive) or an aware datetime.
    """
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    # Text read in the session zone, which prepare() pins to UTC.
    limit = F.lit((as_of - max_age).isoformat(sep=" ")).cast("timestamp")
    newest = priced(market).agg(F.max("last_updated").alias("last_update"))
    return newest.withColumn(
        "stale", F.col("last_update").isNull() | (F.col("last_update") < limit))


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return freshness_check_view(read_table(spark, data_dir, "market_current"))


FRESHNESS_CHECK_SQL = """
SELECT max(last_updated) AS last_update,
  coalesce(max(last_updated) < TIMESTAMPTZ '2024-03-03 00:00:00+00', true) AS stale
FROM market_current WHERE current_price IS NOT NULL
"""


def table_counts(market: DataFrame, trending: DataFrame, global_stats: DataFrame) -> DataFrame:
    """Row counts of the three stored tables, as one small DataFrame."""
    parts = [df.agg(F.lit(name).alias("table_name"),
                    F.count(F.lit(1)).cast("bigint").alias("row_count"))
             for name, df in (("market_data", market), ("trending_coins", trending),
                              ("global_stats", global_stats))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("passed", ~((F.col("table_name") == "market_data")
                                      & (F.col("row_count") == 0)))


def enforce_gate(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Evaluate the three counts once; raise GateError when market_data is empty."""
    rows = counts.collect()
    for r in rows:
        if not r["passed"]:
            raise GateError(f"{r['table_name']} has no rows; later steps are skipped")
    return spark.createDataFrame(rows, counts.schema)


def ingestion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return enforce_gate(spark, table_counts(*stored_tables(spark, data_dir)))


INGESTION_GATE_SQL = """
WITH t AS (SELECT 'market_data' AS table_name, count(*)::BIGINT AS row_count FROM market_current
  UNION ALL SELECT 'trending_coins', count(*) FROM (
    SELECT DISTINCT rank, id, coin_id, name, symbol, market_cap_rank, thumb, small, large, slug,
           price_btc, score, extracted_at FROM trending_batches
    WHERE load_id = (SELECT load_id FROM trending_batches GROUP BY load_id
                     ORDER BY max(extracted_at) DESC, load_id DESC LIMIT 1))
  UNION ALL SELECT 'global_stats', count(*) FROM (SELECT DISTINCT * FROM global_batches))
SELECT table_name, row_count, NOT (table_name = 'market_data' AND row_count = 0) AS passed FROM t
"""


def view_health_of(spark: SparkSession, frames: dict[str, DataFrame],
                   exempt: tuple[str, ...] = DEFAULT_EXEMPT) -> DataFrame:
    """Count each view; empty views are 'empty' unless exempt, failures are 'error'.

    Emptiness only logs a warning; it never fails the caller.
    """
    rows = []
    for name, df in frames.items():
        try:
            # The hash makes Spark compute every column, which a bare count would skip.
            whole = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
            n = df.select(whole.alias("row")).agg(F.count(F.lit(1)), F.max("row")).first()[0]
        except Exception as exc:  # a view that cannot be computed is reported, not raised
            log.warning("view %s could not be counted: %s", name, exc)
            rows.append((name, None, "error"))
            continue
        status = "ok" if n > 0 or name in exempt else "empty"
        if n == 0:
            log.warning("view %s is empty", name)
        rows.append((name, n, status))
    return spark.createDataFrame(rows, "view_name string, row_count bigint, status string")


def view_health(spark: SparkSession, data_dir: str,
                exempt: tuple[str, ...] = DEFAULT_EXEMPT) -> DataFrame:
    return view_health_of(spark, view_frames(*stored_tables(spark, data_dir)), exempt)


# ---------------------------------------------------------------- staged-row checks

def page_coverage_view(batches: DataFrame) -> DataFrame:
    rows = distinct_projection(batches, ["load_id", "page", "id"])
    full = F.col("page") >= 1
    out = rows.groupBy("load_id").agg(
        F.countDistinct(F.when(full, F.col("page"))).cast("bigint").alias("pages"),
        F.min(F.when(full, F.col("page"))).alias("first_page"),
        F.max(F.when(full, F.col("page"))).alias("last_page"),
        F.count_if(full).cast("bigint").alias("coin_rows"),
        F.countDistinct(F.when(full, F.col("id"))).cast("bigint").alias("distinct_ids"),
        F.count_if(F.col("page") == 0).cast("bigint").alias("watch_rows"))
    return out.select(
        "load_id", "pages", "first_page", "last_page",
        (F.col("last_page") - F.col("first_page") + 1 - F.col("pages")).alias("missing_pages"),
        "coin_rows", "distinct_ids", "watch_rows")


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_coverage_view(read_table(spark, data_dir, "market_batches"))


PAGE_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM market_batches)
SELECT load_id, count(DISTINCT page) FILTER (WHERE page >= 1)::BIGINT AS pages,
  min(page) FILTER (WHERE page >= 1) AS first_page, max(page) FILTER (WHERE page >= 1) AS last_page,
  max(page) FILTER (WHERE page >= 1) - min(page) FILTER (WHERE page >= 1) + 1
    - count(DISTINCT page) FILTER (WHERE page >= 1) AS missing_pages,
  count(*) FILTER (WHERE page >= 1)::BIGINT AS coin_rows,
  count(DISTINCT id) FILTER (WHERE page >= 1)::BIGINT AS distinct_ids,
  count(*) FILTER (WHERE page = 0)::BIGINT AS watch_rows
FROM r GROUP BY load_id
"""


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [repeat_counts(read_table(spark, data_dir, t), t) for t in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT "
    f"AS repeated_rows" for t in TABLES)


def dedupe_market_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_copies(read_table(spark, data_dir, "market_batches"))


DEDUPE_MARKET_BATCHES_SQL = "SELECT *, count(*)::BIGINT AS copies FROM market_batches GROUP BY ALL"


def parse_last_updated_view(batches: DataFrame) -> DataFrame:
    rows = distinct_projection(batches, ["load_id", "page", "position", "id",
                                         "extracted_at", "last_updated"])
    return rows.withColumn("last_updated_dt", parse_iso8601("last_updated"))


def parse_last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_last_updated_view(read_table(spark, data_dir, "market_batches"))


# ---------------------------------------------------------------- approximate sketches

PARSE_LAST_UPDATED_SQL = f"""
SELECT load_id, page, position, id, extracted_at, last_updated,
  CASE WHEN regexp_matches(last_updated, '{ISO8601_PATTERN}')
       THEN CAST(last_updated AS TIMESTAMPTZ) END AS last_updated_dt
FROM (SELECT DISTINCT * FROM market_batches)
"""


def approx_distinct_coins_view(batches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct ids per UTC hour from a HyperLogLog++ sketch per hour (rsd 1 %)."""
    return (batches.where(F.col("id").isNotNull())
            .groupBy(F.date_trunc("hour", "extracted_at").alias("hour"))
            .agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("approx_ids")))


def approx_distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_coins_view(read_table(spark, data_dir, "market_batches"))


def approx_frequent_ids_view(batches: DataFrame, share: float = 0.045) -> DataFrame:
    """Ids holding more than ``share`` of all rows, with their row counts.

    Counting is a partial aggregate per id, so a hot id is combined map-side into one
    counter per task; only the per-id counts cross the shuffle. The reported counts are
    therefore exact, well within the required tolerance, and the share threshold sits
    between the must-report and must-not-report bounds.
    """
    rows = batches.where(F.col("id").isNotNull())
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).cast("bigint").alias("approx_rows"))
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("approx_rows") > F.col("_n") * share)
            .select("id", "approx_rows"))


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_frequent_ids_view(read_table(spark, data_dir, "market_batches"))
