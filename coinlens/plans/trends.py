"""How coins and the market as a whole developed over the staged window: names a coin has had,
the shape of its returns, and an hourly index of the largest coins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.functions.time import hour_start
from coinlens.operators.sequence import with_previous
from coinlens.operators.snapshot import BATCH_ORDER, last_by, run_snapshot
from coinlens.sources.tables import read_table

# ---------------------------------------------------------------- profile history

PROFILE = ["symbol", "name"]


def profile_history(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Every symbol and name of each coin, with the time each applied.

    The stored row of a coin precedes its staged rows. Only rows that change the symbol or
    name reach the per-coin numbering, so its groups hold versions, not sightings.
    """
    order = ["staged", *BATCH_ORDER, *PROFILE]
    first = stored.select(
        "id", F.lit(False).alias("staged"), "extracted_at",
        *[F.lit(None).cast("bigint").alias(c) for c in BATCH_ORDER[1:]], *PROFILE)
    later = batches.select("id", F.lit(True).alias("staged"), *BATCH_ORDER, *PROFILE)
    rows = first.unionByName(later).where(F.col("id").isNotNull())
    seq = with_previous(rows, ["id"], order, [*PROFILE, "staged"],
                        F.struct("staged", hour_start("extracted_at")))
    changed = seq.where(F.col("prev_staged").isNull()
                        | ~F.col("symbol").eqNullSafe(F.col("prev_symbol"))
                        | ~F.col("name").eqNullSafe(F.col("prev_name")))
    versions = Window.partitionBy("id").orderBy(*order)
    return changed.select(
        "id", F.row_number().over(versions).cast("bigint").alias("version"), *PROFILE,
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(versions).alias("valid_to"))


def coin_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_history(read_table(spark, data_dir, "market_current"),
                           read_table(spark, data_dir, "market_batches"))


COIN_PROFILE_HISTORY_SQL = """
WITH r AS (
  SELECT id, 0 AS staged, extracted_at, 0 AS load_id, 0 AS page, 0 AS position, symbol, name
  FROM market_current WHERE id IS NOT NULL
  UNION ALL
  SELECT id, 1, extracted_at, load_id, page, position, symbol, name
  FROM market_batches WHERE id IS NOT NULL),
p AS (SELECT *, row_number() OVER w AS n, lag(symbol) OVER w AS s0, lag(name) OVER w AS n0
      FROM r WINDOW w AS (PARTITION BY id ORDER BY staged, extracted_at, load_id, page, position,
                          symbol NULLS FIRST, name NULLS FIRST))
SELECT id, row_number() OVER v AS version, symbol, name, extracted_at AS valid_from,
  lead(extracted_at) OVER v AS valid_to
FROM p WHERE n = 1 OR symbol IS DISTINCT FROM s0 OR name IS DISTINCT FROM n0
WINDOW v AS (PARTITION BY id ORDER BY n)
"""


# ---------------------------------------------------------------- return distribution

def return_distribution(batches: DataFrame) -> DataFrame:
    """Mean, deviation, skewness and excess kurtosis of each coin's log returns between runs.

    A coin's price in a run is that of its last row there, and counts only if positive.
    """
    prices = run_snapshot(batches.select("id", *BATCH_ORDER, "current_price"))
    seq = with_previous(prices.where(F.col("current_price") > 0), ["id"],
                        ["extracted_at", "load_id"], ["current_price"],
                        hour_start("extracted_at"))
    rets = seq.select("id", F.log(F.col("current_price") / F.col("prev_current_price")).alias("r"))
    shaped = (F.count("r") >= 3) & (F.min("r") < F.max("r"))
    return rets.groupBy("id").agg(
        F.count("r").cast("bigint").alias("returns"),
        F.avg("r").alias("mean_return"),
        F.stddev_samp("r").alias("stddev_return"),
        F.when(shaped, F.skewness("r")).alias("skewness"),
        F.when(shaped, F.kurtosis("r")).alias("kurtosis"))


def coin_return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_distribution(read_table(spark, data_dir, "market_batches"))


COIN_RETURN_DISTRIBUTION_SQL = """
WITH s AS (SELECT id, load_id, extracted_at, current_price FROM market_batches
           WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY load_id, id ORDER BY extracted_at DESC,
             page DESC, position DESC, current_price DESC NULLS LAST) = 1),
l AS (SELECT id, ln(current_price / lag(current_price) OVER (
        PARTITION BY id ORDER BY extracted_at, load_id)) AS r
      FROM s WHERE current_price > 0),
d AS (SELECT id, r, r - avg(r) OVER (PARTITION BY id) AS d FROM l),
m AS (SELECT id, count(r) AS n, avg(r) AS mean, stddev_samp(r) AS sd, min(r) < max(r) AS varied,
        avg(d ** 2) AS m2, avg(d ** 3) AS m3, avg(d ** 4) AS m4 FROM d GROUP BY id)
SELECT id, n AS returns, mean AS mean_return, sd AS stddev_return,
  CASE WHEN n >= 3 AND varied THEN m3 / m2 ** 1.5 END AS skewness,
  CASE WHEN n >= 3 AND varied THEN m4 / m2 ** 2 - 3 END AS kurtosis
FROM m
"""


# ---------------------------------------------------------------- market index

def market_index(batches: DataFrame, size: int = 10, base: float = 100.0) -> DataFrame:
    """An index of the ``size`` largest coins, weighted by market cap, rebalanced every hour.

    Each hour's level is the previous one times the weighted mean price change of the coins that
    were largest in the previous hour. Hours without a full poll are no index hours.
    """
    measures = ["current_price", "market_cap"]
    used = (batches.where(F.col("id").isNotNull() & (F.col("current_price") > 0)
                          & (F.col("market_cap") > 0))
            .select("id", *BATCH_ORDER, *measures, hour_start("extracted_at").alias("hour")))
    last = last_by(used, ["id", "hour"], [*BATCH_ORDER, *measures]).select("id", "hour", *measures)
    # One row per hour from here on: the windows over all of them are short.
    hours = used.where(F.col("page") > 0).select("hour").distinct().withColumn(
        "next_hour", F.lead("hour").over(Window.orderBy("hour")))
    by_size = Window.partitionBy("hour").orderBy(F.col("market_cap").desc(), "id")
    largest = (last.withColumn("place", F.row_number().over(by_size))
               .where(F.col("place") <= size).join(hours, "hour")
               .select("id", F.col("next_hour").alias("hour"), F.col("market_cap").alias("weight"),
                       F.col("current_price").alias("previous_price")))
    change = F.col("current_price") / F.col("previous_price")
    moves = largest.join(last, ["id", "hour"]).groupBy("hour").agg(
        (F.sum(F.col("weight") * change) / F.sum("weight")).alias("factor"),
        F.count(F.lit(1)).alias("constituents"))
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.join(moves, "hour", "left").select(
        "hour", (F.lit(base) * F.product(F.coalesce("factor", F.lit(1.0))).over(so_far))
        .alias("index_level"),
        F.coalesce("constituents", F.lit(0)).cast("bigint").alias("constituents"))


def market_index_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_index(read_table(spark, data_dir, "market_batches"))


MARKET_INDEX_HOURLY_SQL = """
WITH u AS (SELECT *, date_trunc('hour', extracted_at) AS hour FROM market_batches
           WHERE id IS NOT NULL AND current_price > 0 AND market_cap > 0),
l AS (SELECT id, hour, current_price, market_cap FROM u
      QUALIFY row_number() OVER (PARTITION BY id, hour ORDER BY extracted_at DESC, load_id DESC,
        page DESC, position DESC, current_price DESC, market_cap DESC) = 1),
h AS (SELECT hour, lag(hour) OVER (ORDER BY hour) AS before
      FROM (SELECT DISTINCT hour FROM u WHERE page > 0)),
t AS (SELECT * FROM l QUALIFY row_number() OVER (
        PARTITION BY hour ORDER BY market_cap DESC, id) <= 10),
m AS (SELECT h.hour, count(*) AS n,
        sum(t.market_cap * l.current_price / t.current_price) / sum(t.market_cap) AS f
      FROM h JOIN t ON t.hour = h.before JOIN l ON l.id = t.id AND l.hour = h.hour GROUP BY h.hour)
SELECT h.hour, 100 * exp(sum(ln(coalesce(f, 1))) OVER (ORDER BY h.hour)) AS index_level,
  coalesce(n, 0) AS constituents
FROM h LEFT JOIN m ON h.hour = m.hour
"""
