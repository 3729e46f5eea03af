"""Per-coin analytics over the staged rows: first and last sightings, hourly OHLC,
returns, correlation with the leading coin, listings and delistings, and the trending
lists.

Per-coin groupings are partial aggregates, so the leading coin (a large share of all
rows) is combined map-side before any shuffle. Sequences use the bucketed
previous-row operator, and hourly returns a self-join on (id, hour), never a window
over all rows of one coin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.functions.time import hour_start
from coinlens.operators.asof import asof_join
from coinlens.operators.dedupe import distinct_projection
from coinlens.operators.sequence import with_previous
from coinlens.operators.snapshot import BATCH_ORDER
from coinlens.plans.views import CURRENT_TRENDING_SQL, current_trending
from coinlens.sources.tables import read_table

LEADER_ID = "aurelcoin"  # the feed's leading coin, polled alone between full polls


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_batches")


# ---------------------------------------------------------------- sightings

def coin_first_last_seen_view(batches: DataFrame) -> DataFrame:
    rows = distinct_projection(batches.where(F.col("id").isNotNull()),
                               ["id", "extracted_at", "load_id"])
    return rows.groupBy("id").agg(
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
        F.countDistinct("load_id").cast("bigint").alias("runs"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"))


def coin_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return coin_first_last_seen_view(_batches(spark, data_dir))


COIN_FIRST_LAST_SEEN_SQL = """
SELECT id, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen,
  count(DISTINCT load_id)::BIGINT AS runs, count(*)::BIGINT AS row_count
FROM (SELECT DISTINCT * FROM market_batches WHERE id IS NOT NULL) GROUP BY id
"""


# ---------------------------------------------------------------- hourly OHLC

def priced_rows(batches: DataFrame) -> DataFrame:
    """Distinct staged rows with an id and a price, reduced to what OHLC needs."""
    return distinct_projection(
        batches.where(F.col("id").isNotNull() & F.col("current_price").isNotNull()),
        ["id", *BATCH_ORDER, "current_price"])


def ohlc(rows: DataFrame) -> DataFrame:
    """Hourly open, high, low, close and sample count per coin.

    Open and close are the least and greatest (order, price) structs, so the whole
    computation is one partial aggregate per (id, hour).
    """
    keyed = F.struct(*[F.col(c) for c in BATCH_ORDER], F.col("current_price"))
    return (rows.groupBy("id", hour_start("extracted_at").alias("hour"))
            .agg(F.min(keyed)["current_price"].alias("open"),
                 F.max("current_price").alias("high"),
                 F.min("current_price").alias("low"),
                 F.max(keyed)["current_price"].alias("close"),
                 F.count(F.lit(1)).cast("bigint").alias("samples")))


def coin_ohlc_hourly_view(batches: DataFrame) -> DataFrame:
    return ohlc(priced_rows(batches))


def coin_ohlc_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return coin_ohlc_hourly_view(_batches(spark, data_dir))


COIN_OHLC_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT * FROM market_batches WHERE id IS NOT NULL AND current_price IS NOT NULL)
SELECT id, date_trunc('hour', extracted_at) AS hour,
  arg_min(current_price, (extracted_at, load_id, page, position)) AS open,
  max(current_price) AS high, min(current_price) AS low,
  arg_max(current_price, (extracted_at, load_id, page, position)) AS close,
  count(*)::BIGINT AS samples
FROM r GROUP BY ALL
"""


def volume_weighted_price_hourly_view(batches: DataFrame) -> DataFrame:
    """Per coin and UTC hour, the price weighted by each row's 24h volume.

    Over distinct staged rows with a price and a positive volume; one partial aggregate
    per (id, hour).
    """
    rows = distinct_projection(
        batches.where(F.col("id").isNotNull() & F.col("current_price").isNotNull()
                      & (F.col("total_volume") > 0)),
        ["id", "extracted_at", "current_price", "total_volume"])
    return (rows.groupBy("id", hour_start("extracted_at").alias("hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("samples"),
                 F.sum("total_volume").alias("volume_weight"),
                 (F.sum(F.col("current_price") * F.col("total_volume"))
                  / F.sum("total_volume")).alias("vwap")))


def volume_weighted_price_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_weighted_price_hourly_view(_batches(spark, data_dir))


VOLUME_WEIGHTED_PRICE_HOURLY_SQL = """
SELECT id, date_trunc('hour', extracted_at) AS hour, count(*)::BIGINT AS samples,
  sum(total_volume) AS volume_weight,
  sum(current_price * total_volume) / sum(total_volume) AS vwap
FROM (SELECT DISTINCT * FROM market_batches
      WHERE id IS NOT NULL AND current_price IS NOT NULL AND total_volume > 0)
GROUP BY ALL
"""


# ---------------------------------------------------------------- returns

def coin_volatility_view(batches: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of log returns between consecutive prices."""
    rows = distinct_projection(
        batches.where(F.col("id").isNotNull() & (F.col("current_price") > 0)),
        ["id", *BATCH_ORDER, "current_price"])
    seq = with_previous(rows, ["id"], BATCH_ORDER, ["current_price"],
                        hour_start("extracted_at"))
    ret = F.log(F.col("current_price") / F.col("prev_current_price"))
    return seq.groupBy("id").agg(
        F.count(ret).cast("bigint").alias("observations"),
        F.avg(ret).alias("mean_return"),
        F.stddev_samp(ret).alias("stddev_return"))


def coin_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return coin_volatility_view(_batches(spark, data_dir))


COIN_VOLATILITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM market_batches WHERE id IS NOT NULL AND current_price > 0),
l AS (SELECT id, ln(current_price / lag(current_price) OVER (PARTITION BY id
        ORDER BY extracted_at, load_id, page, position)) AS ret FROM r)
SELECT id, count(ret)::BIGINT AS observations, avg(ret) AS mean_return,
  stddev_samp(ret) AS stddev_return
FROM l GROUP BY id
"""


def hourly_returns(closes: DataFrame) -> DataFrame:
    """ln(close / previous hour's close) per (id, hour), when both closes are positive.

    A self-join on (id, hour) against the closes shifted by one hour: each side holds
    one row per (id, hour), so no key can grow a large group.
    """
    prev = closes.select("id", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                         F.col("close").alias("_prev_close"))
    joined = closes.join(prev, ["id", "hour"])
    return (joined.where((F.col("close") > 0) & (F.col("_prev_close") > 0))
            .select("id", "hour", F.log(F.col("close") / F.col("_prev_close")).alias("ret")))


def leader_correlation_view(batches: DataFrame, leader: str = LEADER_ID) -> DataFrame:
    closes = coin_ohlc_hourly_view(batches).select("id", "hour", "close")
    rets = hourly_returns(closes)
    lead = rets.where(F.col("id") == leader).select("hour", F.col("ret").alias("_lead"))
    pairs = rets.where(F.col("id") != leader).join(lead, "hour")
    stats = pairs.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.corr("ret", "_lead").alias("_corr"),
        F.var_samp("ret").alias("_vx"), F.var_samp("_lead").alias("_vy"))
    ids = closes.where(F.col("id") != leader).select("id").distinct()
    out = ids.join(stats, "id", "left")
    return out.select(
        "id", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.when((F.col("pairs") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
               F.col("_corr")).alias("correlation"))


def leader_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return leader_correlation_view(_batches(spark, data_dir))


LEADER_CORRELATION_SQL = f"""
WITH c AS (SELECT id, hour, close FROM ({COIN_OHLC_HOURLY_SQL})),
r AS (SELECT c.id, c.hour, ln(c.close / p.close) AS ret FROM c JOIN c p
      ON c.id = p.id AND c.hour = p.hour + INTERVAL 1 HOUR WHERE c.close > 0 AND p.close > 0),
lead AS (SELECT hour, ret FROM r WHERE id = '{LEADER_ID}'),
s AS (SELECT r.id, count(*) AS pairs, corr(r.ret, lead.ret) AS cr,
        var_samp(r.ret) AS vx, var_samp(lead.ret) AS vy
      FROM r JOIN lead ON r.hour = lead.hour WHERE r.id <> '{LEADER_ID}' GROUP BY r.id),
ids AS (SELECT DISTINCT id FROM c WHERE id <> '{LEADER_ID}')
SELECT ids.id, coalesce(pairs, 0)::BIGINT AS pairs,
  CASE WHEN pairs >= 3 AND vx > 0 AND vy > 0 THEN cr END AS correlation
FROM ids LEFT JOIN s ON ids.id = s.id
"""


# ---------------------------------------------------------------- listings

def delisted_coins_view(batches: DataFrame, gap_hours: int = 2) -> DataFrame:
    """Coins of full-list polls whose last sighting is over ``gap_hours`` before the
    newest full-list row."""
    rows = distinct_projection(batches.where((F.col("page") >= 1) & F.col("id").isNotNull()),
                               ["id", *BATCH_ORDER, "market_cap_rank"])
    per_id = rows.groupBy("id").agg(
        F.max("extracted_at").alias("last_seen"),
        F.countDistinct("load_id").cast("bigint").alias("runs_seen"),
        F.max(F.struct(*[F.col(c) for c in BATCH_ORDER], F.col("market_cap_rank")))
        ["market_cap_rank"].alias("last_rank"))
    newest = rows.agg(F.max("extracted_at").alias("_newest"))
    # One-row aggregate: the cross join is a broadcast nested loop.
    return (per_id.crossJoin(F.broadcast(newest))
            .where(F.col("last_seen") < F.col("_newest") - F.expr(f"INTERVAL {gap_hours} HOURS"))
            .select("id", "last_seen", "runs_seen", "last_rank"))


def delisted_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    return delisted_coins_view(_batches(spark, data_dir))


DELISTED_COINS_SQL = """
WITH r AS (SELECT DISTINCT * FROM market_batches WHERE page >= 1 AND id IS NOT NULL),
p AS (SELECT id, max(extracted_at) AS last_seen, count(DISTINCT load_id)::BIGINT AS runs_seen,
        arg_max_null(market_cap_rank, (extracted_at, load_id, page, position,
          market_cap_rank IS NOT NULL, market_cap_rank)) AS last_rank
      FROM r GROUP BY id)
SELECT * FROM p WHERE last_seen < (SELECT max(extracted_at) FROM r) - INTERVAL 2 HOURS
"""


def new_listings_view(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Staged coins absent from the stored table, aggregated before the anti-join."""
    per_id = batches.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("extracted_at").alias("first_seen"),
        F.min(F.struct(*[F.col(c) for c in BATCH_ORDER], F.col("market_cap_rank")))
        ["market_cap_rank"].alias("first_rank"),
        F.countDistinct("load_id").cast("bigint").alias("runs"))
    return per_id.join(stored.select("id"), "id", "left_anti")


def new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_listings_view(_batches(spark, data_dir),
                             read_table(spark, data_dir, "market_current"))


NEW_LISTINGS_SQL = """
SELECT id, min(extracted_at) AS first_seen,
  arg_min_null(market_cap_rank, (extracted_at, load_id, page, position,
    market_cap_rank IS NOT NULL, market_cap_rank)) AS first_rank,
  count(DISTINCT load_id)::BIGINT AS runs
FROM market_batches b WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM market_current m WHERE m.id = b.id)
GROUP BY id
"""


def stale_coins_view(stored: DataFrame, batches: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Coins of the merged table not refreshed within ``max_age_hours`` of its newest row.

    The merged row of a staged coin is its last staged row, whose read time is the
    coin's greatest extracted_at, so only (id, max extracted_at) is computed from the
    staged rows, a narrow partial aggregate, instead of whole merged rows.
    """
    latest = (batches.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max("extracted_at").alias("extracted_at")))
    kept = stored.select("id", "extracted_at").join(latest.select("id"), "id", "left_anti")
    merged = latest.unionByName(kept)
    newest = merged.agg(F.max("extracted_at").alias("_newest"))
    age = (F.unix_micros(F.col("_newest")) - F.unix_micros(F.col("extracted_at"))) / 3.6e9
    return (merged.crossJoin(F.broadcast(newest))
            .where(F.col("extracted_at") < F.col("_newest")
                   - F.expr(f"INTERVAL {max_age_hours} HOURS"))
            .select("id", "extracted_at", age.alias("age_hours")))


def stale_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_coins_view(read_table(spark, data_dir, "market_current"),
                            _batches(spark, data_dir))


STALE_COINS_SQL = """
WITH latest AS (SELECT id, max(extracted_at) AS extracted_at FROM market_batches
                WHERE id IS NOT NULL GROUP BY id),
merged AS (SELECT id, extracted_at FROM latest
           UNION ALL SELECT id, extracted_at FROM market_current m
           WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = m.id)),
n AS (SELECT max(extracted_at) AS newest FROM merged)
SELECT id, extracted_at, (epoch_us(newest) - epoch_us(extracted_at)) / 3.6e9 AS age_hours
FROM merged, n WHERE extracted_at < newest - INTERVAL 24 HOURS
"""


# ---------------------------------------------------------------- trending lists

def trending_appearances_view(trending_batches: DataFrame) -> DataFrame:
    rows = trending_batches.where(F.col("id").isNotNull()).dropDuplicates()
    return rows.groupBy("id").agg(
        F.countDistinct("load_id").cast("bigint").alias("runs"),
        F.min("rank").alias("best_rank"),
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"))


def trending_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_appearances_view(read_table(spark, data_dir, "trending_batches"))


TRENDING_APPEARANCES_SQL = """
SELECT id, count(DISTINCT load_id)::BIGINT AS runs, min(rank) AS best_rank,
  min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM trending_batches WHERE id IS NOT NULL GROUP BY id
"""


def trending_enriched_asof_view(trending_batches: DataFrame, batches: DataFrame) -> DataFrame:
    """Each trending entry with the coin's last staged market row read by then."""
    entries = trending_batches.dropDuplicates().select("load_id", "rank", "id",
                                                       "extracted_at")
    market = batches.select("id", *BATCH_ORDER, "current_price", "market_cap")
    joined = asof_join(entries, market, "id", "extracted_at", ["load_id", "rank"],
                       BATCH_ORDER, ["current_price", "market_cap", "extracted_at"])
    return joined.select("load_id", "rank", "id", F.col("match_current_price")
                         .alias("current_price"),
                         F.col("match_market_cap").alias("market_cap"),
                         F.col("match_extracted_at").alias("market_extracted_at"))


def trending_enriched_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_enriched_asof_view(read_table(spark, data_dir, "trending_batches"),
                                       _batches(spark, data_dir))


TRENDING_ENRICHED_ASOF_SQL = """
WITH t AS (SELECT DISTINCT load_id, rank, id, extracted_at FROM trending_batches),
m AS (SELECT DISTINCT id, extracted_at, load_id, page, position, current_price, market_cap
      FROM market_batches WHERE id IS NOT NULL),
j AS (SELECT t.load_id, t.rank, t.id,
        arg_max(struct_pack(p := m.current_price, c := m.market_cap, e := m.extracted_at),
                (m.extracted_at, m.load_id, m.page, m.position, m.current_price, m.market_cap)) AS mm
      FROM t LEFT JOIN m ON t.id = m.id AND m.extracted_at <= t.extracted_at
      GROUP BY t.load_id, t.rank, t.id)
SELECT load_id, rank, id, mm.p AS current_price, mm.c AS market_cap, mm.e AS market_extracted_at
FROM j
"""


def trending_without_market_view(trending: DataFrame, stored: DataFrame) -> DataFrame:
    """Current trending entries whose id matches no stored coin exactly.

    The list is small (bounded per run), so it is broadcast into both lookups: the exact
    anti-join and the case-insensitive check.
    """
    t = F.broadcast(trending.select("rank", "id", "name"))
    missing = t.join(stored.select("id").where(F.col("id").isNotNull()), "id", "left_anti")
    lowered = (stored.select(F.lower("id").alias("_lid")).where(F.col("_lid").isNotNull())
               .join(F.broadcast(missing.select(F.lower("id").alias("_lid"))), "_lid",
                     "left_semi").distinct())
    out = missing.join(lowered, F.lower(missing["id"]) == lowered["_lid"], "left")
    return out.select(F.col("rank").alias("trending_rank"), "id", "name",
                      F.col("_lid").isNotNull().alias("case_match"))


def trending_without_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_without_market_view(
        current_trending(read_table(spark, data_dir, "trending_batches")),
        read_table(spark, data_dir, "market_current"))


TRENDING_WITHOUT_MARKET_SQL = f"""
WITH t AS ({CURRENT_TRENDING_SQL})
SELECT rank AS trending_rank, id, name,
  EXISTS (SELECT 1 FROM market_current m WHERE lower(m.id) = lower(t.id)) AS case_match
FROM t WHERE NOT EXISTS (SELECT 1 FROM market_current m WHERE m.id = t.id)
"""


# ---------------------------------------------------------------- rank collisions

def rank_collisions_view(stored: DataFrame) -> DataFrame:
    """Ranks held by two or more stored coins; ids are gathered only for those ranks."""
    ranked = stored.where(F.col("market_cap_rank").isNotNull())
    shared = (ranked.groupBy("market_cap_rank").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= 2).select("market_cap_rank"))
    return (ranked.join(shared, "market_cap_rank", "left_semi")
            .groupBy("market_cap_rank")
            .agg(F.count(F.lit(1)).cast("bigint").alias("coin_count"),
                 F.sort_array(F.collect_list("id")).alias("ids"),
                 F.min("extracted_at").alias("oldest_extracted_at")))


def rank_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_collisions_view(read_table(spark, data_dir, "market_current"))


RANK_COLLISIONS_SQL = """
SELECT market_cap_rank, count(*)::BIGINT AS coin_count, list_sort(list(id)) AS ids,
  min(extracted_at) AS oldest_extracted_at
FROM market_current WHERE market_cap_rank IS NOT NULL GROUP BY market_cap_rank HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- drawdown

def coin_drawdown_view(batches: DataFrame) -> DataFrame:
    """Per coin, the largest fall (percent) from its running peak price.

    With peak_t the greatest price up to row t, the drawdown at t is
    1 - price_t / peak_t. Splitting each coin's rows into hours, peak_t is the larger of
    the peak before the hour (P) and the running peak inside it (R_t), so the worst
    drawdown of an hour is max(max_t 1 - price_t / R_t, 1 - min price / P). R_t needs a
    window over one hour of one coin; P a window over one summary row per hour.
    """
    rows = distinct_projection(
        batches.where(F.col("id").isNotNull() & (F.col("current_price") > 0)),
        ["id", *BATCH_ORDER, "current_price"]).withColumn("_h", hour_start("extracted_at"))
    inner = (Window.partitionBy("id", "_h").orderBy(*BATCH_ORDER)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.withColumn(
        "_dd", 1 - F.col("current_price") / F.max("current_price").over(inner))
    hours = local.groupBy("id", "_h").agg(
        F.count(F.lit(1)).alias("_n"), F.max("current_price").alias("_max"),
        F.min("current_price").alias("_min"), F.max("_dd").alias("_dd"))
    before = (Window.partitionBy("id").orderBy("_h")
              .rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.withColumn("_peak_before", F.max("_max").over(before))
    worst = F.greatest(F.col("_dd"), F.coalesce(1 - F.col("_min") / F.col("_peak_before"),
                                                 F.lit(0.0)))
    return hours.groupBy("id").agg(
        F.sum("_n").cast("bigint").alias("observations"),
        F.max("_max").alias("max_price"),
        (F.max(worst) * 100).alias("max_drawdown_pct"))


def coin_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return coin_drawdown_view(_batches(spark, data_dir))


COIN_DRAWDOWN_SQL = """
WITH r AS (SELECT DISTINCT * FROM market_batches WHERE id IS NOT NULL AND current_price > 0),
p AS (SELECT id, current_price, max(current_price) OVER (PARTITION BY id
        ORDER BY extracted_at, load_id, page, position
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM r)
SELECT id, count(*)::BIGINT AS observations, max(current_price) AS max_price,
  max(1 - current_price / peak) * 100 AS max_drawdown_pct
FROM p GROUP BY id
"""


# ---------------------------------------------------------------- listing churn

def listing_churn_hourly_view(batches: DataFrame) -> DataFrame:
    """Per UTC hour of full-list polls: coins listed in the hour, coins first listed in
    it, and coins last listed in it (not counted in the window's final hour, when they
    may still be listed). Per-coin first and last hours are partial aggregates."""
    rows = batches.where((F.col("page") >= 1) & F.col("id").isNotNull()).select(
        "id", hour_start("extracted_at").alias("hour"))
    per_id = rows.groupBy("id").agg(F.min("hour").alias("first_hour"),
                                    F.max("hour").alias("last_hour"))
    final = rows.agg(F.max("hour").alias("_final"))
    listed = rows.groupBy("hour").agg(F.countDistinct("id").cast("bigint").alias("coins_listed"))
    entered = per_id.groupBy(F.col("first_hour").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("coins_entered"))
    left = (per_id.crossJoin(F.broadcast(final)).where(F.col("last_hour") < F.col("_final"))
            .groupBy(F.col("last_hour").alias("hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("coins_left")))
    out = listed.join(entered, "hour", "left").join(left, "hour", "left")
    return out.select("hour", "coins_listed",
                      F.coalesce("coins_entered", F.lit(0)).cast("bigint").alias("coins_entered"),
                      F.coalesce("coins_left", F.lit(0)).cast("bigint").alias("coins_left"))


def listing_churn_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_churn_hourly_view(_batches(spark, data_dir))


LISTING_CHURN_HOURLY_SQL = """
WITH r AS (SELECT id, date_trunc('hour', extracted_at) AS hour FROM market_batches
           WHERE page >= 1 AND id IS NOT NULL),
p AS (SELECT id, min(hour) AS first_hour, max(hour) AS last_hour FROM r GROUP BY id),
f AS (SELECT max(hour) AS final FROM r)
SELECT d.hour, d.coins_listed,
  (SELECT count(*) FROM p WHERE p.first_hour = d.hour)::BIGINT AS coins_entered,
  (SELECT count(*) FROM p, f WHERE p.last_hour = d.hour AND p.last_hour < f.final)::BIGINT
    AS coins_left
FROM (SELECT hour, count(DISTINCT id)::BIGINT AS coins_listed FROM r GROUP BY hour) d
"""


# ---------------------------------------------------------------- trending response

def trending_price_response_view(trending_batches: DataFrame, batches: DataFrame,
                                 horizon_hours: int = 1) -> DataFrame:
    """Per trending entry, the coin's price move over the next ``horizon_hours``.

    start_price is the price of the coin's last staged row read no later than the
    entry; end_price that of its last staged row read no later than the entry plus the
    horizon (both as-of joins on priced rows); change_pct = end / start * 100 - 100,
    NULL when either is missing or the start price is 0.
    """
    entries = (trending_batches.dropDuplicates().select("load_id", "rank", "id", "extracted_at")
               .withColumn("_until", F.col("extracted_at")
                           + F.expr(f"INTERVAL {horizon_hours} HOURS")))
    market = batches.where(F.col("current_price").isNotNull()).select(
        "id", *BATCH_ORDER, "current_price")
    start = asof_join(entries, market, "id", "extracted_at", ["load_id", "rank"],
                      BATCH_ORDER, ["current_price"], prefix="start_")
    both = asof_join(start, market, "id", "_until", ["load_id", "rank"],
                     BATCH_ORDER, ["current_price"], prefix="end_")
    change = F.try_divide(F.col("end_current_price"),
                          F.nullif(F.col("start_current_price"), F.lit(0.0))) * 100 - 100
    return both.select("load_id", "rank", "id",
                       F.col("start_current_price").alias("start_price"),
                       F.col("end_current_price").alias("end_price"),
                       change.alias("change_pct"))


def trending_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_price_response_view(read_table(spark, data_dir, "trending_batches"),
                                        _batches(spark, data_dir))


TRENDING_PRICE_RESPONSE_SQL = """
WITH t AS (SELECT DISTINCT load_id, rank, id, extracted_at FROM trending_batches),
m AS (SELECT DISTINCT id, extracted_at, load_id, page, position, current_price
      FROM market_batches WHERE id IS NOT NULL AND current_price IS NOT NULL),
s AS (SELECT t.load_id, t.rank, arg_max(m.current_price,
        (m.extracted_at, m.load_id, m.page, m.position, m.current_price)) AS p
      FROM t JOIN m ON t.id = m.id AND m.extracted_at <= t.extracted_at GROUP BY ALL),
e AS (SELECT t.load_id, t.rank, arg_max(m.current_price,
        (m.extracted_at, m.load_id, m.page, m.position, m.current_price)) AS p
      FROM t JOIN m ON t.id = m.id AND m.extracted_at <= t.extracted_at + INTERVAL 1 HOUR
      GROUP BY ALL)
SELECT t.load_id, t.rank, t.id, s.p AS start_price, e.p AS end_price,
  e.p / NULLIF(s.p, 0) * 100 - 100 AS change_pct
FROM t LEFT JOIN s ON t.load_id = s.load_id AND t.rank = s.rank
LEFT JOIN e ON t.load_id = e.load_id AND t.rank = e.rank
"""
