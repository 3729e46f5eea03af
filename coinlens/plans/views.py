"""The five analytical views over the stored tables, and reports built on them.

market_data is the stored keyed coin state, trending_coins the newest trending list and
global_stats the appended global history. Views promise row order only when read
directly; counts and narrower reads let Catalyst drop the sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.functions import (
    market_tier, pct_from_ath, price_movement, round2, trend_signal, utc_wall_time,
    volume_to_mcap_ratio,
)
from coinlens.operators.quantiles import agg_with_percentile
from coinlens.operators.topk import global_row_number, top_performers
from coinlens.sources.tables import read_table

MAX_RANK = 250  # the feed's first page: coins ranked 1..250 by market cap

SUMMARY_COLUMNS = [
    "id", "symbol", "name", "image", "current_price", "market_cap", "market_cap_rank",
    "fully_diluted_valuation", "total_volume", "high_24h", "low_24h", "price_change_24h",
    "price_change_percentage_24h", "market_cap_change_24h",
    "market_cap_change_percentage_24h", "circulating_supply", "total_supply",
    "max_supply", "ath", "ath_change_percentage", "ath_date", "atl",
    "atl_change_percentage", "atl_date", "last_updated",
]

# View descriptions, in publication order.
VIEW_DESCRIPTIONS = {
    "crypto_market_summary":
        "Cleaned cryptocurrency market data with calculated metrics like market tier "
        "and distance from ATH",
    "crypto_price_changes":
        "Price change analysis with categorized movements and trend signals",
    "crypto_top_performers": "Top 10 gainers and losers across 24h and 7d timeframes",
    "crypto_market_overview":
        "Aggregated market overview combining local and global statistics",
    "crypto_trending_summary": "Trending coins enriched with current market data",
}


def _by_rank(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("market_cap_rank").asc_nulls_last(), F.col("id").asc())


def priced(market: DataFrame) -> DataFrame:
    return market.where(F.col("current_price").isNotNull())


# ---------------------------------------------------------------- market summary

def market_summary(market: DataFrame) -> DataFrame:
    """Priced coins with market tier, price as % of all-time high, volume as % of cap."""
    return _by_rank(priced(market).select(
        *SUMMARY_COLUMNS,
        utc_wall_time("extracted_at").alias("extracted_at"),
        market_tier().alias("market_tier"),
        pct_from_ath().alias("pct_from_ath"),
        volume_to_mcap_ratio().alias("volume_to_mcap_ratio"),
    ))


def crypto_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_summary(read_table(spark, data_dir, "market_current"))


ROUND2_SQL = "round(CAST(printf('%.14e', {x}) AS DECIMAL(38,18)), 2)::DOUBLE"


def _r2(x: str) -> str:
    return ROUND2_SQL.format(x=x)


CRYPTO_MARKET_SUMMARY_SQL = f"""
SELECT {", ".join(SUMMARY_COLUMNS)},
       CAST(extracted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS extracted_at,
       CASE WHEN market_cap_rank <= 10 THEN 'Top 10' WHEN market_cap_rank <= 50 THEN 'Top 50'
            WHEN market_cap_rank <= 100 THEN 'Top 100' ELSE 'Other' END AS market_tier,
       {_r2("current_price / NULLIF(ath, 0) * 100")} AS pct_from_ath,
       {_r2("total_volume / NULLIF(market_cap, 0) * 100")} AS volume_to_mcap_ratio
FROM market_current WHERE current_price IS NOT NULL
ORDER BY market_cap_rank ASC NULLS LAST, id
"""


# ---------------------------------------------------------------- price changes

PRICE_CHANGE_COLUMNS = [
    "id", "symbol", "name", "current_price", "market_cap_rank", "price_change_24h",
    "price_change_percentage_24h", "price_change_percentage_1h_in_currency",
    "price_change_percentage_7d_in_currency", "price_change_percentage_30d_in_currency",
]


def price_changes(market: DataFrame) -> DataFrame:
    """Priced coins with unrounded changes, a 24h movement label and a trend signal."""
    return _by_rank(priced(market).select(
        *PRICE_CHANGE_COLUMNS,
        price_movement().alias("price_movement_24h"),
        trend_signal().alias("trend_signal"),
        "last_updated",
        utc_wall_time("extracted_at").alias("extracted_at"),
    ))


def crypto_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_changes(read_table(spark, data_dir, "market_current"))


MOVEMENT_SQL = """CASE WHEN {p} > 10 THEN 'Strong Gain' WHEN {p} > 5 THEN 'Moderate Gain'
  WHEN {p} > 0 THEN 'Slight Gain' WHEN {p} > -5 THEN 'Slight Loss'
  WHEN {p} > -10 THEN 'Moderate Loss' ELSE 'Strong Loss' END"""
TREND_SQL = """CASE WHEN price_change_percentage_1h_in_currency > 0 AND price_change_percentage_24h > 0
    AND price_change_percentage_7d_in_currency > 0 THEN 'Bullish'
  WHEN price_change_percentage_1h_in_currency < 0 AND price_change_percentage_24h < 0
    AND price_change_percentage_7d_in_currency < 0 THEN 'Bearish' ELSE 'Mixed' END"""

CRYPTO_PRICE_CHANGES_SQL = f"""
SELECT {", ".join(PRICE_CHANGE_COLUMNS)},
       {MOVEMENT_SQL.format(p="price_change_percentage_24h")} AS price_movement_24h,
       {TREND_SQL} AS trend_signal,
       last_updated,
       CAST(extracted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS extracted_at
FROM market_current WHERE current_price IS NOT NULL
ORDER BY market_cap_rank ASC NULLS LAST, id
"""


# ---------------------------------------------------------------- top performers

def performer_candidates(market: DataFrame, max_rank: int = MAX_RANK) -> DataFrame:
    """Priced coins of the first page; a NULL rank drops out."""
    return priced(market).where(F.col("market_cap_rank") <= max_rank)


def top_performers_view(market: DataFrame, top_n: int = 10, max_rank: int = MAX_RANK,
                        skip_null_changes: bool = False) -> DataFrame:
    """Ten best and worst by 24h and 7d change, each coin once under its first label."""
    cands = performer_candidates(market, max_rank).select(
        "id", "symbol", "name", "current_price", "market_cap", "market_cap_rank",
        "price_change_percentage_1h_in_currency", "price_change_percentage_24h",
        "price_change_percentage_7d_in_currency", "price_change_percentage_30d_in_currency",
        "total_volume", "last_updated")
    picked = top_performers(cands, top_n, skip_null_changes)
    return picked.orderBy("category_rank", "id").select(
        "id", "symbol", "name", "current_price", "market_cap", "market_cap_rank",
        round2("price_change_percentage_1h_in_currency").alias("change_1h_pct"),
        round2("price_change_percentage_24h").alias("change_24h_pct"),
        round2("price_change_percentage_7d_in_currency").alias("change_7d_pct"),
        round2("price_change_percentage_30d_in_currency").alias("change_30d_pct"),
        "total_volume", "performance_category", "last_updated",
    )


def crypto_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_performers_view(read_table(spark, data_dir, "market_current"))


_NUMBERED_SQL = """
WITH c AS (SELECT * FROM market_current
           WHERE current_price IS NOT NULL AND market_cap_rank <= 250),
r AS (SELECT *,
  row_number() OVER (ORDER BY price_change_percentage_24h DESC NULLS FIRST, id) AS g24,
  row_number() OVER (ORDER BY price_change_percentage_24h ASC NULLS LAST, id) AS l24,
  row_number() OVER (ORDER BY price_change_percentage_7d_in_currency DESC NULLS FIRST, id) AS g7,
  row_number() OVER (ORDER BY price_change_percentage_7d_in_currency ASC NULLS LAST, id) AS l7
  FROM c)
"""

CRYPTO_TOP_PERFORMERS_SQL = _NUMBERED_SQL + f"""
SELECT id, symbol, name, current_price, market_cap, market_cap_rank,
  {_r2("price_change_percentage_1h_in_currency")} AS change_1h_pct,
  {_r2("price_change_percentage_24h")} AS change_24h_pct,
  {_r2("price_change_percentage_7d_in_currency")} AS change_7d_pct,
  {_r2("price_change_percentage_30d_in_currency")} AS change_30d_pct,
  total_volume,
  CASE WHEN g24 <= 10 THEN 'Top Gainer 24h' WHEN l24 <= 10 THEN 'Top Loser 24h'
       WHEN g7 <= 10 THEN 'Top Gainer 7d' WHEN l7 <= 10 THEN 'Top Loser 7d' END
    AS performance_category,
  last_updated
FROM r WHERE g24 <= 10 OR l24 <= 10 OR g7 <= 10 OR l7 <= 10
ORDER BY CASE WHEN g24 <= 10 THEN g24 WHEN l24 <= 10 THEN l24 WHEN g7 <= 10 THEN g7 ELSE l7 END, id
"""


def _full_numbering(market: DataFrame, gainers: bool, max_rank: int) -> DataFrame:
    """Both numberings over the first-page candidates, each a distributed sort."""
    cands = performer_candidates(market, max_rank).select(
        "id", "price_change_percentage_24h", "price_change_percentage_7d_in_currency")
    kind = "gainer" if gainers else "loser"
    numbered = []
    for horizon, c in (("24h", "price_change_percentage_24h"),
                       ("7d", "price_change_percentage_7d_in_currency")):
        key = F.col(c).desc_nulls_first() if gainers else F.col(c).asc_nulls_last()
        numbered.append(global_row_number(cands.select("id", c), [key, F.col("id").asc()],
                                          f"rank_{kind}_{horizon}").drop(c))
    return numbered[0].join(numbered[1], "id").select(
        "id", f"rank_{kind}_24h", f"rank_{kind}_7d")


def rank_gainers_view(market: DataFrame, max_rank: int = MAX_RANK) -> DataFrame:
    return _full_numbering(market, True, max_rank)


def rank_losers_view(market: DataFrame, max_rank: int = MAX_RANK) -> DataFrame:
    return _full_numbering(market, False, max_rank)


def rank_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_gainers_view(read_table(spark, data_dir, "market_current"))


def rank_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_losers_view(read_table(spark, data_dir, "market_current"))


RANK_GAINERS_SQL = _NUMBERED_SQL + "SELECT id, g24 AS rank_gainer_24h, g7 AS rank_gainer_7d FROM r"
RANK_LOSERS_SQL = _NUMBERED_SQL + "SELECT id, l24 AS rank_loser_24h, l7 AS rank_loser_7d FROM r"


def top_gainers_view(market: DataFrame, n: int = 5) -> DataFrame:
    perf = top_performers_view(market)
    return (perf.where(F.col("performance_category") == "Top Gainer 24h")
            .orderBy(F.col("change_24h_pct").desc_nulls_first(), F.col("id").asc())
            .limit(n)
            .select("id", "name", "symbol", "current_price", "change_24h_pct",
                    "performance_category"))


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_gainers_view(read_table(spark, data_dir, "market_current"))


TOP_GAINERS_SQL = f"""
WITH p AS ({CRYPTO_TOP_PERFORMERS_SQL})
SELECT id, name, symbol, current_price, change_24h_pct, performance_category
FROM p WHERE performance_category = 'Top Gainer 24h'
ORDER BY change_24h_pct DESC NULLS FIRST, id LIMIT 5
"""


def top_by_market_cap_view(market: DataFrame, n: int = 10) -> DataFrame:
    return (market.orderBy(F.col("market_cap_rank").asc_nulls_last(), F.col("id").asc())
            .limit(n)
            .select("market_cap_rank", "id", "name", "symbol", "current_price",
                    "market_cap"))


def top_by_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_by_market_cap_view(read_table(spark, data_dir, "market_current"))


TOP_BY_MARKET_CAP_SQL = """
SELECT market_cap_rank, id, name, symbol, current_price, market_cap FROM market_current
ORDER BY market_cap_rank ASC NULLS LAST, id LIMIT 10
"""


# ---------------------------------------------------------------- market overview

def latest_global_row(global_stats: DataFrame) -> DataFrame:
    """The newest global row: greatest extracted_at, then updated_at, then load_id."""
    return global_stats.orderBy(
        F.col("extracted_at").desc_nulls_last(), F.col("updated_at").desc_nulls_last(),
        F.col("load_id").desc_nulls_last()).limit(1)


def latest_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_global_row(read_table(spark, data_dir, "global_batches"))


LATEST_GLOBAL_SQL = """
SELECT * FROM global_batches
ORDER BY extracted_at DESC NULLS LAST, updated_at DESC NULLS LAST, load_id DESC NULLS LAST
LIMIT 1
"""


def market_stats(market: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Totals, mean, exact median and breadth of priced coins (per group, if given).

    A group's median is Spark's exact percentile, since groups are single runs. That of the
    whole table comes from ``agg_with_percentile``. Without groups the result is always one
    row, with zero counts and NULL measures when no coin is priced.
    """
    chg = F.col("price_change_percentage_24h")
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("total_coins"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume_24h"),
        round2(F.avg(chg)).alias("avg_price_change_24h"),
        F.count_if(chg > 0).cast("bigint").alias("coins_up"),
        F.count_if(chg < 0).cast("bigint").alias("coins_down"),
        F.max("extracted_at").alias("_max_extracted_at"),
    ]
    p = priced(market)
    if group:
        stats = p.groupBy(*group).agg(*aggs, F.percentile(chg, 0.5).alias("_median"))
    else:
        stats = agg_with_percentile(p, aggs, "price_change_percentage_24h", name="_median")
    return stats.select(
        *(group or []), "total_coins", "total_market_cap", "total_volume_24h",
        "avg_price_change_24h", round2("_median").alias("median_price_change_24h"),
        "coins_up", "coins_down", "_max_extracted_at",
        round2(F.try_divide(F.col("coins_up").cast("double"),
                            F.nullif(F.col("total_coins"), F.lit(0)).cast("double")) * 100)
        .alias("pct_coins_up"))


def market_overview(market: DataFrame, global_stats: DataFrame) -> DataFrame:
    """One row: market_stats beside the latest global figures; none without a global row."""
    stats = market_stats(market)
    g = latest_global_row(global_stats)
    # Both sides hold at most one row, so the cross join is a broadcast nested loop.
    return stats.crossJoin(F.broadcast(g)).select(
        "total_coins", "total_market_cap", "total_volume_24h", "avg_price_change_24h",
        "median_price_change_24h", "coins_up", "coins_down", "pct_coins_up",
        F.col("active_cryptocurrencies").alias("total_active_cryptos"),
        F.col("markets").alias("total_markets"),
        F.col("total_market_cap_usd").alias("global_market_cap"),
        F.col("total_volume_usd").alias("global_volume_24h"),
        round2("market_cap_change_percentage_24h").alias("global_mcap_change_24h"),
        round2("btc_dominance").alias("btc_dominance_pct"),
        round2("eth_dominance").alias("eth_dominance_pct"),
        utc_wall_time("_max_extracted_at").alias("market_data_updated"),
        utc_wall_time("extracted_at").alias("global_stats_updated"),
    )


def crypto_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_overview(read_table(spark, data_dir, "market_current"),
                           read_table(spark, data_dir, "global_batches"))


CRYPTO_MARKET_OVERVIEW_SQL = f"""
WITH s AS (
  SELECT count(*)::BIGINT AS total_coins, sum(market_cap) AS total_market_cap,
    sum(total_volume) AS total_volume_24h,
    {_r2("avg(price_change_percentage_24h)")} AS avg_price_change_24h,
    {_r2("quantile_cont(price_change_percentage_24h, 0.5)")} AS median_price_change_24h,
    count(*) FILTER (WHERE price_change_percentage_24h > 0)::BIGINT AS coins_up,
    count(*) FILTER (WHERE price_change_percentage_24h < 0)::BIGINT AS coins_down,
    max(extracted_at) AS mx
  FROM market_current WHERE current_price IS NOT NULL),
g AS ({LATEST_GLOBAL_SQL})
SELECT total_coins, total_market_cap, total_volume_24h, avg_price_change_24h,
  median_price_change_24h, coins_up, coins_down,
  {_r2("coins_up::DOUBLE / NULLIF(total_coins, 0) * 100")} AS pct_coins_up,
  active_cryptocurrencies AS total_active_cryptos, markets AS total_markets,
  total_market_cap_usd AS global_market_cap, total_volume_usd AS global_volume_24h,
  {_r2("market_cap_change_percentage_24h")} AS global_mcap_change_24h,
  {_r2("btc_dominance")} AS btc_dominance_pct, {_r2("eth_dominance")} AS eth_dominance_pct,
  CAST(mx AT TIME ZONE 'UTC' AS TIMESTAMP) AS market_data_updated,
  CAST(g.extracted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS global_stats_updated
FROM s CROSS JOIN g
"""


def market_headline_view(market: DataFrame, global_stats: DataFrame) -> DataFrame:
    """The overview's totals and dominance alone, which need no median."""
    stats = priced(market).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_coins"),
        F.sum("market_cap").alias("total_market_cap"),
        F.max("extracted_at").alias("_max_extracted_at"))
    return stats.crossJoin(F.broadcast(latest_global_row(global_stats))).select(
        "total_coins", "total_market_cap", round2("btc_dominance").alias("btc_dominance_pct"),
        round2("eth_dominance").alias("eth_dominance_pct"),
        utc_wall_time("_max_extracted_at").alias("market_data_updated"))


def market_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_headline_view(read_table(spark, data_dir, "market_current"),
                                read_table(spark, data_dir, "global_batches"))


MARKET_HEADLINE_SQL = f"""
SELECT total_coins, total_market_cap, btc_dominance_pct, eth_dominance_pct, market_data_updated
FROM ({CRYPTO_MARKET_OVERVIEW_SQL})
"""


# ---------------------------------------------------------------- trending summary

def current_trending(trending_batches: DataFrame) -> DataFrame:
    """The newest trending list: the run whose latest row is latest (ties: greater
    load_id), verbatim repeats once, without load_id."""
    runs = trending_batches.groupBy("load_id").agg(F.max("extracted_at").alias("_mx"))
    newest = runs.orderBy(F.col("_mx").desc(), F.col("load_id").desc()).limit(1)
    # One run id: a broadcast semi-join keeps only that run's rows at the scan side.
    rows = trending_batches.join(F.broadcast(newest.select("load_id")), "load_id",
                                 "left_semi")
    return rows.drop("load_id").dropDuplicates()


def trending_summary(trending: DataFrame, market: DataFrame) -> DataFrame:
    """The trending list with the stored figures of coins matched exactly by id.

    The list holds at most a few dozen rows, so it is broadcast: first to cut the market
    table down to listed ids (a semi-join), then the list keeps every entry in a left
    join against that small remainder.
    """
    t = F.broadcast(trending)
    listed = market.join(t.select("id").where(F.col("id").isNotNull()).distinct(), "id",
                         "left_semi")
    m = listed.select(
        "id", "current_price", "market_cap", "total_volume", "price_change_percentage_24h",
        F.col("price_change_percentage_7d_in_currency").alias("price_change_percentage_7d"),
        F.col("last_updated").alias("market_data_updated"))
    joined = trending.join(m, "id", "left")
    return joined.orderBy(F.col("rank").asc_nulls_last(), F.col("id").asc()).select(
        F.col("rank").alias("trending_rank"), "id", "name", "symbol", "market_cap_rank",
        "price_btc", F.col("score").alias("trending_score"), "current_price",
        "market_cap", "total_volume", "price_change_percentage_24h",
        "price_change_percentage_7d",
        utc_wall_time("extracted_at").alias("trending_extracted_at"),
        "market_data_updated")


def crypto_trending_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_summary(current_trending(read_table(spark, data_dir, "trending_batches")),
                            read_table(spark, data_dir, "market_current"))


CURRENT_TRENDING_SQL = """
SELECT DISTINCT rank, id, coin_id, name, symbol, market_cap_rank, thumb, small, large, slug,
       price_btc, score, extracted_at
FROM trending_batches
WHERE load_id = (SELECT load_id FROM trending_batches GROUP BY load_id
                 ORDER BY max(extracted_at) DESC, load_id DESC LIMIT 1)
"""

CRYPTO_TRENDING_SUMMARY_SQL = f"""
WITH t AS ({CURRENT_TRENDING_SQL})
SELECT t.rank AS trending_rank, t.id, t.name, t.symbol, t.market_cap_rank, t.price_btc,
  t.score AS trending_score, m.current_price, m.market_cap, m.total_volume,
  m.price_change_percentage_24h, m.price_change_percentage_7d_in_currency AS price_change_percentage_7d,
  CAST(t.extracted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS trending_extracted_at,
  m.last_updated AS market_data_updated
FROM t LEFT JOIN market_current m ON t.id = m.id
ORDER BY trending_rank, t.id
"""


# ---------------------------------------------------------------- publication

def view_frames(market: DataFrame, trending: DataFrame,
                global_stats: DataFrame) -> dict[str, DataFrame]:
    """The five views over already-loaded tables, by name, in publication order."""
    return {
        "crypto_market_summary": market_summary(market),
        "crypto_price_changes": price_changes(market),
        "crypto_top_performers": top_performers_view(market),
        "crypto_market_overview": market_overview(market, global_stats),
        "crypto_trending_summary": trending_summary(trending, market),
    }


def stored_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(market_data, trending_coins, global_stats) as held in a data folder's tables."""
    market = read_table(spark, data_dir, "market_current")
    trending = current_trending(read_table(spark, data_dir, "trending_batches"))
    global_stats = read_table(spark, data_dir, "global_batches").dropDuplicates()
    return market, trending, global_stats
