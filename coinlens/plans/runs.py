"""Per-run analytics over the staged ranked-list rows.

A run's snapshot is its view of the coin list: per (load_id, id) the row last by
(extracted_at, page, position), NULL ids dropped and verbatim repeats collapsed. Every
query here groups by run, so the work spreads over runs, and groups stay as small as one
run's coin list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.functions import market_tier, price_movement, round2, trend_signal
from coinlens.functions.time import ISO8601_PATTERN, parse_iso8601
from coinlens.operators.sequence import with_previous
from coinlens.operators.snapshot import run_snapshot
from coinlens.operators.topk import top_performers_by_group
from coinlens.plans.views import MAX_RANK, ROUND2_SQL, market_stats, priced
from coinlens.schemas import BATCH_COLUMNS
from coinlens.sources.tables import read_table

QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]

# Exact ties on (extracted_at, page, position) go to the greatest remaining values,
# non-NULL above NULL, column by column, as the Spark struct ordering does.
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in BATCH_COLUMNS
                       if c not in ("load_id", "id", "extracted_at", "page", "position"))

SNAPSHOT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM market_batches WHERE id IS NOT NULL),
snap AS (SELECT * FROM d QUALIFY row_number() OVER (
  PARTITION BY load_id, id ORDER BY extracted_at DESC, page DESC, position DESC,
  {_TIE_BREAK}) = 1)
"""

def _r2(x: str) -> str:
    return ROUND2_SQL.format(x=x)


def _snap(batches: DataFrame, snapshot: DataFrame | None) -> DataFrame:
    return run_snapshot(batches) if snapshot is None else snapshot


def snapshot_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run snapshot of a data folder's staged rows."""
    return run_snapshot(read_table(spark, data_dir, "market_batches"))


# ---------------------------------------------------------------- overview per run

def overview_per_run_view(batches: DataFrame, global_batches: DataFrame,
                          snapshot: DataFrame | None = None) -> DataFrame:
    snap = _snap(batches, snapshot)
    runs = batches.groupBy("load_id").agg(F.min("extracted_at").alias("run_time"))
    stats = market_stats(snap, ["load_id"]).drop("_max_extracted_at")
    glob = global_batches.dropDuplicates().select(
        "load_id", F.col("total_market_cap_usd").alias("global_market_cap"),
        round2("btc_dominance").alias("btc_dominance_pct"))
    out = runs.join(stats, "load_id", "left").join(glob, "load_id", "left")
    return out.select(
        "load_id", "run_time",
        F.coalesce("total_coins", F.lit(0)).cast("bigint").alias("total_coins"),
        "total_market_cap", "total_volume_24h", "avg_price_change_24h",
        "median_price_change_24h",
        F.coalesce("coins_up", F.lit(0)).cast("bigint").alias("coins_up"),
        F.coalesce("coins_down", F.lit(0)).cast("bigint").alias("coins_down"),
        "pct_coins_up", "global_market_cap", "btc_dominance_pct")


def overview_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview_per_run_view(read_table(spark, data_dir, "market_batches"),
                                 read_table(spark, data_dir, "global_batches"),
                                 snapshot=snapshot_of(spark, data_dir))


OVERVIEW_PER_RUN_SQL = SNAPSHOT_SQL + f""",
runs AS (SELECT load_id, min(extracted_at) AS run_time FROM market_batches GROUP BY load_id),
s AS (SELECT load_id, count(*) AS n, sum(market_cap) AS cap, sum(total_volume) AS vol,
        avg(price_change_percentage_24h) AS av,
        quantile_cont(price_change_percentage_24h, 0.5) AS med,
        count(*) FILTER (WHERE price_change_percentage_24h > 0) AS up,
        count(*) FILTER (WHERE price_change_percentage_24h < 0) AS down
      FROM snap WHERE current_price IS NOT NULL GROUP BY load_id),
g AS (SELECT DISTINCT * FROM global_batches)
SELECT runs.load_id, run_time, coalesce(n, 0)::BIGINT AS total_coins, cap AS total_market_cap,
  vol AS total_volume_24h, {_r2("av")} AS avg_price_change_24h,
  {_r2("med")} AS median_price_change_24h, coalesce(up, 0)::BIGINT AS coins_up,
  coalesce(down, 0)::BIGINT AS coins_down,
  {_r2("up::DOUBLE / NULLIF(n, 0) * 100")} AS pct_coins_up,
  g.total_market_cap_usd AS global_market_cap, {_r2("g.btc_dominance")} AS btc_dominance_pct
FROM runs LEFT JOIN s ON runs.load_id = s.load_id LEFT JOIN g ON runs.load_id = g.load_id
"""


# ---------------------------------------------------------------- tier and movement counts

def tier_counts_per_run_view(batches: DataFrame,
                             snapshot: DataFrame | None = None) -> DataFrame:
    snap = priced(_snap(batches, snapshot))
    return (snap.groupBy("load_id", market_tier().alias("market_tier"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("coins"),
                 F.sum("market_cap").alias("total_market_cap")))


def tier_counts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_counts_per_run_view(read_table(spark, data_dir, "market_batches"),
                                    snapshot=snapshot_of(spark, data_dir))


TIER_COUNTS_PER_RUN_SQL = SNAPSHOT_SQL + """
SELECT load_id, CASE WHEN market_cap_rank <= 10 THEN 'Top 10' WHEN market_cap_rank <= 50 THEN 'Top 50'
    WHEN market_cap_rank <= 100 THEN 'Top 100' ELSE 'Other' END AS market_tier,
  count(*)::BIGINT AS coins, sum(market_cap) AS total_market_cap
FROM snap WHERE current_price IS NOT NULL GROUP BY ALL
"""


def movement_counts_per_run_view(batches: DataFrame,
                                 snapshot: DataFrame | None = None) -> DataFrame:
    snap = priced(_snap(batches, snapshot))
    return (snap.groupBy("load_id", price_movement().alias("price_movement_24h"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("coins")))


def movement_counts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement_counts_per_run_view(read_table(spark, data_dir, "market_batches"),
                                        snapshot=snapshot_of(spark, data_dir))


MOVEMENT_COUNTS_PER_RUN_SQL = SNAPSHOT_SQL + """
SELECT load_id, CASE WHEN p > 10 THEN 'Strong Gain' WHEN p > 5 THEN 'Moderate Gain'
    WHEN p > 0 THEN 'Slight Gain' WHEN p > -5 THEN 'Slight Loss'
    WHEN p > -10 THEN 'Moderate Loss' ELSE 'Strong Loss' END AS price_movement_24h,
  count(*)::BIGINT AS coins
FROM (SELECT load_id, price_change_percentage_24h AS p FROM snap WHERE current_price IS NOT NULL)
GROUP BY ALL
"""


# ---------------------------------------------------------------- coverage of global cap

def coverage_vs_global_view(batches: DataFrame, global_batches: DataFrame,
                            snapshot: DataFrame | None = None) -> DataFrame:
    snap = _snap(batches, snapshot).groupBy("load_id").agg(
        F.sum("market_cap").alias("snapshot_market_cap"))
    glob = global_batches.dropDuplicates().select(
        "load_id", F.col("total_market_cap_usd").alias("global_market_cap"))
    out = snap.join(glob, "load_id")
    return out.withColumn(
        "coverage_pct",
        F.try_divide(F.col("snapshot_market_cap"),
                     F.nullif(F.col("global_market_cap"), F.lit(0.0))) * 100)


def coverage_vs_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_vs_global_view(read_table(spark, data_dir, "market_batches"),
                                   read_table(spark, data_dir, "global_batches"),
                                   snapshot=snapshot_of(spark, data_dir))


COVERAGE_VS_GLOBAL_SQL = SNAPSHOT_SQL + """,
s AS (SELECT load_id, sum(market_cap) AS snapshot_market_cap FROM snap GROUP BY load_id),
g AS (SELECT DISTINCT load_id, total_market_cap_usd FROM global_batches)
SELECT s.load_id, snapshot_market_cap, total_market_cap_usd AS global_market_cap,
  snapshot_market_cap / NULLIF(total_market_cap_usd, 0) * 100 AS coverage_pct
FROM s JOIN g ON s.load_id = g.load_id
"""


# ---------------------------------------------------------------- first-page universe

def market_universe_view(batches: DataFrame, n: int = MAX_RANK,
                         snapshot: DataFrame | None = None) -> DataFrame:
    """Per run, the ``n`` largest coins by market cap, as the feed's first page lists them.

    A window partitioned by run sorts one run's coin list at a time.
    """
    snap = _snap(batches, snapshot)
    w = Window.partitionBy("load_id").orderBy(F.col("market_cap").desc_nulls_last(),
                                              F.col("id").asc())
    return (snap.select("load_id", "id", "market_cap", "market_cap_rank")
            .withColumn("cap_position", F.row_number().over(w).cast("bigint"))
            .where(F.col("cap_position") <= n)
            .select("load_id", "id", "cap_position", "market_cap", "market_cap_rank"))


def market_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_universe_view(read_table(spark, data_dir, "market_batches"),
                                snapshot=snapshot_of(spark, data_dir))


MARKET_UNIVERSE_SQL = SNAPSHOT_SQL + """
SELECT * FROM (SELECT load_id, id, row_number() OVER (PARTITION BY load_id
    ORDER BY market_cap DESC NULLS LAST, id)::BIGINT AS cap_position, market_cap, market_cap_rank
  FROM snap) WHERE cap_position <= 250
"""


# ---------------------------------------------------------------- top performers per run

def top_performers_per_run_view(batches: DataFrame, top_n: int = 10,
                                max_rank: int = MAX_RANK,
                                snapshot: DataFrame | None = None) -> DataFrame:
    cands = priced(_snap(batches, snapshot)).where(F.col("market_cap_rank") <= max_rank)
    picked = top_performers_by_group(cands.select(
        "load_id", "id", "price_change_percentage_24h",
        "price_change_percentage_7d_in_currency"), "load_id", top_n)
    return picked.select("load_id", "id", "performance_category", "category_rank")


def top_performers_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_performers_per_run_view(read_table(spark, data_dir, "market_batches"),
                                       snapshot=snapshot_of(spark, data_dir))


TOP_PERFORMERS_PER_RUN_SQL = SNAPSHOT_SQL + """,
c AS (SELECT * FROM snap WHERE current_price IS NOT NULL AND market_cap_rank <= 250),
r AS (SELECT load_id, id,
  row_number() OVER (PARTITION BY load_id ORDER BY price_change_percentage_24h DESC NULLS FIRST, id) AS g24,
  row_number() OVER (PARTITION BY load_id ORDER BY price_change_percentage_24h ASC NULLS LAST, id) AS l24,
  row_number() OVER (PARTITION BY load_id ORDER BY price_change_percentage_7d_in_currency DESC NULLS FIRST, id) AS g7,
  row_number() OVER (PARTITION BY load_id ORDER BY price_change_percentage_7d_in_currency ASC NULLS LAST, id) AS l7
  FROM c)
SELECT load_id, id,
  CASE WHEN g24 <= 10 THEN 'Top Gainer 24h' WHEN l24 <= 10 THEN 'Top Loser 24h'
       WHEN g7 <= 10 THEN 'Top Gainer 7d' ELSE 'Top Loser 7d' END AS performance_category,
  (CASE WHEN g24 <= 10 THEN g24 WHEN l24 <= 10 THEN l24 WHEN g7 <= 10 THEN g7 ELSE l7 END)::BIGINT
    AS category_rank
FROM r WHERE least(g24, l24, g7, l7) <= 10
"""


def gainer_persistence_view(batches: DataFrame,
                            snapshot: DataFrame | None = None) -> DataFrame:
    per_run = top_performers_per_run_view(batches, snapshot=snapshot)
    return per_run.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs_listed"),
        F.count_if(F.col("performance_category") == "Top Gainer 24h").cast("bigint")
        .alias("runs_top_gainer_24h"))


def gainer_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return gainer_persistence_view(read_table(spark, data_dir, "market_batches"),
                                   snapshot=snapshot_of(spark, data_dir))


GAINER_PERSISTENCE_SQL = f"""
SELECT id, count(*)::BIGINT AS runs_listed,
  count(*) FILTER (WHERE performance_category = 'Top Gainer 24h')::BIGINT AS runs_top_gainer_24h
FROM ({TOP_PERFORMERS_PER_RUN_SQL}) GROUP BY id
"""


# ---------------------------------------------------------------- approximate quantiles

def approx_change_quantiles_view(batches: DataFrame, accuracy: int = 10000,
                                 snapshot: DataFrame | None = None) -> DataFrame:
    """Per run, approximate 5/25/50/75/95th percentiles of the 24h change.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges sketches across
    tasks; its rank error is at most count / accuracy.
    """
    snap = priced(_snap(batches, snapshot)).where(
        F.col("price_change_percentage_24h").isNotNull())
    q = snap.groupBy("load_id").agg(F.percentile_approx(
        "price_change_percentage_24h", QUANTILES, accuracy).alias("_q"))
    names = ["p05", "p25", "p50", "p75", "p95"]
    return q.select("load_id", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_change_quantiles_view(read_table(spark, data_dir, "market_batches"),
                                        snapshot=snapshot_of(spark, data_dir))


# ---------------------------------------------------------------- rank and trend sequences

def _hour(c: str):
    return F.date_trunc("hour", F.col(c))


def rank_changes_view(batches: DataFrame,
                      snapshot: DataFrame | None = None) -> DataFrame:
    """Per coin and run, the rank change since the coin's previous ranked appearance."""
    snap = _snap(batches, snapshot).where(F.col("market_cap_rank").isNotNull()).select(
        "id", "load_id", "extracted_at", "market_cap_rank")
    seq = with_previous(snap, ["id"], ["extracted_at", "load_id"],
                        ["load_id", "market_cap_rank"], _hour("extracted_at"))
    return (seq.where(F.col("prev_load_id").isNotNull())
            .select("id", "load_id", "prev_load_id", "market_cap_rank",
                    F.col("prev_market_cap_rank").alias("prev_rank"),
                    (F.col("market_cap_rank") - F.col("prev_market_cap_rank"))
                    .alias("rank_delta")))


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_changes_view(read_table(spark, data_dir, "market_batches"),
                             snapshot=snapshot_of(spark, data_dir))


RANK_CHANGES_SQL = SNAPSHOT_SQL + """
SELECT * FROM (SELECT id, load_id,
    lag(load_id) OVER w AS prev_load_id, market_cap_rank, lag(market_cap_rank) OVER w AS prev_rank,
    market_cap_rank - lag(market_cap_rank) OVER w AS rank_delta
  FROM snap WHERE market_cap_rank IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY extracted_at, load_id))
WHERE prev_load_id IS NOT NULL
"""


def trend_signal_changes_view(batches: DataFrame,
                              snapshot: DataFrame | None = None) -> DataFrame:
    """Per coin, how often its trend signal flipped between consecutive priced runs."""
    snap = priced(_snap(batches, snapshot)).select(
        "id", "load_id", "extracted_at", trend_signal().alias("signal"))
    seq = with_previous(snap, ["id"], ["extracted_at", "load_id"], ["signal"],
                        _hour("extracted_at"))
    return seq.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("appearances"),
        F.count_if(F.col("prev_signal").isNotNull()
                   & (F.col("prev_signal") != F.col("signal"))).cast("bigint")
        .alias("changes"),
        F.max(F.struct("extracted_at", "load_id", "signal"))["signal"].alias("last_signal"))


def trend_signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_signal_changes_view(read_table(spark, data_dir, "market_batches"),
                                     snapshot=snapshot_of(spark, data_dir))


TREND_SIGNAL_CHANGES_SQL = SNAPSHOT_SQL + """,
s AS (SELECT id, load_id, extracted_at,
  CASE WHEN price_change_percentage_1h_in_currency > 0 AND price_change_percentage_24h > 0
         AND price_change_percentage_7d_in_currency > 0 THEN 'Bullish'
       WHEN price_change_percentage_1h_in_currency < 0 AND price_change_percentage_24h < 0
         AND price_change_percentage_7d_in_currency < 0 THEN 'Bearish' ELSE 'Mixed' END AS sig
  FROM snap WHERE current_price IS NOT NULL),
l AS (SELECT *, lag(sig) OVER (PARTITION BY id ORDER BY extracted_at, load_id) AS prev FROM s)
SELECT id, count(*)::BIGINT AS appearances,
  count(*) FILTER (WHERE prev IS NOT NULL AND prev <> sig)::BIGINT AS changes,
  arg_max(sig, (extracted_at, load_id)) AS last_signal
FROM l GROUP BY id
"""


# ---------------------------------------------------------------- concentration and spikes

def market_dominance_per_run_view(batches: DataFrame,
                                  snapshot: DataFrame | None = None) -> DataFrame:
    """Per run, the share of the snapshot's market cap held by its 1, 10 and 100 largest
    coins (percent; NULL when the run has no cap).

    The top-100 selection is a row_number filter per run, which Spark turns into a
    per-partition group limit before the shuffle.
    """
    snap = _snap(batches, snapshot)
    totals = snap.groupBy("load_id").agg(
        F.min("extracted_at").alias("run_time"),
        F.sum("market_cap").alias("total_market_cap"))
    w = Window.partitionBy("load_id").orderBy(F.col("market_cap").desc_nulls_last(),
                                              F.col("id").asc())
    top = (snap.select("load_id", "id", "market_cap")
           .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 100)
           .groupBy("load_id").agg(*[
               F.sum(F.when(F.col("_n") <= k, F.col("market_cap"))).alias(f"_top{k}")
               for k in (1, 10, 100)]))
    out = totals.join(top, "load_id", "left")
    share = {k: F.try_divide(F.col(f"_top{k}"), F.nullif(F.col("total_market_cap"),
                                                         F.lit(0.0))) * 100
             for k in (1, 10, 100)}
    return out.select("load_id", "run_time", "total_market_cap",
                      share[1].alias("top1_share_pct"), share[10].alias("top10_share_pct"),
                      share[100].alias("top100_share_pct"))


def market_dominance_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_dominance_per_run_view(read_table(spark, data_dir, "market_batches"),
                                         snapshot=snapshot_of(spark, data_dir))


MARKET_DOMINANCE_PER_RUN_SQL = SNAPSHOT_SQL + """,
t AS (SELECT load_id, min(extracted_at) AS run_time, sum(market_cap) AS total_market_cap
      FROM snap GROUP BY load_id),
r AS (SELECT load_id, market_cap, row_number() OVER (PARTITION BY load_id
        ORDER BY market_cap DESC NULLS LAST, id) AS n FROM snap),
k AS (SELECT load_id, sum(market_cap) FILTER (WHERE n <= 1) AS t1,
        sum(market_cap) FILTER (WHERE n <= 10) AS t10,
        sum(market_cap) FILTER (WHERE n <= 100) AS t100 FROM r GROUP BY load_id)
SELECT t.load_id, run_time, total_market_cap,
  t1 / NULLIF(total_market_cap, 0) * 100 AS top1_share_pct,
  t10 / NULLIF(total_market_cap, 0) * 100 AS top10_share_pct,
  t100 / NULLIF(total_market_cap, 0) * 100 AS top100_share_pct
FROM t LEFT JOIN k ON t.load_id = k.load_id
"""

SPIKE_FACTOR = 3.0


def volume_spikes_view(batches: DataFrame, factor: float = SPIKE_FACTOR,
                       snapshot: DataFrame | None = None) -> DataFrame:
    """Per coin and run, 24h volume against the coin's previous snapshot appearance;
    rows whose volume grew at least ``factor`` times are spikes."""
    snap = _snap(batches, snapshot).where(F.col("total_volume").isNotNull()).select(
        "id", "load_id", "extracted_at", "total_volume")
    seq = with_previous(snap, ["id"], ["extracted_at", "load_id"],
                        ["load_id", "total_volume"], _hour("extracted_at"))
    ratio = F.try_divide(F.col("total_volume"),
                         F.nullif(F.col("prev_total_volume"), F.lit(0.0)))
    return (seq.where(F.col("prev_load_id").isNotNull())
            .select("id", "load_id", "prev_load_id", "total_volume",
                    F.col("prev_total_volume"), ratio.alias("volume_ratio"))
            .where(F.col("volume_ratio") >= factor))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_spikes_view(read_table(spark, data_dir, "market_batches"),
                              snapshot=snapshot_of(spark, data_dir))


VOLUME_SPIKES_SQL = SNAPSHOT_SQL + """
SELECT * FROM (SELECT id, load_id, lag(load_id) OVER w AS prev_load_id, total_volume,
    lag(total_volume) OVER w AS prev_total_volume,
    total_volume / NULLIF(lag(total_volume) OVER w, 0) AS volume_ratio
  FROM snap WHERE total_volume IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY extracted_at, load_id))
WHERE prev_load_id IS NOT NULL AND volume_ratio >= 3.0
"""


# ---------------------------------------------------------------- feed latency

def run_latency_report_view(batches: DataFrame, global_batches: DataFrame,
                            snapshot: DataFrame | None = None) -> DataFrame:
    """Per run, how stale the feed was when read.

    Over the run's snapshot rows whose last_updated parses: the median and greatest
    seconds between last_updated and the read time, how many were over an hour old, and
    how many were stamped after they were read. global_lag_s is the run's global row's
    read time (whole seconds, truncated) minus its source time (updated_at), NULL
    without a global row.
    """
    snap = _snap(batches, snapshot).select(
        "load_id", "extracted_at", parse_iso8601("last_updated").alias("_lu"))
    age = snap.where(F.col("_lu").isNotNull()).withColumn(
        "_age", (F.unix_micros("extracted_at") - F.unix_micros("_lu")) / 1e6)
    stats = age.groupBy("load_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("stamped_coins"),
        F.percentile("_age", 0.5).alias("median_staleness_s"),
        F.max("_age").alias("max_staleness_s"),
        F.count_if(F.col("_age") > 3600).cast("bigint").alias("over_hour_coins"),
        F.count_if(F.col("_age") < 0).cast("bigint").alias("future_stamped_coins"))
    glob = global_batches.dropDuplicates().select(
        "load_id", (F.unix_seconds("extracted_at") - F.col("updated_at")).alias("global_lag_s"))
    runs = batches.select("load_id").distinct()
    out = runs.join(stats, "load_id", "left").join(glob, "load_id", "left")
    return out.select(
        "load_id", F.coalesce("stamped_coins", F.lit(0)).cast("bigint").alias("stamped_coins"),
        "median_staleness_s", "max_staleness_s",
        F.coalesce("over_hour_coins", F.lit(0)).cast("bigint").alias("over_hour_coins"),
        F.coalesce("future_stamped_coins", F.lit(0)).cast("bigint")
        .alias("future_stamped_coins"),
        "global_lag_s")


def run_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_latency_report_view(read_table(spark, data_dir, "market_batches"),
                                   read_table(spark, data_dir, "global_batches"),
                                   snapshot=snapshot_of(spark, data_dir))


RUN_LATENCY_REPORT_SQL = SNAPSHOT_SQL + f""",
a AS (SELECT load_id, (epoch_us(extracted_at) - epoch_us(lu)) / 1e6 AS age
      FROM (SELECT load_id, extracted_at,
              CASE WHEN regexp_matches(last_updated, '{ISO8601_PATTERN}')
                   THEN TRY_CAST(last_updated AS TIMESTAMPTZ) END AS lu FROM snap)
      WHERE lu IS NOT NULL),
s AS (SELECT load_id, count(*) AS n, quantile_cont(age, 0.5) AS med, max(age) AS mx,
        count(*) FILTER (WHERE age > 3600) AS old, count(*) FILTER (WHERE age < 0) AS fut
      FROM a GROUP BY load_id),
g AS (SELECT DISTINCT load_id, CAST(floor(epoch(extracted_at)) AS BIGINT) - updated_at AS lag
      FROM global_batches),
r AS (SELECT DISTINCT load_id FROM market_batches)
SELECT r.load_id, coalesce(n, 0)::BIGINT AS stamped_coins, med AS median_staleness_s,
  mx AS max_staleness_s, coalesce(old, 0)::BIGINT AS over_hour_coins,
  coalesce(fut, 0)::BIGINT AS future_stamped_coins, g.lag AS global_lag_s
FROM r LEFT JOIN s ON r.load_id = s.load_id LEFT JOIN g ON r.load_id = g.load_id
"""
