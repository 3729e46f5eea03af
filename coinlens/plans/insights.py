"""Checks of the staged rows against themselves, what signals foretell, and stored overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.functions import trend_signal
from coinlens.operators.dedupe import distinct_projection
from coinlens.operators.manifest import TableVersions
from coinlens.operators.snapshot import run_snapshot
from coinlens.plans.runs import SNAPSHOT_SQL
from coinlens.plans.views import TREND_SQL
from coinlens.session import new_workspace
from coinlens.sources.tables import read_table

# ---------------------------------------------------------------- contradictions

# What breaks each rule. Comparisons with a missing figure break none.
RULES = {
    "day_range": "current_price < low_24h OR current_price > high_24h",
    "all_time_range": "current_price < atl OR current_price > ath",
    "market_cap": "abs(market_cap - current_price * circulating_supply) "
                  "> 0.01 * (current_price * circulating_supply)",
    "supply": "circulating_supply > total_supply OR total_supply > max_supply",
}


def contradictions(batches: DataFrame) -> DataFrame:
    """Distinct rows whose own figures contradict each other, with the rules they break."""
    place = ["load_id", "page", "position", "id", "extracted_at"]
    figures = ["current_price", "low_24h", "high_24h", "atl", "ath", "market_cap",
               "circulating_supply", "total_supply", "max_supply"]
    broken = F.array_compact(F.array(*[F.when(F.expr(rule), name) for name, rule in RULES.items()]))
    # Only rows that break a rule are compared whole.
    suspects = batches.where(" OR ".join(f"({rule})" for rule in RULES.values()))
    return distinct_projection(suspects, [*place, *figures]).select(
        *place, broken.alias("broken_rules"))


def audit_market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return contradictions(read_table(spark, data_dir, "market_batches"))


AUDIT_MARKET_ROWS_SQL = f"""
SELECT load_id, page, position, id, extracted_at, list_filter([{", ".join(
    f"CASE WHEN {rule} THEN '{name}' END" for name, rule in RULES.items())}],
    lambda x: x IS NOT NULL) AS broken_rules
FROM (SELECT DISTINCT * FROM market_batches) WHERE len(broken_rules) > 0
"""


# ---------------------------------------------------------------- signals

def signal_returns(batches: DataFrame, minutes: int = 60) -> DataFrame:
    """Per trend signal, how far coins had moved ``minutes`` later, alone and against the market.

    A coin has one row per run, so its group grows with the number of runs alone.
    """
    times = batches.groupBy("load_id").agg(F.min("extracted_at").alias("began"))
    minute = F.floor(F.unix_timestamp("began") / 60)
    rows = run_snapshot(batches).where("current_price > 0").join(times, "load_id").select(
        "load_id", "id", "current_price", trend_signal().alias("trend_signal"),
        minute.alias("minute"))
    # From the newest run on, what lies far enough ahead is a frame that only grows.
    later = Window.partitionBy("id").orderBy(F.desc("minute")).rangeBetween(
        Window.unboundedPreceding, -minutes)
    leaving = F.min(F.struct("minute", "load_id", "current_price")).over(later)
    moves = rows.withColumn("exit", leaving).where("exit is not null").withColumn(
        "return", (F.col("exit.current_price") / F.col("current_price") - 1) * 100)
    market = moves.groupBy("load_id").agg(F.avg("return").alias("market"))
    return moves.join(market, "load_id").groupBy("trend_signal").agg(
        F.count(F.lit(1)).alias("entries"), F.avg("return").alias("mean_return_pct"),
        F.avg(F.col("return") - F.col("market")).alias("mean_excess_pct"),
        (F.avg((F.col("return") > 0).cast("double")) * 100).alias("pct_risen"))


def trend_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_returns(read_table(spark, data_dir, "market_batches"))


TREND_SIGNAL_RETURNS_SQL = SNAPSHOT_SQL + f""",
t AS (SELECT load_id, date_trunc('minute', min(extracted_at)) AS began FROM market_batches GROUP BY load_id),
s AS (SELECT load_id, id, current_price, began, {TREND_SQL} AS trend_signal
      FROM snap JOIN t USING (load_id) WHERE current_price > 0),
m AS (SELECT a.load_id, a.id, a.trend_signal,
        (arg_min(b.current_price, (b.began, b.load_id)) / any_value(a.current_price) - 1) * 100 AS ret
      FROM s a JOIN s b ON a.id = b.id AND b.began >= a.began + INTERVAL 60 MINUTE
      GROUP BY a.load_id, a.id, a.trend_signal),
x AS (SELECT *, ret - avg(ret) OVER (PARTITION BY load_id) AS excess FROM m)
SELECT trend_signal, count(*)::BIGINT AS entries, avg(ret) AS mean_return_pct,
  avg(excess) AS mean_excess_pct, avg((ret > 0)::INT::DOUBLE) * 100 AS pct_risen
FROM x GROUP BY trend_signal
"""


# ---------------------------------------------------------------- stored overviews

SPANS = (1, 6, 24)
_SKETCH_SIZE = 1000  # ranks are off by about 0.3 percent


class RunFigures(TableVersions):
    """One stored row of sums and a quantile sketch per run, from which any span is put together.

    A run that is delivered again changes nothing, one of which more rows arrive is replaced.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {"figures": "load_id"}, "rows")

    def add(self, batches: DataFrame) -> None:
        """Store the figures of the runs in ``batches``, which hold all rows of each."""
        change = "price_change_percentage_24h"
        runs = batches.dropDuplicates().groupBy("load_id").agg(
            F.count(F.lit(1)).alias("rows"), F.min("extracted_at").alias("run_time"))
        figures = run_snapshot(batches).where("current_price is not null").groupBy("load_id").agg(
            F.count(F.lit(1)).alias("coin_rows"), F.sum("market_cap").alias("cap_sum"),
            F.count("market_cap").alias("caps"), F.sum(change).alias("change_sum"),
            F.count(change).alias("changes"), F.count_if(F.col(change) > 0).alias("coins_up"),
            F.kll_sketch_agg_double(change, F.lit(_SKETCH_SIZE)).alias("sketch"))
        rows = runs.join(figures, "load_id", "left")
        before = self.manifest()
        self.commit(before, {"figures": self.upserted("figures", rows, before)})

    def spans(self, hours: tuple[int, ...] = SPANS) -> DataFrame:
        """The overview of every span of the given lengths, counted from midnight UTC."""
        length = F.explode(F.array(*[F.lit(h).cast("bigint") for h in hours]))
        rows = self.read("figures").select("*", length.alias("span_hours"))
        seconds = F.col("span_hours") * 3600
        start = F.timestamp_seconds(F.floor(F.unix_timestamp("run_time") / seconds) * seconds)
        spans = rows.groupBy("span_hours", start.alias("span_start")).agg(
            F.count(F.lit(1)).alias("runs"), F.coalesce(F.sum("coin_rows"), F.lit(0)).alias("coin_rows"),
            *[F.sum(c).alias(c) for c in ("cap_sum", "caps", "change_sum", "changes", "coins_up")],
            F.kll_merge_agg_double("sketch").alias("sketch"))
        median = F.when(F.col("changes") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
        return spans.select(
            "span_hours", "span_start", "runs", "coin_rows",
            F.try_divide("cap_sum", "caps").alias("avg_market_cap"),
            F.try_divide("change_sum", "changes").alias("avg_price_change_24h"),
            (F.try_divide("coins_up", "coin_rows") * 100).alias("pct_coins_up"),
            median.alias("median_price_change_24h"))


def overview_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    figures = RunFigures(spark, new_workspace(spark, "overview_rollup"))
    figures.add(read_table(spark, data_dir, "market_batches"))
    return figures.spans()


OVERVIEW_ROLLUP_SQL = SNAPSHOT_SQL + """,
t AS (SELECT load_id, min(extracted_at) AS began FROM market_batches GROUP BY load_id),
h AS (SELECT load_id, n AS span_hours,
        to_timestamp(floor(epoch(began) / (n * 3600)) * n * 3600) AS span_start
      FROM t, (SELECT unnest([1, 6, 24])::BIGINT AS n)),
p AS (SELECT * FROM snap WHERE current_price IS NOT NULL)
SELECT span_hours, span_start, count(DISTINCT h.load_id)::BIGINT AS runs, count(id)::BIGINT AS coin_rows,
  avg(market_cap) AS avg_market_cap, avg(price_change_percentage_24h) AS avg_price_change_24h,
  100.0 * count(*) FILTER (WHERE price_change_percentage_24h > 0) / nullif(count(id), 0) AS pct_coins_up
FROM h LEFT JOIN p ON h.load_id = p.load_id GROUP BY span_hours, span_start
"""
