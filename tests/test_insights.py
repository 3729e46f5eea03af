"""Audits, signals and stored overviews, compared with SQL and with plain counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coinlens.operators.snapshot import run_snapshot
from coinlens.plans import insights
from coinlens.plans.insights import RunFigures, overview_rollup
from coinlens.session import new_workspace
from coinlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (insights.audit_market_rows, insights.AUDIT_MARKET_ROWS_SQL),
    (insights.trend_signal_returns, insights.TREND_SIGNAL_RETURNS_SQL),
    (lambda s, d: overview_rollup(s, d).drop("median_price_change_24h"), insights.OVERVIEW_ROLLUP_SQL),
], ids=["audit_market_rows", "trend_signal_returns", "overview_rollup"])
def test_matches_duckdb_sql(spark, scale, query, sql):
    assert_same(query(spark, data_dir(scale)), duck(data_dir(scale)), sql, False)


def test_late_and_repeated_runs(spark):
    batches = read_table(spark, data_dir("odd"), "market_batches")
    runs = [r[0] for r in batches.select("load_id").distinct().orderBy("load_id").collect()]
    figures = RunFigures(spark, new_workspace(spark, "test_rollup"))
    figures.add(batches.where(F.col("load_id") != runs[3]))
    figures.add(batches.where(F.col("load_id") == runs[3]))
    figures.add(batches.where(F.col("load_id").isin(runs[:5])))
    found = {(r["span_hours"], r["span_start"]): r for r in figures.spans().collect()}
    whole = {(r["span_hours"], r["span_start"]): r
             for r in overview_rollup(spark, data_dir("odd")).collect()}
    assert {k: r["coin_rows"] for k, r in found.items()} == {k: r["coin_rows"] for k, r in whole.items()}
    changes = run_snapshot(batches).where("current_price is not null").select(
        F.date_trunc("day", F.min("extracted_at").over(insights.Window.partitionBy("load_id"))).alias("day"),
        F.col("price_change_percentage_24h").alias("change")).where("change is not null").collect()
    for (hours, start), row in found.items():
        own = [r["change"] for r in changes if r["day"] == start]
        if hours == 24 and own:
            median = row["median_price_change_24h"]
            assert sum(c < median for c in own) <= 0.51 * len(own)
            assert sum(c > median for c in own) <= 0.51 * len(own)
