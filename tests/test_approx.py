"""Sketch-based queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from coinlens.operators.snapshot import run_snapshot
from coinlens.plans.quality import approx_distinct_coins, approx_frequent_ids
from coinlens.plans.runs import approx_change_quantiles
from coinlens.sources.tables import read_table
from tests.conftest import data_dir

QS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def test_quantiles_within_one_percent_of_rank(spark):
    d = data_dir("sf0.01")
    got = {r["load_id"]: r for r in approx_change_quantiles(spark, d).collect()}
    snap = run_snapshot(read_table(spark, d, "market_batches"))
    values: dict[int, list[float]] = {}
    for r in snap.where("current_price IS NOT NULL AND price_change_percentage_24h IS NOT NULL") \
            .select("load_id", "price_change_percentage_24h").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for run, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = max(1, math.floor(0.01 * n))
        for col, q in QS.items():
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[run][col]]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_distinct_per_hour_within_five_percent(spark):
    d = data_dir("sf0.1")
    got = {r["hour"]: r["approx_ids"] for r in approx_distinct_coins(spark, d).collect()}
    exact = {r["hour"]: r["n"] for r in read_table(spark, d, "market_batches")
             .where("id IS NOT NULL")
             .groupBy(F.date_trunc("hour", "extracted_at").alias("hour"))
             .agg(F.countDistinct("id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_frequent_ids_bounds(spark):
    d = data_dir("odd")
    rows = read_table(spark, d, "market_batches").where("id IS NOT NULL")
    n = rows.count()
    exact = {r["id"]: r["count"] for r in rows.groupBy("id").count().collect()}
    got = {r["id"]: r["approx_rows"] for r in approx_frequent_ids(spark, d).collect()}
    assert {i for i, c in exact.items() if c > 0.05 * n} <= set(got)
    assert all(exact[i] >= 0.04 * n for i in got)
    assert all(abs(got[i] - exact[i]) <= 0.005 * n for i in got)
