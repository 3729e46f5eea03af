"""Skew-safe operators against brute-force versions on generated rows with a hot key."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coinlens.operators.asof import asof_join
from coinlens.operators.quantiles import agg_with_percentile
from coinlens.operators.sequence import with_previous
from coinlens.operators.snapshot import last_by
from coinlens.operators.topk import global_row_number, top_performers, top_performers_by_group

BASE = dt.datetime(2024, 3, 4, 0, 0, 0)


def _events(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(30)}"
        ts = BASE + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        rows.append((key, ts, i, rnd.choice([None, rnd.uniform(-5, 5)])))
    return spark.createDataFrame(rows, "k string, ts timestamp, seq bigint, v double")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_with_previous_equals_window_lag(spark):
    ev = _events(spark)
    got = with_previous(ev, ["k"], ["ts", "seq"], ["seq", "v"], F.date_trunc("hour", "ts"))
    w = Window.partitionBy("k").orderBy("ts", "seq")
    want = ev.withColumn("prev_seq", F.lag("seq").over(w)).withColumn("prev_v", F.lag("v").over(w))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_asof_join_equals_brute_force(spark):
    market = _events(spark, 2000, 5).withColumnRenamed("k", "id")
    rnd = random.Random(9)
    left = spark.createDataFrame(
        [(i, rnd.choice(["hot", "k1", "k2", "none", None]),
          BASE + dt.timedelta(seconds=rnd.randrange(-600, 7 * 3600))) for i in range(300)],
        "rid bigint, id string, at timestamp")
    got = asof_join(left, market, "id", "at", ["rid"], ["ts", "seq"], ["v", "seq"])
    cand = left.join(market, (left["id"] == market["id"]) & (market["ts"] <= left["at"]), "left")
    best = cand.groupBy("rid").agg(F.max(F.struct(market["ts"], market["seq"], market["v"]))
                                   .alias("m"))
    want = left.join(best, "rid").select("rid", "id", "at", F.col("m.v").alias("match_v"),
                                         F.col("m.seq").alias("match_seq"))
    assert _rows(got) == _rows(want)


def test_last_by_picks_greatest_order(spark):
    ev = _events(spark, 500)
    got = last_by(ev, ["k"], ["ts", "seq"])
    w = Window.partitionBy("k").orderBy(F.col("ts").desc(), F.col("seq").desc())
    want = ev.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r")
    assert _rows(got) == _rows(want)


def test_top_k_branches_equal_window_form(spark):
    rnd = random.Random(4)
    rows = [(f"c{i}", rnd.choice([None, rnd.uniform(-20, 20)]),
             rnd.choice([None, rnd.uniform(-40, 40)])) for i in range(400)]
    df = spark.createDataFrame(rows, "id string, price_change_percentage_24h double, "
                                     "price_change_percentage_7d_in_currency double")
    branches = top_performers(df).select("id", "performance_category", "category_rank")
    windowed = top_performers_by_group(df.withColumn("g", F.lit(1)), "g").select(
        "id", "performance_category", "category_rank")
    assert _rows(branches) == _rows(windowed)


def test_percentile_beside_aggregates_equals_spark_percentile(spark):
    rnd = random.Random(8)
    drawn = [rnd.choice([None, round(rnd.gauss(0, 3), rnd.choice([0, 1, 4]))]) for _ in range(6000)]
    mostly_equal = [2.5] * 5000 + drawn[:1000]
    for values in (drawn, mostly_equal, [1.0, 2.0, 4.0, 10.0], [7.0], [None], []):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        for q, accuracy in ((0.5, 100_000), (0.25, 50), (0.95, 100)):
            got = agg_with_percentile(df, [F.count(F.lit(1)).alias("n")], "v", q, accuracy).collect()
            want = df.agg(F.percentile("v", q)).first()[0]
            assert len(got) == 1 and got[0]["n"] == len(values)
            assert got[0]["percentile"] == (want if want is None else pytest.approx(want, abs=1e-9))


def test_global_row_number_equals_window(spark):
    ev = _events(spark, 4000, 12).repartition(7)
    order = [F.col("v").desc_nulls_first(), F.col("seq").asc()]
    got = global_row_number(ev, order, "n").select("seq", "n")
    want = ev.select("seq", F.row_number().over(Window.orderBy(*order)).alias("n"))
    assert _rows(got) == _rows(want)
