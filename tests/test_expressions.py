"""Hand-computed edge rows for the labels, ratios, rounding, parsing and the views."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coinlens.functions import (
    market_tier, parse_iso8601, pct_from_ath, price_movement, round2, trend_signal,
    volume_to_mcap_ratio,
)
from coinlens.plans.views import market_overview, top_performers_view

# Made-up coins a..h: price, rank, ath, cap, volume, 1h, 24h, 7d changes.
EDGE = [
    ("a", 50.0, 10, 200.0, 1000.0, 250.0, 1.0, 10.01, 1.0),
    ("b", 1.0, 11, 3.0, 800.0, 100.0, 1.0, 10.0, -1.0),
    ("c", 2.0, 50, 3.0, 600.0, 400.0, 0.0, 5.0, 1.0),
    ("d", 1.0, 51, 0.0, 0.0, 10.0, 1.0, 0.0, 1.0),
    ("e", 1.0, 100, 8.0, 400.0, 1.0, -1.0, -5.0, -1.0),
    ("f", 1.0, 101, 1.0, 200.0, None, -1.0, -10.0, None),
    ("g", 1.0, None, None, None, 5.0, 1.0, None, 1.0),
    ("h", None, 1, 5.0, 9000.0, 9.0, 1.0, 99.0, 1.0),
]
EDGE_SCHEMA = ("id string, current_price double, market_cap_rank bigint, ath double, "
               "market_cap double, total_volume double, "
               "price_change_percentage_1h_in_currency double, "
               "price_change_percentage_24h double, "
               "price_change_percentage_7d_in_currency double")

EXPECTED = {
    "a": ("Top 10", 25.0, 25.0, "Strong Gain", "Bullish"),
    "b": ("Top 50", 33.33, 12.5, "Moderate Gain", "Mixed"),
    "c": ("Top 50", 66.67, 66.67, "Slight Gain", "Mixed"),
    "d": ("Top 100", None, None, "Slight Loss", "Mixed"),
    "e": ("Top 100", 12.5, 0.25, "Moderate Loss", "Bearish"),
    "f": ("Other", 100.0, None, "Strong Loss", "Mixed"),
    "g": ("Other", None, None, "Strong Loss", "Mixed"),
}


def _edge(spark):
    return spark.createDataFrame(EDGE, EDGE_SCHEMA)


def _market(spark, rows=EDGE):
    base = spark.createDataFrame(rows, EDGE_SCHEMA)
    return base.select(
        "*", F.col("id").alias("symbol"), F.col("id").alias("name"),
        F.lit(None).cast("double").alias("price_change_percentage_30d_in_currency"),
        F.lit(None).cast("timestamp").alias("last_updated"),
        F.lit("2024-03-04 00:00:00").cast("timestamp").alias("extracted_at"))


def test_labels_and_ratios(spark):
    rows = _edge(spark).where(F.col("current_price").isNotNull()).select(
        "id", market_tier().alias("tier"), pct_from_ath().alias("ath_pct"),
        volume_to_mcap_ratio().alias("ratio"), price_movement().alias("move"),
        trend_signal().alias("trend")).collect()
    got = {r["id"]: tuple(r)[1:] for r in rows}
    assert got == EXPECTED


@pytest.mark.parametrize("value,expected", [
    (1.005, 1.01), (-1.005, -1.01), (0.285, 0.29), (1.0049999999999997, 1.01),
    (12345.674999999999, 12345.68), (None, None), (2.2e12, 2.2e12), (1e-9, 0.0),
])
def test_round2_writes_fifteen_digits_then_rounds_half_away(spark, value, expected):
    got = spark.createDataFrame([(value,)], "x double").select(round2("x")).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01T10:00:00.123Z", dt.datetime(2024, 1, 1, 10, 0, 0, 123000)),
    ("2024-01-01T10:00:00+02:00", dt.datetime(2024, 1, 1, 8, 0, 0)),
    ("2024-01-01T10:00:00.123456+00:00", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
    ("", None), (None, None), ("N/A", None), ("2024-1-1", None),
])
def test_parse_iso8601(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(F.date_format(parse_iso8601("s"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    assert got == (None if expected is None else expected.strftime("%Y-%m-%d %H:%M:%S.%f"))


def test_overview_of_edge_rows(spark):
    glob = spark.createDataFrame(
        [(1, 10, 1, 2, 3, 4, 5.0, 6.0, 1.005, 50.0, 15.0, 100,
          dt.datetime(2024, 3, 4, 1, 0))],
        "load_id bigint, active_cryptocurrencies bigint, upcoming_icos bigint, "
        "ongoing_icos bigint, ended_icos bigint, markets bigint, total_market_cap_usd double,"
        " total_volume_usd double, market_cap_change_percentage_24h double, "
        "btc_dominance double, eth_dominance double, updated_at bigint, extracted_at timestamp")
    row = market_overview(_market(spark), glob).first()
    assert row["total_coins"] == 7
    assert row["total_market_cap"] == 3000.0
    assert row["total_volume_24h"] == 766.0
    assert row["avg_price_change_24h"] == 1.67
    assert row["median_price_change_24h"] == 2.5
    assert (row["coins_up"], row["coins_down"], row["pct_coins_up"]) == (3, 2, 42.86)
    assert row["global_mcap_change_24h"] == 1.01
    assert market_overview(_market(spark), glob.limit(0)).count() == 0


def test_top_performers_keep_first_label_and_null_gainers_lead(spark):
    out = top_performers_view(_market(spark)).collect()
    assert [r["id"] for r in out] == ["a", "b", "c", "d", "e", "f"]
    assert {r["performance_category"] for r in out} == {"Top Gainer 24h"}
    ranked_g = [r if r[0] != "g" else (*r[:2], 200, *r[3:]) for r in EDGE]
    out = top_performers_view(_market(spark, ranked_g)).collect()
    assert out[0]["id"] == "g"


def _round2_model(x: float) -> float:
    """15 significant digits, then half away from zero at 2 decimals, in decimal."""
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(f"{x:.14e}").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_round2_matches_decimal_model_on_many_values(spark):
    import random
    rnd = random.Random(21)
    values = [round(rnd.uniform(-1e6, 1e6), rnd.randrange(0, 6)) for _ in range(3000)]
    values += [k / 1000 + 0.005 for k in range(-2000, 2000)]  # many exact-looking halves
    values += [rnd.uniform(-1, 1) * 10 ** rnd.randrange(-12, 12) for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [_round2_model(v) for v in values]


def test_every_iso_8601_form_of_an_instant_parses(spark):
    noon = dt.datetime(2024, 1, 1, 12)
    forms = {
        "2024-01-01T12:00Z": noon, "2024-01-01T14:00:00+0200": noon, "2024-01-01T14:00:00+02": noon,
        "20240101T120000Z": noon, "20240101T1200Z": noon, "2024-01-01T12:00:00,5Z":
        noon.replace(microsecond=500_000), "2024-01-01T12:00": None, "2024-1-1T12:00Z": None,
        "2024-13-01T12:00Z": None, "202401-01T12:00Z": None, "N/A": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in forms], "t string").select(
        "t", F.date_format(parse_iso8601("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("at")).collect()
    assert {r["t"]: r["at"] for r in rows} == {
        t: at and at.strftime("%Y-%m-%d %H:%M:%S.%f") for t, at in forms.items()}


def test_rounding_has_no_upper_limit(spark):
    values = [1e21, -1e300, float("nan"), float("inf"), 123456789012345.678, None]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(round2("x")).collect()
    got = [r[0] for r in rows]
    assert got[:2] == [1e21, -1e300] and got[2] != got[2]
    assert got[3:] == [float("inf"), 123456789012346.0, None]
