"""Price alerts follow each coin in order, whatever the order its rows arrive in."""

from __future__ import annotations

import datetime as dt

from coinlens.session import new_workspace
from coinlens.sources.tables import read_table
from coinlens.streaming.alerts import alert_batch, read_alerts, stream_price_alerts
from tests.conftest import data_dir

START = dt.datetime(2024, 3, 4, 12)
SCHEMA = ("id string, extracted_at timestamp, load_id bigint, page bigint, position bigint, "
          "current_price double")


def _row(minute, price, coin="a"):
    return coin, START + dt.timedelta(minutes=minute), minute, 1, 1, price


def _apply(spark, batches):
    work = new_workspace(spark, "test_alerts")
    for batch_id, rows in enumerate(batches):
        handler = alert_batch(f"{work}/history", f"{work}/alerts")
        handler(spark.createDataFrame(rows, SCHEMA), batch_id)
        handler(spark.createDataFrame(rows, SCHEMA), batch_id)  # a replay changes nothing
    return sorted((r["id"], r["alert_number"], r["reference_price"], r["current_price"])
                  for r in read_alerts(spark, f"{work}/alerts").collect())


def test_each_alert_sets_the_next_reference_price(spark):
    rows = [_row(0, 100.0), _row(1, 104.0), _row(2, 106.0), _row(3, 101.0), _row(4, 100.0),
            _row(4, 100.0), _row(5, None), _row(6, 0.0), _row(0, 1.0, None), _row(0, 7.0, "A")]
    assert _apply(spark, [rows]) == [("a", 1, 100.0, 106.0), ("a", 2, 106.0, 100.0)]


def test_late_rows_correct_the_alerts_they_affect(spark):
    first = [_row(0, 100.0), _row(2, 106.0), _row(6, 120.0), _row(0, 1.0, "b"), _row(1, 2.0, "b")]
    late = [_row(4, 112.0), _row(5, 100.0)]
    earliest = [_row(-1, 50.0)]
    assert _apply(spark, [first, late]) == [
        ("a", 1, 100.0, 106.0), ("a", 2, 106.0, 112.0), ("a", 3, 112.0, 100.0),
        ("a", 4, 100.0, 120.0), ("b", 1, 1.0, 2.0)]
    assert _apply(spark, [first, late, earliest]) == _apply(spark, [earliest + late + first])


def test_whole_feed_matches_a_plain_loop(spark):
    for scale in ("sf0.01", "odd"):
        rows = {(r["id"], r["extracted_at"], r["load_id"], r["page"], r["position"], r["current_price"])
                for r in read_table(spark, data_dir(scale), "market_batches").collect()
                if r["id"] is not None and (r["current_price"] or 0) > 0}
        want, reference, number = [], {}, {}
        for coin, at, _, _, _, price in sorted(rows):
            before = reference.setdefault(coin, price)
            change = (price / before - 1) * 100
            if abs(change) > 5:
                number[coin] = number.get(coin, 0) + 1
                want.append((coin, number[coin], at, before, price, change))
                reference[coin] = price
        got = stream_price_alerts(spark, data_dir(scale)).collect()
        assert want and sorted(map(tuple, got)) == sorted(want)
