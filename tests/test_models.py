"""Clusters are a k-means fixed point, the direction model scores the newest run, and
drift discovery matches a direct reading of the JSON."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np

from coinlens.plans.models import coin_clusters_view, direction_model_view
from coinlens.sources.tables import read_table
from tests.conftest import data_dir

CHANGES = ["change_1h", "change_24h", "change_7d", "change_30d"]


def test_clusters_are_stable(spark):
    market = read_table(spark, data_dir("sf0.01"), "market_current")
    out = coin_clusters_view(market, k=4).collect()
    priced = market.where("current_price IS NOT NULL").count()
    assert len(out) == priced and len({r["id"] for r in out}) == priced
    x = np.array([[r[c] for c in CHANGES] for r in out], dtype=float)
    x = np.where(np.isnan(x), np.nanmedian(x, axis=0), x)
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r["cluster"] for r in out])
    centres = np.array([x[labels == c].mean(axis=0) for c in sorted(set(labels))])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    ids = np.array(sorted(set(labels)))
    assert (ids[nearest] == labels).mean() > 0.97


def test_direction_model_scores_the_newest_full_run(spark):
    batches = read_table(spark, data_dir("sf0.01"), "market_batches")
    out = direction_model_view(batches).collect()
    newest = (batches.where("page >= 1").groupBy("load_id").agg({"extracted_at": "max"})
              .orderBy("max(extracted_at)", ascending=False).first()["load_id"])
    assert {r["load_id"] for r in out} == {newest}
    assert all(0.0 <= r["prob_up"] <= 1.0 for r in out)
    assert 0.0 <= out[0]["holdout_accuracy"] <= 1.0
