"""Physical plans: filters reach the scan, top-k stays bounded, no Python in the views."""

from __future__ import annotations

import pytest

from coinlens.plans import views
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_priced_filter_is_pushed_into_the_scan(spark):
    plan = _plan(views.crypto_market_summary(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(current_price)]" in plan


def test_top_performers_use_bounded_top_k(spark):
    plan = _plan(views.crypto_top_performers(spark, data_dir("sf0.01")))
    assert plan.count("TakeOrderedAndProject") >= 4


@pytest.mark.parametrize("name", ["crypto_market_summary", "crypto_price_changes",
                                  "crypto_top_performers", "crypto_market_overview",
                                  "crypto_trending_summary"])
def test_views_run_without_python(spark, name):
    plan = _plan(getattr(views, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_narrow_read_prunes_columns(spark):
    df = views.crypto_market_summary(spark, data_dir("sf0.01")).select("id")
    plan = _plan(df)
    assert "ReadSchema: struct<id:string,current_price:double" in plan
