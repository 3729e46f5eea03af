"""Responses saved as files come back through the market API source as they were."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from coinlens.sources import rest
from coinlens.sources.rest import fetch_responses, request_url
from coinlens.sources.tables import read_table
from tests.conftest import data_dir


def _save_newest_run(spark, tmp_path):
    payloads = read_table(spark, data_dir("sf0.001"), "api_payloads").where("status = 200")
    load_id = payloads.agg({"load_id": "max"}).first()[0]
    bodies = {(r["endpoint"], r["page"]): r["body"]
              for r in payloads.where(payloads.load_id == load_id).collect()}
    for (endpoint, page), body in bodies.items():
        folder = tmp_path / endpoint
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"page-{page}.json").write_text(body, encoding="utf-8")
    return bodies, load_id, max(page for _, page in bodies)


def test_saved_responses_are_fetched(spark, tmp_path):
    bodies, load_id, pages = _save_newest_run(spark, tmp_path)
    found = fetch_responses(spark, f"file://{tmp_path}", pages=pages, load_id=load_id).collect()
    assert {(r["endpoint"], r["page"]): r["body"] for r in found if r["status"] == 200} == bodies


def test_failures_that_may_pass_are_tried_again_after_growing_waits(monkeypatch):
    answers, waits = [429, 503, 200], []

    def respond(request, timeout):
        status = answers.pop(0)
        if status != 200:
            raise urllib.error.HTTPError(request.full_url, status, "", {}, io.BytesIO(b"busy"))
        return io.BytesIO(b"[]")

    monkeypatch.setattr(urllib.request, "urlopen", respond)
    monkeypatch.setattr(rest.time, "sleep", waits.append)
    assert rest.fetch_patiently("https://api.example/global", 1, 3, 10) == (200, "[]")
    assert waits == [10, 20]
    answers[:] = [404]
    assert rest.fetch_patiently("https://api.example/global", 1, 3, 10) == (404, "busy")
    answers[:] = [500, 500]
    assert rest.fetch_patiently("https://api.example/global", 1, 1, 10) == (500, "busy")


def test_market_pages_are_asked_for_by_size():
    url = request_url("https://api.example/", "coins/markets", 2, {"per_page": "100"})
    assert url.startswith("https://api.example/coins/markets?order=market_cap_desc&")
    assert url.endswith("vs_currency=usd&per_page=100&page=2")
