"""A Spark data source that fetches the market API's responses on executors.

``spark.read.format("market_api")`` yields raw payload rows
(load_id, endpoint, page, fetched_at, status, body), one partition per endpoint and
page, each fetched by an executor. HTTP errors do not fail the read: the status and body
are kept, so the quarantine decides what loads. A ``file://`` base URL replays responses
saved as ``<endpoint>/page-<n>.json`` below it.

Options:
  base_url        API root (required)
  pages           market pages to fetch (default 1)
  per_page        coins per market page (default 250)
  vs_currency     quote currency (default usd)
  timeout         seconds per request (default 30)
  retries         further attempts after a failure that may pass (default 3)
  retry_wait      seconds before the first of them, doubled each time (default 10)
  load_id         run id to stamp on every row (default: the fetch start in ms)
"""

from __future__ import annotations

import logging
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from coinlens.schemas import GLOBAL_ENDPOINT, MARKETS_ENDPOINT, TRENDING_ENDPOINT

log = logging.getLogger(__name__)

SCHEMA = ("load_id bigint, endpoint string, page bigint, fetched_at timestamp, "
          "status bigint, body string")

# Query parameters of a market page: cap-descending order, no sparkline, and the
# 1h, 24h, 7d and 30d changes.
MARKET_PARAMS = {
    "order": "market_cap_desc",
    "sparkline": "false",
    "price_change_percentage": "1h,24h,7d,30d",
}


class Request(InputPartition):
    def __init__(self, endpoint: str, page: int):
        super().__init__((endpoint, page))
        self.endpoint = endpoint
        self.page = page


def request_url(base_url: str, endpoint: str, page: int, options: dict) -> str:
    base = base_url.rstrip("/")
    if base.startswith("file:"):
        return f"{base}/{endpoint}/page-{page}.json"
    if endpoint == MARKETS_ENDPOINT:
        params = dict(MARKET_PARAMS, vs_currency=options.get("vs_currency", "usd"),
                      per_page=options.get("per_page", "250"), page=str(page))
        return f"{base}/{endpoint}?{urllib.parse.urlencode(params)}"
    return f"{base}/{endpoint}"


def fetch(url: str, timeout: float) -> tuple[int, str | None]:
    req = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", "replace") if err.fp is not None else None
        return err.code, body or None
    except OSError as err:  # no response at all: refused, unreachable or timed out
        log.warning("no response from %s: %s", url, err)
        return 504, None


def fetch_patiently(url: str, timeout: float, retries: int, wait: float) -> tuple[int, str | None]:
    """Fetch, and after a refusal for haste (429) or a server failure wait and try again."""
    status, body = fetch(url, timeout)
    for attempt in range(retries):
        if status != 429 and status < 500:
            break
        time.sleep(wait * 2 ** attempt)
        status, body = fetch(url, timeout)
    return status, body


class MarketApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.load_id = int(options.get("load_id") or time.time() * 1000)

    def partitions(self):
        pages = int(self.options.get("pages", "1"))
        parts = [Request(MARKETS_ENDPOINT, p) for p in range(1, pages + 1)]
        return parts + [Request(TRENDING_ENDPOINT, 1), Request(GLOBAL_ENDPOINT, 1)]

    def read(self, partition: Request):
        import datetime as dt
        url = request_url(self.options["base_url"], partition.endpoint, partition.page,
                          self.options)
        fetched_at = dt.datetime.now(dt.timezone.utc)
        status, body = fetch_patiently(url, float(self.options.get("timeout", "30")),
                                       int(self.options.get("retries", "3")),
                                       float(self.options.get("retry_wait", "10")))
        yield (self.load_id, partition.endpoint, partition.page, fetched_at, status, body)


class MarketApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "market_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return MarketApiReader(dict(self.options))


def register(spark) -> None:
    spark.dataSource.register(MarketApiDataSource)


def fetch_responses(spark, base_url: str, **options):
    """Raw payload rows of one run fetched from ``base_url``."""
    register(spark)
    reader = spark.read.format("market_api").option("base_url", base_url)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
