"""Column lists and Spark types of the stored, staged and payload tables."""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
L = T.LongType()
S = T.StringType()
TS = T.TimestampType()

ROI = T.StructType([
    T.StructField("times", D),
    T.StructField("currency", S),
    T.StructField("percentage", D),
])

# Coin fields the feed declares, in the feed's own order (identity through 30d change).
COIN_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", S), ("symbol", S), ("name", S), ("image", S),
    ("current_price", D), ("market_cap", D), ("market_cap_rank", L),
    ("fully_diluted_valuation", D), ("total_volume", D), ("high_24h", D), ("low_24h", D),
    ("price_change_24h", D), ("price_change_percentage_24h", D),
    ("market_cap_change_24h", D), ("market_cap_change_percentage_24h", D),
    ("circulating_supply", D), ("total_supply", D), ("max_supply", D),
    ("ath", D), ("ath_change_percentage", D), ("ath_date", TS),
    ("atl", D), ("atl_change_percentage", D), ("atl_date", TS),
    ("roi", ROI), ("last_updated", S),
    ("price_change_percentage_1h_in_currency", D),
    ("price_change_percentage_24h_in_currency", D),
    ("price_change_percentage_7d_in_currency", D),
    ("price_change_percentage_30d_in_currency", D),
]
COIN_FIELD_NAMES = [n for n, _ in COIN_FIELDS]

# Staged ranked-list rows: run, page and position, the coin fields, read time.
BATCH_COLUMNS = ["load_id", "page", "position", *COIN_FIELD_NAMES, "extracted_at"]

# Stored keyed state of the coin list: one row per id. last_updated is a timestamp here,
# last_updated_dt repeats it, and roi is flattened into roi__* columns.
STORED_COLUMNS = [
    "id", "symbol", "name", "image", "current_price", "market_cap", "market_cap_rank",
    "fully_diluted_valuation", "total_volume", "high_24h", "low_24h", "price_change_24h",
    "price_change_percentage_24h", "market_cap_change_24h",
    "market_cap_change_percentage_24h", "circulating_supply", "total_supply", "max_supply",
    "ath", "ath_change_percentage", "ath_date", "atl", "atl_change_percentage", "atl_date",
    "last_updated", "price_change_percentage_1h_in_currency",
    "price_change_percentage_24h_in_currency", "price_change_percentage_7d_in_currency",
    "price_change_percentage_30d_in_currency", "extracted_at", "last_updated_dt",
    "roi__times", "roi__currency", "roi__percentage",
]

TRENDING_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", S), ("coin_id", L), ("name", S), ("symbol", S), ("market_cap_rank", L),
    ("thumb", S), ("small", S), ("large", S), ("slug", S), ("price_btc", D), ("score", L),
]
TRENDING_COLUMNS = ["rank", *[n for n, _ in TRENDING_FIELDS], "extracted_at"]

GLOBAL_COLUMNS = [
    "load_id", "active_cryptocurrencies", "upcoming_icos", "ongoing_icos", "ended_icos",
    "markets", "total_market_cap_usd", "total_volume_usd",
    "market_cap_change_percentage_24h", "btc_dominance", "eth_dominance",
    "updated_at", "extracted_at",
]

# Payload body shapes, as typed by from_json. Measures are double so that whole numbers
# sent without a decimal point still parse.
MARKET_ELEMENT = T.StructType([
    T.StructField(n, S if t == TS else t) for n, t in COIN_FIELDS
])
MARKET_BODY = T.ArrayType(MARKET_ELEMENT)

TRENDING_BODY = T.StructType([
    T.StructField("coins", T.ArrayType(T.StructType([
        T.StructField("item", T.StructType([T.StructField(n, t) for n, t in TRENDING_FIELDS])),
    ]))),
])

GLOBAL_BODY = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("active_cryptocurrencies", L),
        T.StructField("upcoming_icos", L),
        T.StructField("ongoing_icos", L),
        T.StructField("ended_icos", L),
        T.StructField("markets", L),
        T.StructField("total_market_cap", T.MapType(S, D)),
        T.StructField("total_volume", T.MapType(S, D)),
        T.StructField("market_cap_percentage", T.MapType(S, D)),
        T.StructField("market_cap_change_percentage_24h_usd", D),
        T.StructField("updated_at", L),
    ])),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("load_id", L), T.StructField("endpoint", S), T.StructField("page", L),
    T.StructField("fetched_at", TS), T.StructField("status", L), T.StructField("body", S),
])

# Endpoint names of the feed.
MARKETS_ENDPOINT = "coins/markets"
TRENDING_ENDPOINT = "search/trending"
GLOBAL_ENDPOINT = "global"


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_COIN_TYPES = dict(COIN_FIELDS)
_STORED_TYPES = {**_COIN_TYPES, "last_updated": TS, "extracted_at": TS, "last_updated_dt": TS,
                 "roi__times": D, "roi__currency": S, "roi__percentage": D}

STORED_SCHEMA = _struct([(c, _STORED_TYPES[c]) for c in STORED_COLUMNS])
TRENDING_SCHEMA = _struct([("rank", L), *TRENDING_FIELDS, ("extracted_at", TS)])
GLOBAL_SCHEMA = _struct([
    (c, D if c in ("total_market_cap_usd", "total_volume_usd",
                   "market_cap_change_percentage_24h", "btc_dominance", "eth_dominance")
     else TS if c == "extracted_at" else L)
    for c in GLOBAL_COLUMNS])
