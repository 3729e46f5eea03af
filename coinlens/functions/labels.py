"""Label expressions of the analytical views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market tiers by market-cap rank: (upper bound, label); a NULL rank falls to OTHER_TIER.
TIER_BOUNDS = [(10, "Top 10"), (50, "Top 50"), (100, "Top 100")]
OTHER_TIER = "Other"

# 24-hour movement labels: (strict lower bound, label); NULL falls to the last label.
MOVEMENT_BOUNDS = [
    (10, "Strong Gain"), (5, "Moderate Gain"), (0, "Slight Gain"),
    (-5, "Slight Loss"), (-10, "Moderate Loss"),
]
MOVEMENT_FLOOR = "Strong Loss"

# Top-performer categories in priority order.
CATEGORIES = ["Top Gainer 24h", "Top Loser 24h", "Top Gainer 7d", "Top Loser 7d"]


def market_tier(rank: Column | str = "market_cap_rank") -> Column:
    rank = F.col(rank) if isinstance(rank, str) else rank
    expr = None
    for bound, label in TIER_BOUNDS:
        expr = (F.when(rank <= bound, label) if expr is None
                else expr.when(rank <= bound, label))
    return expr.otherwise(OTHER_TIER)


def price_movement(pct: Column | str = "price_change_percentage_24h") -> Column:
    pct = F.col(pct) if isinstance(pct, str) else pct
    expr = None
    for bound, label in MOVEMENT_BOUNDS:
        expr = (F.when(pct > bound, label) if expr is None
                else expr.when(pct > bound, label))
    return expr.otherwise(MOVEMENT_FLOOR)


def trend_signal(
    h1: Column | str = "price_change_percentage_1h_in_currency",
    h24: Column | str = "price_change_percentage_24h",
    d7: Column | str = "price_change_percentage_7d_in_currency",
) -> Column:
    """Bullish when all three are positive, Bearish when all negative, else Mixed.

    Written as conjunctions so that a NULL change makes the signal Mixed, which
    least/greatest would not (they skip NULLs).
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (h1, h24, d7)]
    up = (cols[0] > 0) & (cols[1] > 0) & (cols[2] > 0)
    down = (cols[0] < 0) & (cols[1] < 0) & (cols[2] < 0)
    return F.when(up, "Bullish").when(down, "Bearish").otherwise("Mixed")


def performance_category(ranks: list[Column], top_n: int = 10) -> Column:
    """First category whose numbering is within ``top_n``; NULL when none is."""
    expr = None
    for rank, label in zip(ranks, CATEGORIES):
        expr = (F.when(rank <= top_n, label) if expr is None
                else expr.when(rank <= top_n, label))
    return expr
