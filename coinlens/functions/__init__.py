"""Column expressions shared by the views, loads and checks. All run JVM-side."""

from coinlens.functions.labels import (
    market_tier, performance_category, price_movement, trend_signal,
)
from coinlens.functions.numeric import pct_from_ath, round2, safe_pct, volume_to_mcap_ratio
from coinlens.functions.time import hour_start, parse_iso8601, utc_wall_time

__all__ = [
    "market_tier", "performance_category", "price_movement", "trend_signal",
    "pct_from_ath", "round2", "safe_pct", "volume_to_mcap_ratio",
]
