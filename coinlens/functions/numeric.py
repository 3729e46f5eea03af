"""Numeric expressions: two-decimal rounding and guarded percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column | str) -> Column:
    """Round to 2 decimals the way a float-to-numeric cast and ROUND do.

    The double is first written with 15 significant digits, then rounded half away from
    zero in decimal arithmetic, so 1.0049999999999997 gives 1.01 and 0.285 gives 0.29.
    Output is double; NULL stays NULL. From 1e15 on, 15 digits hold no decimals, so the value
    is returned with those digits, as are infinities and NaN.
    """
    x = F.col(x) if isinstance(x, str) else x
    text = F.when(x.isNotNull(), F.format_string("%.14e", x))
    return (F.when(F.abs(x) < 1e15, F.round(text.try_cast("decimal(38,18)"), 2).cast("double"))
            .otherwise(text.try_cast("double")))


def safe_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator * 100, NULL when either is NULL or the divisor is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0))) * 100


def pct_from_ath(price: str = "current_price", ath: str = "ath") -> Column:
    """Price as a percent of the all-time high (100 at the high), rounded."""
    return round2(safe_pct(price, ath))


def volume_to_mcap_ratio(volume: str = "total_volume", cap: str = "market_cap") -> Column:
    """24-hour volume as a percent of market cap, rounded."""
    return round2(safe_pct(volume, cap))
