"""Time expressions: ISO-8601 parsing, hour buckets and zone-less UTC wall time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The usual ISO-8601 shape: date, 'T', time, optional fraction, 'Z' or a +hh:mm offset.
ISO8601_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# Every way ISO-8601 writes an instant: basic or extended, without seconds, and with an
# offset in hours only. Text without an offset names no instant.
_ANY_FORM = (r"^(\d{4})(?:-(\d{2})-|(\d{2}))(\d{2})T(\d{2}):?(\d{2})"
             r"(?::?(\d{2})(?:[.,](\d{1,9}))?)?(?:(Z)|([+-]\d{2})(?::?(\d{2}))?)$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _usual_form(text: Column) -> Column:
    """Text of any form above in the usual shape."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _ANY_FORM, i)

    def given(i: int, default: str) -> Column:
        return F.when(part(i) == "", default).otherwise(part(i))

    zone = F.when(part(9) == "Z", "Z").otherwise(F.concat(part(10), F.lit(":"), given(11, "00")))
    return F.concat(part(1), F.lit("-"), part(2), part(3), F.lit("-"), part(4), F.lit("T"), part(5),
                    F.lit(":"), part(6), F.lit(":"), given(7, "00"), F.lit("."), given(8, "0"), zone)


def parse_iso8601(text: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; empty, NULL or malformed text gives NULL.

    The shape is checked first because Spark's parser also accepts forms such as
    ``2024-1-1``. Loads reject malformed text before parsing (see the quarantine).
    """
    t = _col(text)
    return (F.when(t.rlike(ISO8601_PATTERN), F.try_to_timestamp(t))
            .when(t.rlike(_ANY_FORM), F.try_to_timestamp(_usual_form(t))))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour a timestamp falls in."""
    return F.date_trunc("hour", _col(ts))


def utc_wall_time(ts: Column | str) -> Column:
    """Drop the zone, keeping the UTC wall time (the session zone is UTC)."""
    return _col(ts).cast("timestamp_ntz")
