"""Time column expressions: epoch conversion, parsing, labels and buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Text layout of window labels (stt/edt) and of database row-image times.
LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(col, unit: str = "s") -> Column:
    """Epoch number to TIMESTAMP; ``unit`` is ``s``, ``ms`` or ``us``."""
    c = _col(col)
    if unit == "s":
        return F.timestamp_seconds(c)
    if unit == "ms":
        return F.timestamp_millis(c)
    if unit == "us":
        return F.timestamp_micros(c)
    raise ValueError(f"unknown epoch unit {unit!r}")


def parse_time(col, fmt: str = LABEL_FORMAT) -> Column:
    """Parse text to TIMESTAMP in the session zone (UTC); bad text gives null."""
    return F.try_to_timestamp(_col(col), F.lit(fmt))


def format_time(col, fmt: str = LABEL_FORMAT) -> Column:
    """TIMESTAMP to label text in the session zone (UTC)."""
    return F.date_format(_col(col), fmt)


def micros(col) -> Column:
    """TIMESTAMP as epoch microseconds (exact, keeps sub-second parts)."""
    return F.unix_micros(_col(col))


def floor_div(num: Column, den: int) -> Column:
    """Integer floor division that is right for negative numerators too."""
    return F.floor(num / F.lit(den)).cast("long")


def bucket_of(ts_col, width_seconds: float) -> Column:
    """Index of the epoch-aligned bucket of ``width_seconds`` holding a TIMESTAMP."""
    width_us = int(round(width_seconds * MICROS_PER_SECOND))
    return floor_div(micros(ts_col), width_us)


def bucket_start(ts_col, width_seconds: float) -> Column:
    width_us = int(round(width_seconds * MICROS_PER_SECOND))
    return F.timestamp_micros(bucket_of(ts_col, width_seconds) * F.lit(width_us))


def shift(ts_col, seconds: float) -> Column:
    """TIMESTAMP moved by a (possibly fractional or negative) number of seconds."""
    us = int(round(seconds * MICROS_PER_SECOND))
    return F.timestamp_micros(micros(ts_col) + F.lit(us))


def age_years(birthday, as_of) -> Column:
    """Whole days from ``birthday`` to ``as_of`` divided by 365, truncated.

    This is the shop's rule for a customer's age, not a calendar age.
    """
    days = F.datediff(F.to_date(_col(as_of)), F.to_date(_col(birthday)))
    return (days / F.lit(365)).cast("int")
