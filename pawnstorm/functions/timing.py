"""Time-control, speed-class and rating-bucket expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A parsed time control: exactly "<base seconds>+<increment seconds>".
TIME_CONTROL_PATTERN = r"^([0-9]+)\+([0-9]+)$"

# Speed classes by base time in seconds.
RAPID_BASES = (600, 900)
CLASSICAL_BASE = 1800


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_parsed_time_control(tc: Column | str) -> Column:
    """True when the time control is exactly digits '+' digits."""
    return _col(tc).rlike(TIME_CONTROL_PATTERN)


def starting_time(tc: Column | str) -> Column:
    """Base time in seconds, NULL unless the text is exactly digits '+' digits."""
    return F.regexp_extract(_col(tc), TIME_CONTROL_PATTERN, 1).try_cast("int")


def increment(tc: Column | str) -> Column:
    """Increment in seconds, NULL unless the text is exactly digits '+' digits."""
    return F.regexp_extract(_col(tc), TIME_CONTROL_PATTERN, 2).try_cast("int")


def time_control(tc: Column | str) -> Column:
    """Struct of ``StartingTime`` and ``Increment`` parsed from 'base+increment' seconds."""
    return F.struct(starting_time(tc).alias("StartingTime"), increment(tc).alias("Increment"))


def speed_class(base: Column | str) -> Column:
    """'Rapid' for 600 or 900, 'Classical' for 1800, '' for any other base, NULL for NULL."""
    base = _col(base)
    return (
        F.when(base.isin(*RAPID_BASES), F.lit("Rapid"))
        .when(base == CLASSICAL_BASE, F.lit("Classical"))
        .when(base.isNotNull(), F.lit(""))
    )


def rating_bucket(elo: Column | str, width: int = 100, lower_bound: bool = False) -> Column:
    """Bucket index floor(elo / width) (1599 -> 15), or its lower bound (1599 -> 1500)."""
    bucket = F.floor(_col(elo) / F.lit(width))
    if lower_bound:
        bucket = bucket * F.lit(width)
    return bucket.cast("int")
