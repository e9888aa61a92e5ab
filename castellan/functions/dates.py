"""Date and time columns that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_date(c: str | Column) -> Column:
    """UTC calendar date of whole epoch seconds (negative epochs round down)."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).cast("int"))


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds as a ``TIMESTAMP_NTZ`` holding the UTC wall-clock time."""
    return F.timestamp_add("SECOND", _col(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def timestamp_to_epoch_seconds(c: str | Column) -> Column:
    """Seconds since the epoch of a ``TIMESTAMP_NTZ`` read as UTC, with fractions."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))
    return micros / F.lit(1_000_000.0)


def ntz_date(c: str | Column) -> Column:
    """Calendar date of a ``TIMESTAMP_NTZ``; no zone is involved."""
    return F.to_date(_col(c))
