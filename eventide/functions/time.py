"""Time arithmetic that never depends on the session time zone.

Dates and hours are derived from microseconds since the Unix epoch with exact
integer arithmetic, so a job gives the same days in any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(micros: Column, unit: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    return (micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, NULL for NULL."""
    micros = F.unix_micros(_col(ts))
    days = _floor_div(micros, MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def epoch_seconds(ts: str | Column) -> Column:
    """Unix epoch seconds with a microsecond fraction, as a double."""
    return F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_SECOND))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds, as a bigint."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def whole_seconds(micros: str | Column) -> Column:
    """A microsecond count in whole seconds, rounded down."""
    return _floor_div(_col(micros), MICROS_PER_SECOND).cast("bigint")


def folder_date(day_folder: str | Column) -> Column:
    """The date that a ``YYYY-MM-DD`` folder name stands for."""
    return F.to_date(_col(day_folder), "yyyy-MM-dd")


def utc_date_sql(ts: str) -> str:
    """DuckDB SQL for :func:`utc_date`."""
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def micros_to_timestamp_sql(micros: str) -> str:
    """DuckDB SQL: a UTC instant from microseconds since the epoch."""
    return f"timezone('UTC', make_timestamp(CAST({micros} AS BIGINT)))"
