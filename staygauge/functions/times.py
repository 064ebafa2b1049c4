"""UTC date and time functions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp format written by the scoring service, with optional microseconds.
ISO_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{6})?"
)

_SECOND = 1_000_000
_HOUR = 3_600 * _SECOND
_DAY = 24 * _HOUR


def parse_utc(text: Column) -> Column:
    """Parse an ``ISO_TIME`` string as UTC. Return null for other formats or invalid timestamps."""
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    return F.when(text.rlike(rf"\A{ISO_TIME}\z"), timestamp)


def _floor_micros(name: str, unit_micros: int) -> str:
    return f"(unix_micros({name}) - pmod(unix_micros({name}), {unit_micros}))"


def utc_hour(name: str) -> Column:
    """Truncate the timestamp column to the hour in UTC."""
    return F.expr(f"timestamp_micros({_floor_micros(name, _HOUR)})")


def utc_day(name: str) -> Column:
    """Return the UTC date of the timestamp column."""
    return F.expr(f"date_from_unix_date(int({_floor_micros(name, _DAY)} div {_DAY}))")


def utc_month(name: str) -> Column:
    """Return the first day of the timestamp column's month in UTC."""
    return F.trunc(utc_day(name), "month")


def format_utc(name: str, pattern: str) -> Column:
    """Format the timestamp column in UTC via ``to_json``, the only formatter taking a time zone."""
    options = {"timestampFormat": pattern, "timeZone": "UTC"}
    return F.btrim(F.to_json(F.array(name), options), F.lit('["]'))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time from ``start_col`` to ``end_col`` in fractional seconds."""
    return (F.unix_micros(end_col) - F.unix_micros(start_col)) / _SECOND
