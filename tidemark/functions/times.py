"""Expressions on wall-clock timestamps (`TIMESTAMP_NTZ`) that are independent of the session time zone.

Many Spark datetime functions first convert these values to instants in the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    get_json_object,
    lit,
    struct,
    substring_index,
    timestamp_add,
    timestamp_micros,
    to_date,
    to_json,
    trunc,
    unix_micros,
)

from tidemark.functions.nulls import empty_if_null

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_EPOCH = datetime(1970, 1, 1)


def time_literal(time: datetime | None) -> Column:
    """Build a timestamp literal that supports predicate pushdown: LTZ if `time` is timezone-aware, otherwise NTZ."""
    if time is not None and time.tzinfo:
        return lit(time.astimezone(UTC).isoformat()).cast("timestamp_ltz")
    return lit(None if time is None else time.isoformat()).cast("timestamp_ntz")


def format_timestamp(time: Column, pattern: str = TIMESTAMP_FORMAT) -> Column:
    """Format `time` with the given datetime pattern, returning an empty string for null."""
    if pattern == TIMESTAMP_FORMAT:
        return empty_if_null(substring_index(time.cast("string"), ".", 1))
    # Only record serializers such as to_json accept a pattern without applying the session time zone.
    json_col = to_json(struct(time.alias("time")), {"timestampNTZFormat": pattern})
    return empty_if_null(get_json_object(json_col, "$.time"))


def truncate_to_date(time: Column | str) -> Column:
    return to_date(time)


def truncate_to_month(time: Column | str) -> Column:
    """Return the first day of the month containing `time`."""
    return trunc(truncate_to_date(time), "month")


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`, negative if `end` is earlier."""
    return ((end - start).cast("decimal(20, 6)") * 1_000_000).cast("bigint")


def to_local_time(instant: Column | str, time_zone: str) -> Column:
    """Convert `instant` to a wall-clock timestamp in `time_zone`."""
    utc_time = timestamp_add("MICROSECOND", unix_micros(instant), time_literal(_EPOCH))
    return convert_timezone(lit("UTC"), lit(time_zone), utc_time)


def to_utc_instant(time: Column) -> Column:
    """Convert a wall-clock timestamp to an instant, interpreting it as UTC."""
    return timestamp_micros(microseconds_between(time_literal(_EPOCH), time))
