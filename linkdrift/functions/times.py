"""Timestamp expressions. All values are TIMESTAMP_NTZ in UTC, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, octet_length, when

# Inclusive range of a 32-bit TIMESTAMP column, as yyyyMMddHHmmss.
MIN_TIMESTAMP = 19700101000001
MAX_TIMESTAMP = 20380119031407
TIMESTAMP_BYTES = 14


def parse_stamp(stamp: Column) -> Column:
    """Strictly parse a 14-digit yyyyMMddHHmmss timestamp (no trimming or rollover), returning null if invalid."""
    text = stamp.cast("string")
    # Every number in this range has 14 digits, so the length check also rejects signs and padding.
    in_range = (octet_length(text) == TIMESTAMP_BYTES) & text.try_cast(
        "bigint"
    ).between(MIN_TIMESTAMP, MAX_TIMESTAMP)
    date_part = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    time_part = concat_ws(
        ":", text.substr(9, 2), text.substr(11, 2), text.substr(13, 2)
    )
    return when(
        in_range, concat_ws(" ", date_part, time_part).try_cast("timestamp_ntz")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero.

    Uses subtraction because, unlike `timestampdiff`, it does not depend on the session time zone.
    """
    start, end = (col(ts) if isinstance(ts, str) else ts for ts in (start, end))
    return (end - start).cast("bigint")
