"""Date and time functions that work in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    lit,
    lpad,
    pmod,
    regexp_extract,
    right,
    struct,
    substring_index,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_TIMESTAMP = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def log_order_key() -> Column:
    """Return the `(ts, seq)` sort key that orders log entries."""
    return struct("ts", "seq")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds` to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def format_month(date: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return date_format(date, "yyyy-MM")


def format_minute(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm` in UTC."""
    return substring_index(_to_utc_ntz(timestamp).cast("string"), ":", 2)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """An instant like `2025-01-09T07:05:00.250000+00:00`; a fraction of zero is left out."""
    seconds = translate(
        substring_index(_to_utc_ntz(timestamp).cast("string"), ".", 1), " ", "T"
    )
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    fraction = when(
        micros > 0, concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    return concat(seconds, fraction, lit("+00:00"))


def parse_iso_date(text: Column) -> Column:
    """Parse a date strictly as `yyyy-MM-dd`; null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and either `Z` or an offset; null for anything else."""
    local_time = concat(regexp_extract(text, _ISO_TIMESTAMP, 1), lit("Z")).try_cast(
        "timestamp"
    )
    offset = when(text.endswith("Z"), "0:00").otherwise(right(text, lit(6)))
    return local_time - offset.try_cast("interval hour to minute")


def _to_utc_ntz(timestamp: Column | str) -> Column:
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
