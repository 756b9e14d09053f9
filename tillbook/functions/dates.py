"""Date and timestamp parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    rpad,
    substring,
    translate,
    unix_seconds,
    when,
)

from tillbook.functions import ColumnOrName, column
from tillbook.functions.text import is_full_match

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp ending in Z or an offset, returning null if it is invalid."""
    return column(text).try_cast("timestamp")


def parse_local_date(text: ColumnOrName) -> Column:
    """Parse the date part of an ISO timestamp without time zone conversion."""
    return substring(text, 1, 10).try_cast("date")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def format_report_date(day: ColumnOrName) -> Column:
    """Format a date as ``MM/dd/yyyy`` for the payout reports."""
    return date_format(day, "MM/dd/yyyy")


def format_import_timestamp(text: ColumnOrName) -> Column:
    """Convert ``yyyy-MM-dd[ HH:mm:ss]`` to the order import's ISO format, or null if invalid."""
    is_valid = (
        is_full_match(text, f"{_DATE_PATTERN}( {_TIME_PATTERN})?")
        & parse_local_date(text).isNotNull()
    )
    with_time = rpad(text, 19, " 00:00:00")
    return when(is_valid, concat(translate(with_time, " ", "T"), lit("Z")))
