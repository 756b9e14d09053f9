"""Manually maintained lists: holidays, whitelists, locations and lookup keys."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from tillbook.functions.text import is_not_blank, strip


def parse_entries(lines: DataFrame, name: str) -> DataFrame:
    """Return the distinct trimmed, non-blank lines as a single column called ``name``."""
    return (
        lines.filter(is_not_blank("line")).select(strip("line").alias(name)).distinct()
    )


def get_first_entry(lines: DataFrame) -> str | None:
    """Return the first non-blank line, trimmed."""
    return (
        lines.filter(is_not_blank("line")).agg(min_by(strip("line"), "seq")).first()[0]
    )


def get_listed_dates(lines: DataFrame, start: date, end: date) -> set[date]:
    """Return the listed ``yyyy-MM-dd`` dates in an inclusive range, ignoring other formats."""
    day = strip("line").try_cast("date")
    listed = lines.filter(
        (day.cast("string") == strip("line")) & day.between(start, end)
    )
    return {row[0] for row in listed.select(day).distinct().collect()}


def is_date_listed(lines: DataFrame, day: date) -> bool:
    """Return whether the date is listed in ``yyyy-MM-dd`` format."""
    return not lines.filter(strip("line") == day.isoformat()).isEmpty()
