"""Sorted CSV and JSON output, written in parallel as numbered part files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    lit,
    split,
    transform,
    when,
)

from tillbook.operators.frames import quoted
from tillbook.storage import write_once

# Plain RFC 4180 text. By default Spark trims values, quotes empty ones and escapes with "\".
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Characters that Spark percent-encodes (%XX) in partition directory names.
_PATH_ESCAPE_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\\[\]^{]"""


@dataclass(frozen=True)
class CsvLayout:
    """The columns, header labels and sort order of a CSV file."""

    labels: Mapping[str, str]
    order: Sequence[str] = ()
    header: bool = True

    @classmethod
    def of(cls, columns: Sequence[str], order: Sequence[str] = ()) -> "CsvLayout":
        """Create a layout that uses the column names as header labels."""
        return cls({name: name for name in columns}, order)


def write_csv(
    df: DataFrame, path: str, layout: CsvLayout, per: str | None = None
) -> None:
    """Write CSV part files that preserve the sort order when read in file name order.

    Each part is a complete file with its own header. ``per`` is an optional partition column;
    range partitioning still spreads a large partition across multiple part files.
    """
    partition_cols = [per] if per else []
    if layout.order:
        df = df.orderBy(*partition_cols, *layout.order)
    select_exprs = [
        f"{quoted(name)} AS {quoted(label)}" for name, label in layout.labels.items()
    ]
    # In a single-column file, an unquoted empty value would be a blank line that readers skip.
    empty_value = '""' if len(select_exprs) == 1 else ""
    writer = df.selectExpr(*select_exprs, *partition_cols).write.options(
        header=layout.header,
        emptyValue=empty_value,
        maxColumns=len(select_exprs),
        **_CSV_OPTIONS,
    )
    write_once(df.sparkSession, path, writer.partitionBy(*partition_cols).csv)


def partition_dir_name(per: str) -> Column:
    """Return the partition directory name that `write_csv` uses for each value of ``per``."""

    def escape(character: Column) -> Column:
        encoded = format_string("%%%02X", F.ascii(character))
        return when(character.rlike(_PATH_ESCAPE_PATTERN), encoded).otherwise(character)

    escaped = array_join(transform(split(per, ""), escape), "")
    partition_value = when(col(per) != "", escaped).otherwise(
        "__HIVE_DEFAULT_PARTITION__"
    )
    return concat(lit(f"{per}="), partition_value)


def write_json(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write nested records as sorted JSON Lines part files."""
    writer = df.orderBy(*order).write.option("timeZone", "UTC")
    write_once(df.sparkSession, path, writer.json)
