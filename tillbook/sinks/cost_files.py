"""Unmatched row reports and progress tracking for cost imports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from tillbook.operators.costs import format_progress_entry
from tillbook.schemas import COST_COLUMNS
from tillbook.sinks.files import CsvLayout
from tillbook.sinks.logs import KeyLog
from tillbook.sinks.run import Run
from tillbook.storage import load_table

_PROGRESS_TABLE = "cost_progress"


def write_unmatched_rows(run: Run, unmatched_df: DataFrame) -> None:
    """Write this run's unmatched rows as one CSV per cost file, in the source file's layout."""
    layout = CsvLayout({name: name.upper() for name in COST_COLUMNS}, ["sheet_seq"])
    run.csv("not_found.csv", unmatched_df, layout, per="file_name")


def read_progress(run: Run) -> DataFrame:
    """Return the ``entry`` of every key processed by runs in this output folder."""
    return load_table(run.spark, run.shared(_PROGRESS_TABLE), "entry string")


def log_progress(run: Run, keys_df: DataFrame) -> None:
    """Record cost sheet keys as processed, skipping duplicates."""
    progress_log = KeyLog(
        run.shared(_PROGRESS_TABLE),
        "entry",
        lambda entry: substring_index(entry, ",", 1),
    )
    progress_log.append(keys_df.select(format_progress_entry()).distinct())
