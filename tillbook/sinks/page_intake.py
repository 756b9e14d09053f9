"""Ingest landed pages: decode them once and quarantine the invalid ones."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, timestamp_micros, unix_micros

from tillbook.functions.dates import utc_date
from tillbook.sinks.logs import KeyLog
from tillbook.sinks.run import Run
from tillbook.sources.landed import PageShape, decode_pages, get_invalid_pages
from tillbook.storage import materialize


def quarantine_pages(
    run: Run, table_name: str, pages_df: DataFrame, strict: bool
) -> None:
    """Save invalid decoded pages to a quarantine table. If ``strict``, raise if there are any."""
    invalid_df = run.table(table_name, get_invalid_pages(pages_df))
    if strict and (page := invalid_df.select("file_name", "verdict").first()):
        raise ValueError(f"page {page.file_name} is faulty: {page.verdict}")


def ingest_pages(
    run: Run, files: DataFrame, shape: PageShape, strict: bool
) -> DataFrame:
    """Decode and materialize files of one kind, run `quarantine_pages`, and return all pages."""
    pages_df = materialize(decode_pages(files, shape))
    quarantine_pages(run, f"quarantine/{shape.kind}", pages_df, strict)
    return pages_df


@contextmanager
def taking_new_files(run: Run, files: DataFrame, identity: str) -> Iterator[DataFrame]:
    """Yield the landed files this job has not yet processed, and log them on success.

    Files are keyed by timestamp and the ``identity`` column, so late-arriving files are still
    processed. A resumed run gets the same files as its first attempt.
    """
    processed_log = KeyLog(
        run.shared("taken_files", run.job), "file_key", lambda key: key.substr(1, 10)
    )
    landed_micros = unix_micros("landed_at")
    keyed_df = files.withColumn(
        "file_key", concat_ws("|", utc_date("landed_at"), landed_micros, identity)
    )
    new_files_df = run.table(
        "files",
        processed_log.unlogged(keyed_df.select("file_key", "landed_at").distinct()),
    )
    # Use a literal for the earliest timestamp so that predicate pushdown skips older files.
    min_landed_at = timestamp_micros(
        lit(new_files_df.agg(F.min(landed_micros)).first()[0]).cast("bigint")
    )
    yield keyed_df.filter(col("landed_at") >= min_landed_at).join(
        new_files_df, "file_key", "left_semi"
    )
    processed_log.append(new_files_df)
