"""Archiving of processed stock files, and per-file reports of unknown barcodes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, desc, lit, when

from tillbook.schemas import STOCK_FEED_SCHEMA
from tillbook.sinks.files import CsvLayout, partition_dir_name
from tillbook.sinks.run import Run
from tillbook.storage import (
    empty_table,
    exists,
    list_folder,
    load_table,
    move,
    save_table,
    write_once,
)

ARCHIVED_FEED_SCHEMA = f"{STOCK_FEED_SCHEMA}, dropped_as string"
_MANIFEST_SCHEMA = (
    "file_name string, dropped_as string, dropped_at timestamp, folder string"
)
_UNKNOWN_BARCODES_FILE = "unknown_barcodes.csv"


def get_archive_folder(run: Run) -> str:
    """Return the audit archive path shared by all stock jobs in the run's output folder."""
    return run.shared("stock_archive")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archived ``stock_feed`` rows, with the original file name in ``dropped_as``."""
    return load_table(spark, folder, ARCHIVED_FEED_SCHEMA)


def _get_run_archive_path(run: Run) -> str:
    return f"{get_archive_folder(run)}/{run.job}-{run.label}"


def stamp_file_names(feed: DataFrame, stamp: Column) -> DataFrame:
    """Convert the feed to the archive schema. ``stamp`` disambiguates file names the ERP reuses."""
    stamped_name = concat_ws("-", stamp, "file_name")
    return feed.withColumns({"file_name": stamped_name, "dropped_as": col("file_name")})


def _copy_files(files: DataFrame, path: str) -> None:
    writer = files.withColumn("file", col("file_name")).write.partitionBy("file")
    write_once(files.sparkSession, path, writer.parquet)


def archive_files(run: Run, files: DataFrame) -> DataFrame:
    """Archive the output of `stamp_file_names` for auditing and read it back.

    The source files are left in place.
    """
    _copy_files(files, _get_run_archive_path(run))
    _load_manifest(run.spark, get_archive_folder(run))
    return load_table(run.spark, _get_run_archive_path(run), files.schema.toDDL())


@contextmanager
def archiving(run: Run, feed: DataFrame) -> Iterator[DataFrame]:
    """Yield a snapshot of the feed and move it to the archive if the block succeeds.

    A resumed run reuses the snapshot from its first attempt, so a file that arrives between
    attempts is not archived without being processed.
    """
    is_archived = exists(run.spark, _get_run_archive_path(run))
    path = _get_run_archive_path(run) if is_archived else run.path("in_progress")
    _copy_files(stamp_file_names(feed, lit(run.label)), path)
    snapshot = read_archive(run.spark, path).withColumn("file_name", col("dropped_as"))
    yield snapshot.drop("dropped_as")
    if not is_archived:
        move(run.spark, path, _get_run_archive_path(run))
    _load_manifest(run.spark, get_archive_folder(run))


def _load_manifest(spark: SparkSession, archive: str) -> DataFrame:
    """Add any new archive folders to the manifest table, then load it (one row per file)."""
    manifest_path = f"{archive.rstrip('/')}_contents"
    indexed_folders = {entry.name for entry in list_folder(spark, manifest_path)}
    for entry in list_folder(spark, archive):
        if entry.name not in indexed_folders:
            files = read_archive(spark, entry.path).select(
                "file_name", "dropped_as", "dropped_at"
            )
            manifest_rows = files.distinct().withColumn("folder", lit(entry.name))
            save_table(manifest_rows, f"{manifest_path}/{entry.name}")
    return load_table(spark, manifest_path, _MANIFEST_SCHEMA)


def list_archived_drops(spark: SparkSession, archive: str) -> DataFrame:
    """Return the original ``(file_name, dropped_at)`` of each archived file."""
    return _load_manifest(spark, archive).select(
        col("dropped_as").alias("file_name"), "dropped_at"
    )


def read_latest_archived_file(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived file with the latest ``dropped_at``, breaking ties by greatest file name.

    The file is looked up in the manifest, so only its partition is scanned.
    """
    latest = (
        _load_manifest(spark, archive)
        .orderBy(desc("dropped_at"), desc("file_name"))
        .first()
    )
    if not latest:
        return empty_table(spark, ARCHIVED_FEED_SCHEMA)
    files = spark.read.schema(f"{ARCHIVED_FEED_SCHEMA}, file string").parquet(
        f"{archive}/{latest.folder}"
    )
    return files.filter(col("file") == latest.file_name).drop("file")


def write_unknown_barcodes(run: Run, unmatched_rows: DataFrame) -> None:
    """Write a headerless CSV of unknown barcodes for each feed file, in feed order."""
    layout = CsvLayout({"barcode": "Barcode"}, ["seq"], header=False)
    run.csv(_UNKNOWN_BARCODES_FILE, unmatched_rows, layout, per="file_name")


def write_digest(run: Run, digest: DataFrame) -> None:
    """Save the staff notification digest, adding the unknown barcodes path to ``notify`` rows."""
    path = concat(
        lit(f"{run.path(_UNKNOWN_BARCODES_FILE)}/"), partition_dir_name("file_name")
    )
    run.table(
        "digest", digest.withColumn("unknown_barcodes_path", when(col("notify"), path))
    )
