"""File and folder utilities for any file system that Spark is configured to access.

Outputs are written to a hidden staging path and renamed on completion, so a path either holds a
complete result or does not exist. Data that existed before a run is never deleted.
"""

import functools
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tillbook.session import is_local

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


class FileEntry(NamedTuple):
    """Metadata for a file or subfolder in a folder listing."""

    name: str
    path: str
    size: int
    modified: int


def _resolve_hadoop_path(context: SparkContext, path: str):
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's non-hidden entries sorted by name, treating a missing folder as empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = {
        status.getPath().getName(): status for status in fs.listStatus(hadoop_path)
    }
    return [
        FileEntry(
            name,
            posixpath.join(folder, name),
            status.getLen(),
            status.getModificationTime(),
        )
        for name, status in sorted(statuses.items())
        if not name.startswith(("_", "."))
    ]


def get_file_status(spark: SparkSession, path: str) -> FileEntry | None:
    """Return a file's size and modification time, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return FileEntry(
        hadoop_path.getName(), path, status.getLen(), status.getModificationTime()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read the full contents of a small UTF-8 file, such as a marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(
    spark: SparkSession, path: str, text: str, *, overwrite: bool = False
) -> None:
    """Write a small UTF-8 file."""
    concatenate(spark, [], path, text.encode(), overwrite=overwrite)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark.sparkContext, source)
    _, target_path = _resolve_hadoop_path(spark.sparkContext, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    fs.createNewFile(hadoop_path)


def concatenate(
    spark: SparkSession,
    pieces: Sequence[tuple[str, int]],
    target: str,
    tail: bytes = b"",
    *,
    overwrite: bool = False,
) -> None:
    """Stream each ``(path, byte offset)`` in ``pieces`` into ``target``, then append ``tail``."""
    context = spark.sparkContext
    target_fs, target_path = _resolve_hadoop_path(context, target)
    output_stream = target_fs.create(target_path, overwrite)
    try:
        for path, offset in pieces:
            source_fs, source_path = _resolve_hadoop_path(context, path)
            input_stream = source_fs.open(source_path)
            try:
                input_stream.seek(offset)
                input_stream.transferTo(output_stream)
            finally:
                input_stream.close()
        output_stream.write(tail)
    finally:
        output_stream.close()


def staging_path(path: str) -> str:
    """Return a unique sibling of ``path`` that Spark's readers and `list_folder` ignore."""
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_staging-{uuid.uuid4().hex}"
    )


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a staging path and rename it to ``path``, unless ``path`` already exists.

    This makes an interrupted job safe to rerun: completed steps are skipped, and partial
    output is never visible.
    """
    if not exists(spark, path):
        staging = staging_path(path)
        write(staging)
        move(spark, staging, path)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table unless it already exists, and return the stored data."""
    spark = rows.sparkSession
    write_once(spark, path, rows.write.parquet)
    return spark.read.schema(rows.schema).parquet(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def load_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read the Parquet files under ``path``, treating a missing path as empty."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return context.getCheckpointDir()


@functools.cache
def _get_app_scratch_folder(context: SparkContext, shared: str) -> str:
    folder = posixpath.join(shared, f"tillbook-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(context, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the cluster's checkpoint folder, deleted on application exit."""
    folder = _get_app_scratch_folder(spark.sparkContext, _get_checkpoint_folder(spark))
    return posixpath.join(_scratch_folder.get() or folder, uuid.uuid4().hex)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a temporary folder that is deleted on exit."""
    folder = scratch_path(spark)
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def lasting_scratch() -> Iterator[None]:
    """Exempt the block's scratch tables from cleanup by an enclosing `short_lived_scratch`."""
    token = _scratch_folder.set(None)
    try:
        yield
    finally:
        _scratch_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it in a scratch table that survives executor loss.

    Besides truncating lineage, this gives downstream steps column pruning and accurate size
    statistics, which Spark uses to decide whether to broadcast the table.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
