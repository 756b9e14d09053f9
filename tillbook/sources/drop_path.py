"""Streaming source for stock files that the ERP delivers by overwriting a single path.

Spark's file source tracks files by path, so it would ingest only the first drop. A stream must also
be able to replay a batch after the file has been overwritten. This source therefore tracks its own
offsets: each complete drop is copied once to a numbered inbox folder, and the inbox is streamed.
"""

import hashlib
import json
import logging
import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, timestamp_millis, xxhash64

from tillbook import storage
from tillbook.operators.frames import conform_to_schema
from tillbook.schemas import STOCK_FEED_SCHEMA
from tillbook.sources.stock_feed import read_stock_feed

log = logging.getLogger(__name__)

DROP_ROWS_SCHEMA = f"{STOCK_FEED_SCHEMA}, drop_no int"
SETTLE_SECONDS = 5.0
_POLL_INTERVAL_SECONDS = 0.5
# Size of the seq range allocated to each drop, so that seq preserves arrival order across drops.
_SEQ_PER_DROP = 10**12


class CompletionMarker(NamedTuple):
    """The JSON payload that the producer writes to a marker file once a drop is complete.

    ``id`` must be unique per drop. ``bytes`` is the file size and ``dropped_at`` is an ISO
    timestamp that overrides the file's modification time; both are optional.
    """

    id: str
    bytes: int | None = None
    dropped_at: str | None = None


class FileSnapshot(NamedTuple):
    """The watched file's status at a point in time, and its completion marker if required."""

    file: storage.FileEntry
    announcement: CompletionMarker | None


@dataclass(frozen=True)
class DropWatcher:
    """Ingests each complete drop at ``path`` into ``inbox`` exactly once.

    With a ``marker`` file, a drop is complete once its marker is written. Drops are deduplicated by
    marker ID, so identical files still count. Otherwise a drop is complete once unchanged for
    ``settle_seconds``, and is a duplicate if its timestamp and content both match the previous one.
    """

    spark: SparkSession
    path: str
    inbox: str
    marker: str | None = None
    settle_seconds: float = SETTLE_SECONDS

    def offset(self) -> int:
        """Return the number of drops ingested so far."""
        return len(storage.list_folder(self.spark, self.inbox))

    def look(self) -> FileSnapshot | None:
        """Return the current snapshot, or None if the file is missing or awaiting a valid marker."""
        file = storage.get_file_status(self.spark, self.path)
        if not file or not self.marker:
            return file and FileSnapshot(file, None)
        marker_file = storage.get_file_status(self.spark, self.marker)
        if not marker_file or marker_file.modified < file.modified:
            return None
        try:
            completion = CompletionMarker(
                **json.loads(storage.read_text(self.spark, self.marker))
            )
        except (ValueError, TypeError):
            log.warning("the marker %s is unfinished or malformed", self.marker)
            return None
        return (
            FileSnapshot(file, completion)
            if completion.bytes in (None, file.size)
            else None
        )

    def take(self) -> bool:
        """Copy the file to the inbox if it is a new, complete drop. Return True if ingested."""
        snapshot = self.look()
        settle_deadline = time.monotonic() + self.settle_seconds
        if not snapshot:
            return False
        ingested_ids = [
            entry.name.split("-")[1]
            for entry in storage.list_folder(self.spark, self.inbox)
        ]
        try:
            staged = self._copy(snapshot, ingested_ids)
        except (Py4JJavaError, PySparkException):
            if self.look() == snapshot:
                raise
            staged = None
        if staged and not self.marker:
            time.sleep(max(0, settle_deadline - time.monotonic()))
        if not staged or self.look() != snapshot:
            return False
        storage.move(self.spark, *staged)
        return True

    def arrivals(self, seconds: float) -> Iterator[int]:
        """Poll the path for ``seconds``, yielding the new offset after each ingested drop."""
        deadline = time.monotonic() + seconds
        last_snapshot = None
        while True:
            if (snapshot := self.look()) != last_snapshot and self.take():
                yield self.offset()
            last_snapshot = snapshot
            if time.monotonic() >= deadline:
                return
            time.sleep(_POLL_INTERVAL_SECONDS)

    def _copy(
        self, snapshot: FileSnapshot, ingested_ids: list[str]
    ) -> tuple[str, str] | None:
        """Stage a new drop and return its staging and target paths, or None for a duplicate."""
        file, completion = snapshot
        if completion:
            drop_id = hashlib.sha256(str(completion.id).encode()).hexdigest()[:32]
            if drop_id in ingested_ids:
                return None
            rows = self._rows(file)
            if completion.dropped_at:
                dropped_at = datetime.fromisoformat(completion.dropped_at)
                rows = rows.withColumn(
                    "dropped_at",
                    lit(dropped_at.replace(tzinfo=dropped_at.tzinfo or UTC)),
                )
        else:
            rows = self._rows(file)
            (drop_id,) = rows.agg(F.hex(bit_xor(xxhash64(*rows.columns)))).first()
            if drop_id in ingested_ids[-1:]:
                return None
        drop_no = len(ingested_ids) + 1
        target_path = f"{self.inbox}/{drop_no:09d}-{drop_id}"
        staging_path = storage.staging_path(target_path)
        sequence_columns = {
            "seq": col("seq") + drop_no * _SEQ_PER_DROP,
            "drop_no": lit(drop_no),
        }
        rows.withColumns(sequence_columns).write.parquet(staging_path)
        return staging_path, target_path

    def _rows(self, file: storage.FileEntry) -> DataFrame:
        """Read the file. An empty file yields one placeholder row, so it still counts as a drop."""
        if file.size:
            return read_stock_feed(self.spark, self.path)
        dropped_at = timestamp_millis(lit(file.modified))
        file_metadata = {
            "seq": lit(0),
            "file_name": lit(file.name),
            "dropped_at": dropped_at,
        }
        return conform_to_schema(
            self.spark.range(1).withColumns(file_metadata), STOCK_FEED_SCHEMA
        )
