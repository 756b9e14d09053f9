"""Base class and shared helpers for streaming jobs."""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillbook.sinks.keyed_table import KeyedTable
from tillbook.sinks.run import Run
from tillbook.storage import short_lived_scratch


def create_inbox_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts late files. By default Spark skips those a week late."""
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and batch outputs in ``<out>/<name>``."""

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    spark: SparkSession
    out: str

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply streaming transformations. By default, return the first stream unchanged."""
        return streams[0]

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform` output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result table as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that runs at interval ``every`` or, if unset, stops after the available data."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self._write_and_release)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    @contextmanager
    def running(self, *streams: DataFrame) -> Iterator[Callable[[], None]]:
        """Run the query for the duration of a ``with`` block.

        Yields a callable that blocks until all available data has been processed.
        """
        query = self.start(*streams, every="100 milliseconds")
        try:
            yield query.processAllAvailable
            query.processAllAvailable()
        finally:
            query.stop()

    def path(self, *parts: str) -> str:
        """Return a path under the job's directory."""
        return posixpath.join(self.out, self.name, *parts)

    def _write_and_release(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            self.write_batch(batch_df, batch_id)

    def _run(self, batch_id: int) -> Run:
        return Run.of_batch(self.spark, self.out, self.name, batch_id)

    def _state(self, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.path("table"), schema, keys)
