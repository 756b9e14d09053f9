"""Output paths and idempotent writes for a single job run."""

import hashlib
import json
import posixpath
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook import storage
from tillbook.sinks.files import CsvLayout, write_csv
from tillbook.sinks.outbox import Outbox

_TIME_LABEL_FORMAT = "%Y%m%d-%H%M%S"


@dataclass(frozen=True)
class Run:
    """A job run's output folder ``<out>/<job>/<label>``, plus the shared state under ``out``.

    Run outputs are write-once. Rerunning a job with the same label therefore resumes after the
    last completed step and reuses the data already saved.
    """

    spark: SparkSession
    out: str
    job: str
    label: str

    @classmethod
    def at(
        cls, spark: SparkSession, out: str | None, job: str, run_at: datetime
    ) -> "Run":
        """Create a batch run labelled by time. Without ``out`` it is a dry run in scratch space."""
        label = run_at.astimezone(UTC).strftime(_TIME_LABEL_FORMAT)
        return cls(spark, out or storage.scratch_path(spark), job, label)

    @classmethod
    def of_batch(cls, spark: SparkSession, out: str, job: str, batch_id: int) -> "Run":
        """Create a run for a streaming micro-batch, labelled by its batch ID."""
        return cls(spark, out, job, f"batch-{batch_id:012d}")

    def claim(self, *arguments: Any) -> None:
        """Record the arguments that determine the run's outputs; raise if they differ on resume.

        Only a hash is stored, since the arguments may include a password.
        """
        digest = hashlib.sha256(
            json.dumps(arguments, default=str, sort_keys=True).encode()
        )
        marker = self.path(f"_arguments/{digest.hexdigest()}")
        existing_markers = storage.list_folder(self.spark, posixpath.dirname(marker))
        if any(entry.path != marker for entry in existing_markers):
            raise ValueError(
                f"the run {self.job}/{self.label} was started with other arguments;"
                " repeat those to resume it, or give a new run time"
            )
        storage.touch(self.spark, marker)

    def reserve(self, count: int, after: int = 0) -> int:
        """Reserve ``count`` ``seq`` values above ``after`` and all prior loads; return the first.

        A run reserves once; on resume, requesting the same count returns the same range.
        """
        reservation_key = f"{count}-{self.name}"
        reservations = [
            e.name.split("-", 1)
            for e in storage.list_folder(self.spark, self.shared("seq"))
        ]
        range_ends = {name: int(end) for end, name in reservations}
        end = range_ends.get(
            reservation_key, max([after + 1, *range_ends.values()]) + count
        )
        storage.touch(self.spark, self.shared("seq", f"{end}-{reservation_key}"))
        return end - count

    @property
    def name(self) -> str:
        """The run's identifier, unique within its output folder."""
        return f"{self.job}-{self.label}"

    @property
    def time(self) -> datetime:
        """The UTC timestamp of a batch run, parsed from its label."""
        return datetime.strptime(self.label, _TIME_LABEL_FORMAT).replace(tzinfo=UTC)

    @property
    def kept_tables(self) -> str:
        """The folder of persistent tables maintained by the load jobs."""
        return self.shared("tables")

    @property
    def outbox(self) -> Outbox:
        """The change request outbox shared by all jobs that write to the same output folder."""
        return Outbox(self.spark, self.shared("outbox"))

    def shared(self, *parts: str) -> str:
        """Return a path for state that persists across runs."""
        return posixpath.join(self.out, *parts)

    def path(self, name: str) -> str:
        """Return the path of one of this run's outputs."""
        return self.shared(self.job, self.label, name)

    def previous(self) -> "Run | None":
        """Return the job's previous run, whether or not it completed."""
        labels = (
            run.name for run in storage.list_folder(self.spark, self.shared(self.job))
        )
        label = max((label for label in labels if label < self.label), default=None)
        return replace(self, label=label) if label else None

    def earlier(self, name: str) -> str | None:
        """Return the path of an output from the job's most recent prior run that wrote it."""
        runs = storage.list_folder(self.spark, self.shared(self.job))
        paths = (
            f"{run.path}/{name}" for run in reversed(runs) if run.name < self.label
        )
        return next((path for path in paths if storage.exists(self.spark, path)), None)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Save a Parquet table and read it back."""
        return storage.save_table(df, self.path(name))

    def tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save several tables concurrently and read them back."""
        saved = self.together(*(partial(self.table, *item) for item in tables.items()))
        return dict(zip(tables, saved, strict=True))

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent steps as concurrent Spark jobs, so small jobs fill idle task slots.

        Waits for all steps, then returns their results or raises the first failing step's error.
        """
        inherit_properties = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(steps)) as pool:
            futures = [
                pool.submit(copy_context().run, inherit_properties(step))
                for step in steps
            ]
        return [future.result() for future in futures]

    def csv(
        self, name: str, df: DataFrame, layout: CsvLayout, per: str | None = None
    ) -> None:
        """Save a CSV export."""
        write_csv(df, self.path(name), layout, per)

    def once(self, step: str, action: Callable[[], None]) -> None:
        """Perform a side effect outside the run's folder, unless this run already completed it."""
        marker = self.path(f"_{step}")
        if not storage.exists(self.spark, marker):
            action()
            storage.touch(self.spark, marker)
