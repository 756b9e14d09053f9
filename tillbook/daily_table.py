"""A Parquet table partitioned by day, where each load overwrites only the affected partitions.

Spark's dynamic partition overwrite deletes each old partition before moving the new one in, so a
crash in between loses rows. Instead, each load writes its partitions to its own directory, with a
manifest mapping every partition to the load that stores it, and commits with a single rename.
Nothing is deleted.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from tillbook import storage
from tillbook.operators.bloom import filter_bloom_matches
from tillbook.operators.frames import conform_to_schema
from tillbook.operators.relational import skew_safe_join

_NULL_DATE_PARTITION = "0000-00-00"
_MANIFEST_FILE = "_contents.json"


def day_partition_value(day: Column) -> Column:
    """Return the ``day`` partition value for a date. Null dates sort before all others."""
    return when(day.isNull(), _NULL_DATE_PARTITION).otherwise(
        least(day, lit(date.max)).cast("string")
    )


class ChangeSet(NamedTuple):
    """The rows a load inserts, with their ``day``, and the ``(key, day)`` pairs it deletes.

    ``report`` and the ``notes`` metadata are saved with the load. Each metadata entry carries
    over to later loads until it is overwritten.
    """

    added: DataFrame
    removed: DataFrame | None = None
    report: DataFrame | None = None
    notes: Mapping[str, int] | None = None


@dataclass(frozen=True)
class DailyTable:
    """A versioned table stored as a sequence of loads under ``path``.

    Rows follow ``schema`` plus a ``day`` partition column. Each key belongs to one partition.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str

    def _folder(self, load_id: str | None) -> str | None:
        loads = reversed(storage.list_folder(self.spark, self.path))
        matching_paths = (
            entry.path
            for entry in loads
            if load_id in (None, entry.name.split("-", 1)[1])
        )
        return next(matching_paths, None)

    def _contents(self, load_id: str | None = None) -> dict[str, Any]:
        if folder := self._folder(load_id):
            return json.loads(
                storage.read_text(self.spark, f"{folder}/{_MANIFEST_FILE}")
            )
        return {"number": 0, "days": {}, "notes": {}}

    def notes(self, load_id: str | None = None) -> dict[str, int]:
        """Return the metadata as of the given load, defaulting to the latest."""
        return self._contents(load_id)["notes"]

    def read(
        self, load_id: str | None = None, days: Callable[[str], bool] = bool
    ) -> DataFrame:
        """Read the table as of the given load, defaulting to the latest.

        Partitions that fail the ``days`` predicate are pruned before file listing.
        """
        partitions = self._contents(load_id)["days"].items()
        paths = [
            f"{self.path}/{load_dir}/day={day}"
            for day, load_dir in partitions
            if days(day)
        ]
        schema = f"{self.schema}, day string"
        if not paths:
            return storage.empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).drop("load")

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching the given keys, plus any Bloom filter false positives.

        The table is not shuffled. If keys increase over time, the key range filter lets the scan
        skip older partitions using their min/max statistics.
        """
        min_key, max_key = keys_df.agg(F.min(self.key), F.max(self.key)).first()
        in_range_df = self.read().filter(col(self.key).between(min_key, max_key))
        return filter_bloom_matches(in_range_df, self.key, keys_df.select(self.key))

    def apply(self, load_id: str, compute_changes: Callable[[], ChangeSet]) -> None:
        """Compute and commit a change set, unless ``load_id`` has already been committed."""
        if not self._folder(load_id):
            prev_manifest = self._contents()
            changes = compute_changes()
            load_dir = f"load={prev_manifest['number'] + 1:09d}-{load_id}"
            storage.write_once(
                self.spark,
                f"{self.path}/{load_dir}",
                lambda path: self._write(changes, prev_manifest, load_dir, path),
            )

    def report(self, load_id: str) -> DataFrame:
        """Read the report saved with the given load."""
        return self.spark.read.parquet(f"{self._folder(load_id)}/report")

    def _write(
        self,
        changes: ChangeSet,
        prev_manifest: dict[str, Any],
        load_dir: str,
        path: str,
    ) -> None:
        df, affected_days = conform_to_schema(changes.added, self.schema, "day"), set()
        if prev_manifest["days"]:
            removed_df = df.limit(0) if changes.removed is None else changes.removed
            days_df = df.select("day").union(removed_df.select("day")).distinct()
            affected_days = {row.day for row in days_df.collect()}
            existing_df = self.read(days=affected_days.__contains__)
            df = df.unionByName(
                skew_safe_join(existing_df, removed_df, [self.key], "left_anti")
            )
        # Rebalance so a small partition gets one file and a large one is split across tasks.
        df.hint("rebalance", "day").write.partitionBy("day").parquet(path)
        written_days = (
            entry.name.removeprefix("day=")
            for entry in storage.list_folder(self.spark, path)
        )
        unchanged_partitions = {
            day: folder
            for day, folder in prev_manifest["days"].items()
            if day not in affected_days
        }
        manifest = {
            "number": prev_manifest["number"] + 1,
            "days": unchanged_partitions | dict.fromkeys(written_days, load_dir),
            "notes": prev_manifest["notes"] | dict(changes.notes or {}),
        }
        if changes.report is not None:
            changes.report.write.parquet(f"{path}/report")
        storage.write_text(self.spark, f"{path}/{_MANIFEST_FILE}", json.dumps(manifest))
