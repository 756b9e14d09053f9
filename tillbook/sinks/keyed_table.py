"""A merge-on-read Parquet table with one row per key, supporting upserts without a rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.operators.frames import conform_to_schema
from tillbook.operators.relational import last_per_key
from tillbook.storage import FileEntry, empty_table, list_folder, save_table

_FULL, _CHANGES = "full", "changes"


def _parse_version_number(version: FileEntry) -> int:
    return int(version.name.partition("-")[0])


def is_plain_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or contains anything other than `KeyedTable` versions."""
    version_suffixes = (f"-{_FULL}", f"-{_CHANGES}")
    return any(
        not entry.name.endswith(version_suffixes) for entry in list_folder(spark, path)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as numbered versions under ``path``, each a delta or a full snapshot.

    Versions are immutable, so repeating a write with the same version number is a no-op.
    After ``most_changes`` deltas, the table is compacted into a full snapshot to bound read
    cost. Versions older than the latest snapshot are no longer read.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    most_changes: int = 16

    def _live_versions(self, before: int | None = None) -> list[FileEntry]:
        versions = [
            version
            for version in list_folder(self.spark, self.path)
            if before is None or _parse_version_number(version) < before
        ]
        snapshot_indices = [
            i for i, version in enumerate(versions) if version.name.endswith(_FULL)
        ]
        return versions[max(snapshot_indices, default=0) :]

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has never been written."""
        return max(map(_parse_version_number, self._live_versions()), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or those prior to version ``before``. A missing table is empty."""
        version_dfs = [
            self.spark.read.schema(self.schema)
            .parquet(version.path)
            .withColumn("_version", lit(_parse_version_number(version)))
            for version in self._live_versions(before)
        ]
        if not version_dfs:
            return empty_table(self.spark, self.schema)
        df = reduce(DataFrame.unionByName, version_dfs)
        if len(version_dfs) > 1:
            df = last_per_key(df, self.keys, ["_version"])
        return df.drop("_version")

    def replace(self, df: DataFrame, version: int) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._save(df, version, _FULL)

    def upsert(self, changes_df: DataFrame, version: int) -> DataFrame:
        """Upsert ``changes_df`` by key and return those rows as stored."""
        stored_df = self._save(changes_df, version, _CHANGES)
        if len(self._live_versions(before=version + 1)) > self.most_changes:
            self.replace(self.read(before=version + 1), version)
        return stored_df

    def _save(self, df: DataFrame, version: int, version_type: str) -> DataFrame:
        return save_table(
            conform_to_schema(df, self.schema),
            f"{self.path}/{version:012d}-{version_type}",
        )
