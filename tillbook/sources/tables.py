"""Access the stored tables of a single shop."""

import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook import schemas
from tillbook.daily_table import DailyTable
from tillbook.functions.money import or_zero
from tillbook.operators.lists import get_first_entry
from tillbook.operators.orders.selection import get_latest_orders
from tillbook.sources.landed import read_landed_folders
from tillbook.sources.text import LIST_LINES_SCHEMA, read_list
from tillbook.storage import exists, list_folder, load_table

log = logging.getLogger(__name__)

_TABLE_KEYS = {
    "shop_orders": "order_id",
    "payouts": "payout_id",
    "balance_txns": "txn_id",
    "order_refunds": "order_id",
}


def open_current_table(spark: SparkSession, folder: str, name: str) -> DailyTable:
    """Open a current-state table that the ingestion jobs maintain in ``folder``."""
    return DailyTable(
        spark,
        posixpath.join(folder, name),
        schemas.TABLE_SCHEMAS[name],
        _TABLE_KEYS[name],
    )


def day_filter_since(start_time: datetime) -> Callable[[str], bool]:
    """Return a partition filter for days on or after the UTC date of ``start_time``."""
    return lambda day: day >= start_time.astimezone(UTC).date().isoformat()


@dataclass(frozen=True)
class Tables:
    """A folder with one ``<name>.parquet`` file or subfolder per table in `schemas.TABLE_SCHEMAS`.

    Current-state tables that the ingestion jobs maintain in the ``kept`` folder take precedence.
    """

    spark: SparkSession
    folder: str
    kept: str | None = None

    def _kept(self, name: str) -> DailyTable | None:
        if not self.kept:
            return None
        if not exists(self.spark, self.kept):
            raise FileNotFoundError(f"no kept tables at {self.kept}")
        has_table = name in _TABLE_KEYS and list_folder(
            self.spark, posixpath.join(self.kept, name)
        )
        return open_current_table(self.spark, self.kept, name) if has_table else None

    def _path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        table = self._kept(name)
        return table.read().drop("day") if table else self.read(name, None)

    def read(self, name: str, path: str | None) -> DataFrame:
        """Read table ``name`` with its schema from ``path``, defaulting to this folder's copy."""
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            path or self._path(name)
        )

    def optional(self, name: str) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist."""
        return load_table(self.spark, self._path(name), schemas.TABLE_SCHEMAS[name])

    def last_seq(self, name: str) -> int:
        """Return the maximum ``seq`` in a stored table, or 0 if it is missing or empty."""
        return self.optional(name).agg(or_zero(F.max("seq"))).first()[0]

    def recent_orders(
        self, condition: Column, run_at: datetime, days: int
    ) -> DataFrame:
        """Return current orders matching ``condition``, which must exclude any older than ``days``.

        If a current-state table exists, only those days' partitions are read, without a shuffle.
        """
        if table := self._kept("shop_orders"):
            return (
                table.read(days=day_filter_since(run_at - timedelta(days)))
                .drop("day")
                .filter(condition)
            )
        return get_latest_orders(self["shop_orders"], condition)

    def landed(self, kind: str, folder: str | None = None) -> DataFrame:
        """Read landed files of one kind from ``folder``, or by default from ``landed_files``."""
        if folder:
            return read_landed_folders(self.spark, {kind: folder})
        return self["landed_files"].filter(col("kind") == kind)

    def landed_kinds(self, kinds: Sequence[str], folder: str | None) -> DataFrame:
        """Like `landed`, but for several kinds; ``folder`` needs a subfolder for at least one."""
        if not folder:
            return self["landed_files"].filter(col("kind").isin(*kinds))
        paths = {
            kind: path
            for kind in kinds
            if exists(self.spark, path := f"{folder}/{kind}")
        }
        if not paths:
            raise FileNotFoundError(
                f"{folder} has none of the subfolders {', '.join(kinds)}"
            )
        return read_landed_folders(self.spark, paths)

    def control_list(
        self, list_name: str, path: str | None = None, given: Sequence[str] = ()
    ) -> DataFrame:
        """Return a control list as ``(seq, line)`` rows; ``given`` or ``path`` overrides it."""
        if given:
            return self.spark.createDataFrame(list(enumerate(given)), LIST_LINES_SCHEMA)
        if path:
            return read_list(self.spark, path)
        lines = self.optional("control_lines").filter(col("list_name") == list_name)
        return lines.select("seq", "line")

    def primary_location(self) -> str | None:
        """Return the ID of the first listed stock location, or None if there is none."""
        location = get_first_entry(self.control_list("locations"))
        if location is None:
            log.warning("no stock location is listed")
        return location
