"""Applying stock files as they are dropped."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.functions.money import or_zero
from tillbook.operators.relational import last_per_key, skew_safe_join
from tillbook.operators.stock.feed import (
    FEED_ORDER,
    get_latest_levels,
    get_rejected_rows,
    valid_rows,
)
from tillbook.operators.stock.sync import get_barcode_item_pairs, build_item_updates
from tillbook.sinks.keyed_table import KeyedTable
from tillbook.sinks.outbox import build_quantity_requests
from tillbook.sinks.stock_files import (
    ARCHIVED_FEED_SCHEMA,
    archive_files,
    list_archived_drops,
    stamp_file_names,
    write_unknown_barcodes,
)
from tillbook.sources.stock_feed import read_new_stock_files
from tillbook.storage import list_folder, save_table, touch
from tillbook.streaming.job import StreamJob, create_inbox_reader

_LEVELS_SCHEMA = """
    barcode string, quantity bigint, file_name string, rows_seen bigint, item_count bigint,
    dropped_at timestamp, seq bigint
"""


@dataclass(frozen=True)
class StockLevels(StreamJob):
    """Keeps every barcode's current quantity from a stream in the ``stock_feed`` layout.

    Levels are ordered by their file's own time, so a late file never overwrites newer stock.
    """

    name = "stream_stock_files"

    variants: DataFrame
    location: str | None

    @property
    def table(self) -> KeyedTable:
        """The stored levels."""
        return self._state(_LEVELS_SCHEMA, ["barcode"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._apply(
            batch, stamp_file_names(batch, lit(self._run(batch_id).label)), batch_id
        )

    def _apply(self, batch: DataFrame, for_archive: DataFrame, batch_id: int) -> None:
        run = self._run(batch_id)
        valid = valid_rows(batch)
        items = get_barcode_item_pairs(self.variants)
        levels = self.table.upsert(
            self._merged(get_latest_levels(valid), items, batch_id), batch_id
        )
        requests = build_quantity_requests(
            build_item_updates(levels, items), self.location
        )
        unknown = skew_safe_join(
            valid, levels.filter("item_count = 0"), ["barcode"], "left_semi"
        )
        run.together(
            lambda: run.outbox.set_quantities(requests),
            lambda: run.table("quarantine", get_rejected_rows(batch)),
            lambda: write_unknown_barcodes(run, unknown),
            lambda: archive_files(run, for_archive),
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(col("barcode") != "").drop(*FEED_ORDER)

    def _merged(self, arrived: DataFrame, items: DataFrame, batch_id: int) -> DataFrame:
        stored = self.table.read(before=batch_id).select(arrived.columns)
        both = arrived.unionByName(stored.join(arrived, "barcode", "left_semi"))
        counts = items.groupBy("barcode").agg(count("*").alias("item_count"))
        return (
            last_per_key(both, ["barcode"], FEED_ORDER, rows_seen=F.sum("rows_seen"))
            .join(counts, "barcode", "left")
            .withColumn("item_count", or_zero("item_count"))
        )


@dataclass(frozen=True)
class StockLevelsFromFiles(StockLevels):
    """The same for a folder in which the ERP drops CSV files, under new names or reused ones.

    Spark's file source passes over a path that it has seen before. So each drop is first copied,
    under a name of its own, to an inbox in the job's folder, and the stream reads that.
    """

    def take_in(self, folder: str) -> DataFrame:
        """Copy the drops with a new name or time to the inbox, and return it as a stream."""
        inbox = self.path("inbox")
        touch(self.spark, f"{inbox}/_open")
        feed = read_new_stock_files(
            self.spark, folder, list_archived_drops(self.spark, inbox)
        )
        if not feed.isEmpty():
            label = f"drop-{len(list_folder(self.spark, inbox)):012d}"
            save_table(stamp_file_names(feed, lit(label)), f"{inbox}/{label}")
        return (
            create_inbox_reader(self.spark).schema(ARCHIVED_FEED_SCHEMA).parquet(inbox)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        as_dropped = batch.drop("file_name").withColumnRenamed(
            "dropped_as", "file_name"
        )
        self._apply(as_dropped, batch, batch_id)
