"""The current orders table, shared by all load and tagging jobs in an output folder.

Orders are partitioned by UTC creation date. New pages and tags affect recent orders, so a load
rewrites only a few partitions regardless of history size, and a lookback reads only its date range.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.daily_table import ChangeSet, DailyTable, day_partition_value
from tillbook.functions import size_or_zero
from tillbook.functions.dates import utc_date
from tillbook.operators.orders.history import (
    assign_upsert_actions,
    deduplicate_incoming,
    should_upsert,
)
from tillbook.operators.orders.selection import get_latest_orders
from tillbook.operators.orders.tags import add_tags, build_conditional_tags
from tillbook.sinks.run import Run
from tillbook.sources.tables import day_filter_since, open_current_table
from tillbook.storage import materialize


def _with_day_partition(orders_df: DataFrame) -> DataFrame:
    return orders_df.withColumn("day", day_partition_value(utc_date("created_at")))


@dataclass(frozen=True)
class OrderTable:
    """One run's view of the current orders. Each run applies one load, which a rerun skips."""

    table: DailyTable
    load: str

    @classmethod
    def of(cls, run: Run, snapshots_df: DataFrame) -> "OrderTable":
        """Open the table in the run's output folder and ingest any new stored order snapshots.

        The first run seeds the table with each order's latest snapshot. Snapshots stored later,
        with higher ``seq`` values, are merged the same way as fetched pages.
        """
        order_table = cls(
            open_current_table(run.spark, run.kept_tables, "shop_orders"), run.name
        )
        high_water_mark = order_table.table.notes().get("last_stored_seq")
        new_df = (
            snapshots_df
            if high_water_mark is None
            else snapshots_df.filter(col("seq") > high_water_mark)
        )
        (max_seq,) = new_df.agg(F.max("seq")).first()
        if max_seq is not None:
            order_table.table.apply(
                f"stored-{max_seq}",
                lambda: order_table._take_in(get_latest_orders(new_df), max_seq),
            )
        return order_table

    def _take_in(self, orders_df: DataFrame, max_seq: int) -> ChangeSet:
        if "last_seq" in self.table.notes():
            change_set = self._merged(orders_df)
        else:
            change_set = ChangeSet(
                _with_day_partition(orders_df), notes={"last_seq": max_seq}
            )
        return change_set._replace(
            notes={**change_set.notes, "last_stored_seq": max_seq}
        )

    def _merged(self, incoming_df: DataFrame) -> ChangeSet:
        latest_df = materialize(deduplicate_incoming(incoming_df))
        min_seq, max_seq = latest_df.agg(F.min("seq"), F.max("seq")).first()
        seq_offset = (
            0
            if min_seq is None
            else self.table.notes().get("last_seq", 0) + 1 - min_seq
        )
        existing_df = self.table.near(latest_df).select("order_id", "fetched_at", "day")
        actions_df = materialize(assign_upsert_actions(latest_df, existing_df))
        upsert_keys_df = actions_df.filter(should_upsert())
        upserts_df = latest_df.join(upsert_keys_df, "order_id", "left_semi").withColumn(
            "seq", col("seq") + seq_offset
        )
        return ChangeSet(
            added=_with_day_partition(upserts_df),
            removed=upsert_keys_df.filter(col("day").isNotNull()),
            report=actions_df.select("order_id", "action"),
            notes={} if max_seq is None else {"last_seq": max_seq + seq_offset},
        )

    def merge(self, incoming_df: DataFrame) -> DataFrame:
        """Upsert newly fetched snapshots and return the ``action`` taken for each order.

        Upserted rows get ``seq`` values after the existing ones, preserving their relative order.
        """
        self.table.apply(self.load, partial(self._merged, incoming_df))
        return self.table.report(self.load)

    def tag(self, conditions: Mapping[str, Column], since: datetime) -> DataFrame:
        """Add each tag to the orders that meet its condition, from the day of ``since`` onward.

        Returns ``order_id``, ``added``, ``tags`` and ``tags_raw`` for orders that received a tag.
        """

        def build_tag_changes() -> ChangeSet:
            recent_df = self.table.read(days=day_filter_since(since))
            to_tag_df = recent_df.withColumn(
                "added", build_conditional_tags(conditions)
            ).filter(size_or_zero("added") > 0)
            tagged_df = materialize(add_tags(to_tag_df, "added"))
            return ChangeSet(
                tagged_df,
                tagged_df,
                tagged_df.select("order_id", "added", "tags", "tags_raw"),
            )

        self.table.apply(self.load, build_tag_changes)
        return self.table.report(self.load)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the orders as of this run's load, optionally from the day of ``since`` onward."""
        return self.table.read(
            self.load, day_filter_since(since) if since else bool
        ).drop("day")
