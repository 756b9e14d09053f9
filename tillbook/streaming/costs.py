"""Streaming ingestion of cost sheet rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.operators import costs
from tillbook.operators.relational import skew_safe_join
from tillbook.schemas import UNIT_COST_TYPE
from tillbook.sinks.cost_files import log_progress, write_unmatched_rows
from tillbook.sinks.keyed_table import KeyedTable
from tillbook.storage import materialize
from tillbook.streaming.job import StreamJob

_ITEM_COSTS_SCHEMA = f"""
    inventory_item_id string, cost {UNIT_COST_TYPE}, sheet_seq bigint, sheet_rows bigint,
    file_name string, style_color string, dim string
"""


@dataclass(frozen=True)
class ItemCosts(StreamJob):
    """Maintains each item's current cost from a stream with the ``cost_sheet`` schema.

    Rows are skipped only if they match one of the distinct ``entry`` values in ``finished``. Keys
    that this job has logged still accept later rows, since a file may span several micro-batches.
    """

    name = "stream_cost_import"

    variants: DataFrame
    finished: DataFrame

    @property
    def table(self) -> KeyedTable:
        """The output table of current costs, keyed by inventory item."""
        return self._state(_ITEM_COSTS_SCHEMA, ["inventory_item_id"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        run = self._run(batch_id)
        valid_costs = costs.get_valid_costs(batch).select(
            "*", costs.format_progress_entry()
        )
        pending = materialize(
            skew_safe_join(valid_costs, self.finished, ["entry"], "left_anti")
        )
        matches = run.table(
            "matches",
            costs.match_items(costs.deduplicate_by_sheet_key(pending), self.variants),
        )
        existing = self.table.read(before=batch_id)
        affected = existing.join(
            matches.select("inventory_item_id").distinct(), "inventory_item_id"
        )
        merged = costs.resolve_final_costs(
            affected.unionByName(matches.select(existing.columns))
        )
        matched_keys = matches.select(costs.SKU_KEY).distinct()
        unmatched = skew_safe_join(pending, matched_keys, costs.SKU_KEY, "left_anti")
        run.together(
            lambda: run.outbox.set_costs(self.table.upsert(merged, batch_id)),
            lambda: write_unmatched_rows(run, costs.to_sheet_rows(unmatched)),
            lambda: run.table("quarantine", costs.get_invalid_costs(batch)),
        )
        log_progress(run, matches)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "inventory_item_id",
            "cost",
            "sheet_seq",
            col("sheet_rows").alias("rows_applied"),
        )
