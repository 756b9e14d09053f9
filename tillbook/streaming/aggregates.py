"""Tables maintained by streaming aggregations, whose state Spark manages and checkpoints.

No watermark is used: late rows are always included, so arrival order does not matter. Each batch
writes only the rows it changed. The state has ``spark.sql.shuffle.partitions`` partitions, all
checkpointed in every batch, so tune that setting for the cluster before the first run.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillbook.operators.catalog import build_index
from tillbook.operators.payments.ledger import reconcile_charges
from tillbook.operators.responses import classify_responses, count_hourly_failures
from tillbook.schemas import BARCODE_INDEX_SCHEMA, MONEY_TYPE
from tillbook.sinks.keyed_table import KeyedTable
from tillbook.storage import materialize
from tillbook.streaming.job import StreamJob


@dataclass(frozen=True)
class _AggregateJob(StreamJob):
    output_mode = "update"
    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    @property
    def table(self) -> KeyedTable:
        """The output table. Version 0 is reserved for the initial snapshot."""
        return self._state(self.schema, self.keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Compute the batch even if it was already written, or Spark will not advance its state.
        changes = materialize(batch)
        if not changes.isEmpty():
            self.table.upsert(changes, batch_id + 1)

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class BarcodeIndex(_AggregateJob):
    """Maintains the barcode index from a stream of catalog variants. Entries are never deleted."""

    name = "stream_barcode_index"
    schema = f"{BARCODE_INDEX_SCHEMA}, source_seq bigint, variants_seen bigint"
    keys = ("barcode",)

    def begin_with(self, index: DataFrame) -> None:
        """Seed the table with an existing index. Subsequent calls have no effect."""
        self.table.replace(index.withColumn("variants_seen", lit(0)), 0)

    def transform(self, variants: DataFrame) -> DataFrame:
        return build_index(variants)


@dataclass(frozen=True)
class ChargeReconciliation(_AggregateJob):
    """Reconciles each order's charges with its invoice, using transaction and ledger streams."""

    name = "stream_charge_reconciliation"
    schema = f"""
        order_number string, charge_count bigint, charged {MONEY_TYPE}, invoice_amount {MONEY_TYPE},
        status string
    """
    keys = ("order_number",)

    account: int

    def transform(self, txns: DataFrame, ledger: DataFrame) -> DataFrame:
        return reconcile_charges(txns, ledger, self.account)


@dataclass(frozen=True)
class UpdateFailures(_AggregateJob):
    """Counts failed stock and cost updates per hour from a stream of landed files."""

    name = "stream_update_failures"
    schema = """
        kind string, hour_start timestamp, responses bigint, failures bigint, user_errors bigint,
        rate_limited bigint
    """
    keys = ("kind", "hour_start")

    def transform(self, landed_files: DataFrame) -> DataFrame:
        return count_hourly_failures(classify_responses(landed_files))
