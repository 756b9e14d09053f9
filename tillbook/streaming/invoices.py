"""Export invoices from a stream of order snapshots."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, unix_micros

from tillbook.operators.orders import due, gates
from tillbook.operators.orders.lines import invoice_lines
from tillbook.operators.relational import first_per_key
from tillbook.schemas import SHOP_ORDERS_SCHEMA
from tillbook.sinks.delivery import Delivery
from tillbook.sinks.order_export import STREAMED_INVOICES
from tillbook.storage import empty_table, exists, materialize
from tillbook.streaming.job import StreamJob


@dataclass(frozen=True)
class InvoiceExportJob(StreamJob):
    """Exports each order from its first eligible snapshot. Snapshots must arrive in ``seq`` order.

    Spark's state store counts eligible snapshots per order. There is no watermark, so duplicates
    are detected however late they arrive. An order is new when its total count equals its count in
    the current batch. Unlike ``dropDuplicates``, counting aggregates hot keys before the shuffle.
    A batch with no new invoice lines leaves the delivered file unchanged.
    """

    name = "stream_invoice_once"
    output_mode = "update"

    lookback_days: int = due.INVOICE_LOOKBACK_DAYS
    delivery: Delivery = Delivery()

    def transform(self, snapshots: DataFrame) -> DataFrame:
        age_micros = unix_micros("fetched_at") - unix_micros("created_at")
        is_recent = age_micros < timedelta(days=self.lookback_days) // timedelta(
            microseconds=1
        )
        eligible = snapshots.filter(
            is_recent & gates.is_eligible(gates.invoice_rules())
        )
        snapshot_counts = eligible.groupBy("order_id").agg(count("*").alias("copies"))
        projected = eligible.drop("tags", "tags_raw", "customer_id", "ship_to", "note")
        # Snapshots bypass the state store, so it holds one count per order and no line items.
        return projected.unionByName(snapshot_counts, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_count_row = col("copies").isNotNull()
        first_snapshots = first_per_key(
            batch_df.filter(~is_count_row), ["order_id"], ["seq"], copies=count("*")
        )
        new_orders = first_snapshots.join(
            batch_df.filter(is_count_row), ["order_id", "copies"], "left_semi"
        )
        run = self._run(batch_id)
        STREAMED_INVOICES.deliver(
            run, invoice_lines(new_orders), self.delivery, gates.INVOICE_TAG
        )

    def result(self) -> DataFrame:
        rows = invoice_lines(empty_table(self.spark, SHOP_ORDERS_SCHEMA))
        if exists(self.spark, self._run(0).path("rows")):
            rows = self.spark.read.schema(rows.schema).parquet(
                self.path("batch-*", "rows")
            )
        return STREAMED_INVOICES.result(
            rows.withColumnRenamed("seq", "copy_seq"), "copy_seq"
        )
