"""Outbox table of storefront change requests, queued for a sender to process.

A request's key is derived only from its inputs, so reruns queue no duplicates and the sender
can use it as an idempotency key for retries. Requests for the same subject are ordered by
``effective_at``, then ``source_seq``. Files can arrive late, so the sender should skip any
request that sorts before one it has already sent.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    get_json_object,
    left,
    length,
    lit,
    split_part,
    struct,
    substring_index,
    to_json,
    unix_micros,
)

from tillbook.functions import ColumnOrName
from tillbook.functions.identifiers import resource_id
from tillbook.operators.frames import conform_to_schema, named
from tillbook.sinks.logs import KeyLog
from tillbook.storage import empty_table, exists

REQUEST_SCHEMA = """
    request_key string, subject_id string, payload string, effective_at timestamp,
    source_seq bigint
"""

# Shown in the storefront's stock history for quantities set by these jobs.
ADJUSTMENT_REASON = "correction"
ADJUSTMENT_URI_PREFIX = "logistics://update/"


def _request_key(kind: str, *key_cols: ColumnOrName) -> Column:
    return concat_ws("|", lit(kind), *key_cols)


def _request_day(key: Column) -> Column:
    return floor(split_part(key, lit("|"), lit(2)).try_cast("bigint") / 86_400_000_000)


# Shard by a value most keys in a run share: order ID range, stock file date or cost file name.
_SHARD_KEY_FUNCS = {
    "add_tag": lambda key: left(key, length(key) - 6),
    "set_quantity": _request_day,
    "set_cost": lambda key: substring_index(key, "|", 2),
}


def build_quantity_requests(
    updates_df: DataFrame, location: str | None, *extra_key_cols: str
) -> DataFrame:
    """Add the location ID, reason, reference URI and request key to each stock update.

    A key identifies an item's quantity in one file drop. If a file produces several requests
    for an item, ``extra_key_cols`` names the columns that distinguish them. Without a location,
    the requests omit it and the sender must supply it.
    """
    requests_df = updates_df.withColumns(
        {
            "location_id": resource_id("Location", lit(location)),
            "reason": lit(ADJUSTMENT_REASON),
            "reference_uri": concat(lit(ADJUSTMENT_URI_PREFIX), "barcode"),
        }
    )
    source_cols = (unix_micros("dropped_at"), "file_name")
    target_cols = (lit(location), "inventory_item_id", "quantity")
    return requests_df.withColumn(
        "request_key",
        _request_key("set_quantity", *source_cols, *target_cols, *extra_key_cols),
    )


@dataclass(frozen=True)
class Outbox:
    """The request table at ``path``, partitioned by request kind and then by `KeyLog` shard."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return all queued requests."""
        schema = f"{REQUEST_SCHEMA}, kind string"
        if not exists(self.spark, self.path):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).drop("shard")

    def quantities(self) -> DataFrame:
        """Return the set-quantity requests, with the payload replaced by its ``quantity``."""
        quantity = get_json_object("payload", "$.input.setQuantities[0].quantity").cast(
            "bigint"
        )
        requests_df = self.read().filter(col("kind") == "set_quantity")
        return requests_df.withColumn("quantity", quantity).drop("payload", "kind")

    def untagged(self, df: DataFrame, tag: str) -> DataFrame:
        """Return the rows of orders for which ``tag`` has never been queued."""
        keyed_df = df.withColumn(
            "request_key", _request_key("add_tag", lit(tag), "order_id")
        )
        return self._log("add_tag").unlogged(keyed_df).drop("request_key")

    def add_tags(self, tags_df: DataFrame) -> None:
        """Queue one request per distinct ``(order_id, tag)`` row."""
        self._queue(
            "add_tag",
            tags_df,
            request_key=_request_key("add_tag", "tag", "order_id"),
            subject_id=col("order_id"),
            payload=struct(*named(id=col("order_id"), tags=array("tag"))),
        )

    def set_quantities(self, requests_df: DataFrame, *, saved: bool = False) -> None:
        """Queue the output of `build_quantity_requests`.

        Set ``saved`` to skip materialization when the underlying updates are already stored.
        """
        level_fields = named(
            inventoryItemId=col("inventory_item_id"),
            locationId=col("location_id"),
            quantity=col("quantity"),
        )
        input_fields = named(
            reason=col("reason"),
            referenceDocumentUri=col("reference_uri"),
            setQuantities=array(struct(*level_fields)),
        )
        self._queue(
            "set_quantity",
            requests_df,
            request_key=col("request_key"),
            subject_id=col("inventory_item_id"),
            payload=struct(struct(*input_fields).alias("input")),
            effective_at=col("dropped_at"),
            source_seq=col("seq"),
            saved=saved,
        )

    def set_costs(
        self, costs_df: DataFrame, effective_at: datetime | None = None
    ) -> None:
        """Queue one request per item, from its ``cost``, ``file_name`` and ``sheet_seq``."""
        payload_fields = named(id=col("inventory_item_id"), input=struct("cost"))
        key_cols = ("file_name", "sheet_seq", "cost", "inventory_item_id")
        self._queue(
            "set_cost",
            costs_df,
            request_key=_request_key("set_cost", *key_cols),
            subject_id=col("inventory_item_id"),
            payload=struct(*payload_fields),
            effective_at=lit(effective_at),
            source_seq=col("sheet_seq"),
        )

    def _queue(
        self,
        kind: str,
        df: DataFrame,
        payload: Column,
        saved: bool = False,
        **fields: Column,
    ) -> None:
        requests_df = conform_to_schema(
            df.select(*named(payload=to_json(payload), **fields)), REQUEST_SCHEMA
        )
        self._log(kind).append(requests_df, saved=saved)

    def _log(self, kind: str) -> KeyLog:
        return KeyLog(f"{self.path}/kind={kind}", "request_key", _SHARD_KEY_FUNCS[kind])
