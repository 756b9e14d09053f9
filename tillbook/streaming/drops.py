"""Applying the drops that the ERP writes to one and the same path, and keeping their register."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    convert_timezone,
    count,
    count_if,
    date_format,
    lit,
    lpad,
    max_by,
    struct,
    when,
)

from tillbook.functions import null_as_false
from tillbook.functions.money import or_zero
from tillbook.operators.relational import (
    last_per_key_numeric,
    last_per_key,
    skew_safe_join,
)
from tillbook.operators.stock.feed import is_valid, get_rejected_rows, valid_rows
from tillbook.operators.stock.sync import (
    get_barcode_item_pairs,
    build_item_updates,
    unknown_rows,
)
from tillbook.sinks.keyed_table import KeyedTable
from tillbook.sinks.outbox import build_quantity_requests
from tillbook.sinks.stock_files import (
    archive_files,
    stamp_file_names,
    write_unknown_barcodes,
)
from tillbook.sources.drop_path import DROP_ROWS_SCHEMA, DropWatcher
from tillbook.storage import lasting_scratch, materialize, touch
from tillbook.streaming.job import StreamJob, create_inbox_reader

_OUTCOMES = ("stale", "added", "changed", "unchanged")
_LEVEL_COLUMNS = ("barcode", "drop_no", "seq", "file_name", "dropped_at", "quantity")
_UNITS_TYPE = "decimal(38,0)"
_STOCK_SCHEMA = "barcode string, quantity bigint, dropped_at timestamp, drop_no int"
_REGISTER_SCHEMA = f"""
    drop_no int, dropped_at timestamp, valid_rows bigint, stale bigint, added bigint,
    changed bigint, unchanged bigint, items_set bigint, stored_units {_UNITS_TYPE}, archive_name string
"""


def classify_level_changes(levels: DataFrame, stored: DataFrame) -> DataFrame:
    """Give the levels of several drops their ``outcome`` and their ``gain`` in stored units.

    The drops are judged together. A barcode has one row per drop, however often it is listed.
    """
    both = levels.unionByName(stored, allowMissingColumns=True)
    earlier = Window.partitionBy("barcode").orderBy("drop_no")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    outcome = (
        when(col("held.dropped_at") > col("dropped_at"), "stale")
        .when(col("held").isNull(), "added")
        .when(col("held.quantity") != col("quantity"), "changed")
        .otherwise("unchanged")
    )
    gain = col("quantity").cast(_UNITS_TYPE) - or_zero("held.quantity")
    return (
        both.withColumn(
            "held", F.max(struct("dropped_at", "drop_no", "quantity")).over(earlier)
        )
        .filter(col("file_name").isNotNull())
        .withColumns({"outcome": outcome, "gain": when(outcome != "stale", gain)})
        .drop("held")
    )


def _build_register_entries(
    batch: DataFrame, judged: DataFrame, updates: DataFrame, register: DataFrame
) -> DataFrame:
    """The register's rows for the drops of a batch, with units that run on from its last row."""
    drops = batch.groupBy(
        "drop_no", "dropped_at", col("file_name").alias("archive_name")
    ).agg(count_if(null_as_false(is_valid())).alias("valid_rows"))
    effects = judged.groupBy("drop_no").agg(
        F.sum("gain").alias("gain"),
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in _OUTCOMES),
    )
    items_set = updates.groupBy("drop_no").agg(count("*").alias("items_set"))
    units_before = register.agg(max_by("stored_units", "drop_no")).scalar()
    gained = F.sum("gain").over(Window.orderBy("drop_no"))
    return (
        drops.join(effects, "drop_no", "left")
        .join(items_set, "drop_no", "left")
        .fillna(0, ["items_set", *_OUTCOMES])
        .withColumn("stored_units", or_zero(gained) + or_zero(units_before))
    )


class _Catalog(NamedTuple):
    """Saved `barcode_items`: those of items with a ``single`` barcode, and with ``several``."""

    single: DataFrame
    several: DataFrame

    @classmethod
    def of(cls, variants: DataFrame) -> "_Catalog":
        items = materialize(get_barcode_item_pairs(variants))
        item = ["inventory_item_id"]
        repeated = materialize(
            items.groupBy(item).count().filter("count > 1").select(item)
        )
        parts = (
            skew_safe_join(items, repeated, item, how)
            for how in ("left_anti", "left_semi")
        )
        return cls(*map(materialize, parts))

    @property
    def items(self) -> DataFrame:
        return self.single.union(self.several)

    def updates(self, levels: DataFrame) -> DataFrame:
        """Each item's last level in each drop. Only several barcodes can give it more than one."""
        rivals = build_item_updates(levels, self.several)
        settled = last_per_key(rivals, ["drop_no", "inventory_item_id"], ["seq"])
        return build_item_updates(levels, self.single).unionByName(settled)


@dataclass(frozen=True)
class DropRegister(StreamJob):
    """Keeps the stock of every barcode, and one row per drop that says what the drop did to it.

    The stream comes from a `DropPath`, and brings whole drops in their order.
    """

    name = "stream_stock_inbox"

    variants: DataFrame
    location: str | None

    @property
    def stock(self) -> KeyedTable:
        """The stored quantities."""
        return self._state(_STOCK_SCHEMA, ["barcode"])

    @property
    def register(self) -> KeyedTable:
        """The stored register."""
        return KeyedTable(
            self.spark, self.path("register"), _REGISTER_SCHEMA, ["drop_no"]
        )

    @cached_property
    def _catalog(self) -> _Catalog:
        """Prepared by the first batch for all that follow."""
        with lasting_scratch():
            return _Catalog.of(self.variants)

    def source(
        self, path: str, marker: str | None, settle_seconds: float = 0
    ) -> DropWatcher:
        """The source that takes the drops at a path into the job's inbox."""
        return DropWatcher(self.spark, path, self.path("inbox"), marker, settle_seconds)

    def taken(self) -> DataFrame:
        """The stream of all drops that were taken in."""
        touch(self.spark, self.path("inbox", "_open"))
        return (
            create_inbox_reader(self.spark)
            .schema(DROP_ROWS_SCHEMA)
            .parquet(self.path("inbox"))
        )

    def watch(self, source: DropWatcher, seconds: float) -> DataFrame:
        """Apply what is waiting and what is dropped in the given time, and return the register."""
        with self.running(self.taken()) as catch_up:
            for _ in source.arrivals(seconds):
                catch_up()
        return self.result()

    def transform(self, drops: DataFrame) -> DataFrame:
        """Name each drop for the archive, by its UTC time and its number."""
        utc = convert_timezone(None, lit("UTC"), "dropped_at")
        number = lpad(col("drop_no").cast("string"), 9, "0")
        return stamp_file_names(
            drops, concat_ws("-", date_format(utc, "yyyyMMdd-HHmmss"), number)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        run, catalog = self._run(batch_id), self._catalog
        stored = self.stock.read(before=batch_id)
        register = self.register.read(before=batch_id)
        # Each use of a stream's batch computes all its columns again, unlike the archive's copy.
        batch, (barcodes_stored,) = run.together(
            lambda: archive_files(run, batch),
            register.agg(or_zero(F.sum("added"))).first,
        )
        valid = valid_rows(batch, "drop_no")
        listed = valid.filter(col("barcode") != "")
        levels = last_per_key_numeric(
            listed, ["barcode", "drop_no", "file_name"], "seq"
        )

        def store(current: DataFrame, in_full: bool) -> None:
            rows = current.select(stored.columns)
            rows = rows.union(stored) if in_full else rows
            save = self.stock.replace if in_full else self.stock.upsert
            save(last_per_key_numeric(rows, ["barcode"], "drop_no"), batch_id)

        def send(judged: DataFrame, current: DataFrame) -> None:
            updates = materialize(catalog.updates(current))
            requests = build_quantity_requests(updates, self.location, "drop_no")
            entries = _build_register_entries(batch, judged, updates, register)
            run.together(
                lambda: self.register.upsert(entries, batch_id),
                lambda: run.outbox.set_quantities(requests, saved=True),
            )

        def apply_levels() -> None:
            # Saved as changes, a drop the size of the stock would be read again by each later one.
            in_full = 2 * batch.count() >= barcodes_stored
            held = stored if in_full else stored.join(levels, "barcode", "left_semi")
            judged = run.table(
                "levels", classify_level_changes(levels.select(*_LEVEL_COLUMNS), held)
            )
            current = judged.filter(col("outcome") != "stale").drop("outcome", "gain")
            run.together(lambda: store(current, in_full), lambda: send(judged, current))

        run.together(
            apply_levels,
            lambda: run.table("quarantine", get_rejected_rows(batch)),
            lambda: write_unknown_barcodes(
                run, materialize(unknown_rows(valid, catalog.items))
            ),
        )

    def result(self) -> DataFrame:
        return self.register.read()
