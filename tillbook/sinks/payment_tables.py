"""Upserts into the date-partitioned payout, balance transaction and refund tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillbook.daily_table import ChangeSet, DailyTable, day_partition_value
from tillbook.functions.money import or_zero
from tillbook.operators.relational import skew_safe_join
from tillbook.storage import materialize

_DATE_COLUMN_BY_KEY = {"payout_id": "issued_date", "txn_id": "txn_date"}


class UpsertResult(NamedTuple):
    """The table's rows after a load, and the ``action`` taken for each key in that load."""

    rows: DataFrame
    actions: DataFrame


def _with_day_partition(rows: DataFrame, key: str) -> DataFrame:
    """Add the ``day`` partition column. All refunds of an order use its latest refund date."""
    if key in _DATE_COLUMN_BY_KEY:
        return rows.withColumn(
            "day", day_partition_value(col(_DATE_COLUMN_BY_KEY[key]))
        )
    latest_days = rows.groupBy(key).agg(
        day_partition_value(F.max("created_date")).alias("day")
    )
    return skew_safe_join(rows, latest_days, [key])


def _get_max_seq(rows: DataFrame) -> int:
    return rows.agg(or_zero(F.max("seq"))).first()[0] if "seq" in rows.columns else 0


def _build_initial_change(rows: DataFrame, key: str) -> ChangeSet:
    return ChangeSet(
        _with_day_partition(rows, key), notes={"last_seq": _get_max_seq(rows)}
    )


def _build_upsert_change(
    table: DailyTable, ids: DataFrame | None, rows: DataFrame
) -> ChangeSet:
    key = table.key
    last_seq = table.notes()["last_seq"]
    rows = materialize(rows)
    ids = rows.select(key) if ids is None else ids
    has_seq = "seq" in rows.columns
    stored_seq = (col("seq") if has_seq else lit(0)).alias("stored_seq")
    stored_keys = table.near(ids).select(key, "day", stored_seq).distinct()
    key_lookup = materialize(ids.join(stored_keys, key, "left"))
    added = rows
    if has_seq:
        seq = coalesce("stored_seq", col("seq") + last_seq)
        added = rows.join(key_lookup.drop("day"), key).withColumn("seq", seq)
    is_new = col("day").isNull()
    return ChangeSet(
        added=_with_day_partition(added, key),
        removed=key_lookup.filter(~is_new),
        report=key_lookup.select(
            key, when(is_new, "inserted").otherwise("replaced").alias("action")
        ),
        notes={"last_seq": last_seq + _get_max_seq(rows)},
    )


def replace_records(
    table: DailyTable,
    load: str,
    start: DataFrame,
    rows: DataFrame,
    ids: DataFrame | None = None,
) -> UpsertResult:
    """Upsert ``rows``, replacing all stored rows matching their keys or the given distinct ``ids``.

    A missing table is initialized from ``start``. Replaced records keep their ``seq`` and new
    records are numbered after all existing ones, so reloading the same rows is idempotent.
    """
    table.apply("stored", lambda: _build_initial_change(start, table.key))
    table.apply(load, lambda: _build_upsert_change(table, ids, rows))
    return UpsertResult(table.read(load).drop("day"), table.report(load))
