"""Operators over the full version history of each order."""

from bisect import bisect_left
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    get,
    greatest,
    lit,
    max_by,
    unix_micros,
    when,
)

from tillbook.operators.frames import conform_to_schema
from tillbook.operators.relational import last_per_key
from tillbook.schemas import SHOP_ORDERS_SCHEMA

_DAY = timedelta(days=1)
_DAY_MICROS = _DAY // timedelta(microseconds=1)


def _first_run_offset(run_times: Sequence[datetime]) -> Column:
    """Return days from the first run to the earliest run at or after the fetch, or null if none."""
    run_offsets = [(run_time - run_times[0]) // _DAY for run_time in run_times]
    next_run_offsets = [
        run_offsets[bisect_left(run_offsets, day)] for day in range(run_offsets[-1] + 1)
    ]
    elapsed_micros = unix_micros("fetched_at") - unix_micros(lit(run_times[0]))
    day = greatest(ceil(elapsed_micros / _DAY_MICROS), lit(0)).cast("int")
    return get(lit(next_run_offsets), day)


def get_first_exports(
    versions: DataFrame,
    run_times: Sequence[datetime],
    lookback_days: int,
    is_ready: Column,
) -> DataFrame:
    """Return the version of each order that a series of runs exports, with its ``run_date``.

    ``run_times`` must be ascending and whole days apart. Each run reads the highest-``seq``
    version fetched so far. Orders never re-enter the lookback window, so a version is exported by
    the first run that reads it or not at all. All runs can therefore be evaluated together.
    """
    day = col("day")
    cutoff = unix_micros(lit(run_times[0])) + (day - lookback_days) * lit(_DAY_MICROS)
    available_versions = versions.withColumn(
        "day", _first_run_offset(run_times)
    ).filter(day.isNotNull())
    latest_per_run = available_versions.groupBy("order_id", "day").agg(
        F.max("seq").alias("seq"),
        max_by(is_ready & (unix_micros("created_at") > cutoff), "seq").alias(
            "eligible"
        ),
    )
    # Each window partition has at most one row per run, however often the order was fetched.
    is_latest = col("seq") == F.max("seq").over(
        Window.partitionBy("order_id").orderBy("day")
    )
    exported = (
        latest_per_run.withColumn("seen", is_latest)
        .filter(col("seen") & col("eligible"))
        .groupBy("order_id")
        .agg(F.min("seq").alias("seq"), F.min("day").alias("day"))
        .select(
            "order_id",
            "seq",
            date_add(lit(run_times[0].date()), "day").alias("run_date"),
        )
    )
    return versions.filter(is_ready).join(exported, ["order_id", "seq"])


def deduplicate_incoming(incoming: DataFrame) -> DataFrame:
    """Keep the most recently fetched version of each incoming order, dropping null IDs."""
    conformed = conform_to_schema(
        incoming.filter(col("order_id").isNotNull()), SHOP_ORDERS_SCHEMA
    )
    return last_per_key(conformed, ["order_id"], ["fetched_at", "seq"])


def assign_upsert_actions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the upsert ``action`` for each incoming order, with its columns from ``existing``.

    An incoming version replaces the existing one only if it was fetched later, so a late-arriving
    page cannot overwrite newer state.
    """
    action = (
        when(col("fetched_at").isNull(), "inserted")
        .when(col("landed_at") > col("fetched_at"), "updated")
        .otherwise("stale")
    )
    fetch_times = incoming.select("order_id", col("fetched_at").alias("landed_at"))
    return fetch_times.join(existing, "order_id", "left").withColumn("action", action)


def should_upsert() -> Column:
    """Return whether a row's ``action`` is an insert or an update."""
    return col("action").isin("inserted", "updated")
