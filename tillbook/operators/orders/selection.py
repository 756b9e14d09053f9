"""Select orders by latest version, lookback window or requested name.

Throughout this module, ``copies`` holds every fetched version of each order.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    explode,
    forall,
    lit,
    split,
    when,
)

from tillbook.functions import size_or_zero
from tillbook.functions.identifiers import order_number
from tillbook.functions.text import split_on_commas
from tillbook.operators.bloom import prefilter_by_keys
from tillbook.operators.frames import named
from tillbook.operators.relational import first_per_key, last_per_key, skew_safe_join
from tillbook.session import is_broadcastable
from tillbook.storage import materialize

_VERSION_KEY = ["order_id", "seq"]


def _get_latest_version_keys(copies: DataFrame) -> DataFrame:
    # Force a sort-merge join: two narrow columns look broadcastable, but the row count is large.
    return copies.groupBy("order_id").agg(F.max("seq").alias("seq")).hint("merge")


def _prefilter_versions_since(copies: DataFrame, matched: DataFrame) -> DataFrame:
    """Keep the ``matched`` versions and all later ones of those orders, with some false positives.

    Every order in the result includes its latest version. Other rows are dropped during the scan:
    those before the first match by file statistics, and the rest by a Bloom filter.
    """
    later_versions = copies.filter(col("seq") >= matched.agg(F.min("seq")).scalar())
    return prefilter_by_keys(later_versions, "order_id", matched.select("order_id"))


def _prefilter_versions_by_name(
    copies: DataFrame, name_col: Column, names: DataFrame
) -> DataFrame:
    """Apply `_prefilter_versions_since` to the versions matching one of ``names``.

    The lookup goes through order IDs because a later version may rename an order. Broadcastable
    tables are returned unfiltered, since without the Bloom filter there is no first match.
    """
    if is_broadcastable(copies):
        return copies
    return _prefilter_versions_since(copies, prefilter_by_keys(copies, name_col, names))


def filter_to_latest_versions(df: DataFrame, copies: DataFrame) -> DataFrame:
    """Keep the rows whose ``order_id`` and ``seq`` match an order's latest version.

    Only these two columns are aggregated, and frequently fetched orders cannot skew the join key.
    """
    return df.join(_get_latest_version_keys(copies), _VERSION_KEY, "left_semi").select(
        df.columns
    )


def get_latest_orders(copies: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Return the full latest version of each order, optionally filtered by ``predicate``.

    The predicate is pushed down to the scan, so only orders with a matching version are shuffled.
    Their later versions are also considered, since those may no longer match.
    """
    if predicate is None:
        return filter_to_latest_versions(copies, copies)
    return filter_to_latest_versions(
        copies.filter(predicate),
        _prefilter_versions_since(copies, copies.filter(predicate)),
    )


def select_latest_values(
    copies: DataFrame, *columns: str, **exprs: Column
) -> DataFrame:
    """Select ``order_id``, ``seq``, ``columns`` and ``exprs`` from each order's latest version.

    Expressions are evaluated before deduplication to avoid shuffling the nested arrays.
    """
    projected = copies.select("order_id", "seq", *columns, *named(**exprs))
    return last_per_key(projected, ["order_id"], ["seq"])


def join_orders_by_number(
    df: DataFrame, copies: DataFrame, how: str, **exprs: Column
) -> DataFrame:
    """Join each row to the ``order_id`` and ``exprs`` of the first current order with its number.

    Only orders that ever had an ``order_number`` present in ``df`` are aggregated.
    ``df`` is read twice.
    """
    number = order_number("name")
    candidates = _prefilter_versions_by_name(copies, number, df.select("order_number"))
    latest_orders = select_latest_values(candidates, order_number=number, **exprs)
    first_per_number = first_per_key(latest_orders, ["order_number"], ["seq"]).drop(
        "seq"
    )
    return skew_safe_join(df, first_per_number, ["order_number"], how)


def created_within(run_at: datetime, days: int, *, inclusive: bool = False) -> Column:
    """Check that ``created_at`` is after (or at, if ``inclusive``) ``run_at`` minus ``days``."""
    created_at = col("created_at")
    cutoff = lit(run_at - timedelta(days=days))
    return created_at >= cutoff if inclusive else created_at > cutoff


def created_since_midnight(
    run_at: datetime, days: int, utc_offset_hours: float
) -> Column:
    """Check that ``created_at`` is after local midnight ``days`` days before ``run_at``."""
    local_run_at = run_at.astimezone(timezone(timedelta(hours=utc_offset_hours)))
    return created_within(
        local_run_at.replace(hour=0, minute=0, second=0, microsecond=0), days
    )


def validate_requests(lines: DataFrame) -> DataFrame:
    """Validate each user-entered list of order names and normalize the valid ones."""
    names = col("names")
    status = (
        when(size_or_zero(names) == 0, "empty")
        .when(forall(names, lambda name: name.startswith("#")), "valid")
        .otherwise("missing_hash")
    )
    validated = lines.withColumn("names", split_on_commas("line")).withColumn(
        "verdict", status
    )
    return validated.select(
        col("seq").alias("request_seq"),
        "verdict",
        size_or_zero(names).alias("name_count"),
        when(col("verdict") == "valid", array_join(names, ", ")).alias("order_names"),
        "line",
    )


def get_requested_orders(copies: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per valid request from `validate_requests` and matching current order."""
    name = explode(array_distinct(split("order_names", ", "))).alias("name")
    requested_names = requests.select("request_seq", name)
    candidates = _prefilter_versions_by_name(
        copies, col("name"), requested_names.select("name")
    )
    matched = skew_safe_join(
        select_latest_values(candidates, "name"), requested_names, ["name"]
    )
    return _join_full_versions(copies, matched.select("request_seq", *_VERSION_KEY))


def get_orders_by_id(copies: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the latest version of each order in ``ids``, which must be distinct."""
    latest_keys = select_latest_values(prefilter_by_keys(copies, "order_id", ids)).join(
        ids, "order_id", "left_semi"
    )
    return _join_full_versions(copies, latest_keys).select(copies.columns)


def _join_full_versions(copies: DataFrame, keys: DataFrame) -> DataFrame:
    """Join full versions on ``order_id`` and ``seq``, prefiltering to minimize the shuffle."""
    keys = materialize(keys)
    return skew_safe_join(
        prefilter_by_keys(copies, "seq", keys.select("seq")), keys, _VERSION_KEY
    )
