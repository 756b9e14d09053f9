"""Transform legacy shop orders into the storefront's import format."""

import operator
from collections.abc import Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    create_map,
    lit,
    lower,
    min_by,
    when,
)

from tillbook.functions import null_as_false
from tillbook.functions.dates import format_import_timestamp
from tillbook.functions.money import or_zero
from tillbook.functions.text import is_full_match, null_as_empty
from tillbook.operators.frames import named
from tillbook.operators.grid import grid_join
from tillbook.operators.relational import first_per_key, skew_safe_join
from tillbook.operators.running import with_row_number
from tillbook.schemas import EXACT_TOTAL_TYPE
from tillbook.storage import materialize

# Maps legacy column names to import file headers.
IMPORT_LABELS = {
    "increment_id": "Name",
    "created_at": "Created at",
    "base_grand_total": "Total",
    "base_total_paid": "Financial Status",
    "status": "Fulfillment Status",
    "customer_email": "Email",
    "billing_name": "Billing Name",
    "shipping_name": "Shipping Name",
    "base_total_tax": "Taxes",
    "base_shipping_amount": "Shipping",
}

# Maps legacy order statuses to fulfillment statuses. The legacy shop closed orders on refund.
FULFILLMENT_STATUSES = {
    "complete": "fulfilled",
    "closed": "fulfilled",
    "processing": "unfulfilled",
    "pending": "unfulfilled",
    "holded": "on_hold",
    "canceled": "restocked",
}

_NUMBER_PATTERN = r"[+-]?[0-9]{1,9}(\.[0-9]{1,4})?"

# The (required, optional) numeric columns for each file kind.
_AMOUNT_COLUMNS = {
    "orders": (("base_grand_total",), ("base_total_tax", "base_shipping_amount")),
    "order_items": (("qty_ordered", "base_price"), ()),
    "payments": (("base_amount_paid",), ()),
    "addresses": ((), ()),
}


def _parse_decimal(col_name: str) -> Column:
    return or_zero(
        when(
            is_full_match(col_name, _NUMBER_PATTERN),
            col(col_name).try_cast("decimal(13,4)"),
        )
    )


def _build_full_names() -> dict[str, Column]:
    return {
        f"{role}_name": concat(f"{role}_firstname", lit(" "), f"{role}_lastname")
        for role in ("billing", "shipping")
    }


def _with_join_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key. Empty fields are read as null, so no real ID collides with it."""
    return df.withColumn("_id", null_as_empty("entity_id"))


def join_addresses(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Left join orders to addresses. ``address_no`` starts at 1, or is 0 if there is no match.

    Columns present on both sides get the suffixes ``_x`` and ``_y``.
    """
    shared_cols = set(orders.columns) & set(addresses.columns) - {"seq", "entity_id"}
    orders = _with_join_key(orders).withColumnsRenamed(
        {"seq": "order_seq"} | {name: f"{name}_x" for name in shared_cols}
    )
    addresses = _with_join_key(addresses).withColumnsRenamed(
        {name: f"{name}_y" for name in shared_cols}
    )
    numbered_addresses = with_row_number(
        addresses.drop("entity_id"), "address_no", groups=["_id"], order=["seq"]
    )
    joined = grid_join(orders, numbered_addresses.drop("seq"), ["_id"], "left").drop(
        "_id"
    )
    return joined.withColumn("address_no", or_zero("address_no").cast("int"))


def build_import_rows(
    orders: DataFrame, addresses: DataFrame, *, limit: int = -1, full_names: bool = True
) -> DataFrame:
    """Join addresses, format timestamps, and return the first ``limit`` rows (all if -1)."""
    if limit >= 0:
        # Every order yields at least one row, so the limit can be applied before the join.
        orders = orders.orderBy("seq").limit(limit)
        order_keys = _with_join_key(orders).select("_id").distinct()
        addresses = skew_safe_join(
            _with_join_key(addresses), order_keys, ["_id"], "left_semi"
        )
    rows = join_addresses(orders, addresses.drop("_id"))
    if "created_at" in rows.columns:
        rows = rows.withColumn("created_at", format_import_timestamp("created_at"))
    if full_names:
        rows = rows.withColumns(_build_full_names())
    return rows.orderBy("order_seq", "address_no").limit(limit) if limit >= 0 else rows


def _deduplicate_orders(df: DataFrame) -> DataFrame:
    return first_per_key(
        df.filter(col("entity_id").isNotNull()), ["entity_id"], ["seq"]
    )


def _aggregate_payments(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    paid_total = F.sum(_parse_decimal("base_amount_paid")).alias("paid_total")
    return payments.groupBy("entity_id").agg(paid_total, *extra_aggs)


def check_totals(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order's grand total with its item and payment totals."""
    header_totals = orders.select(
        "entity_id",
        "seq",
        _parse_decimal("base_grand_total").alias("grand_total"),
        (
            _parse_decimal("base_total_tax") + _parse_decimal("base_shipping_amount")
        ).alias("charges"),
    )
    item_summary = items.groupBy("entity_id").agg(
        count("*").alias("item_lines"),
        F.round(
            F.sum(_parse_decimal("qty_ordered") * _parse_decimal("base_price")), 4
        ).alias("items_total"),
    )
    grand_total = col("grand_total")
    items_total = or_zero("items_total")
    paid_total = or_zero("paid_total")
    totals = {
        "items_total": items_total,
        "paid_total": paid_total,
        "items_gap": grand_total - items_total - col("charges"),
        "payment_gap": grand_total - paid_total,
    }
    return (
        _deduplicate_orders(header_totals)
        .join(item_summary, "entity_id", "left")
        .join(_aggregate_payments(payments), "entity_id", "left")
        .select(
            "entity_id",
            *named(
                grand_total=grand_total.cast(EXACT_TOTAL_TYPE),
                item_lines=or_zero("item_lines"),
            ),
            *(
                value.cast(EXACT_TOTAL_TYPE).alias(name)
                for name, value in totals.items()
            ),
        )
    )


def _validate_rows(kind: str, df: DataFrame) -> DataFrame:
    required, optional = _AMOUNT_COLUMNS[kind]
    parse_failures = [
        ~null_as_false(is_full_match(name, _NUMBER_PATTERN)) for name in required
    ]
    parse_failures += [~is_full_match(name, _NUMBER_PATTERN) for name in optional]
    error = when(col("entity_id").isNull(), "no_order_id").when(
        reduce(operator.or_, parse_failures, lit(False)), "unreadable_amount"
    )
    return df.select(
        "seq", lit(kind).alias("file_kind"), "entity_id", error.alias("fault")
    )


def find_invalid_lines(
    tables: Mapping[str, DataFrame], malformed_lines: DataFrame
) -> DataFrame:
    """Return the ``seq`` and ``reason`` of lines that cannot be part of a complete, valid order.

    ``tables`` maps each file kind to its lines; ``malformed_lines`` has those with too many fields.
    An invalid item or payment line rejects its whole order, as totals and status would be wrong.
    """
    validated = [_validate_rows(kind, df) for kind, df in tables.items()]
    unparsed = malformed_lines.withColumn("fault", lit("too_many_fields")).select(
        validated[0].columns
    )
    lines = materialize(reduce(DataFrame.unionByName, validated, unparsed))
    kind = col("file_kind")
    seq = col("seq")
    is_valid = col("fault").isNull()
    orders = lines.groupBy("entity_id").agg(
        bool_or(kind == "orders").alias("is_listed"),
        bool_or(~is_valid & kind.isin("order_items", "payments")).alias(
            "is_incomplete"
        ),
        F.min(when(is_valid & (kind == "orders"), seq)).alias("first_order"),
        F.min(when(is_valid & (kind == "addresses"), seq)).alias("first_address"),
    )
    reason = (
        when(~is_valid, col("fault"))
        .when(~col("is_listed"), "no_such_order")
        .when(col("is_incomplete") | col("first_order").isNull(), "order_held_back")
        .when((kind == "orders") & (seq > col("first_order")), "repeated_order")
        .when((kind == "addresses") & (seq > col("first_address")), "further_address")
    )
    joined = skew_safe_join(lines, orders, ["entity_id"], "left")
    return joined.select("seq", reason.alias("reason")).dropna()


def _derive_financial_status() -> Column:
    status = lower("status")
    paid_total = or_zero("paid_total")
    return (
        when(status.isin("closed", "canceled") & (paid_total > 0), "refunded")
        .when(status.isin("closed", "canceled"), "voided")
        .when(paid_total <= 0, "pending")
        .when(paid_total < _parse_decimal("base_grand_total"), "partially_paid")
        .otherwise("paid")
    )


def build_itemized_orders(
    orders: DataFrame,
    addresses: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    status_mapping: Mapping[str, str] = FULFILLMENT_STATUSES,
) -> DataFrame:
    """Build one import row per item, with order-level fields on each order's first row.

    An order without items gets one row with ``item_no`` 0. The financial status is derived from
    the payments. Statuses missing from ``status_mapping`` pass through unchanged.
    """
    first_method = min_by("method", when(col("method").isNotNull(), col("seq")))
    first_addresses = _deduplicate_orders(addresses).select(
        "entity_id", *named(**_build_full_names()), "street", "city"
    )
    status_lookup = create_map(*map(lit, chain.from_iterable(status_mapping.items())))
    header_fields = {
        "created_at": format_import_timestamp("created_at"),
        "email": col("customer_email"),
        "financial_status": _derive_financial_status(),
        "fulfillment_status": coalesce(status_lookup[lower("status")], "status"),
        "total": _parse_decimal("base_grand_total"),
        "taxes": _parse_decimal("base_total_tax"),
        "shipping": _parse_decimal("base_shipping_amount"),
        "paid": or_zero("paid_total").cast(EXACT_TOTAL_TYPE),
        "payment_method": col("payment_method"),
        **{name: col(name) for name in first_addresses.columns[1:]},
    }
    headers = (
        _deduplicate_orders(orders)
        .join(first_addresses, "entity_id", "left")
        .join(
            _aggregate_payments(payments, first_method.alias("payment_method")),
            "entity_id",
            "left",
        )
    )
    lines = with_row_number(
        items.filter(col("entity_id").isNotNull()).select(
            "entity_id",
            col("seq").alias("item_seq"),
            col("sku").alias("item_sku"),
            _parse_decimal("qty_ordered").alias("item_quantity"),
            _parse_decimal("base_price").alias("item_price"),
        ),
        "item_no",
        groups=["entity_id"],
        order=["item_seq"],
    )
    id_cols = ["entity_id", *named(order_seq=col("seq"), name=col("increment_id"))]
    is_first_item = col("item_no") == 1
    first_rows = headers.select(*id_cols, *named(**header_fields)).join(
        lines.filter(is_first_item), "entity_id", "left"
    )
    remaining_rows = skew_safe_join(
        lines.filter(~is_first_item), headers.select(*id_cols), ["entity_id"]
    )
    return (
        first_rows.unionByName(remaining_rows, allowMissingColumns=True)
        .withColumn("item_no", or_zero("item_no"))
        .drop("item_seq")
    )
