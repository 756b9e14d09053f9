"""Parse per-order refund documents, normalizing their two refund formats to one schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, posexplode, transform

from tillbook.functions.dates import parse_local_date
from tillbook.operators.frames import conform_to_schema, record
from tillbook.schemas import ORDER_REFUNDS_SCHEMA
from tillbook.sources.landed import (
    AMOUNT_TYPE,
    SHOP_MONEY_TYPE,
    PageShape,
    connection_type,
)

_ITEM_FIELDS = (
    "quantity string, lineItem struct<variant struct<barcode string>, sku string>"
)
_SHIPPING_LINES_TYPE = connection_type(
    f"subtotalAmountSet {SHOP_MONEY_TYPE}, taxAmountSet {SHOP_MONEY_TYPE}"
)
_RETURN_LINES_TYPE = connection_type(
    f"{_ITEM_FIELDS}, subtotal string, totalTax string"
)
_ORDER_LINES_TYPE = connection_type(
    f"{_ITEM_FIELDS}, subtotalSet {SHOP_MONEY_TYPE}, totalTaxSet {SHOP_MONEY_TYPE}"
)
_RETURN_REFUNDS_TYPE = connection_type(
    f"""id string, totalRefunded {AMOUNT_TYPE}, refundLineItems {_RETURN_LINES_TYPE},
    refundShippingLines {_SHIPPING_LINES_TYPE}"""
)
_RETURNS_TYPE = connection_type(
    f"returnShippingFees array<struct<amountSet {SHOP_MONEY_TYPE}>>, refunds {_RETURN_REFUNDS_TYPE}"
)

REFUND_DOCUMENTS = PageShape(
    "refund_document",
    "data.order",
    f"""struct<returns {_RETURNS_TYPE}, refunds array<struct<
        id string, createdAt string, totalRefundedSet {SHOP_MONEY_TYPE},
        refundLineItems {_ORDER_LINES_TYPE}, refundShippingLines {_SHIPPING_LINES_TYPE}>>>""",
    is_list=False,
)


def _shop_money(money_set: Column) -> Column:
    return money_set["shopMoney"]["amount"]


def _conform_refunds(
    refunds: DataFrame,
    get_line_amount: Callable[[Column, str], Column],
    **extra_columns: Column,
) -> DataFrame:
    def parse_line_item(item: Column) -> Column:
        return record(
            variant=item["lineItem"]["variant"],
            sku=item["lineItem"]["sku"],
            quantity=item["quantity"],
            subtotal=get_line_amount(item, "subtotal"),
            tax=get_line_amount(item, "totalTax"),
        )

    def parse_shipping_line(item: Column) -> Column:
        return record(
            subtotal=_shop_money(item["subtotalAmountSet"]),
            tax=_shop_money(item["taxAmountSet"]),
        )

    base_columns = {
        "refund_id": col("refund.id"),
        "lines": transform("refund.refundLineItems.edges.node", parse_line_item),
        "shipping_lines": transform(
            "refund.refundShippingLines.edges.node", parse_shipping_line
        ),
    }
    return conform_to_schema(
        refunds.withColumns(base_columns | extra_columns), ORDER_REFUNDS_SCHEMA
    )


def get_documents_missing_order_id(pages: DataFrame) -> DataFrame:
    """Return readable documents that were landed without an order ID."""
    return pages.filter((col("verdict") == "ok") & col("subject_id").isNull()).drop(
        "body"
    )


def _filter_documents_with_order(pages: DataFrame) -> DataFrame:
    return pages.filter(col("subject_id").isNotNull() & (col("record_count") > 0))


def get_document_order_ids(pages: DataFrame) -> DataFrame:
    """Return each distinct ``order_id`` with a readable document, even if it has no refunds."""
    return (
        _filter_documents_with_order(pages)
        .select(col("subject_id").alias("order_id"))
        .distinct()
    )


def parse_latest_refunds(pages: DataFrame) -> DataFrame:
    """Parse the refunds in each order's latest document into the ``order_refunds`` schema.

    Documents do not contain the order ID, so it is taken from the request's ``subject_id``.
    """
    valid_pages = _filter_documents_with_order(pages)
    latest_files = valid_pages.groupBy("subject_id").agg(
        F.max("file_id").alias("file_id")
    )
    documents = valid_pages.join(
        latest_files.select("file_id"), "file_id", "left_semi"
    ).select(col("subject_id").alias("order_id"), inline("records"))
    returns = documents.select(
        "order_id", posexplode("returns.edges.node").alias("return_pos", "sent_back")
    )
    return_refunds = _conform_refunds(
        returns.select(
            "*",
            posexplode("sent_back.refunds.edges.node").alias("refund_pos", "refund"),
        ),
        lambda item, field: item[field],
        origin=lit("return"),
        total=col("refund.totalRefunded.amount"),
        return_fees=_shop_money(col("sent_back.returnShippingFees.amountSet")),
    )
    order_refunds = _conform_refunds(
        documents.select(
            "order_id", posexplode("refunds").alias("refund_pos", "refund")
        ),
        lambda item, field: _shop_money(item[f"{field}Set"]),
        origin=lit("order"),
        return_pos=lit(0),
        created_date=parse_local_date("refund.createdAt"),
        total=_shop_money(col("refund.totalRefundedSet")),
    )
    return return_refunds.unionByName(order_refunds)
