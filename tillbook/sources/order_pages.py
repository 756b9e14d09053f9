"""Parsers that normalize GraphQL and REST order pages to a common nested schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    transform,
    when,
)

from tillbook.functions.dates import parse_iso_timestamp, parse_local_date
from tillbook.functions.identifiers import resource_id
from tillbook.functions.money import parse_money, total
from tillbook.functions.text import split_on_commas
from tillbook.operators.frames import conform_to_schema, record
from tillbook.schemas import SHOP_ORDERS_SCHEMA
from tillbook.sources.landed import (
    AMOUNT_TYPE,
    SHOP_MONEY_TYPE,
    PageShape,
    connection_type,
)

_PRICES_TYPE = "array<struct<price string>>"
_TAXES_TYPE = "array<struct<title string, rate string, price string>>"
_ALLOCATIONS_TYPE = f"array<struct<allocatedAmount {AMOUNT_TYPE}>>"
_LINE_ITEM_FIELDS = f"""
    variant struct<id string, barcode string>, quantity string, currentQuantity string,
    originalUnitPrice string, taxLines {_TAXES_TYPE}, discountAllocations {_ALLOCATIONS_TYPE},
    duties array<struct<price {SHOP_MONEY_TYPE}>>"""

GRAPHQL_ORDERS = PageShape(
    "orders_graphql",
    "data.orders.edges",
    f"""struct<node struct<
        id string, name string, tags array<string>, createdAt string,
        displayFinancialStatus string, displayFulfillmentStatus string, currencyCode string,
        subtotalPrice string, totalDiscounts string, totalTax string, totalShippingPrice string,
        shippingLines struct<nodes array<struct<
            discountAllocations {_ALLOCATIONS_TYPE}, taxLines {_PRICES_TYPE}>>>,
        lineItems {connection_type(_LINE_ITEM_FIELDS)},
        transactions array<struct<
            kind string, status string, amountSet struct<presentmentMoney {AMOUNT_TYPE}>,
            fees array<struct<amount {AMOUNT_TYPE}>>>>>>""",
)

REST_ORDERS = PageShape(
    "orders_rest",
    "orders",
    f"""struct<
        id string, order_number string, created_at string, cancelled_at string,
        financial_status string, fulfillment_status string, currency string, tags string,
        subtotal_price string, total_discounts string, total_tax string, note string,
        line_items array<struct<
            variant_id string, quantity string, current_quantity string, price string,
            tax_lines {_TAXES_TYPE}, discount_allocations array<{AMOUNT_TYPE}>, duties {_PRICES_TYPE}>>,
        shipping_lines array<struct<
            price string, tax_lines {_PRICES_TYPE}, discount_allocations array<{AMOUNT_TYPE}>>>,
        customer struct<id string>,
        shipping_address struct<country_code string, city string, zip string>>""",
)


def _conform_orders(records: DataFrame, **fields: Column) -> DataFrame:
    orders = records.withColumns({"fetched_at": col("landed_at"), **fields})
    return conform_to_schema(orders, SHOP_ORDERS_SCHEMA, "file_id", "record_pos")


def _parse_graphql_line(line: Column) -> Column:
    variant = line["variant"]
    return record(
        variant_id=variant["id"],
        variant=when(variant.isNotNull(), record(barcode=variant["barcode"])),
        quantity=line["quantity"],
        current_quantity=line["currentQuantity"],
        unit_price=line["originalUnitPrice"],
        taxes=line["taxLines"],
        discounts=line["discountAllocations"]["allocatedAmount"]["amount"],
        duties=line["duties"]["price"]["shopMoney"]["amount"],
    )


def _parse_graphql_shipping_line(line: Column) -> Column:
    return record(
        price=lit(None),
        taxes=line["taxLines"]["price"],
        discounts=line["discountAllocations"]["allocatedAmount"]["amount"],
    )


def _parse_graphql_transaction(txn: Column) -> Column:
    return record(
        kind=txn["kind"],
        status=txn["status"],
        amount=txn["amountSet"]["presentmentMoney"]["amount"],
        fees=txn["fees"]["amount"]["amount"],
    )


def parse_graphql_orders(records: DataFrame) -> DataFrame:
    """Parse GraphQL records into the ``shop_orders`` schema, plus ``file_id`` and ``record_pos``."""
    node = col("record.node")
    return _conform_orders(
        records,
        order_id=node["id"],
        name=node["name"],
        created_at=parse_iso_timestamp(node["createdAt"]),
        created_date=parse_local_date(node["createdAt"]),
        financial_status=node["displayFinancialStatus"],
        fulfillment_status=node["displayFulfillmentStatus"],
        currency=node["currencyCode"],
        tags=node["tags"],
        tags_raw=array_join(node["tags"], ", "),
        subtotal=node["subtotalPrice"],
        total_discounts=node["totalDiscounts"],
        total_tax=node["totalTax"],
        total_shipping=node["totalShippingPrice"],
        lines=transform(node["lineItems"]["edges"]["node"], _parse_graphql_line),
        shipping_lines=transform(
            node["shippingLines"]["nodes"], _parse_graphql_shipping_line
        ),
        transactions=transform(node["transactions"], _parse_graphql_transaction),
    )


def _parse_rest_line(line: Column) -> Column:
    return record(
        variant_id=resource_id("ProductVariant", line["variant_id"]),
        variant=lit(None),
        quantity=line["quantity"],
        current_quantity=coalesce(line["current_quantity"], line["quantity"]),
        unit_price=line["price"],
        taxes=line["tax_lines"],
        discounts=line["discount_allocations"]["amount"],
        duties=line["duties"]["price"],
    )


def _parse_rest_shipping_line(line: Column) -> Column:
    return record(
        price=line["price"],
        taxes=line["tax_lines"]["price"],
        discounts=line["discount_allocations"]["amount"],
    )


def parse_rest_orders(records: DataFrame) -> DataFrame:
    """Parse REST records like `parse_graphql_orders`. Line items have a variant ID but no barcode."""
    order = col("record")
    address = col("record.shipping_address")
    place = record(city=address["city"], zip=address["zip"])
    return _conform_orders(
        records,
        order_id=resource_id("Order", order["id"]),
        name=concat(lit("#"), order["order_number"]),
        created_at=parse_iso_timestamp(order["created_at"]),
        created_date=parse_local_date(order["created_at"]),
        cancelled_at=parse_iso_timestamp(order["cancelled_at"]),
        financial_status=order["financial_status"],
        fulfillment_status=order["fulfillment_status"],
        currency=order["currency"],
        tags=split_on_commas(order["tags"]),
        tags_raw=order["tags"],
        subtotal=order["subtotal_price"],
        total_discounts=order["total_discounts"],
        total_tax=order["total_tax"],
        total_shipping=total(order["shipping_lines"]["price"], parse_money),
        lines=transform(order["line_items"], _parse_rest_line),
        shipping_lines=transform(order["shipping_lines"], _parse_rest_shipping_line),
        customer_id=resource_id("Customer", order["customer"]["id"]),
        ship_to=when(
            address.isNotNull(), record(country=address["country_code"], place=place)
        ),
        note=order["note"],
    )
