"""Schemas of the stored tables.

``seq`` is the arrival or listing order. It is unique within a table, except that balance
transactions may contain exact duplicate rows. A ``*_date`` column holds the date as reported by
the source, which may differ from the UTC date of the corresponding timestamp.
"""

MONEY_TYPE = "decimal(18,2)"
UNIT_COST_TYPE = "decimal(18,4)"
TAX_RATE_TYPE = "decimal(9,6)"
EXACT_TOTAL_TYPE = "decimal(38,4)"

SHOP_ORDERS_SCHEMA = f"""
    seq bigint, order_id string, name string, fetched_at timestamp, created_at timestamp,
    created_date date, cancelled_at timestamp, financial_status string,
    fulfillment_status string, currency string, tags array<string>, tags_raw string,
    subtotal {MONEY_TYPE}, total_discounts {MONEY_TYPE}, total_tax {MONEY_TYPE}, total_shipping {MONEY_TYPE},
    lines array<struct<
        variant_id string, variant struct<barcode string>, quantity bigint,
        current_quantity bigint, unit_price {MONEY_TYPE},
        taxes array<struct<title string, rate {TAX_RATE_TYPE}, price {MONEY_TYPE}>>,
        discounts array<{MONEY_TYPE}>, duties array<{MONEY_TYPE}>>>,
    shipping_lines array<struct<price {MONEY_TYPE}, taxes array<{MONEY_TYPE}>, discounts array<{MONEY_TYPE}>>>,
    transactions array<struct<kind string, status string, amount {MONEY_TYPE}, fees array<{MONEY_TYPE}>>>,
    customer_id string, ship_to struct<country string, place struct<city string, zip string>>,
    note string
"""

CATALOG_VARIANTS_SCHEMA = """
    seq bigint, product_id string, variant_id string, inventory_item_id string, sku string,
    barcode string, inventory_quantity bigint, available_for_sale boolean
"""

PAYOUTS_SCHEMA = f"""
    seq bigint, payout_id string, issued_at timestamp, issued_date date, status string,
    net {MONEY_TYPE}, currency string, charges {MONEY_TYPE}, refunds {MONEY_TYPE}, adjustments {MONEY_TYPE},
    reserved_funds {MONEY_TYPE}, fees {MONEY_TYPE}, retried {MONEY_TYPE}
"""

BALANCE_TXNS_SCHEMA = f"""
    seq bigint, txn_id string, txn_date date, type string, order_name string, payout_id string,
    amount {MONEY_TYPE}, fee {MONEY_TYPE}, net {MONEY_TYPE}
"""

ORDER_REFUNDS_SCHEMA = f"""
    order_id string, origin string, return_pos int, refund_pos int, refund_id string,
    created_date date, total {MONEY_TYPE}, return_fees array<{MONEY_TYPE}>,
    lines array<struct<
        variant struct<barcode string>, sku string, quantity bigint, subtotal {MONEY_TYPE},
        tax {MONEY_TYPE}>>,
    shipping_lines array<struct<subtotal {MONEY_TYPE}, tax {MONEY_TYPE}>>
"""

LEDGER_ENTRIES_SCHEMA = f"""
    seq bigint, order_number string, customer_no int, invoice_amount {MONEY_TYPE},
    invoice_number string
"""

STOCK_FEED_SCHEMA = """
    seq bigint, file_name string, dropped_at timestamp, barcode string, quantity string,
    extra string
"""

COST_SHEET_SCHEMA = """
    seq bigint, file_name string, custno string, custnm string, style string, clrcde string,
    size string, dim string, cost string, gsell string, nsell string
"""

BARCODE_INDEX_SCHEMA = "barcode string, inventory_item_id string"

LEGACY_LINES_SCHEMA = "seq bigint, file_kind string, file_name string, line string"

CONTROL_LINES_SCHEMA = "seq bigint, list_name string, line string"

LANDED_FILES_SCHEMA = """
    file_id bigint, kind string, file_name string, landed_at timestamp, http_status int,
    subject_id string, body string, content binary
"""

TABLE_SCHEMAS = {
    "shop_orders": SHOP_ORDERS_SCHEMA,
    "catalog_variants": CATALOG_VARIANTS_SCHEMA,
    "payouts": PAYOUTS_SCHEMA,
    "balance_txns": BALANCE_TXNS_SCHEMA,
    "order_refunds": ORDER_REFUNDS_SCHEMA,
    "ledger_entries": LEDGER_ENTRIES_SCHEMA,
    "stock_feed": STOCK_FEED_SCHEMA,
    "cost_sheet": COST_SHEET_SCHEMA,
    "barcode_index": BARCODE_INDEX_SCHEMA,
    "legacy_lines": LEGACY_LINES_SCHEMA,
    "control_lines": CONTROL_LINES_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
}

# The nine columns of an ERP cost file. The names are uppercase in the file's header.
COST_COLUMNS = (
    "custno",
    "custnm",
    "style",
    "clrcde",
    "size",
    "dim",
    "cost",
    "gsell",
    "nsell",
)
