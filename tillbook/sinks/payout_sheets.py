"""CSV layouts for the payout report, with the headers and sort order that finance expects."""

from tillbook.sinks.files import CsvLayout

LAYOUTS = {
    "overview": CsvLayout(
        {
            "payout_date": "Payout Date",
            "short_id": "Payout ID",
            "status": "Status",
            "charges": "Charges",
            "refunds": "Refunds",
            "adjustments": "Adjustments",
            "reserved_funds": "Reserved Funds",
            "fees": "Fees",
            "retried": "Retried Amount",
            "total": "Total",
            "currency": "Currency",
        },
        ["seq"],
    ),
    "payout_summary": CsvLayout(
        {
            "payout_id": "Payout",
            "category": "Category",
            "gross": "Gross",
            "fees": "Fees",
            "total": "Total",
            "currency": "Currency",
        },
        ["seq", "category"],
    ),
    "payout_transactions": CsvLayout(
        {
            "payout_id": "Payout",
            "txn_date": "Transaction Date",
            "type": "Type",
            "order_number": "Order",
            "amount": "Amount",
            "fee": "Fee",
            "net": "Net",
            "currency": "Currency",
            "txn_short_id": "Transaction ID",
        },
        ["payout_seq", "seq", "txn_id"],
    ),
    # Columns marked (T) are refund-level totals, populated only on each refund's first row.
    "refund_details": CsvLayout(
        {
            "order_number": "Order Number",
            "payout_short_id": "Payout ID",
            "refund_date": "Refund Date",
            "refund_amount": "Refund Amount(T)",
            "upc": "UPC",
            "sku": "SKU",
            "quantity": "QTY",
            "subtotal": "Subtotal",
            "tax": "Tax",
            "shipping": "Shipping(T)",
            "shipping_tax": "Shipping Tax(T)",
            "return_fee": "Return Shipping Fee(T)",
            "txn_short_id": "Transaction ID",
        },
        ["payout_seq", "seq", "txn_id", "row_pos"],
    ),
    "invoice_comparison": CsvLayout(
        {
            "order_number": "Order",
            "original_amount": "Original Amount",
            "auth_release_amount": "Auth Release Amount",
            "total_amount": "Total Amount",
            "invoice_amount": "ERP Invoice Amount",
            "difference": "Difference",
            "invoice_number": "ERP Invoice No.",
        },
        ["order_number"],
    ),
}
