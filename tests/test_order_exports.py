"""Tests for order export calculations, eligibility and output, using hand-computed values."""

import csv
import io
import json
from datetime import date

import pytest

from tests.shop import (
    DAY,
    make_line_item,
    make_list_rows,
    order,
    read_export_text,
    values,
)
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.orders.catch_up import invoice_catch_up_runs

HEADER = (
    "Order Number,Order Date,Financial Status,Fulfillment Status,Currency,Subtotal Price,"
    "Total Merchandise Discounts,Total Tax,Total Shipping Charged,Total Shipping Discounts,"
    "Total Shipping Tax,Total VAT Amount,VAT Rate,SKU,Quantity,Line Item Price,Line Item Tax,"
    "Discount Allocations,Duties,Transaction Fee\n"
)


def make_tax_lines(*prices):
    return [{"price": price} for price in prices]


EDITED_ORDER = order(
    1001,
    total_shipping=7.95,
    shipping_lines=[{"price": 7.95, "taxes": [0.64], "discounts": [2]}],
    transactions=[
        {"status": "SUCCESS", "fees": [1.5, 0.3]},
        {"status": "FAILURE", "fees": [9.99]},
    ],
    lines=[
        make_line_item(
            "001", 1, 50, current_quantity=0, taxes=make_tax_lines(4), discounts=[5]
        ),
        make_line_item(
            "002",
            3,
            20,
            current_quantity=2,
            taxes=make_tax_lines(2.4, 0.8),
            discounts=[3],
            duties=[1.25],
        ),
        make_line_item(None, 1, 10, variant=None),
        make_line_item(None, 1, 5, taxes=make_tax_lines(0.4), discounts=[0.5]),
    ],
)


HEADER_TOTALS = {"subtotal": 116.5, "total_discounts": 10.5, "total_tax": None}


def test_catch_up_skips_holidays_and_resumes_after_last_run(shop):
    early_times = {"created_at": RUN_AT - 3 * DAY, "fetched_at": RUN_AT - 3 * DAY}
    shop.store(
        shop_orders=[
            order(1, **early_times),
            order(2, **early_times, financial_status="PENDING"),
            order(2),
        ],
        control_lines=make_list_rows("holidays", "2025-02-01"),
    )
    first_run_df = shop.run(invoice_catch_up_runs, last_date=date(2025, 2, 2))
    assert values(first_run_df, "order_id", "run_date") == [("o1", date(2025, 2, 2))]
    for _ in range(2):
        exported_orders = values(
            shop.run(invoice_catch_up_runs), "order_id", "run_date"
        )
        assert exported_orders == [("o1", date(2025, 2, 2)), ("o2", date(2025, 2, 4))]
    archive_path = shop.path(
        invoice_catch_up_runs, "invoices.csv/run_date=2025-02-04", "2025-02-04"
    )
    assert read_export_text(archive_path).startswith(f"{HEADER}2,")
