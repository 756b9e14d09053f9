"""Tests for order checks and sales reports, using hand-computed values."""

from datetime import date

from tests.shop import DAY, all_values, make_line_item, order, values
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.orders import reports

SHIPPING = [{"price": 6, "taxes": [0.5], "discounts": [1]}]


def test_reports_first_exclusion_reason_per_export(shop):
    missing_statuses = {"financial_status": None, "fulfillment_status": ""}
    shop.store(
        shop_orders=[
            order(1, tags=["reship-9"], cancelled_at=RUN_AT, **missing_statuses),
            order(2, tags_raw="NoPicking", **missing_statuses),
            order(3, financial_status="paid", fulfillment_status="Fulfilled"),
            order(4),
            order(4, tags=["Invoicing"]),
        ]
    )
    assert all_values(shop.report(reports.order_export_gates)) == [
        ("o1", "reship", "cancelled", "cancelled", "cancelled"),
        ("o2", "unpaid", "ready", "tagged", "unpaid"),
        ("o3", "unpaid", "ready", "fulfillment", "ready"),
        ("o4", "tagged", "fulfillment", "ready", "unpaid"),
    ]


def test_missed_invoices_never_labels_paid_orders_unpaid_and_flags_possible_exports(
    shop,
):
    old_created_at = RUN_AT - 9 * DAY
    statuses = {"financial_status": "paid", "fulfillment_status": None}
    shop.store(
        shop_orders=[
            order(1, **statuses),
            order(2, **statuses, created_at=old_created_at),
            order(3, fulfillment_status="FULFILLED"),
            order(4, fulfillment_status="ON_HOLD"),
            order("due"),
            order("booked", created_at=old_created_at),
            order("tagged", created_at=old_created_at, tags=["Invoicing"]),
            order("pending", created_at=old_created_at, financial_status="PENDING"),
        ],
        ledger_entries=[{"order_number": "booked", "customer_no": 120}],
    )
    missed_df = shop.report(reports.missed_invoices)
    assert values(missed_df, "order_id", "obstacle", "may_still_export") == [
        ("o1", "status_spelling", True),
        ("o2", "too_old", False),
        ("o3", "fulfillment", False),
        ("o4", "fulfillment", True),
    ]


def test_totals_check_reports_header_mismatch_for_edited_order(shop):
    header_totals = {
        "subtotal": 28,
        "total_discounts": 3,
        "total_tax": 0.5,
        "total_shipping": 6,
    }
    items = [
        make_line_item(quantity=3, current_quantity=qty, discounts=[2])
        for qty in (3, 1)
    ]
    shop.store(
        shop_orders=[
            order(i, lines=[item], shipping_lines=SHIPPING, **header_totals)
            for i, item in enumerate(items)
        ]
    )
    assert all_values(shop.report(reports.order_totals_check)) == [
        ("o1", "8.00", "3.00", "0.50", "6.00", "20.00", "0.00", "0.00", "0.00", True)
    ]


def test_sales_journal_resets_running_total_per_month_and_currency(shop):
    days = [date(2025, 1, 30), date(2025, 1, 31), date(2025, 2, 1)]
    full_order_fields = {
        "lines": [
            make_line_item(quantity=2, discounts=[3], taxes=[{"price": 2}]),
            make_line_item(quantity=-1),
        ],
        "shipping_lines": SHIPPING,
        "total_shipping": 6,
        "transactions": [
            {"status": "SUCCESS", "fees": [0.7]},
            {"status": "success", "fees": [9]},
        ],
    }
    shop.store(
        shop_orders=[
            order(1, created_date=days[0], **full_order_fields),
            order(2, created_date=days[1], financial_status="Paid"),
            order(3, created_date=days[1], lines=None),
            order(4, created_date=days[1], cancelled_at=RUN_AT),
            order(5, created_date=days[1], currency="EUR"),
            order(6, created_date=days[2]),
        ]
    )
    default_totals = (1, "10.00", "0.00", "0.00", "0.00", "0.00")
    assert all_values(shop.report(reports.daily_sales_journal)) == [
        ("EUR", days[1], 1, *default_totals, "10.00"),
        ("USD", days[0], 1, 2, "17.00", "3.00", "2.50", "5.00", "0.70", "17.00"),
        ("USD", days[1], 2, *default_totals, "27.00"),
        ("USD", days[2], 1, *default_totals, "10.00"),
    ]


def test_tax_report_groups_titles_case_insensitively(shop):
    vat = {"title": "VAT", "rate": 0.2, "price": 2}
    lines = [
        make_line_item(taxes=[vat, {"price": 1}]),
        make_line_item(discounts=[4], taxes=[vat | {"title": "vat"}]),
        make_line_item(quantity=0, taxes=[vat]),
    ]
    shop.store(shop_orders=[order(1, lines=lines, shipping_lines=SHIPPING)] * 2)
    assert all_values(shop.report(reports.tax_report)) == [
        ("2025-02", "USD", "", "0.000000", False, 1, "1.00", "10.00"),
        ("2025-02", "USD", "vat", "0.200000", True, 2, "4.00", "16.00"),
    ]


def test_refund_rate_deduplicates_refunds(shop):
    refund = {
        "order_id": "o1",
        "origin": "order",
        "lines": [make_line_item("001"), make_line_item("009", 2)],
    }
    shop.store(
        shop_orders=[
            order(
                1,
                lines=[
                    make_line_item("001", 4, current_quantity=3),
                    make_line_item("002"),
                    make_line_item(" "),
                ],
            )
        ],
        order_refunds=[refund, refund, refund | {"origin": "return"}],
    )
    assert all_values(shop.report(reports.refund_rate_by_barcode)) == [
        ("001", 4, 1, 0.25),
        ("002", 1, 0, 0.0),
        ("009", 0, 2, None),
    ]


def test_reship_chains_link_only_to_earlier_orders(shop):
    tags = {
        1: [],
        2: ["vip", "reship-1", "reship-4"],
        3: ["reship-2"],
        4: ["reship-5"],
        5: [],
    }
    shop.store(
        shop_orders=[order(n, tags=tags[n], created_at=RUN_AT + n * DAY) for n in tags]
    )
    assert all_values(shop.report(reports.reship_chains)) == [
        ("o2", "o1", "o1", 1),
        ("o3", "o2", "o1", 2),
        ("o4", None, "o4", 0),
    ]
