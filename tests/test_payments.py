"""Tests for refund attribution, invoice comparison and report output, using hand-computed values."""

from datetime import date

from tests.shop import (
    HOUR,
    RUN_LABEL,
    all_values,
    order,
    make_payout,
    read_export_text,
    make_txn,
    values,
)
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.payments import monthly, reconciliation

AUTH_RELEASE_TRANSACTIONS = [
    {"kind": "AUTHORIZATION", "status": "SUCCESS", "amount": 100},
    {"kind": "CAPTURE", "status": "SUCCESS", "amount": 75},
    {"kind": "CAPTURE", "status": "FAILURE", "amount": 100},
]


def refund(name, position=0, total=25, barcodes="", **fields):
    lines = [
        {"variant": {"barcode": barcode}, "quantity": 1, "subtotal": 10}
        for barcode in barcodes
    ]
    return {
        "order_id": f"o{name}",
        "origin": "order",
        "return_pos": 0,
        "refund_pos": position,
        "refund_id": f"{name}{position}",
        "created_date": date(2025, 1, 5),
        "total": total,
        "lines": lines,
    } | fields


def store_refund_cases(shop):
    shop.store(
        payouts=[make_payout()],
        balance_txns=[make_txn(name, "REFUND", name, -25) for name in "abcdefgh"],
        shop_orders=[
            order(name, transactions=AUTH_RELEASE_TRANSACTIONS if name in "de" else [])
            for name in "abcdefg"
        ],
        order_refunds=[
            refund("a", barcodes="12", origin="return", return_fees=[4, 1]),
            refund("a", barcodes="12"),
            refund("b", 0, total=10, barcodes="3"),
            refund("b", 1, barcodes="4"),
            *(
                refund("c", pos, barcodes="5" if pos == 2 else "")
                for pos in (3, 2, 1, 1, 0)
            ),
            refund("d", shipping_lines=[{"subtotal": 25}]),
            refund("f", total=25.01),
            refund("g", origin="return"),
            refund("g"),
        ],
    )


def test_refund_attribution_uses_first_tier_with_matching_amount(shop):
    store_refund_cases(shop)
    assert values(
        shop.report(monthly.refund_attribution), "txn_id", "status", "refund_id"
    ) == [
        ("txn/a", "return", "a0"),
        ("txn/b", "order", "b1"),
        ("txn/c", "order", "c2"),
        ("txn/d", "order", "d0"),
        ("txn/e", "auth_release", None),
        ("txn/f", "unmatched", None),
        ("txn/g", "return", "g0"),
        ("txn/h", "no_order", None),
    ]


def test_matched_refunds_without_lines_produce_no_detail_rows(shop):
    store_refund_cases(shop)
    columns = (
        "order_number",
        "row_pos",
        "upc",
        "refund_date",
        "refund_amount",
        "return_fee",
    )
    assert values(shop.report(monthly.refund_details), *columns) == [
        ("a", 0, "1", "01/10/2025", "-25.00", "4.00"),
        ("a", 1, "2", "01/10/2025", "0.00", "0.00"),
        ("b", 0, "4", "01/05/2025", "-25.00", "0.00"),
        ("c", 0, "Manual Refund", "01/05/2025", "-25.00", "0.00"),
        ("c", 1, "Manual Refund", "01/05/2025", "-25.00", "0.00"),
        ("c", 2, "5", "01/05/2025", "-25.00", "0.00"),
        ("e", 0, "Auth Release", "01/10/2025", "-25.00", "0.00"),
    ]


def test_invoice_comparison_uses_last_charge_minus_auth_release(shop):
    charges = [("a", 100), ("b", 60), ("b", 40), ("c", 30)]
    shop.store(
        payouts=[make_payout()],
        shop_orders=[
            order(name, transactions=AUTH_RELEASE_TRANSACTIONS) for name in "ad"
        ],
        balance_txns=[
            make_txn(i, "CHARGE", *charge) for i, charge in enumerate(charges)
        ]
        + [make_txn(name, "REFUND", name, -25) for name in "ad"],
        ledger_entries=[
            {"order_number": name, "customer_no": account, "invoice_amount": amount}
            for name, account, amount in [
                ("a", 120, 75),
                ("b", 120, 100),
                ("c", 305, 30),
            ]
        ],
    )
    comparison_df = shop.report(monthly.invoice_comparison)
    assert values(comparison_df, "order_number", "total_amount", "difference") == [
        ("a", "75.00", "0.00"),
        ("b", "40.00", "-60.00"),
        ("c", "30.00", "30.00"),
    ]


def test_payout_report_is_written_per_period_and_run_time_even_when_empty(shop):
    store_refund_cases(shop)
    overview_df = shop.run(monthly.payout_report, csv_copies=True)
    assert values(overview_df, "payout_date", "txn_rows", "refund_rows") == [
        ("01/15/2025", 8, 7)
    ]
    no_payout_date = date(2025, 3, 1)
    assert shop.run(
        monthly.payout_report,
        start=no_payout_date,
        end=no_payout_date,
        run_at=RUN_AT + HOUR,
    ).isEmpty()

    populated_dir = shop.out / "payout_report/2025-01-01_to_2025-01-31" / RUN_LABEL
    empty_dir = shop.out / "payout_report/2025-03-01_to_2025-03-01/20250204-190000"
    expected_counts = {
        "overview": 1,
        "payout_summary": 3,
        "payout_transactions": 8,
        "refund_details": 7,
    }
    for name, count in (expected_counts | {"invoice_comparison": 0}).items():
        populated_df, empty_df = (
            shop.spark.read.parquet(str(folder / name))
            for folder in (populated_dir, empty_dir)
        )
        assert (populated_df.count(), empty_df.count()) == (count, 0)
        assert empty_df.columns == populated_df.columns
    assert read_export_text(populated_dir / "refund_details.csv").startswith(
        "Order Number,Payout ID,Refund Date,"
    )


def test_ledger_extract_accepts_source_and_account_arguments(shop):
    entries = [(120, "A"), (7, "\tB "), (7, "C")]
    shop.store(
        ledger_entries=[
            {
                "order_number": "1",
                "customer_no": account,
                "invoice_number": invoice_number,
            }
            for account, invoice_number in entries
        ]
    )
    job = reconciliation.ledger_account_extract
    source = str(shop.data / "ledger_entries.parquet")
    job(shop.spark, "nowhere", out=str(shop.out), account=7, source=source)
    columns = ("invoice_number", "invoice_amount", "entries")
    assert values(shop.table(job, "account-7"), *columns) == [("B", "0.00", 2)]


def make_invoice(order_number, amount, account=120):
    return {
        "order_number": order_number,
        "customer_no": account,
        "invoice_amount": amount,
    }


def test_refund_details_are_sorted_lexicographically_by_order_number(shop):
    shop.store(
        payouts=[make_payout()],
        shop_orders=[order(2001), order(10001)],
        balance_txns=[
            make_txn(1, "REFUND", 2001, -25),
            make_txn(2, "REFUND", 10001, -25),
        ],
        order_refunds=[refund(2001, barcodes="7"), refund(10001, barcodes="98")],
    )
    details_df = shop.run(monthly.refund_details_by_order)
    assert values(details_df, "sort_no", "upc") == [(1, "9"), (2, "8"), (3, "7")]
    (csv_path,) = shop.out.glob("refund_details_by_order/*/*/refund_details.csv")
    order_numbers = [
        row.split(",")[0] for row in read_export_text(csv_path).splitlines()
    ]
    assert order_numbers == ["Order Number", "10001", "10001", "2001"]


def test_ledger_exceptions_reports_all_three_types(shop):
    shop.store(
        balance_txns=[make_txn(name, "CHARGE", name, 10) for name in "aacd"],
        ledger_entries=[
            make_invoice("a", 10, None),
            *(make_invoice(name, 4) for name in "bccd"),
        ],
    )
    assert all_values(shop.report(reconciliation.ledger_exceptions)) == [
        ("a", "not_invoiced", 1, "10.00", 0, "0.00", True),
        ("b", "not_charged", 0, "0.00", 1, "4.00", False),
        ("c", "several_invoices", 1, "10.00", 2, "8.00", False),
    ]


def test_cash_is_attributed_to_first_order_when_order_number_is_duplicated(shop):
    shop.store(
        shop_orders=[order(1, created_date=date(2025, 1, 12)), order(2, name="1")],
        payouts=[make_payout(1), make_payout(2, status="SCHEDULED")],
        balance_txns=[
            make_txn(1, "CHARGE", 1, 100, fee=3, net=97),
            make_txn(2, "REFUND", 1, -20, fee=1, net=-21, payout_id="pay2"),
        ],
        ledger_entries=[make_invoice("1", None), make_invoice("1", 100)],
    )
    assert all_values(shop.report(reconciliation.order_to_cash)) == [
        ("o1", "1", "USD", "100.00", "-20.00", "4.00", "97.00", "-21.00", 3, "0.00"),
        ("o2", "1", "USD", "0.00", "0.00", "0.00", "0.00", "0.00", None, None),
    ]


def test_payout_balance_check_excludes_transfer_and_retried_amount(shop):
    charge = make_txn(1, "CHARGE", 1, 100, fee=3, net=97)
    other_txns = [
        make_txn(2, "REFUND", 1, -20, net=-20),
        make_txn(3, "TRANSFER", 1, -82, net=-82),
    ]
    shop.store(
        payouts=[
            make_payout(1, charges=100, fees=3, refunds=-20, retried=5, net=82),
            make_payout(2, net=7),
        ],
        balance_txns=[charge, charge, *other_txns],
    )
    assert all_values(shop.report(reconciliation.payout_balance_check)) == [
        ("pay1", 2, "0.00", "0.00", "0.00", "0.00", True),
        ("pay2", 0, "0.00", "0.00", "0.00", "7.00", False),
    ]


def test_double_claims_deduplicates_refunds_across_origins(shop):
    shop.store(
        shop_orders=[order(name) for name in "abc"],
        balance_txns=[
            make_txn(i, "REFUND", name, -25) for i, name in enumerate("aaabbcc")
        ],
        order_refunds=[
            refund("a"),
            refund("a", origin="return"),
            refund("b", 0),
            refund("b", 1),
        ],
    )
    double_claims_df = shop.report(reconciliation.refund_double_claims)
    assert all_values(double_claims_df) == [("oa", "25.00", 3, 1, "50.00")]


def test_unpaid_refunds_reports_one_cent_difference_as_near_miss(shop):
    payments = {
        "a": -25.01,
        "b": -24.99,
        "c": -25,
        "d": -25,
        "e": -50,
        "f": -25,
        "g": -40,
    }
    issued_refunds = [
        *map(refund, "abcefgz"),
        refund("c", 1),
        refund("e", 1),
        refund("d", total=30),
    ]
    shop.store(
        shop_orders=[
            order(name, transactions=AUTH_RELEASE_TRANSACTIONS * (name in "df"))
            for name in payments
        ],
        balance_txns=[
            make_txn(name, "REFUND", name, amount) for name, amount in payments.items()
        ]
        * 2,
        order_refunds=[*issued_refunds, refund("a", origin="return")],
    )
    assert all_values(shop.report(reconciliation.unpaid_refunds)) == [
        ("oa", 1, "25.00", 1, "25.01", "-0.01", "near_miss"),
        ("ob", 1, "25.00", 1, "24.99", "0.01", "near_miss"),
        ("oc", 2, "50.00", 1, "25.00", "25.00", "partly_paid"),
        ("od", 1, "30.00", 0, "0.00", "30.00", "unpaid"),
        ("oz", 1, "25.00", 0, "0.00", "25.00", "unknown_order"),
    ]


def test_fee_reconciliation_reports_only_mismatches_on_charged_orders(shop):
    transactions = [
        {"status": "SUCCESS", "fees": [1, 0.3]},
        {"status": "FAILURE", "fees": [9]},
    ]
    fees = [("a", 1), ("a", 0.5), ("b", 1.3), ("z", 2)]
    shop.store(
        shop_orders=[order(name, transactions=transactions) for name in "abc"],
        balance_txns=[
            make_txn(i, "CHARGE", name, 9, fee=fee)
            for i, (name, fee) in enumerate(fees)
        ],
    )
    mismatches_df = shop.report(reconciliation.fee_reconciliation)
    assert all_values(mismatches_df) == [("a", "1.30", "1.50", 2, "0.20")]
