"""Tests for incrementally loaded tables and the jobs that maintain them."""

from datetime import date
from unittest import mock

import pytest

from tests.measures import NO_BROADCAST_CONF, measured
from tests.pages import order_page, shop_money, with_throttle_error
from tests.shop import (
    DAY,
    HOUR,
    all_values,
    drop_file,
    make_edges,
    landed,
    make_list_rows,
    order,
    make_payout,
    make_txn,
    values,
)
from tillbook import storage
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.ingest.pages import order_table_upsert
from tillbook.plans.orders.register import invoice_run_register
from tillbook.plans.payments.monthly import payout_report
from tillbook.plans.payments.refresh import payments_refresh
from tillbook.sinks.logs import KeyLog
from tillbook.sinks.outbox import Outbox


def make_backdated_order(number, days_ago):
    return order(number, created_at=RUN_AT - days_ago * DAY)


def list_written_partitions(shop, table="shop_orders"):
    """Return the day partitions written by the table's latest load."""
    latest_load_dir = max((shop.out / "tables" / table).glob("load=*"))
    return sorted(
        path.name.removeprefix("day=") for path in latest_load_dir.glob("day=*")
    )


def inject_failure(target, attribute):
    return mock.patch.object(target, attribute, side_effect=OSError("power cut"))


def test_upsert_rewrites_only_affected_partitions(shop, configure):
    configure(NO_BROADCAST_CONF)
    history = [make_backdated_order(-number, 99) for number in range(900)]
    shop.store(
        shop_orders=[
            make_backdated_order(1, 10),
            make_backdated_order(2, 20),
            make_backdated_order(3, 20),
            *history,
        ]
    )
    shop.run(order_table_upsert)
    shop.store(landed_files=[order_page(1, 2, 4)])
    with measured(shop.spark) as metrics:
        shop.run(order_table_upsert, run_at=RUN_AT + HOUR)
    assert metrics.rows_written < 50 and metrics.shuffled_rows < 50
    assert list_written_partitions(shop) == ["2025-01-15", "2025-02-04"]

    shop.store(landed_files=[order_page(1)])
    merged_df = shop.run(order_table_upsert, run_at=RUN_AT + 2 * HOUR)
    assert list_written_partitions(shop) == []
    actions = values(merged_df.filter("order_id > 'o0'"), "order_id", "action")
    assert actions == [("o1", "stale"), ("o2", "kept"), ("o3", "kept"), ("o4", "kept")]
    assert merged_df.count() == 904


def test_failed_load_is_atomic_and_retry_preserves_newer_data(shop):
    shop.store(shop_orders=[order(1)])
    shop.run(order_table_upsert, run_at=RUN_AT - HOUR)
    early_dir = drop_file(shop.root / "early/a.json", order_page(1, 2)["body"])
    with inject_failure(storage, "write_text"), pytest.raises(
        OSError, match="power cut"
    ):
        shop.run(order_table_upsert, folder=early_dir)
    assert values(shop.kept("shop_orders"), "order_id", "fetched_at") == [
        ("o1", RUN_AT - HOUR)
    ]
    late_dir = drop_file(
        shop.root / "late/a.json", order_page(1)["body"], RUN_AT + HOUR
    )
    shop.run(order_table_upsert, folder=late_dir, run_at=RUN_AT + HOUR)
    for _ in range(2):
        retry_rows = values(
            shop.run(order_table_upsert, folder=early_dir), "action", "fetched_at"
        )
        assert retry_rows == [("inserted", RUN_AT), ("stale", RUN_AT + HOUR)]


def test_upsert_merges_source_rows_added_after_initial_load(shop):
    shop.store(shop_orders=[order(1)], landed_files=[order_page(2)])
    shop.run(order_table_upsert)
    shop.store(
        shop_orders=[order(1), order(3), order(2, name="#stale")], landed_files=[]
    )
    shop.run(order_table_upsert, run_at=RUN_AT + HOUR)
    assert values(shop.kept("shop_orders"), "seq", "name") == [
        (1, "#1"),
        (2, "#2"),
        (3, "#3"),
    ]


def test_successive_runs_retain_all_loads_and_deliver_each_order_once(shop):
    first_run_at = RUN_AT - 2 * DAY
    early_times = {"created_at": first_run_at - HOUR, "fetched_at": first_run_at - HOUR}
    shop.store(
        shop_orders=[
            order(1, **early_times),
            order(2, **early_times, lines=[]),
            order(3, fetched_at=RUN_AT),
        ],
        landed_files=[
            order_page(1, 3, 4, landed_at=RUN_AT - DAY),
            with_throttle_error(order_page(9)),
            order_page(5, landed_at=RUN_AT + HOUR),
            order_page(6, landed_at=RUN_AT + 2 * HOUR),
        ],
        control_lines=make_list_rows("holidays", " 2025-02-03"),
    )
    assert all_values(shop.run(invoice_run_register)) == [
        (first_run_at, 0, 0, 0, 3, 0, 2, 1, "10.00"),
        (RUN_AT, 1, 1, 1, 4, 2, 2, 2, "47.00"),
        (RUN_AT + HOUR, 1, 0, 0, 5, 4, 1, 1, "37.00"),
    ]
    assert values(shop.requests(), "subject_id") == ["o1", "o2", "o3", "o4", "o5"]


@pytest.mark.parametrize(
    "step", [(KeyLog, "append"), (Outbox, "add_tags")], ids=["merged", "sent"]
)
def test_next_run_completes_interrupted_run_first(shop, step):
    folder = drop_file(shop.root / "pages/a.json", order_page(1)["body"], RUN_AT - HOUR)
    with inject_failure(*step), pytest.raises(OSError, match="power cut"):
        shop.run(invoice_run_register, folder=folder, run_at=RUN_AT)
    drop_file(
        shop.root / "pages/turned up late.json", order_page(2)["body"], RUN_AT - DAY
    )
    for _ in range(2):
        register_df = shop.run(
            invoice_run_register, folder=folder, run_at=RUN_AT + HOUR
        )
        counts = values(
            register_df, "run_time", "inserted", "stale", "held", "delivered"
        )
        assert counts == [(RUN_AT, 1, 0, 0, 1), (RUN_AT + HOUR, 1, 0, 1, 1)]
    assert values(shop.requests(), "subject_id") == ["o1", "o2"]
    assert len(list((shop.out / "delivery/_replaced").glob("[!.]*"))) == 1


def account_page(kind, connection_name, *nodes):
    return landed(
        kind, {"data": {"paymentsAccount": {connection_name: make_edges(nodes)}}}
    )


def refund_document(*totals):
    base_fields = {"createdAt": "2025-02-01T09:00:00Z"}
    refunds = [
        base_fields | {"id": total, "totalRefundedSet": shop_money(total)}
        for total in totals
    ]
    return landed("refund_document", {"data": {"order": {"refunds": refunds}}})


def test_payments_refresh_upserts_full_records_and_retains_earlier_loads(shop):
    def make_refund(number, origin="order"):
        position_fields = {"origin": origin, "return_pos": 0, "refund_pos": 0}
        return {
            "order_id": f"o{number}",
            "refund_id": "r",
            "total": 5,
        } | position_fields

    charge = make_txn(1, "CHARGE", 1, 10, seq=1)
    refund_txn = {
        "id": "txn/2",
        "type": "REFUND",
        "amount": {"amount": "-7"},
        "associatedOrder": {"name": "#1"},
        "associatedPayout": {"id": "pay1"},
    }
    shop.store(
        shop_orders=[order(1)],
        payouts=[make_payout(1), make_payout(2, status="OLD"), make_payout(2)],
        balance_txns=[charge, charge],
        order_refunds=[
            make_refund(1),
            make_refund(2),
            make_refund(3),
            make_refund(3),
            make_refund(3, "return"),
        ],
        landed_files=[
            account_page("payouts", "payouts", {"id": "pay2"}),
            account_page("balance_txns", "balanceTransactions", refund_txn),
            with_throttle_error(account_page("payouts", "payouts", {"id": "pay1"})),
            *(
                refund_document("9") | {"subject_id": subject_id}
                for subject_id in ("o1", None)
            ),
            refund_document("7", "1") | {"subject_id": "o1"},
            refund_document() | {"subject_id": "o2"},
        ],
    )
    assert all_values(shop.run(payments_refresh)) == [
        ("payout", "pay1", "kept", "PAID", None, date(2025, 1, 15), "0.00", 2),
        ("payout", "pay2", "replaced", None, None, None, None, 0),
        ("refunds", "o1", "replaced", None, None, date(2025, 2, 1), "8.00", 2),
        ("refunds", "o2", "replaced", None, None, None, "0.00", 0),
        ("refunds", "o3", "kept", None, None, None, "5.00", 2),
        ("txn", "txn/1", "kept", None, "pay1", date(2025, 1, 10), "10.00", None),
        ("txn", "txn/2", "inserted", None, "pay1", None, "-7.00", None),
    ]
    assert shop.table(payments_refresh, "quarantine/without_order_id").count() == 1
    report_df = shop.report(payout_report, kept_tables=str(shop.out / "tables"))
    assert values(report_df, "payout_id", "txn_rows", "refund_rows") == [("pay1", 2, 1)]

    txns_before = all_values(shop.kept("balance_txns"))
    duplicate_page = account_page("balance_txns", "balanceTransactions", refund_txn)
    drop_file(shop.root / "saved/balance_txns/a.json", duplicate_page["body"])
    drop_file(
        shop.root / "saved/refund_document/Order-8.json", refund_document("2")["body"]
    )
    shop.run(payments_refresh, folder=str(shop.root / "saved"), run_at=RUN_AT + HOUR)
    assert all_values(shop.kept("balance_txns")) == txns_before
    assert list_written_partitions(shop, "order_refunds") == ["2025-02-01"]
    order_ids = set(values(shop.kept("order_refunds"), "order_id"))
    assert order_ids == {"o1", "o3", "gid://shop/Order/8"}
