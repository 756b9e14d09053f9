"""Tests that, without broadcast joins, shuffles scale with the requested data, not total history."""

import pytest
from tests.shop import DAY, Shop, order, make_payout, make_txn, values
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.payments import monthly

OLD_ORDER_COUNT = 3_000


def make_refund(number, total):
    return {
        "order_id": f"o{number}",
        "origin": "order",
        "return_pos": 0,
        "refund_pos": 0,
        "refund_id": f"r{number}",
        "total": total,
    }


@pytest.fixture(scope="module")
def old_shop(spark, tmp_path_factory):
    """Build a shop with three recent orders and thousands of old ones (half recently refetched)."""
    shop = Shop(spark, tmp_path_factory.mktemp("old"))
    old_numbers = range(100, 100 + OLD_ORDER_COUNT)
    old_orders = [
        order(number, created_at=RUN_AT - 300 * DAY) for number in old_numbers
    ]
    recent_orders = [
        order(1),
        order(2, financial_status="paid", fulfillment_status=None),
        order(3),
    ]
    backdated_order = order(3, created_at=RUN_AT - 90 * DAY, name="#renamed")
    shop.store(
        shop_orders=[
            *old_orders[::2],
            *recent_orders,
            *old_orders[1::2],
            backdated_order,
        ],
        payouts=[
            make_payout(1),
            make_payout(2, issued_date=(RUN_AT - 300 * DAY).date()),
        ],
        balance_txns=[
            make_txn("c", "CHARGE", 1, 10),
            make_txn("r", "REFUND", 1, -4),
            make_txn("s", "REFUND", 3, -4),
            *(
                make_txn(number, "REFUND", number, -1, payout_id="pay2")
                for number in old_numbers
            ),
        ],
        order_refunds=[
            make_refund(1, 4),
            make_refund(3, 4),
            *(make_refund(number, 1) for number in old_numbers),
        ],
        ledger_entries=[
            {"order_number": str(number), "customer_no": 120}
            for number in (1, *old_numbers)
        ],
    )
    return shop


def test_refund_attribution_matches_on_current_order_number(shop):
    order_versions = [
        order(1),
        order(2),
        order(1, name="#9"),
        order(2, name="1"),
        order(3, name="#1"),
    ]
    shop.store(
        shop_orders=order_versions,
        payouts=[make_payout()],
        balance_txns=[make_txn(1, "REFUND", 1, -4)],
    )
    assert values(shop.report(monthly.refund_attribution), "order_id") == ["o2"]
