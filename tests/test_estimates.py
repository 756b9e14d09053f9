"""Tests that compare approximate and model-based jobs with exact results and holdout data."""

import numpy as np
import pandas as pd
import pytest

from tests.comparison import connect
from tests.shop import (
    DAY,
    make_feed_row,
    make_line_item,
    order,
    make_payout,
    make_txn,
    values,
)
from tillbook.plans.defaults import RUN_AT
from tillbook.plans.orders.reports import refund_risk_scores
from tillbook.plans.payments.reconciliation import (
    approx_charge_quantiles,
    fee_schedule_fit,
)
from tillbook.plans.stock.reports import approx_feed_barcode_counts


def test_approx_barcode_counts_are_within_five_percent(shop, many_partitions):
    barcodes_by_file = {
        "blank": [None, " "],
        "first": range(30_000),
        "cut": [1, " 1", "01"],
    }
    barcodes_by_file["last"] = range(20_000, 45_000)
    shop.store(
        stock_feed=[
            make_feed_row(
                None if barcode is None else str(barcode), "?", name, days_ago=9 - index
            )
            for index, (name, barcodes) in enumerate(barcodes_by_file.items())
            for barcode in barcodes
        ]
    )
    estimates = {
        row[0]: row[1:] for row in shop.report(approx_feed_barcode_counts).collect()
    }
    assert estimates == {
        "blank": (0, 0, 0),
        "first": pytest.approx((30_000, 30_000, 30_000), rel=0.05),
        "cut": pytest.approx((3, 2, 30_001), rel=0.05),
        "last": pytest.approx((25_000, 25_000, 45_001), rel=0.05),
    }


def test_approx_quantiles_are_input_values_within_rank_tolerance(shop):
    count = 20_000
    amounts = np.random.default_rng(0).permutation(count) + 1
    refunds = [make_txn(amount, "REFUND", 1, -int(amount), seq=0) for amount in amounts]
    charges = [
        make_txn("a", "CHARGE", 1, 0.07, payout_id=None),
        make_txn("b", "CHARGE", 1, None),
    ]
    shop.store(
        payouts=[make_payout()], balance_txns=refunds + [refunds[0]] * count + charges
    )
    charge_row, refund_row = (
        shop.report(approx_charge_quantiles).orderBy("currency").collect()
    )
    assert tuple(map(str, charge_row)) == ("N/A", "CHARGE", "1", "0.07", "0.07", "0.07")
    assert refund_row.txn_count == count
    for estimate, quantile in zip(refund_row[3:], (0.5, 0.9, 0.99), strict=True):
        assert estimate % 1 == 0
        assert abs(int(estimate) - quantile * count) <= 0.005 * count + 1


def test_fit_recovers_exact_fee_schedule_with_zero_residual(shop):
    fees = {100: 3.2, 3_700: 107.6, 2_500_000: 72_500.3}
    charges = [
        make_txn(amount, "CHARGE", 1, amount, fee=fee) for amount, fee in fees.items()
    ]
    same_amount_charges = [
        make_txn(fee, "CHARGE", 1, 10, fee=fee, payout_id="pay2") for fee in (1, 2)
    ]
    shop.store(
        payouts=[make_payout(1), make_payout(2, currency="EUR")],
        balance_txns=charges + same_amount_charges,
    )
    fit_df = shop.report(fee_schedule_fit)
    assert values(fit_df, *fit_df.columns) == [
        ("EUR", 2, None, None, None),
        ("USD", 3, 0.029, 0.3, 0),
    ]


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() / positives - (positives + 1) / 2) / (
        ~labels
    ).sum()


def test_refund_risk_outperforms_baselines_on_holdout_orders(
    spark, data_root, configure
):
    data_dir = str(data_root / "sf0.01")
    with connect(data_dir) as connection:
        orders_pdf = connection.sql("""
            SELECT order_id, arg_max(coalesce(len(lines), 0), seq) AS lines,
                   arg_max(created_date, seq) < DATE '2025-01-22' AS trains,
                   order_id IN (SELECT order_id FROM order_refunds) AS outcome
            FROM shop_orders GROUP BY order_id""").df()
    scores = refund_risk_scores(spark, data_dir).orderBy("order_id").collect()
    scored_pdf = pd.DataFrame(scores, columns=["order_id", "refunded", "risk"]).merge(
        orders_pdf
    )
    assert len(scored_pdf) == (~orders_pdf.trains).sum()
    assert scored_pdf.refunded.equals(scored_pdf.outcome)
    line_count_auc = area_under_curve(scored_pdf.outcome, scored_pdf.lines)
    assert area_under_curve(scored_pdf.outcome, scored_pdf.risk) > line_count_auc
    base_rate = orders_pdf.outcome[orders_pdf.trains].mean()
    assert ((scored_pdf.risk - scored_pdf.outcome) ** 2).mean() < (
        (base_rate - scored_pdf.outcome) ** 2
    ).mean()

    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert refund_risk_scores(spark, data_dir).orderBy("order_id").collect() == scores


@pytest.mark.parametrize(
    ("earlier", "refunded", "risk"), [(0, 0, 0.0), (2, 0, 0.0), (2, 2, 1.0)]
)
def test_refund_risk_uses_base_rate_for_empty_or_single_class_training_set(
    shop, earlier, refunded, risk
):
    training_orders = [
        order(number, created_date=RUN_AT.date() - 14 * DAY)
        for number in range(earlier)
    ]
    shop.store(
        shop_orders=[
            *training_orders,
            order("new", lines=[None, make_line_item(unit_price=None)]),
        ],
        order_refunds=[{"order_id": f"o{number}"} for number in range(refunded)],
    )
    assert values(shop.report(refund_risk_scores), "order_id", "risk") == [
        ("onew", risk)
    ]
