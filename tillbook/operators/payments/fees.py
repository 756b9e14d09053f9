"""Analyze payment provider fees and transaction amount distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from tillbook.functions.identifiers import NOT_APPLICABLE, order_number
from tillbook.functions.money import to_money
from tillbook.operators.orders.amounts import transaction_fees
from tillbook.operators.orders.selection import select_latest_values
from tillbook.operators.payments.ledger import get_order_charges
from tillbook.operators.payments.payouts import (
    CHARGE,
    REFUND,
    deduplicate_txns,
    is_type,
    join_payouts,
)
from tillbook.operators.relational import skew_safe_join
from tillbook.storage import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def find_fee_mismatches(versions: DataFrame, txns: DataFrame) -> DataFrame:
    """Return order numbers whose invoiced fees differ from the fees the provider charged."""
    orders = select_latest_values(
        versions, order_number=order_number("name"), fees=transaction_fees()
    )
    order_fees = orders.groupBy("order_number").agg(
        to_money(F.sum("fees")).alias("order_fees")
    )
    provider_fees = (
        get_order_charges(txns, "fee")
        .groupBy("order_number")
        .agg(
            to_money(F.sum("fee")).alias("provider_fees"),
            count("*").alias("charge_count"),
        )
    )
    return (
        order_fees.join(provider_fees, "order_number")
        .withColumn("difference", to_money(col("provider_fees") - col("order_fees")))
        .filter(col("difference") != 0)
    )


def fit_fee_schedule(txns: DataFrame, payouts: DataFrame) -> DataFrame:
    """Estimate a rate and flat fee per currency by least-squares regression of fee on amount.

    Residuals are computed in a second pass. Fees follow the schedule almost exactly, so residuals
    derived from the variances would be dominated by rounding error.
    """
    valid_txns = txns.filter(
        is_type(CHARGE) & (col("amount") > 0) & col("fee").isNotNull()
    )
    charges = deduplicate_txns(valid_txns, "payout_id", "amount", "fee")
    charges = materialize(
        join_payouts(charges, payouts, "inner", "currency").select(
            "currency", "amount", "fee"
        )
    )
    fee = col("fee").cast("double")
    amount = col("amount").cast("double")
    amounts_vary = F.min("amount") < F.max("amount")
    coefficients = charges.groupBy("currency").agg(
        when(amounts_vary, regr_slope(fee, amount)).alias("rate"),
        when(amounts_vary, regr_intercept(fee, amount)).alias("flat_fee"),
    )
    residual = fee - col("rate") * amount - col("flat_fee")
    return (
        skew_safe_join(charges, materialize(coefficients), ["currency"])
        .groupBy("currency")
        .agg(
            count("*").alias("charge_count"),
            F.round(F.max("rate"), 8).alias("rate"),
            F.round(F.max("flat_fee"), 8).alias("flat_fee"),
            F.round(sqrt(avg(residual * residual)), 8).alias("rmse"),
        )
    )


def estimate_amount_quantiles(txns: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 of absolute charge and refund amounts per currency."""
    valid_txns = txns.filter(is_type(CHARGE, REFUND) & col("amount").isNotNull())
    unique_txns = deduplicate_txns(valid_txns, "payout_id", "type", "amount")
    estimates = percentile_approx(
        F.abs("amount"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        join_payouts(unique_txns, payouts, "left", "currency")
        .groupBy(coalesce("currency", lit(NOT_APPLICABLE)).alias("currency"), "type")
        .agg(
            count("*").alias("txn_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
