"""Predict an order's refund probability from its basket contents.

The model is a logistic regression on a few discretized features. A single aggregation reduces the
training set to exact counts per feature combination (at most 17 x 13 x 8), and the weights are
fitted to those counts. Training therefore scans the orders once, and the scores do not depend
on partitioning.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    count,
    count_if,
    exists,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
)

from tillbook.functions import null_as_false, size_or_zero
from tillbook.operators.orders.selection import select_latest_values

# Weights are regularized toward these priors, which assume only that more lines mean more refunds.
_PRIOR_WEIGHTS = {
    "size": 1.0,
    "price": 0.0,
    "discounted": 0.0,
    "duties": 0.0,
    "foreign": 0.0,
}
_PRIOR_STRENGTH = 10.0
_MAX_ITERATIONS = 5_000


def _build_features(home_currency: str) -> dict[str, Column]:
    def any_line_has(field: str) -> Column:
        return null_as_false(
            exists(f"lines.{field}", lambda items: array_size(items) > 0)
        )

    max_price = greatest(array_max("lines.unit_price").cast("double"), lit(4.0))
    features = {
        "size": log1p(least(size_or_zero("lines.unit_price"), lit(16))),
        "price": least(floor(2 * log2(max_price)), lit(16)) / 2 - 5,
        "discounted": any_line_has("discounts"),
        "duties": any_line_has("duties"),
        "foreign": col("currency") != home_currency,
    }
    return {name: features[name].cast("double") for name in _PRIOR_WEIGHTS}


@dataclass(frozen=True)
class RefundModel:
    """An intercept and one weight per feature, or a constant risk if no model could be fitted."""

    flat_risk: float
    weights: tuple[float, ...] = ()

    def risk(self) -> Column:
        """Return the refund probability for rows from `extract_order_features`."""
        if not self.weights:
            return lit(self.flat_risk)
        terms = zip(map(col, _PRIOR_WEIGHTS), self.weights[1:], strict=True)
        log_odds = sum(
            (feature * weight for feature, weight in terms), lit(self.weights[0])
        )
        return F.round(1 / (1 + exp(-log_odds)), 9)


def _fit_weights(
    features: np.ndarray, order_counts: np.ndarray, refund_counts: np.ndarray
) -> np.ndarray:
    """Maximize the penalized likelihood using a fixed bound on the Hessian (Böhning, 1992).

    Unlike Newton's method, this cannot overshoot, even under severe class imbalance.
    """
    design = np.column_stack([np.ones(len(features)), features])
    prior = np.array([0.0, *_PRIOR_WEIGHTS.values()])
    penalty = np.diag([0.0] + [_PRIOR_STRENGTH] * len(_PRIOR_WEIGHTS))
    inverse_bound = np.linalg.inv((design.T * order_counts) @ design / 4 + penalty)
    weights = prior.copy()
    for _ in range(_MAX_ITERATIONS):
        expected = order_counts / (1 + np.exp(-design @ weights))
        step = inverse_bound @ (
            design.T @ (refund_counts - expected) - penalty @ (weights - prior)
        )
        weights += step
        if np.abs(step).max() < 1e-10:
            break
    return weights


def extract_order_features(
    versions: DataFrame, refunds: DataFrame, home_currency: str
) -> DataFrame:
    """Return each current order's date and features, labeled ``refunded`` if it has any refund."""
    orders = select_latest_values(
        versions, "created_date", **_build_features(home_currency)
    )
    labels = refunds.select("order_id").distinct().withColumn("refunded", lit(True))
    return orders.join(labels, "order_id", "left").withColumn(
        "refunded", null_as_false(col("refunded"))
    )


def train_refund_model(training_data: DataFrame) -> RefundModel:
    """Fit the model to rows from `extract_order_features`."""
    counts = training_data.groupBy(*_PRIOR_WEIGHTS).agg(
        count("*"), count_if("refunded")
    )
    count_matrix = np.array(sorted(counts.collect()), dtype=float).reshape(
        -1, len(counts.columns)
    )
    order_counts = count_matrix[:, -2]
    refund_counts = count_matrix[:, -1]
    base_rate = float(refund_counts.sum() / max(order_counts.sum(), 1))
    if base_rate in (0.0, 1.0):
        return RefundModel(base_rate)
    weights = _fit_weights(count_matrix[:, :-2], order_counts, refund_counts)
    return RefundModel(base_rate, tuple(weights.tolist()))
