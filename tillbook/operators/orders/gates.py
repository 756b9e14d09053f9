"""Status and tag rules that determine an order's eligibility for each export.

A rule set maps each exclusion reason to the condition an order must meet to pass. The export
filters and the eligibility report share these rules, which keeps them consistent.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    exists,
    lit,
    lower,
    when,
)

from tillbook.functions import null_as_false
from tillbook.functions.text import null_as_empty
from tillbook.operators.orders.selection import select_latest_values

EligibilityRules = dict[str, Column]

READY = "ready"

# Tags that mark an order as exported, and tag prefixes that mark a free replacement.
INVOICE_TAG = "Invoicing"
ACCOUNTING_TAG = "Accounting"
PICKING_TAG = "Picking"
DUMP_TAG = "Downloaded"
EXCLUDED_PREFIXES = ("reship",)


def is_eligible(rules: EligibilityRules) -> Column:
    """Return whether an order passes every rule."""
    return reduce(operator.and_, rules.values(), lit(True))


def first_failed_rule(rules: EligibilityRules) -> Column:
    """Return the name of the first rule an order fails, or ``ready`` if it passes them all."""
    reasons = [
        when(~null_as_false(condition), reason) for reason, condition in rules.items()
    ]
    return coalesce(*reasons, lit(READY))


def _status_matches_or_missing(status_col: str, expected: str) -> Column:
    """Match ignoring case and accept missing values; the REST API lowercases or omits statuses."""
    return lower(null_as_empty(status_col)).isin("", expected)


def _tag_text_lacks(tag: str) -> Column:
    """Return whether ``tag`` is absent from the raw tag string.

    The REST API returns all tags as one string, so a longer tag containing ``tag`` also matches.
    """
    return ~null_as_empty("tags_raw").contains(tag)


def reship_rules(
    excluded_prefixes: Sequence[str] = EXCLUDED_PREFIXES,
) -> EligibilityRules:
    """Exclude replacements, which were paid for with the original order and are never invoiced."""

    def has_excluded_prefix(tag: Column) -> Column:
        return reduce(operator.or_, map(tag.startswith, excluded_prefixes), lit(False))

    return {"reship": ~null_as_false(exists("tags", has_excluded_prefix))}


def invoice_rules(
    tag: str = INVOICE_TAG, excluded_prefixes: Sequence[str] = EXCLUDED_PREFIXES
) -> EligibilityRules:
    """Require an order to be paid, unfulfilled, not yet invoiced, and not a replacement."""
    return reship_rules(excluded_prefixes) | {
        "unpaid": col("financial_status") == "PAID",
        "fulfillment": col("fulfillment_status") == "UNFULFILLED",
        "tagged": ~null_as_false(array_contains("tags", tag)),
    }


def _lenient_rules(fulfillment_status: str, tag: str) -> EligibilityRules:
    return {
        "cancelled": col("cancelled_at").isNull(),
        "unpaid": _status_matches_or_missing("financial_status", "paid"),
        "fulfillment": _status_matches_or_missing(
            "fulfillment_status", fulfillment_status
        ),
        "tagged": _tag_text_lacks(tag),
    }


def accounting_rules() -> EligibilityRules:
    """Require a paid, fulfilled order not yet booked. Missing statuses pass."""
    return _lenient_rules("fulfilled", ACCOUNTING_TAG)


def picking_rules() -> EligibilityRules:
    """Require a paid, unfulfilled order not yet on a picking list. Missing statuses pass."""
    return _lenient_rules("unfulfilled", PICKING_TAG)


def dump_rules() -> EligibilityRules:
    """Require an order not yet downloaded whose status is exactly the REST API's ``paid``."""
    return {
        "cancelled": col("cancelled_at").isNull(),
        "unpaid": col("financial_status") == "paid",
        "tagged": _tag_text_lacks(DUMP_TAG),
    }


def is_sale() -> Column:
    """Return whether an order counts in sales reports: paid (case-insensitive), not cancelled."""
    return col("cancelled_at").isNull() & (lower("financial_status") == "paid")


def explain_eligibility(versions: DataFrame) -> DataFrame:
    """Return the first failed rule per export for the latest version of each order."""
    return select_latest_values(
        versions,
        invoice_gate=first_failed_rule(invoice_rules()),
        accounting_gate=first_failed_rule(accounting_rules()),
        picking_gate=first_failed_rule(picking_rules()),
        dump_gate=first_failed_rule(dump_rules()),
    ).drop("seq")
