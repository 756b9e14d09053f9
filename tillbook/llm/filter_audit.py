"""Audit how document filters interact by counting what each removes under every ordering.

Each filter is evaluated once per document to build a failure bitmask. The masks are aggregated into
counts per corpus subset, and the metrics for all orderings are derived from that small aggregate.
"""

import itertools
import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    bool_or,
    col,
    from_json,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    size,
    when,
)

from tillbook.functions import null_as_false
from tillbook.functions.text import null_as_empty
from tillbook.llm.columns import SPACE, let, extract_words
from tillbook.llm.exact_copies import TRIE_BYTES, flag_exact_duplicates
from tillbook.operators.frames import named
from tillbook.operators.relational import skew_safe_join

# Seven filters have 5,040 orderings and produce 35,280 rows per part.
MAX_FILTERS = 7


def quality_filters(
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_uppercase_percent: int = 5,
    symbol_pattern: str = "[#$%&*|]",
) -> dict[str, Column]:
    """Return failure conditions: A (short), B (repetitive), C (excess uppercase), D (symbols)."""
    text = null_as_empty("text")
    uppercase_count = regexp_count(text, lit("[A-Z]")).cast("bigint")

    def is_repetitive(words: Column) -> Column:
        distinct, total = (
            size(arr).cast("bigint") for arr in (array_distinct(words), words)
        )
        return 100 * distinct < min_distinct_percent * total

    return {
        "A": ~text.rlike(rf"\A(?:[{SPACE}]*+[^{SPACE}]++){{{min_words}}}+"),
        "B": let(extract_words(text), is_repetitive),
        "C": 100 * uppercase_count
        > max_uppercase_percent * length(text).cast("bigint"),
        "D": text.rlike(symbol_pattern),
    }


def compute_failure_masks(
    docs: DataFrame,
    conditions: Sequence[Column],
    part: Column,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return ``(doc_id, part, mask, row_count)``, with a bit set for each failure condition met.

    The next bit is set if a smaller id in any part has the same text; see `flag_exact_duplicates`.
    """
    bits = (
        null_as_false(failed).cast("int") * (1 << bit)
        for bit, failed in enumerate(conditions)
    )
    audit_cols = named(part=null_as_empty(part.cast("string")), mask=sum(bits, lit(0)))
    flagged = flag_exact_duplicates(
        docs.select("doc_id", "text", *audit_cols), trie_bytes
    )
    mask = col("mask") + col("is_copy").cast("int") * (1 << len(conditions))
    return flagged.select("doc_id", "part", mask.alias("mask"), "row_count")


def _sum_if(count_col: str, condition: Column) -> Column:
    return F.sum(when(condition, col(count_col)).otherwise(0))


def _count_by_mask(masks: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = labels.groupBy(
        col("doc_id").cast(masks.schema["doc_id"].dataType)
    ).agg(
        *named(
            is_good=bool_or(col("quality") == 1), is_toxic=bool_or(col("toxic") == 1)
        )
    )
    counts = named(
        documents=F.sum("row_count"),
        good=_sum_if("row_count", col("is_good")),
        toxic=_sum_if("row_count", col("is_toxic")),
    )
    return (
        skew_safe_join(masks, doc_labels, ["doc_id"], "left")
        .groupBy("part", "mask")
        .agg(*counts)
    )


def _explode_filter_steps(filter_codes: Sequence[str]) -> Column:
    """Emit a row per step of each ordering, with current (``own``) and ``earlier`` filter masks."""
    bits = {code: 1 << bit for bit, code in enumerate(filter_codes)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": bits[code],
            "earlier": sum(map(bits.get, order[:i])),
        }
        for order in itertools.permutations(filter_codes)
        for i, code in enumerate(order)
    ]
    schema = "array<struct<filter_order string, step int, own int, earlier int>>"
    return inline(from_json(lit(json.dumps(steps)), schema))


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    dedup_code: str = "E",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Count documents for each ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps a one-letter code to a failure condition; a null result passes. An additional
    filter, ``dedup_code``, rejects a text shared with a smaller id, even if that id is filtered out.

    The metrics are ``kept`` (remaining after the step), ``removed`` (dropped by it), ``redundant``
    (failing it but already removed), ``unique_fails`` (failing only this filter), ``good_lost`` and
    ``toxic_lost`` (removed documents by their ``(doc_id, quality, toxic)`` labels), and ``shapley``
    (the filter's removals summed over all orderings).

    A null part is treated as an empty string. Repeated rows are all counted and are not duplicates
    of each other. A document is good or toxic if any of its labels says so; an unlabelled one is
    neither. Texts are evaluated in full, and other columns are ignored regardless of their names.
    Empty input gives empty output.
    """
    filter_codes = [*filters, dedup_code]
    if (
        len(set(filter_codes)) != len("".join(filter_codes))
        or len(filter_codes) > MAX_FILTERS
    ):
        raise ValueError(
            f"name at most {MAX_FILTERS} filters, each by a letter of its own"
        )
    counts = _count_by_mask(
        compute_failure_masks(docs, list(filters.values()), part, trie_bytes), labels
    )
    mask = col("mask")
    fails_step, already_removed = (
        mask.bitwiseAND(col(name)) != 0 for name in ("own", "earlier")
    )
    # Each filter that a document fails is the first to reject it in an equal share of orderings.
    weight = (
        math.factorial(len(filter_codes)) / greatest(bit_count(mask), lit(1))
    ).cast("bigint")
    return (
        counts.select(
            "*",
            (col("documents") * weight).alias("credit"),
            _explode_filter_steps(filter_codes),
        )
        .groupBy("part", "filter_order", "step")
        .agg(
            *named(
                kept=_sum_if("documents", ~fails_step & ~already_removed),
                removed=_sum_if("documents", fails_step & ~already_removed),
                redundant=_sum_if("documents", fails_step & already_removed),
                unique_fails=_sum_if("documents", mask == col("own")),
                good_lost=_sum_if("good", fails_step & ~already_removed),
                toxic_lost=_sum_if("toxic", fails_step & ~already_removed),
                shapley=_sum_if("credit", fails_step),
            )
        )
    )
