"""Test the filter audit against sequential filtering, and its trie-based duplicate detection."""

import itertools
import random
import re
from bisect import bisect
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    sort_rows,
    make_docs,
    make_table,
    prose,
    split_words,
)
from tests.measures import measured
from tillbook.llm.exact_copies import flag_exact_duplicates, compute_range_bounds
from tillbook.llm.filter_audit import audit_filters, quality_filters
from tillbook.llm.text_trie import TextTrie

DOCS_SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def reference_duplicate_flags(rows):
    min_id_by_text = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            min_id_by_text[text or ""] = min(
                doc_id, min_id_by_text.get(text or "", doc_id)
            )
    return [
        min_id_by_text.get(text or "", doc_id) != doc_id for doc_id, text, *_ in rows
    ]


def reference_failed_filters(text, is_duplicate):
    words = split_words(text)
    failures = [
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        re.search("[#$%&*|]", text),
        is_duplicate,
    ]
    return set(itertools.compress("ABCDE", failures))


def reference_filter_audit(rows, labels):
    good_ids = {doc_id for doc_id, quality, _ in labels if quality == 1} - {None}
    toxic_ids = {doc_id for doc_id, _, is_toxic in labels if is_toxic == 1} - {None}
    groups = {}
    audit_rows = []
    total_removed = Counter()
    for (doc_id, text, source), is_duplicate in zip(
        rows, reference_duplicate_flags(rows), strict=True
    ):
        groups.setdefault(source or "", []).append(
            (doc_id, reference_failed_filters(text or "", is_duplicate))
        )
    for (group, docs), order in itertools.product(
        groups.items(), itertools.permutations("ABCDE")
    ):
        remaining = docs
        for step, filter_id in enumerate(order, 1):
            removed = [doc_id for doc_id, failed in remaining if filter_id in failed]
            remaining = [doc for doc in remaining if filter_id not in doc[1]]
            n_redundant = sum(filter_id in failed for _, failed in docs) - len(removed)
            n_unique = sum(failed == {filter_id} for _, failed in docs)
            removed_by_label = [
                sum(doc_id in ids for doc_id in removed)
                for ids in (good_ids, toxic_ids)
            ]
            total_removed[group, filter_id] += len(removed)
            counts = (
                len(remaining),
                len(removed),
                n_redundant,
                n_unique,
                *removed_by_label,
            )
            audit_rows.append((group, "".join(order), step, *counts))
    return [(*row, total_removed[row[0], row[1][row[2] - 1]]) for row in audit_rows]


@given(st.lists(st.tuples(st.text("ab", max_size=6), st.none() | st.integers(-3, 3))))
def test_trie_deduplicates_texts_and_tracks_min_id(rows):
    trie, expected = TextTrie(), {}
    for row_index, (text, doc_id) in enumerate(rows):
        trie.insert(text.encode(), doc_id, row_index)
        expected.setdefault(text.encode(), []).append(row_index)
    terminals = sorted(trie.terminals())
    assert [(text, row_indices) for text, _, row_indices in terminals] == sorted(
        expected.items()
    )
    for _, min_id, row_indices in terminals:
        assert min_id == min({rows[i][1] for i in row_indices} - {None}, default=None)


def test_edge_cases_match_sequential_filtering(spark):
    fifty_words = " ".join(f"w{i}" for i in range(50))
    boundary_texts = [
        fifty_words,
        fifty_words.rpartition(" ")[0],
        f"\t{fifty_words} x\n",
        fifty_words + " #",
        fifty_words.upper(),
        " ".join(f"w{i % 65}" for i in range(100)),
        " ".join(f"w{i % 64}" for i in range(100)),
        "A" + "é" * 19,
        "A" + "😀" * 18,
        None,
        "",
        " ",
        prose(1, 80_000),
        prose(1, 80_000) + " ",
    ]
    rng = random.Random(1)
    sources = ["web", "web", "books", "", None]
    rows = [
        (doc_id, text, rng.choice(sources))
        for doc_id, text in enumerate(boundary_texts * 3)
    ]
    rows += [
        rows[0],
        (0, fifty_words, "tie"),
        (None, fifty_words, "web"),
        (None, "alone", "web"),
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1]))
        for doc_id in range(0, 60, 2)
    ]
    labels += [(0, 1, 0), (0, 1, 1), (None, 1, 1)]
    tables = make_docs(spark, rows, DOCS_SCHEMA), make_table(
        spark, labels, LABELS_SCHEMA
    )
    result = audit_filters(*tables, quality_filters(), col("source"), trie_bytes=1_000)
    assert sort_rows(result.collect()) == sort_rows(
        reference_filter_audit(rows, labels)
    )


def test_flags_duplicates_across_ranges_and_tries(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(2)
    texts = [
        rng.choice(["", "same start " * 20]) + prose(seed, 5) for seed in range(400)
    ]
    rows = [
        (rng.randrange(900), rng.choice(texts[: rng.choice([1, 400])]))
        for _ in range(1500)
    ]
    flagged_df = flag_exact_duplicates(make_docs(spark, rows), trie_bytes=10_000)
    actual = Counter()
    for row in flagged_df.collect():
        actual[row.doc_id, row.is_copy] += row.row_count
    assert actual == Counter(
        zip(
            (doc_id for doc_id, _ in rows), reference_duplicate_flags(rows), strict=True
        )
    )
    assert flagged_df.columns == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "is_copy",
        "row_count",
    ]


def test_range_bounds_use_longer_prefixes_only_in_dense_ranges(spark):
    texts = [
        f"{prefix}{prose(seed, 40)}"
        for prefix in ("", "x" * 40)
        for seed in range(2000)
    ]
    bounds = compute_range_bounds(make_docs(spark, list(enumerate(texts))), 150_000)
    range_sizes = Counter(bisect(bounds, text.encode()) for text in texts)
    assert len(bounds) > 10 and max(range_sizes.values()) < 2 * len(texts) / len(bounds)
    assert all(len(bound) < 15 for bound in bounds if bound.startswith(b"w"))
    assert sum(40 < len(bound) < 55 for bound in bounds) >= len(bounds) // 3


def test_hot_key_text_is_not_shuffled_per_duplicate(spark):
    text = prose(3, 400)
    docs = spark.range(5_000, numPartitions=2).select(
        col("id").alias("doc_id"), lit(text)
    )
    with measured(spark) as metrics:
        flagged_df = flag_exact_duplicates(docs.toDF("doc_id", "text"))
        assert [row.doc_id for row in flagged_df.filter("NOT is_copy").collect()] == [0]
    assert metrics.shuffled_bytes < 5_000 * len(text) / 50


def test_empty_input(spark):
    tables = make_docs(spark, [], DOCS_SCHEMA), make_table(spark, [], LABELS_SCHEMA)
    assert audit_filters(*tables, quality_filters(), col("source")).collect() == []


@pytest.mark.parametrize("letters", [["E"], ["long"], list("ABCDFGH")])
def test_rejects_invalid_or_too_many_filter_ids(spark, no_docs, letters):
    with pytest.raises(ValueError, match="letter"):
        audit_filters(no_docs, no_docs, dict.fromkeys(letters, lit(True)), lit("all"))
