"""Tests for cross-entropy difference scoring against reference models rebuilt per document."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.texts import (
    make_docs,
    make_table,
    get_physical_plan,
    prose,
    read_stored_rows,
)
from tillbook.llm.folds import assign_folds, with_bands
from tillbook.llm.lm_scoring import score_documents
from tillbook.llm.reports import likeness_to_good_text
from tillbook.storage import materialize


def grams(text, length):
    """Return the n-grams ending at the start token and at each word."""
    words = ["<s>"] * max(length, 1) + text.split()
    return [
        tuple(words[end - length : end])
        for end in range(max(length, 1), len(words) + 1)
    ]


def entropy(text, corpus, sample_size, order, vocab_size, prior_weight):
    """Return the expected bits per word under a model trained on ``sample_size`` corpus tokens.

    The expectation is taken over the longest matching n-gram present in the sample.
    """
    counts = Counter(
        g for doc in corpus for n in range(order + 1) for g in grams(doc, n)
    )
    sample_rate, bits = sample_size / counts[()], 0
    for pos in range(1, len(text.split()) + 1):
        ngram_counts = [counts[grams(text, n)[pos]] for n in range(order + 1)]
        p_sampled = [
            1,
            *(1 - (1 - sample_rate) ** count for count in ngram_counts[1:]),
            0,
        ]
        for longest in (n for n in range(order + 1) if p_sampled[n]):
            probability = 1 / vocab_size
            for n in range(1, order + 1):
                prior = vocab_size if n == 1 else prior_weight
                context_count = counts[grams(text, n - 1)[pos - 1]]
                count = (
                    ngram_counts[n] * sample_rate / p_sampled[n] if n <= longest else 0
                )
                probability = (count + prior * probability) / (
                    context_count * sample_rate + prior
                )
            bits -= (p_sampled[longest] - p_sampled[longest + 1]) * math.log2(
                probability
            )
    return bits / len(text.split())


def make_doc_ids(spark, *doc_ids):
    return make_table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id int")


@pytest.mark.parametrize(("order", "fan_out"), [(2, 512), (3, 3)])
def test_scores_match_brute_force(spark, many_partitions, order, fan_out):
    rng = random.Random(0)
    alphabets = ["abcdef"] * 12 + ["abcdefghijkl"] * 18
    texts = [
        " ".join(rng.choices(alphabet, k=rng.randint(1, 30))) for alphabet in alphabets
    ]
    docs = make_docs(spark, list(enumerate(texts)))
    scored = score_documents(
        docs, make_doc_ids(spark, *range(10)), order, 3.0, 120, fan_out, folds=3
    )
    keyed = docs.select("doc_id", xxhash64("text").alias("document"), "text")
    with_folds = keyed.join(assign_folds(materialize(with_bands(keyed)), 3), "document")
    fold_by_id = dict(with_folds.select("doc_id", "fold").collect())
    rows = scored.collect()
    assert get_physical_plan(scored).count("FlatMapGroupsInArrow") == (
        4 if fan_out == 3 else 2
    )
    vocab_size = len(set(" ".join(texts).split())) + 1
    assert len(rows) == len(texts)
    for row in rows:
        background = [
            text
            for i, text in enumerate(texts)
            if fold_by_id[i] != fold_by_id[row.doc_id]
        ]
        target = [
            text
            for i, text in enumerate(texts[:10])
            if fold_by_id[i] != fold_by_id[row.doc_id]
        ]
        sample_size = sum(len(text.split()) + 1 for text in target)
        expected = [
            entropy(row.text, corpus, sample_size, order, vocab_size, 3)
            for corpus in (target, background)
        ]
        assert [row.target_entropy, row.background_entropy] == pytest.approx(
            expected, rel=1e-5
        )
        assert row.entropy_difference == pytest.approx(
            expected[0] - expected[1], abs=1e-5
        )
        assert row.n_tokens == len(row.text.split())


def test_duplicates_and_random_target_do_not_bias_scores(spark):
    rows = [(doc_id, prose(doc_id, 150, 20_000)) for doc_id in range(300)]
    near_duplicates = [
        (1000 + n, text.replace(text.split()[70], "edited")) for n, text in rows[90:110]
    ]
    exact_duplicates = [(2000 + n, rows[n % 2 * 200][1]) for n in range(100)]

    def compute_scores(corpus):
        scored = score_documents(
            make_docs(spark, corpus), make_doc_ids(spark, *range(100))
        )
        return dict(scored.select("doc_id", "entropy_difference").collect())

    before = compute_scores(rows)
    after = compute_scores(rows + near_duplicates + exact_duplicates)
    assert {after[doc_id] for doc_id, _ in exact_duplicates} == {after[0], after[200]}
    assert max(abs(after[doc_id] - score) for doc_id, score in before.items()) < 0.3
    assert abs(np.mean(list(before.values()))) < 0.05


def test_handles_edge_cases_and_empty_target(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "A b"),
        (3, "a b."),
        (3, "a b."),
        (3, "a " * 600_000 + "b"),
    ]
    scored = score_documents(
        make_docs(spark, rows), make_doc_ids(spark, None, 99, 99)
    ).collect()
    assert sorted(row.n_tokens for row in scored) == [0, 0, 2, 3, 3, 600_001]
    assert all(
        row.entropy_difference == (0 if row.n_tokens else None) for row in scored
    )
    assert all(row.document == "extra" for row in scored)


def test_empty_input(spark, no_docs):
    assert score_documents(no_docs, make_doc_ids(spark, 1)).collect() == []


def test_high_quality_documents_score_lower_than_low_quality(spark, sample):
    report = likeness_to_good_text(spark, sample)
    scores = {row.doc_id: row.entropy_difference for row in report.collect()}
    labels = read_stored_rows(sample, "labels", "doc_id", "quality")
    high_quality, low_quality = (
        np.array([scores[i] for i, quality in labels if quality == q]) for q in (1, 0)
    )
    assert len(scores) == len(read_stored_rows(sample, "documents", "doc_id"))
    assert np.mean(high_quality[:, None] < low_quality) > 0.8
    assert "ReusedExchange" in get_physical_plan(report)
