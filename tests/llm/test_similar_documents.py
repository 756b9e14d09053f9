"""Tests for the chosen-path similarity join against exact all-pairs Jaccard similarity."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    sort_rows,
    make_docs,
    prose,
    split_words,
)
from tillbook.llm import path_join
from tillbook.llm.chosen_path import RECALL_DEPTH, NodeSearch, ChosenPathTrees
from tillbook.llm.minhash import ShingleSets, build_shingle_sets, compute_signatures
from tillbook.llm.similar_documents import group_similar_documents

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def plain_set(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def reference_components(shingle_sets):
    groups = list(range(len(shingle_sets)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            groups[i] != groups[j]
            and left
            and 100 * len(left & right) >= 85 * len(left | right)
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return groups


def brute_force_dedup(rows):
    shingle_sets = [plain_set(text) for _, text in rows]
    groups = reference_components(shingle_sets)
    min_ids = {}
    for (doc_id, _), group in zip(rows, groups, strict=True):
        if doc_id is not None:
            min_ids[group] = min(doc_id, min_ids.get(group, doc_id))
    return [
        (
            doc_id,
            len(shingles),
            min_ids.get(group),
            doc_id is not None and doc_id == min_ids[group],
        )
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True)
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def make_similarity_chain(seed, steps):
    """Generate texts where consecutive ones are similar but the first and last are not."""
    seeds = range(1000 * seed, 1000 * seed + steps)
    return list(
        itertools.accumulate(
            seeds, lambda t, s: apply_random_edits(t, s, 1), initial=prose(seed, 80)
        )
    )


def test_handles_edge_cases_and_pairs_at_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    long_text = prose(1, 60_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "one two",
        "two one",
        "Éa b",
        "éa b",
        "a b",
        "a b",
        "x " * 5,
        "x " * 500,
        "x " * 4,
        long_text,
        apply_random_edits(long_text, 1, 500),
        apply_random_edits(long_text, 2, 5_000),
        " ".join(words),
        " ".join(words[:89]),
        " ".join(words[::-1]),
        " ".join(words[::-1][:88]),
        *make_similarity_chain(2, 25),
    ]
    rows = list(enumerate(texts[::-1], start=-3))
    rows += [
        rows[0],
        (5, "a second text of one id"),
        (None, "one"),
        (None, "no id"),
        (None, None),
    ]
    result = group_similar_documents(make_docs(spark, rows), ChosenPathTrees(0.85))
    assert sort_rows(result.select(RESULT_COLUMNS).collect()) == sort_rows(
        brute_force_dedup(rows)
    )
    assert set(CONFLICTING_COLUMNS) < set(result.columns) and len(
        set(result.columns)
    ) == len(result.columns)


@pytest.mark.parametrize("max_depth", [4, 12])
def test_clusters_too_large_for_one_task_match_brute_force(
    spark, monkeypatch, max_depth
):
    monkeypatch.setattr(path_join, "_MAX_DEPTH", max_depth)
    monkeypatch.setattr(path_join, "_MOST_OUTER_BLOCKS", 2)
    dense_base = prose(3, 300)
    sparse_base = prose(4, 120)
    texts = [
        apply_random_edits(dense_base, seed, 1 if seed % 20 else 5)
        for seed in range(200)
    ]
    texts += (
        [sparse_base]
        + [apply_random_edits(sparse_base, seed, 1 + seed % 3) for seed in range(120)]
        + make_similarity_chain(5, 40)
    )
    rows = list(enumerate(texts))
    trees = ChosenPathTrees(0.85, leaf_size=8)
    result = group_similar_documents(make_docs(spark, rows), trees, block_bytes=80_000)
    assert sort_rows(result.select(RESULT_COLUMNS).collect()) == sort_rows(
        brute_force_dedup(rows)
    )


def run_node_search(texts, trees):
    """Run a single-task search and return its groups and the number of signature comparisons."""
    pair_counts = []

    class CountingTrees(ChosenPathTrees):
        def may_link(self, left, right):
            pair_counts.append(len(left))
            return super().may_link(left, right)

    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    counting_trees = CountingTrees(trees.threshold, trees.recall, trees.leaf_size)
    node = NodeSearch(
        counting_trees,
        np.arange(len(texts)),
        compute_signatures(shingle_sets),
        ShingleSets(shingle_sets),
    )
    node.search(0, 0)
    first_indices = {}
    return [
        first_indices.setdefault(group, i) for i, group in enumerate(node.groups)
    ], sum(pair_counts)


def test_branching_limits_comparisons_for_texts_sharing_a_passage():
    texts = [f"{prose(0, 40)} {prose(seed, 80)}" for seed in range(1, 500)]
    texts += [apply_random_edits(text, 1, 1) for text in texts[:100]]
    groups, n_comparisons = run_node_search(texts, ChosenPathTrees(0.85, leaf_size=8))
    assert groups == reference_components(list(map(plain_set, texts)))
    assert n_comparisons < len(texts) ** 2 / 20


def test_near_duplicate_cluster_is_grouped_in_one_pass():
    texts = [apply_random_edits(prose(6, 400), seed, 1) for seed in range(1000)]
    assert run_node_search(texts, ChosenPathTrees(0.85)) == ([0] * 1000, 999)


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_pairs_at_threshold_meet_target_recall(recall):
    hashes = np.random.default_rng(1).integers(0, 2**64, (4000, 200), np.uint64)
    left = compute_signatures(list(hashes[:, :185]))
    right = compute_signatures(list(hashes[:, 15:]))
    assert (left == right).mean() == pytest.approx(0.85, abs=0.005)
    trees = ChosenPathTrees(0.85, recall)
    roots = np.arange(len(hashes), dtype=np.uint64)
    nodes, rows = trees.descend(roots, left, 0, RECALL_DEPTH)
    candidates = np.unique(
        rows[np.isin(nodes, trees.descend(roots, right, 0, RECALL_DEPTH)[0])]
    )
    assert trees.may_link(left[candidates], right[candidates]).sum() / len(
        hashes
    ) > 1 - 1.5 * (1 - recall)


def test_empty_input(no_docs):
    assert group_similar_documents(no_docs).collect() == []
