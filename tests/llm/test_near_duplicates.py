"""Tests for SimHash near-duplicate grouping against an all-pairs comparison."""

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.texts import (
    ascii_lower,
    make_clustered_fingerprints,
    sort_rows,
    make_docs,
    make_table,
    prose,
    split_words,
    read_stored_rows,
)
from tests.measures import NO_BROADCAST_CONF, measured
from tillbook.llm.gray_index import GrayIndex
from tillbook.llm.near_duplicates import (
    choose_block_count,
    drop_near_duplicates,
    group_fingerprints,
    gray_rank,
    group_near_duplicates,
)
from tillbook.llm.reports import near_duplicate_groups


def simhash(text):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, 1)) if words else ()
    shingles = (" ".join(words[start : start + 3]).encode() for start in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(fingerprints, ids, radius=3):
    """Return the minimum ID in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    ids = np.array(ids)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    while (
        (propagated := np.where(adjacency, ids, ids.max()).min(axis=1)) != ids
    ).any():
        ids = propagated
    return ids.tolist()


@pytest.mark.parametrize("count", [2, 5, 17, 700])
@pytest.mark.parametrize("radius", [0, 3, 6])
def test_index_search_matches_brute_force(count, radius):
    indexed = make_clustered_fingerprints(1, count)
    queries = make_clustered_fingerprints(1, count + 3)
    batches = GrayIndex(indexed).search(
        queries, radius, np.full(len(queries), len(indexed))
    )
    actual = sorted(
        pair for batch in batches for pair in np.column_stack(batch).tolist()
    )
    assert (
        actual
        == np.argwhere(np.bitwise_count(queries[:, None] ^ indexed) <= radius).tolist()
    )


def test_gray_rank_sorts_in_gray_code_order(spark):
    ranks = [0, 1, 2, 3, 4, 2**40, 2**63 - 1, 2**63, 2**64 - 1]
    codes = (
        np.array([rank ^ rank >> 1 for rank in ranks], np.uint64)
        .view(np.int64)
        .tolist()
    )
    df = make_table(spark, [(code,) for code in reversed(codes)], "code bigint")
    assert [row.code for row in df.orderBy(gray_rank(col("code"))).collect()] == codes


def test_splitting_oversized_shards_preserves_components(spark, many_partitions):
    fingerprints = make_clustered_fingerprints(2, 600)
    signed = fingerprints.view(np.int64).tolist()
    df = make_table(spark, [(value,) for value in signed], "fingerprint bigint")
    actual = dict(group_fingerprints(df, segment_size=16).collect())
    assert actual == dict(
        zip(signed, reference_component_ids(fingerprints, signed), strict=True)
    )


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 5 * 10**10, 10**13])
def test_block_count_keeps_random_key_collisions_below_segment_size(count):
    n_blocks = choose_block_count(count, 3, segment_size=2**14)
    assert n_blocks <= 6 and count / 2 ** (64 * (n_blocks - 3) // n_blocks) < 2**14


def edge_case_docs(spark):
    long_text = prose(1, 100_000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text.upper()),
        (8, None),
        (7, ""),
        (9, " \n"),
    ]
    rows += [
        (4, "two words"),
        (4, "two words"),
        (4, "Other É text"),
        (None, "all alone here"),
    ]
    return make_docs(spark, rows)


def test_groups_edge_case_rows(spark):
    rows = group_near_duplicates(edge_case_docs(spark)).collect()
    assert all(row.fingerprint % 2**64 == simhash(row.text) for row in rows)
    assert all(row.group == "extra" for row in rows)
    assert sort_rows((row.doc_id, row.component_id) for row in rows) == sort_rows(
        [
            (5, 3),
            (3, 3),
            (None, 3),
            (8, 7),
            (7, 7),
            (9, 7),
            (4, 4),
            (4, 4),
            (4, 4),
            (None, None),
        ]
    )


def test_dedup_keeps_one_row_per_group(spark):
    docs = edge_case_docs(spark)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sort_rows(
        (row.doc_id, row.text[-4:]) for row in deduplicated.collect()
    ) == sort_rows([(3, "more"), (7, ""), (4, "ords"), (4, "text"), (None, "here")])


def test_texts_without_duplicates_are_not_shuffled(spark, configure):
    configure(NO_BROADCAST_CONF)
    rows = [(doc_id, prose(doc_id % 40, 3_000)) for doc_id in range(42)]
    with measured(spark) as metrics:
        deduplicated = drop_near_duplicates(make_docs(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == list(range(40))
    assert metrics.shuffled_bytes < sum(len(text) for _, text in rows) / 5


def test_empty_input(no_docs):
    assert group_near_duplicates(no_docs).collect() == []


def test_report_on_sample_data(spark, sample):
    ids, texts = zip(
        *read_stored_rows(sample, "documents", "doc_id", "text"), strict=True
    )
    fingerprints = list(map(simhash, texts))
    hex_fingerprints = [f"{value:016x}" for value in fingerprints]
    expected = zip(
        ids, hex_fingerprints, reference_component_ids(fingerprints, ids), strict=True
    )
    assert sort_rows(near_duplicate_groups(spark, sample).collect()) == sort_rows(
        expected
    )
