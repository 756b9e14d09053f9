"""Test weighted SimHash fingerprints and check near-duplicate search against brute force."""

import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.texts import (
    make_clustered_fingerprints,
    sort_rows,
    make_docs,
    make_table,
    prose,
    uses_python_worker,
)
from tillbook.llm.fingerprints import (
    count_neighbours,
    fingerprint_documents,
    simhash_similarity,
    find_near_duplicate_pairs,
)


def weighted_simhash(words):
    bit_weights = np.zeros(64, int)
    shingle_counts = Counter(
        tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))
    )
    for shingle, frequency in shingle_counts.items():
        shingle_hash = 42
        for word in shingle:
            shingle_hash = xxhash.xxh64_intdigest(word.encode(), shingle_hash)
        signs = np.where(
            np.uint64(shingle_hash) >> np.arange(64, dtype=np.uint64) & 1, 1, -1
        )
        bit_weights += signs * int(16 * math.sqrt(frequency))
    return sum(1 << bit for bit in range(64) if bit_weights[bit] > 0)


def test_edge_case_fingerprints_match_reference(spark):
    long_text = prose(1, 150_000, 12)
    words_by_text = {
        None: [],
        "": [],
        "?!": [],
        "One": ["one"],
        "a b c d": list("abcd"),
        "Éa, b;\nC d. éa b c": "éa b c d éa b c".split(),
        "漢字かな x": list("漢字かなx"),
        long_text: long_text.split(),
    }
    result = fingerprint_documents(
        make_docs(spark, [(i, t) for i in (1, 1, None) for t in words_by_text])
    )
    rows = result.collect()
    assert len(rows) == 3 * len(words_by_text) and not uses_python_worker(result)
    assert {(row.text, row.fingerprint % 2**64, row.hash) for row in rows} == {
        (text, weighted_simhash(words), "extra")
        for text, words in words_by_text.items()
    }


def test_similarity_decreases_with_edit_size(spark):
    words = prose(1, 2000).split()
    texts = [
        " ".join(words[n_edits:]) + " " + prose(2, n_edits)
        for n_edits in (0, 20, 500, 2000)
    ]
    df = fingerprint_documents(make_docs(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    similarity = simhash_similarity("fingerprint", lit(df.first().fingerprint))
    identical, small_edit, large_edit, unrelated = (
        row[0] for row in df.select(similarity).collect()
    )
    assert 1 == identical >= small_edit > large_edit > 0.65 > unrelated


@pytest.mark.parametrize(("radius", "blocks", "tile_size"), [(3, 6, 8), (5, 7, 1024)])
def test_finds_each_near_duplicate_pair_once(
    spark, many_partitions, radius, blocks, tile_size
):
    values = np.sort(make_clustered_fingerprints(3, 500).view(np.int64))
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    pairs = np.argwhere(np.triu(distances <= radius, 1))
    expected = [
        (int(values[i]), int(values[j]), int(distances[i, j])) for i, j in pairs
    ]
    rows = [(value,) for value in [*values.tolist(), *values.tolist(), None]]
    df = make_table(spark, rows, "fingerprint bigint")
    result = find_near_duplicate_pairs(df, radius, blocks, tile_size)
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_neighbour_counts_include_exact_duplicates(spark):
    rows = [(value,) for value in (0, 0, 0b111, 0b1111, -1, None)]
    result = count_neighbours(make_table(spark, rows, "fingerprint bigint"))
    assert dict(result.collect()) == {0: 2, 0b111: 3, 0b1111: 1, -1: 0}


def test_empty_input(no_docs):
    assert count_neighbours(fingerprint_documents(no_docs)).collect() == []
