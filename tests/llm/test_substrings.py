"""Tests for repeated passage removal against a brute-force sliding window comparison."""

import random

import pytest

from tests.llm.texts import (
    sort_rows,
    make_docs,
    get_physical_plan,
    prose,
    sha256,
    split_words,
    read_stored_rows,
)
from tillbook.llm.corpus import read_table
from tillbook.llm.reports import repeated_passages
from tillbook.llm.substrings import remove_repeats


def brute_force(rows, size=50):
    """Yield the expected ``(doc_id, n_words, n_removed, remaining text)`` for each row."""

    def build_windows(words):
        return [
            (start, " ".join(words[start : start + size]))
            for start in range(len(words) - size + 1)
        ]

    min_ids = {}
    for doc_id, text in rows:
        for _, window in build_windows(split_words(text)) if doc_id is not None else ():
            min_ids[window] = min(doc_id, min_ids.get(window, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, window in build_windows(words) if doc_id is not None else ():
            removed_positions.update(
                range(start, start + size) if min_ids[window] < doc_id else ()
            )
        kept_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(kept_words)


def summarize_results(result):
    return sort_rows(
        (
            row.document.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(split_words(row.kept_text)),
        )
        for row in result
    )


def test_removes_maximal_repeats_and_handles_edge_cases(spark):
    shared, continuation = prose(1, 120), prose(2, 30)
    suffix = " ".join(shared.split()[-25:])
    rows = [
        (1, f"intro {shared} end"),
        (2, f"  one\ttwo\n{shared}\n\nthree\nfour"),
        (3, " ".join(shared.split()[:49])),
        (4, " ".join(shared.split()[:50])),
        (5, f"{suffix} {continuation}"),
        (6, f"new {suffix} {continuation}"),
        (7, f"{prose(3, 60)} {prose(3, 60)}"),
        (7, prose(3, 60)),
        (8, shared.upper()),
        (9, None),
        (10, ""),
        (None, shared),
        (11, prose(4, 200_000)),
        (12, f"{prose(4, 200_000)} last"),
    ]
    result = remove_repeats(make_docs(spark, rows + rows[:2])).collect()
    assert summarize_results(result) == sort_rows(brute_force(rows))
    by_id = {row.document.doc_id: row for row in result}
    assert (by_id[2].repeats, by_id[2].source_ids) == ([(2, 122)], [1])
    assert by_id[2].kept_text == "  one\ttwo\nthree\nfour"
    assert (by_id[6].repeats, by_id[6].source_ids) == ([(1, 56)], [5])
    assert [by_id[i].n_removed for i in (3, 4, 7, None)] == [0, 50, 0, 0]
    assert (by_id[9].kept_text, by_id[12].kept_text) == (None, "last")


@pytest.mark.parametrize(("size", "anchor_words"), [(8, 1), (12, 5)])
def test_repetitive_random_texts_match_brute_force(
    spark, many_partitions, size, anchor_words
):
    rng = random.Random(size)
    rows = [
        (i, prose(i, rng.randrange(120), rng.choice((1, 2, 2, 3)))) for i in range(150)
    ]
    result = remove_repeats(make_docs(spark, rows), size, anchor_words).collect()
    assert summarize_results(result) == sort_rows(brute_force(rows, size))


def test_empty_input(no_docs):
    assert remove_repeats(no_docs).collect() == []


def test_report_on_sample_data(spark, sample):
    rows = brute_force(read_stored_rows(sample, "documents", "doc_id", "text"))
    expected = [(*row[:3], sha256(row[3])) for row in rows]
    assert sum(row[2] > 0 for row in expected) > 50
    assert sort_rows(repeated_passages(spark, sample).collect()) == sort_rows(expected)


def test_text_column_is_shuffled_once(spark, data_root, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = remove_repeats(read_table(spark, str(data_root / "sf0.001"), "documents"))
    result.collect()
    scans = [
        line for line in get_physical_plan(result).splitlines() if "FileScan" in line
    ]
    assert sum("text#" in scan for scan in scans) == 1
