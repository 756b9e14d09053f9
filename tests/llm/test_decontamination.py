"""Test benchmark decontamination against a brute-force sliding-window reference."""

import random
import re
from collections import defaultdict

from tests.llm.texts import (
    ascii_lower,
    sort_rows,
    make_docs,
    get_physical_plan,
    prose,
    uses_python_worker,
    sha256,
    read_stored_rows,
)
from tests.measures import NO_BROADCAST_CONF, measured
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.reports import benchmark_overlap

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(docs, items, ngram_size=10):
    """Yield ``(doc_id, n_words, n_hit, item_ids)`` for each document."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1)) if words else ():
            ngram_index[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


def summarize_results(rows):
    assert all(
        row.contaminated == (row.n_hit > 0) and row.window == "extra" for row in rows
    )
    return sort_rows((row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in rows)


def test_edge_cases_match_brute_force(spark):
    question = prose(1, 14)
    words = question.split()
    items = [
        (10, question),
        (9, question),
        (9, question),
        (2, "Café É"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "nameless item"), (5, "one two three four five six")]
    docs = [
        (1, "Before, " + ",\n".join(words[2:13]).upper() + "; after"),
        (2, " ".join(words[:9])),
        (3, " ".join([*words[:6], "x", *words[7:]])),
        (4, "CAFé É but not cafÉ é"),
        (4, "a nameless_item"),
        (5, "two three four five six"),
        (None, f"{prose(2, 150_000)} {question}"),
        (6, None),
        (7, ""),
        (7, ""),
    ]
    rows = find_contamination(
        make_docs(spark, docs), make_docs(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert summarize_results(rows) == sort_rows(brute_force(docs, items))
    first_doc = next(row for row in rows if row.doc_id == 1)
    assert (first_doc.hit_spans, first_doc.item_ids) == ([(1, 12)], [9, 10])


def test_saturated_filter_with_many_false_positives_matches_brute_force(
    spark, many_partitions
):
    rng = random.Random(0)
    docs = [(i, prose(i, rng.randrange(80), 3)) for i in range(120)]
    items = [(i, prose(-i, rng.randint(3, 16), 3)) for i in range(1000, 1030)]
    result = find_contamination(
        make_docs(spark, docs), make_docs(spark, items, ITEMS_SCHEMA), 7, filter_bits=1
    )
    assert summarize_results(result.collect()) == sort_rows(brute_force(docs, items, 7))


def test_frequent_phrase_does_not_inflate_shuffled_or_written_rows(spark, configure):
    configure(NO_BROADCAST_CONF)
    item = f"{prose(1, 3)} one of the most {prose(2, 3)}"
    docs = make_docs(
        spark, [(1, "it is one of the most " * 20_000), (2, f"see {item}")]
    )
    with measured(spark) as metrics:
        rows = find_contamination(
            docs, make_docs(spark, [(1, item)], ITEMS_SCHEMA)
        ).collect()
    assert {row.doc_id: row.n_hit for row in rows} == {1: 0, 2: 10}
    assert metrics.shuffled_rows + metrics.rows_written < 200


def test_lower_min_containment_tolerates_word_substitutions(spark):
    docs = make_docs(
        spark, [(1, "x a b c d X f g h i X y"), (2, "a b X d X f g X i j")]
    )
    items = make_docs(spark, [(1, "a b c d e f g h i j")], ITEMS_SCHEMA)
    result = find_contamination(docs, items, shingle_words=1, min_containment=0.8)
    assert {row.doc_id: row.hit_spans for row in result.collect()} == {
        1: [(1, 11)],
        2: [],
    }


def test_empty_inputs(spark, no_docs):
    assert (
        find_contamination(
            no_docs, make_docs(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result = find_contamination(
        make_docs(spark, [(1, "a")]), make_docs(spark, [], ITEMS_SCHEMA)
    )
    assert summarize_results(result.collect()) == [(1, 1, 0, [])]


def test_sample_report_matches_reference(spark, sample, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = read_stored_rows(sample, "documents", "doc_id", "text")
    items = read_stored_rows(sample, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force(docs, items)
    ]
    report = benchmark_overlap(spark, sample)
    assert any(row[-1] for row in expected)
    assert sort_rows(report.collect()) == sort_rows(expected)
    assert not uses_python_worker(report) and "source#" not in get_physical_plan(report)
