"""Tests for the corpus pipeline stages. The credential in this file is fake."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import CONFLICTING_COLUMNS, sort_rows, make_docs, prose
from tillbook.llm import bpe
from tillbook.llm.corpus import load_vocabulary
from tillbook.storage import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = prose(100, 12)
LEAKED_SECRET = 'token = "9c41e07bd2a85f3360cb14e9a7d2580f6b3e91c4"'


@pytest.fixture
def folder(tmp_path) -> str:
    items = pa.table({"item_id": [1, None], "text": [QUESTION, None]})
    pq.write_table(items, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, text and len(text) or None


def test_each_stage_processes_previous_stage_output(spark, folder):
    long_text = prose(1, 60_000)
    rows = [
        document(1, long_text),
        document(1, long_text, source="a mirror"),
        document(2, f"{long_text} and more"),
        document(3, None),
        document(4, ""),
        document(5, "12 + 30 = 42"),
        document(6, "дети играют в саду " * 20, lang=None),
        document(7, f"{prose(2, 80)} {QUESTION}"),
        document(8, f"{prose(3, 80)} {LEAKED_SECRET}", source=None),
        document(None, prose(4, 80), lang=None),
    ]
    docs = make_docs(spark, rows, DOCUMENTS_SCHEMA)
    input_dtypes, ids_by_stage = docs.dtypes, []
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_by_stage == [[0, 1, 1, 2, 7, 8], [0, 1, 7, 8], [0, 1, 8], [0, 1, 8]]

    result = bpe.decode(tokenize(spark, docs, folder), load_vocabulary()).collect()
    actual = [
        (r.doc_id, r.decoded.decode(), r.lang, r.source, r.n_chars) for r in result
    ]
    redacted = document(8, f'{prose(3, 80)} token = "[SECRET]"', source=None)
    assert sort_rows(actual) == sort_rows(
        [rows[1], redacted, document(None, prose(4, 80))]
    )
    for row in result:
        assert row.round_trips and row.n_tokens == len(row.token_ids)
        assert {name for name in CONFLICTING_COLUMNS if row[name] != "extra"} == {
            "n_tokens",
            "token_ids",
        }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("simhash_near_dedup", [1, 3, 4]),
        ("benchmark_decontamination", [0, 1, 2, 3, 3]),
        ("secret_scan", [0, 1, 2, 3, 3, 4, 4]),
        ("byte_bpe", [0, 1, 2, 3, 3, 4, 4]),
    ],
)
def test_downstream_stage_handles_null_empty_and_duplicate_rows(
    spark, folder, name, kept
):
    duplicates = [
        document(3, f"{prose(3, 80)} {LEAKED_SECRET}"),
        document(4, QUESTION),
    ] * 2
    rows = [
        document(1, None),
        document(2, ""),
        document(None, None, None, None),
        *duplicates,
    ]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, make_docs(spark, rows, DOCUMENTS_SCHEMA), folder
    )
    actual = sorted(result.collect(), key=lambda row: row.doc_id or 0)
    assert [row.doc_id or 0 for row in actual] == kept
    if name == "secret_scan":
        suffixes = [row.text and row.text[-10:] for row in actual[:5]]
        assert suffixes == [None, None, "", '"[SECRET]"', '"[SECRET]"']
    if name == "byte_bpe":
        assert [row.n_tokens > 0 for row in actual] == [False] * 3 + [True] * 4
        assert all(row.round_trips for row in actual)


def test_language_filter_without_labels_keeps_texts_with_letters(spark, folder):
    rows = [
        document(1, "any words", None),
        document(2, "42", None),
        document(3, None, None),
    ]
    filtered = corpus_pipeline.keep_known_languages(
        spark, make_docs(spark, rows, DOCUMENTS_SCHEMA), folder
    )
    assert [row.doc_id for row in filtered.collect()] == [1]


def test_empty_corpus(spark, folder):
    make_docs(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.collect() == [] and "token_ids" in result.columns
