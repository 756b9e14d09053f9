"""Test the BPE tokenizer against tiktoken and the reference pre-tokenization regex."""

import itertools
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tests.llm.texts import (
    sort_rows,
    make_docs,
    make_table,
    get_physical_plan,
    prose,
    sha256,
    read_stored_rows,
)
from tillbook.llm import bpe, corpus
from tillbook.llm.pieces import PreTokenizer
from tillbook.llm.reports import token_round_trip

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.text("''  \n\t\x1c\x85\xa0strevmldS7½.é漢́😀", max_size=24)


@pytest.fixture(scope="module")
def vocabulary():
    return corpus.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def splitter():
    return PreTokenizer()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
def test_pre_tokenizer_matches_regex(splitter, texts):
    pieces, offsets = splitter.split(pa.array(texts))
    actual = [
        pieces[start:end].to_pylist() for start, end in itertools.pairwise(offsets)
    ]
    assert actual == [
        [piece.encode() for piece in regex.findall(PATTERN, text)] for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text() | EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_token_ids_match_tiktoken(encoder, expected_ids, texts):
    assert encoder(pa.array(texts))[0].to_pylist() == list(map(expected_ids, texts))


def test_equal_rank_pairs_merge_leftmost_first():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3}
    assert bpe.merge_pairs(b"aaa", ranks) == [2, 0]
    assert bpe.merge_pairs(b"aaab", ranks) == [2, 3]


def test_edge_cases_round_trip_with_correct_token_offsets(
    spark, vocabulary, expected_ids
):
    texts = [
        "",
        None,
        "we'll  go\n\n",
        "we'll  go\n\n",
        "<|endoftext|>",
        "naïve 漢字 😀\x00",
    ]
    texts += ["z" * 20_000, prose(1, 200_000)]
    docs = make_docs(
        spark, [(None if i == 2 else i // 2, text) for i, text in enumerate(texts)]
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    rows = result.collect()
    assert len(rows) == len(texts) and "Exchange" not in get_physical_plan(result)
    for row in rows:
        assert row.token_ids == expected_ids(row.text)
        assert row.decoded == (row.text or "").encode() and row["a.b"] == "extra"
        spans = itertools.pairwise([*row.token_offsets, len(row.decoded)])
        decoded, tokens = row.decoded, [vocabulary[i] for i in row.token_ids]
        assert [decoded[start:end] for start, end in spans] == tokens


def test_invalid_utf8_is_encoded_as_replacement_character(
    spark, vocabulary, expected_ids
):
    docs = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    assert bpe.encode(docs, vocabulary).drop("text").first().token_ids == expected_ids(
        "a�b"
    )


def test_null_ids_decode_to_empty_bytes(spark, vocabulary, expected_ids):
    df = make_table(
        spark, [(None,), ([None, *expected_ids("ok")],)], "token_ids array<int>"
    )
    assert sorted(row.decoded for row in bpe.decode(df, vocabulary).collect()) == [
        b"",
        b"ok",
    ]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(no_docs, vocabulary):
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(no_docs, [b"a"])


def test_sample_report_matches_reference(spark, sample, expected_ids):
    expected = []
    for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text"):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed), sha256(text)))
    assert sort_rows(token_round_trip(spark, sample).collect()) == sort_rows(expected)
