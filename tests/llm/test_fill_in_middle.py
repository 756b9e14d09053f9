"""Test fill-in-the-middle against a string-slicing reference and verify lossless round trips."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    sort_rows,
    make_docs,
    make_table,
    get_physical_plan,
    prose,
    sha256,
)
from tillbook.llm.fill_in_middle import Sentinels, fill_in_middle, restore_texts, rotate

RESULT_COLUMNS = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "one",
    " lead and trail \r\n",
    "a <M> b",
    "a <S b> <P <<M c",
    "né 日本語 😀 \x0b\x0c \x1c\x85 \x00 end",
    prose(1, 90_000),
]


def reference_fill_in_middle(doc_id, text, percent=50, suffix_first_percent=80):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha256("42" if doc_id is None else f"42:{doc_id}")
    *split_hashes, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if form_hash % 100 < suffix_first_percent else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return doc_id, len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


@given(st.lists(st.binary(max_size=9), min_size=4, max_size=4))
def test_rotate_swaps_only_the_given_blocks(blocks):
    before, left, right, after = blocks
    buffer = bytearray(b"".join(blocks))
    rotate(buffer, len(before), len(before + left), len(before + left + right))
    assert buffer == before + right + left + after


def test_edge_cases_match_reference_and_round_trip(spark):
    rows = (
        list(enumerate(EDGE_CASE_TEXTS * 12))
        + [(None, "no id at all"), (-7, "a b c")] * 2
    )
    result = restore_texts(fill_in_middle(make_docs(spark, rows), 75, 50))
    actual = result.select(*RESULT_COLUMNS, "text", "restored").collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        reference_fill_in_middle(*row, 75, 50) for row in rows
    )
    assert all(row.restored == (row.text or "") for row in actual)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert set(CONFLICTING_COLUMNS) < set(
        result.columns
    ) and "Exchange" not in get_physical_plan(result)


def test_overwrites_conflicting_columns_and_supports_custom_sentinels(spark):
    sentinels = Sentinels("⟦pre⟧".encode(), b"<|mid|>", b"<|suf|>")
    rows = [
        (doc_id, "keeps <P> and <|mid as they are", "x", "x") for doc_id in range(8)
    ]
    docs = make_table(
        spark, rows, "doc_id bigint, text string, form string, restored string"
    )
    actual = restore_texts(
        fill_in_middle(docs, percent=100, sentinels=sentinels), sentinels
    ).collect()
    assert all("⟦pre⟧" in row.output and row.restored == row.text for row in actual)


def test_malformed_examples_restore_to_null(spark):
    rows = [
        ("<P>a<S>c<M>b", "psm"),
        ("<S>c<P>a<M>b", "spm"),
        ("<P>a<S>c<M>b", "spm"),
        ("<P>a<M>b", "psm"),
        (None, "plain"),
        ("abc", None),
        ("abc", "other"),
    ]
    actual = restore_texts(
        make_table(spark, rows, "output string, form string", 1)
    ).collect()
    assert [row.restored for row in actual] == [
        "abc",
        "abc",
        None,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "marks", [(b"@@", b"<M>", b"<S>"), (b"<P>", b"<P>", b"<S>"), (b"",) * 3]
)
def test_rejects_ambiguous_sentinels(no_docs, marks):
    with pytest.raises(ValueError, match="sentinels"):
        fill_in_middle(no_docs, sentinels=Sentinels(*marks))


def test_empty_input(no_docs):
    assert restore_texts(fill_in_middle(no_docs)).collect() == []
