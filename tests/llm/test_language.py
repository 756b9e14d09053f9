"""Test language identification for held-out accuracy and edge-case handling."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.texts import make_docs, get_physical_plan, read_stored_rows
from tillbook.llm.language import count_ngrams, identify_languages, train_language_model
from tillbook.llm.reports import predicted_languages

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
ENGLISH = (
    "the weather is fine and the children are playing in the garden with their friends"
)
GERMAN = (
    "das Wetter ist schön und die Kinder spielen mit ihren Freunden draußen im Garten"
)


def test_held_out_accuracy(spark, sample):
    labels = dict(read_stored_rows(sample, "documents", "doc_id", "lang"))
    rows = predicted_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def reference_ngram_buckets(text):
    """Yield the hash bucket of each character n-gram (n <= 4) of letters and word boundaries."""
    normalized = " ".join(["", *regex.findall(r"\p{L}+", text.lower()), ""])
    for start in range(len(normalized)):
        ngram_hash = 0
        for char in normalized[start : start + 4].replace(" ", "\0"):
            ngram_hash = (
                ((ngram_hash ^ ngram_hash >> 15) + ord(char) + 1) * 0x9E3779B1 % 2**32
            )
            yield ngram_hash >> 14


def test_predictions_and_scores_match_reference_naive_bayes(spark):
    train_texts = {"de": [GERMAN], "en": [ENGLISH, "Another line, with 2 marks!"]}
    rows = [(1, text, lang) for lang, texts in train_texts.items() for text in texts]
    model = train_language_model(make_docs(spark, rows, LABELLED_SCHEMA))
    test_texts = [
        "a",
        "Kinder",
        "the Garten",
        "fine friends, schön!",
        "дети",
        f"{ENGLISH} {GERMAN}",
    ]
    for row in identify_languages(
        make_docs(spark, list(enumerate(test_texts))), model
    ).collect():
        ngrams, log_joint = list(reference_ngram_buckets(row.text)), {}
        for lang, texts in train_texts.items():
            counts = Counter(
                bucket for text in texts for bucket in reference_ngram_buckets(text)
            )
            likelihoods = (
                0.95 * counts[ngram] / counts.total() + 0.05 / 2**18 for ngram in ngrams
            )
            log_joint[lang] = math.log(len(texts) / len(rows)) + sum(
                map(math.log, likelihoods)
            )
        inv_temperature = min(math.sqrt(len(ngrams)), 20) / len(ngrams)
        log_unknown = -len(ngrams) * math.log(2**18)
        odds = [
            math.exp(log_p * inv_temperature)
            for log_p in (*log_joint.values(), log_unknown)
        ]
        assert row.lang_pred == max(log_joint, key=log_joint.get)
        assert row.lang_score == pytest.approx(max(odds[:-1]) / sum(odds), abs=1e-4)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in range(12)]
    rows = [
        (i, GERMAN, "de") if is_held_out else (i, ENGLISH, "en")
        for i, is_held_out in enumerate(held_out)
    ]
    make_docs(spark, rows, LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert any(held_out)
    assert {
        row.lang_pred for row in predicted_languages(spark, str(tmp_path)).collect()
    } == {"en"}


def test_ngrams_do_not_span_documents_and_ignore_case_and_punctuation():
    is_letter = np.array([chr(code_point).isalpha() for code_point in range(128)])
    texts = pa.array(["ab c", "12", "", "AB,  c!"])
    row_indices, buckets, counts = count_ngrams(texts, np.arange(4), is_letter)
    # " ab c " has 6 + 5 + 4 + 3 n-grams.
    assert np.bincount(row_indices, counts).tolist() == [18, 0, 0, 18]
    assert buckets[row_indices == 0].tolist() == buckets[row_indices == 3].tolist()


def test_handles_edge_cases(spark):
    train_rows = [
        (1, ENGLISH, "en"),
        (1, GERMAN, "de"),
        (None, None, "en"),
        (3, "bonjour", None),
    ]
    model = train_language_model(make_docs(spark, train_rows, LABELLED_SCHEMA))
    expected = {
        None: "und",
        "": "und",
        "12 + 30 = 42!": "und",
        "THE CHILDREN ARE FINE": "en",
        "die Kinder spielen": "de",
        f"{ENGLISH} " * 2_000 + f"{GERMAN} " * 20_000: "de",
    }
    docs = make_docs(spark, [(None, text) for text in [*expected, *expected]])
    result = identify_languages(docs, model)
    rows = result.collect()
    assert len(rows) == 2 * len(expected) and "Exchange" not in get_physical_plan(
        result
    )
    for row in rows:
        assert row.lang_pred == expected[row.text]
        assert row.lang_score == 0 if row.lang_pred == "und" else row.lang_score > 0.9
    russian_df = make_docs(spark, [(1, "дети играют в саду " * 9)])
    prediction = identify_languages(russian_df, model).first()
    assert prediction.lang_pred in model.languages and prediction.lang_score < 0.1


def test_long_evenly_mixed_text_has_low_confidence(spark):
    permuted_text = ENGLISH.translate(str.maketrans("aeiost", "tsoiea"))
    train_df = make_docs(
        spark, [(1, ENGLISH, "en"), (2, permuted_text, "xx")], LABELLED_SCHEMA
    )
    mixed_df = make_docs(spark, [(1, f"{ENGLISH} " * 501 + f"{permuted_text} " * 500)])
    assert (
        identify_languages(mixed_df, train_language_model(train_df)).first().lang_score
        < 0.65
    )


def test_ties_are_broken_alphabetically(spark):
    docs = make_docs(spark, [(1, ENGLISH, "b"), (2, ENGLISH, "a")], LABELLED_SCHEMA)
    row = identify_languages(docs, train_language_model(docs)).first()
    assert (row.lang_pred, row.lang_score) == ("a", pytest.approx(0.5))
    with pytest.raises(ValueError, match="languages"):
        train_language_model(docs, max_languages=1)


def test_empty_training_set(spark, no_docs):
    model = train_language_model(make_docs(spark, [], LABELLED_SCHEMA))
    assert identify_languages(no_docs, model).collect() == []
    assert (
        identify_languages(make_docs(spark, [(1, ENGLISH)]), model).first().lang_pred
        == "und"
    )
