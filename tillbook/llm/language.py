"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.llm.batches import (
    all_characters,
    to_byte_buffer,
    code_points,
    map_text_batches,
    with_arrow_columns,
)
from tillbook.llm.columns import to_valid_utf8

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS
# The model takes one MiB per language, on the driver and in every Python worker.
MAX_LANGUAGES = 128
# Fraction of each language's probability mass that is spread uniformly over all buckets.
SMOOTHING = 0.05
# Cap on the effective number of n-grams in a confidence score, regardless of text length.
_MAX_EVIDENCE = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Sorted language labels with their log priors and per-bucket n-gram log likelihoods."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def _letter_table() -> np.ndarray:
    return np.asarray(pc.utf8_is_alpha(all_characters()))


def count_ngrams(
    texts: pa.Array, rows: np.ndarray, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse n-gram counts as sorted ``(row, bucket, count)``; text i maps to ``rows[i]``.

    N-grams are built from the lower-cased letters, with one boundary marker between words and at
    each end. A text without letters produces no n-grams.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    codepoints = code_points(to_byte_buffer(padded)[0])
    lengths = pc.utf8_length(padded).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    letter_mask = is_letter.take(codepoints)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[offsets] = np.logical_or.reduceat(letter_mask, offsets)
    symbols = (codepoints * letter_mask + np.uint32(1))[keep_mask]
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[keep_mask]
    key_dtype = np.uint32 if rows.max() < 1 << (32 - BUCKET_BITS) else np.uint64
    row_prefixes = (rows.astype(key_dtype) << BUCKET_BITS).take(text_ids)
    keys = []
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15)[:-1] + symbols[shift:]) * _HASH_MULTIPLIER
        in_same_text = text_ids[shift:] == text_ids[: len(hashes)]
        keys.append((row_prefixes[shift:] | hashes >> (32 - BUCKET_BITS))[in_same_text])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        (keys >> BUCKET_BITS).astype(np.intp),
        (keys % NUM_BUCKETS).astype(np.intp),
        counts,
    )


def _count_by_language(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    is_letter = _letter_table()
    for batch in batches:
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        yield pa.record_batch(
            list(count_ngrams(batch["text"], labels, is_letter)),
            ["language", "bucket", "count"],
        )


def train_language_model(
    docs_df: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train the model on the full ``text`` of every row with a non-null ``lang``.

    N-gram counts are pre-aggregated in each task, so its shuffle output and the collected result
    are bounded by languages times buckets. Raises ``ValueError`` if there are more than
    ``max_languages`` distinct labels.
    """
    labelled_df = docs_df.filter(col("lang").isNotNull()).select(
        "lang", to_valid_utf8().alias("text")
    )
    doc_counts = dict(labelled_df.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"the documents are labelled with over {max_languages} languages"
        )
    languages = sorted(doc_counts)
    totals = (
        map_text_batches(
            labelled_df,
            functools.partial(_count_by_language, languages),
            "language bigint, bucket bigint, count bigint",
        )
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "smallint(language) language", "int(bucket) bucket", "float(count) count"
        )
        .toArrow()
    )
    counts = np.zeros((len(languages), NUM_BUCKETS), np.float32)
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        languages,
        np.log(
            [doc_counts[language] / sum(doc_counts.values()) for language in languages]
        ),
        np.log((1 - SMOOTHING) * frequencies + SMOOTHING / NUM_BUCKETS),
    )


def _predict(
    model: LanguageModel, is_letter: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    num_texts = len(texts)
    rows, buckets, counts = count_ngrams(texts, np.arange(num_texts), is_letter)
    ngram_counts = np.bincount(rows, counts, num_texts)
    log_joint = model.log_priors + np.column_stack(
        [
            np.bincount(rows, log_probs.take(buckets) * counts, num_texts)
            for log_probs in model.log_likelihoods
        ]
    )
    # Add a class with a uniform bucket distribution to represent languages unseen in training.
    class_scores = np.column_stack([log_joint, -ngram_counts * np.log(NUM_BUCKETS)])
    # Overlapping n-grams are highly correlated, so scale down to a smaller effective sample size.
    effective_counts = np.minimum(np.sqrt(ngram_counts), _MAX_EVIDENCE)
    logits = class_scores * (effective_counts / np.maximum(ngram_counts, 1))[:, None]
    scores = np.exp(logits[:, :-1].max(axis=1) - np.logaddexp.reduce(logits, axis=1))
    predictions = np.array(model.languages, object)[log_joint.argmax(axis=1)]
    return np.where(ngram_counts > 0, predictions, UNDETERMINED), np.where(
        ngram_counts > 0, scores, 0.0
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` columns based on the full ``text``, without a shuffle.

    The score is the prediction's probability, from 0 to 1. It is low for very short texts, evenly
    mixed languages and scripts unseen in training. Ties go to the language that sorts first. Null
    texts and texts without letters get ``und`` and a score of 0, as do all texts if the model is
    empty.

    All rows are preserved, including duplicates, as are all columns except existing output columns,
    which are overwritten. Empty input gives empty output.
    """
    if not model.languages:
        return docs_df.withColumns(
            {"lang_pred": lit(UNDETERMINED), "lang_score": lit(0.0)}
        )
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(tuple(model))
    return with_arrow_columns(
        docs_df,
        [to_valid_utf8()],
        "lang_pred string, lang_score double",
        lambda: functools.partial(
            _predict, LanguageModel(*broadcast_model.value), _letter_table()
        ),
    )
