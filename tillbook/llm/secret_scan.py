"""Detect and redact secrets with high-recall regexes and a random forest false-positive filter."""

import functools
from collections.abc import Set
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, make_valid_utf8, xxhash64

from tillbook.llm.batches import with_arrow_columns
from tillbook.llm.columns import to_valid_utf8
from tillbook.llm.forest import Forest, train_forest
from tillbook.llm.secret_candidates import PREFILTER_PATTERN, find_candidates
from tillbook.llm.secret_features import extract_features
from tillbook.storage import materialize

MAX_FINDINGS = 100_000
# Capped because the dictionary is broadcast to every executor.
MAX_DICTIONARY_SIZE = 1 << 20
MIN_PROBABILITY = 0.5
REDACTION_MARKER = "[SECRET]"

_RESULT_SCHEMA = """
    n_candidates int,
    secrets array<struct<kind string, start int, end int, probability double>>,
    redacted_text string
"""


class SecretModel(NamedTuple):
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: frozenset[str]


def _featurize_batch(
    dictionary: Set[str], *columns: pa.Array
) -> tuple[list[np.ndarray]]:
    findings = zip(*(column.to_pylist() for column in columns), strict=True)
    return (
        [
            np.array(extract_features(*finding, dictionary), float)
            for finding in findings
        ],
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Set[str],
    max_findings: int = MAX_FINDINGS,
    n_trees: int = 40,
    max_depth: int = 12,
) -> SecretModel:
    """Train on triaged findings with ``text``, ``start``, ``end``, ``path`` and ``is_secret``.

    Positions are zero-based character offsets. Findings with a null label or an out-of-bounds span
    are ignored. The rest are sampled by taking the ``max_findings`` rows with the smallest hashes.
    """
    if len(dictionary) > MAX_DICTIONARY_SIZE:
        raise ValueError(f"a dictionary may have {MAX_DICTIONARY_SIZE} words at most")
    dictionary = frozenset(dictionary)
    start, end = col("start"), col("end")
    sample = (
        findings.filter(col("is_secret").isNotNull() & start.between(0, end - 1))
        .filter(end <= length("text"))
        .select(
            to_valid_utf8().alias("text"),
            start,
            end,
            to_valid_utf8("path").alias("path"),
            col("is_secret").alias("label"),
        )
        .orderBy(xxhash64("text", "start", "end", "path", "label"))
        .limit(max_findings)
    )
    featurized = with_arrow_columns(
        sample,
        [col(name) for name in ("text", "start", "end", "path")],
        "features array<double>",
        lambda: functools.partial(_featurize_batch, dictionary),
    )
    training_data = materialize(featurized.select("features", "label"))
    return SecretModel(train_forest(training_data, n_trees, max_depth), dictionary)


def _redact(text: str, secrets: list[tuple[str, int, int, float]]) -> str:
    segments, offset = [], 0
    for _, start, end, _ in secrets:
        if start >= offset:
            segments.append(text[offset:start])
        offset = max(offset, end)
    return REDACTION_MARKER.join([*segments, text[offset:]])


def _scan(
    model: SecretModel, min_probability: float, texts: pa.Array, paths: pa.Array
) -> tuple[list[int], list[list], pa.Array]:
    candidate_counts = [0] * len(texts)
    secrets = [[]] * len(texts)
    redacted = [None] * len(texts)
    for i in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        text, path = texts[i].as_py(), paths[i].as_py()
        if candidates := list(find_candidates(text)):
            features = [
                extract_features(text, *span, path, model.dictionary)
                for _, *span in candidates
            ]
            scored = zip(
                candidates, model.forest.predict(np.array(features, float)), strict=True
            )
            candidate_counts[i] = len(candidates)
            secrets[i] = [
                (*candidate, prob)
                for candidate, prob in scored
                if prob >= min_probability
            ]
            redacted[i] = _redact(text, secrets[i])
    return candidate_counts, secrets, pc.coalesce(pa.array(redacted, texts.type), texts)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: Column | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Scan each text in full and add ``n_candidates``, ``secrets`` and ``redacted_text``.

    A candidate is a secret if the model scores it at or above ``min_probability``. Secrets are
    reported by kind and character span, never by value, and replaced with ``[SECRET]`` in the
    redacted text. Overlapping secrets share one marker. ``path`` is the text's source path, or null
    if it has none. Null and empty texts have no candidates and are returned unchanged.

    Requires no shuffle. Preserves all input rows, including duplicates, and all columns that are
    not overwritten. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.forest), model.dictionary)
    )

    def make_scanner() -> functools.partial:
        nodes, dictionary = broadcast_model.value
        return functools.partial(
            _scan, SecretModel(Forest(*nodes), dictionary), min_probability
        )

    inputs = [make_valid_utf8("text"), to_valid_utf8(lit("") if path is None else path)]
    return with_arrow_columns(docs, inputs, _RESULT_SCHEMA, make_scanner)
