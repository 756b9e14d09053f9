"""Logistic regression weights for tag names, class words, DOM positions and text features.

Each feature has one weight for each of three binary targets: whether a text token is content
(`TEXT`), whether a tag is between the first and last content tokens (`TAG`), and whether a text
token is content given that it is in that region (`INNER_TEXT`).
"""

import functools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from tillbook.llm.html_tokens import (
    GENERIC_TAGS,
    Name,
    DomPosition,
    Token,
    tokenize_page,
)

TEXT, TAG, INNER_TEXT = range(3)
# The model is serialized with every task, so keep only this many of the most frequent features.
MAX_FEATURES = 50_000
EXAMPLE_SCHEMA = (
    "features array<string>, is_tag boolean, is_inside boolean, is_content boolean"
)
_STEPS = 150
_STEP_SIZE = 0.25
_SHRINKAGE = 0.1
_DROPOUT = 0.1

ContentModel = Mapping[str, Sequence[float]]


def _name_features(names: tuple[Name, ...]) -> list[str]:
    features = set()
    for tag, labels, shape in names:
        # Having a class or id is not a feature in itself, so names unseen in training add no weight.
        if tag not in GENERIC_TAGS and shape != "inline":
            features |= {f"<{tag}>", f"<{tag}> {shape}"}
        wrapper_prefix = "around " * (
            shape.startswith("landmark") or shape.endswith(("all", "most"))
        )
        for label in labels:
            is_anchor = label[0] == "#" and "heading" in shape
            features |= {
                f"{wrapper_prefix}{'anchor ' * is_anchor}{label[1:]}",
                f"{label} {shape.split()[0]}",
            }
    return sorted(features)


def _position_features(place: DomPosition) -> list[str]:
    """Return features for each path with and without its anchor tag, their cross, and siblings."""
    headline, prose = (path.partition("|")[0] for path in place[:2])
    return [
        f"headline from {place.to_headline}",
        f"headline {headline}",
        f"prose from {place.to_prose}",
        f"prose {prose}",
        f"both {headline} {prose}",
        f"like {place.among_likes}",
    ]


_FEATURE_EXTRACTORS = (_name_features, _position_features, list)


def _label_tokens(page: str, text: str) -> Iterator[tuple[tuple, bool, bool, bool]]:
    """Yield ``(feature inputs, is_tag, is_inside, is_content)`` for each token in the page."""
    tokens = tokenize_page(page)
    matched_indices = []
    offset = 0
    text = "".join(text.split())
    for i, token in enumerate(tokens):
        if token.words and text.startswith(
            token_text := "".join(token.text.split()), offset
        ):
            matched_indices.append(i)
            offset += len(token_text)
    content_indices = set(matched_indices)
    for i, token in enumerate(tokens) if offset == len(text) else ():
        is_inside = (
            bool(matched_indices) and matched_indices[0] <= i <= matched_indices[-1]
        )
        yield token[:3], not token.words, is_inside, i in content_indices


def build_training_examples(pages: Iterable[tuple[str, str]]) -> pa.RecordBatch:
    """Build a batch of `EXAMPLE_SCHEMA` token examples from ``(html, main text)`` pairs.

    Examples are deduplicated per page so that a long menu or table does not dominate training.
    """
    extractors = list(map(functools.cache, _FEATURE_EXTRACTORS))
    rows = [row for page in pages for row in dict.fromkeys(_label_tokens(*page))]
    features = [
        [
            name
            for extract, field in zip(extractors, fields, strict=True)
            for name in extract(field)
        ]
        for fields, *_ in rows
    ]
    flags = (pa.array([row[i] for row in rows], pa.bool_()) for i in (1, 2, 3))
    columns = [pa.array(features, pa.list_(pa.string())), *flags]
    return pa.record_batch(columns, ["features", "is_tag", "is_inside", "is_content"])


def _fit_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Fit L2-regularised logistic regression with Adam on a sparse binary matrix in COO format.

    Each step applies feature dropout, so that a page with misleading names or layout can still be
    classified from its other features.
    """
    dropout_masks = (np.random.default_rng(0).random(len(rows) + _STEPS) > _DROPOUT) / (
        1 - _DROPOUT
    )
    weights, first_moment, second_moment = np.zeros((3, num_features))
    for step in range(1, _STEPS + 1):
        mask = dropout_masks[step : step + len(rows)]
        probabilities = (
            1 + np.tanh(np.bincount(rows, weights[columns] * mask, len(labels)) / 2)
        ) / 2
        errors = (probabilities - labels) * counts
        gradient = (
            np.bincount(columns, errors[rows] * mask, num_features)
            + _SHRINKAGE * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        weights -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
    return weights


def fit_weights(examples: pa.Table) -> ContentModel:
    """Fit each feature's weights for the three targets on `EXAMPLE_SCHEMA` rows with a ``count``."""
    feature_lists = examples["features"].combine_chunks()
    encoded = feature_lists.flatten().dictionary_encode()
    rows = feature_lists.value_parent_indices().to_numpy()
    columns = encoded.indices.to_numpy().astype(int)
    is_tag, is_inside, is_content, counts = (
        column.to_numpy() for column in examples.columns[1:]
    )
    targets = (
        (~is_tag, is_content),
        (is_tag, is_inside),
        (~is_tag & is_inside, is_content),
    )
    weights = []
    num_features = len(encoded.dictionary)
    for row_mask, labels in targets:
        entry_mask = row_mask[rows]
        subset_indices = np.cumsum(row_mask) - 1
        coordinates = subset_indices[rows[entry_mask]], columns[entry_mask]
        weights.append(
            _fit_regression(
                *coordinates, labels[row_mask], counts[row_mask], num_features
            )
        )
    top_indices = np.argsort(-np.bincount(columns, minlength=num_features))[
        :MAX_FEATURES
    ]
    feature_names = encoded.dictionary.take(top_indices).to_pylist()
    return dict(
        zip(
            feature_names,
            np.transpose(weights)[top_indices].round(3).tolist(),
            strict=True,
        )
    )


class TokenScorer:
    """Scores tokens by summing feature weights, caching the partial sums that tokens share."""

    def __init__(self, model: ContentModel) -> None:
        def sum_weights(extract: Callable, field: tuple) -> list[float]:
            weights = [model[name] for name in extract(field) if name in model]
            return list(map(sum, zip((0, 0, 0), *weights, strict=True)))

        memoize = functools.lru_cache(1 << 14)
        self._totals = [
            memoize(functools.partial(sum_weights, extract))
            for extract in _FEATURE_EXTRACTORS
        ]

    def log_odds(self, token: Token, target: int) -> float:
        """Return the token's log odds for ``target``: `TEXT`, `TAG` or `INNER_TEXT`."""
        score_names, score_position, score_item = self._totals
        context_score = (
            score_names(token.names)[target] + score_position(token.place)[target]
        )
        return context_score + score_item(token.look)[target]
