"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Text tokens get a positive score that grows with their probability of being content. Tags get a
negative score: the log probability of being inside the content region. All weights are learned from
labelled pages. A single pass over a page then finds the token span with the highest total score.
"""

import functools
import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tillbook.llm.batches import with_arrow_columns
from tillbook.llm.columns import to_valid_utf8
from tillbook.llm.html_tokens import Token, tokenize_page
from tillbook.llm.html_weights import (
    EXAMPLE_SCHEMA,
    INNER_TEXT,
    TAG,
    TEXT,
    ContentModel,
    TokenScorer,
    build_training_examples,
    fit_weights,
)

MAX_LABELLED_PAGES = 5000
MAX_EXAMPLES = 200_000
# Threshold for trimming the best span. Even boilerplate text scores slightly above zero, so the
# span may start with it, end with it or contain nothing else.
_MIN_LOG_ODDS = -2
# Each text token has to offset the negative scores of about this many surrounding tags.
_TAGS_PER_TEXT = 3
BLOCK_SEPARATOR = "\n\n"


def _extract_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield build_training_examples(
            zip(batch["html"].to_pylist(), batch["text"].to_pylist(), strict=True)
        )


def train_content_model(
    labelled_df: DataFrame,
    max_pages: int = MAX_LABELLED_PAGES,
    max_examples: int = MAX_EXAMPLES,
) -> ContentModel:
    """Train the content model on pages' ``html``, labelled with their main ``text``.

    Rows with non-null text are sampled by taking the ``max_pages`` lowest hashes, and their
    distinct token examples are capped at ``max_examples`` in the same way. A page is skipped unless
    its text is a concatenation of whole text tokens in document order.
    """
    pages_df = labelled_df.filter(col("text").isNotNull())
    sample_df = pages_df.select(
        to_valid_utf8("html").alias("html"), to_valid_utf8().alias("text")
    )
    sample_df = sample_df.orderBy(xxhash64("html")).limit(max_pages)
    num_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    examples_df = sample_df.repartition(num_partitions, "html").mapInArrow(
        _extract_example_batches, EXAMPLE_SCHEMA
    )
    counts_df = examples_df.groupBy(examples_df.columns).count()
    return fit_weights(
        counts_df.orderBy(xxhash64(*examples_df.columns)).limit(max_examples).toArrow()
    )


def _soft_plus(value: float) -> float:
    return max(value, 0) + math.log1p(math.exp(-abs(value)))


def score_tokens(weigher: TokenScorer, tokens: Sequence[Token]) -> list[float]:
    """Return one score per token: positive for text and negative for tags.

    Identical tag tokens count as one observation, as in training, and split its score evenly.
    """
    token_counts = Counter(tokens)
    scores = {
        token: (
            _TAGS_PER_TEXT * _soft_plus(weigher.log_odds(token, TEXT))
            if token.words
            else -_soft_plus(-weigher.log_odds(token, TAG)) / count
        )
        for token, count in token_counts.items()
    }
    return [scores[token] for token in tokens]


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice, or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, i + 1)
            best_sum = running_sum
    return best_span


def main_text(weigher: TokenScorer, page: str) -> str:
    """Return the text blocks of a page's best-scoring span, without likely embedded boilerplate."""
    tokens = tokenize_page(page)
    region = [
        token
        for token in tokens[find_max_subarray(score_tokens(weigher, tokens))]
        if token.words
    ]
    content_indices = [
        i
        for i, token in enumerate(region)
        if weigher.log_odds(token, TEXT) > _MIN_LOG_ODDS
    ]
    region = (
        region[content_indices[0] : content_indices[-1] + 1] if content_indices else []
    )
    content_tokens = (
        token for token in region if weigher.log_odds(token, INNER_TEXT) >= 0
    )
    blocks = itertools.groupby(content_tokens, lambda token: token.block)
    texts = (
        "".join(token.text for token in block_tokens) for _, block_tokens in blocks
    )
    return BLOCK_SEPARATOR.join(" ".join(text.split()) for text in texts)


def extract_main_text(pages_df: DataFrame, model: ContentModel) -> DataFrame:
    """Add a ``text`` column with the best-scoring region of each full ``html``, without a shuffle.

    Text that the model classifies as boilerplate, such as adverts, is removed from the region.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Ties go to the first region. Null or content-free pages give an empty string.

    All rows are preserved, including duplicates, as are all columns except an existing ``text``,
    which is overwritten. Empty input gives empty output.
    """

    def build_extractor() -> Callable:
        extract = functools.partial(main_text, TokenScorer(model))
        return lambda pages: [list(map(extract, pages.to_pylist()))]

    return with_arrow_columns(
        pages_df, [to_valid_utf8("html")], "text string", build_extractor
    )
