"""Benchmark contamination detection using a prefix-filtered set join in the DataFrame API.

Each benchmark item is split into sliding windows of words, represented as sets of shingles with
offsets. A document matches a window when enough shingles occur at the same relative offsets. Any
match must include one of the window's rarest shingles (its prefix), so only those are joined to the
corpus. Candidates that pass the length and position filters are verified against the actual words.

Regardless of benchmark size, the search scans the corpus twice through a Bloom filter: once to
count the benchmark's shingles, and once to fetch the context around prefix shingles only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillbook.llm.columns import (
    ascii_lower,
    merge_spans,
    shingle_starts,
    span,
    total_span_length,
    extract_words,
)
from tillbook.llm.documents import join_document_results, document_key
from tillbook.operators.bloom import WORD_ADDRESS_BITS, filter_bloom_matches
from tillbook.operators.relational import skew_safe_join
from tillbook.storage import materialize

# ASCII letters and digits, plus all non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
WINDOW_WORDS = 10
SHINGLE_WORDS = 4


def _tokenize_text() -> Column:
    return extract_words(ascii_lower("text"), WORD_PATTERN).alias("words")


def _shingle_hash(
    words_col: str, start_col: str, width: Column, max_width: int
) -> Column:
    """Hash ``width`` consecutive words. Collisions can add candidates but never drop a match."""
    words = (
        when(width > i, get(words_col, col(start_col) + i)) for i in range(max_width)
    )
    return xxhash64(*words).alias("shingle")


def build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return distinct ``(item_id, window)`` rows for the sliding windows of each item.

    An item shorter than ``window_words`` yields one window; an item with no words yields none.
    """
    window_starts = items.select("item_id", _tokenize_text()).select(
        "*", explode(shingle_starts("words", window_words)).alias("at")
    )
    window = F.slice("words", col("at") + 1, window_words).alias("window")
    return window_starts.select("item_id", window).filter(size("window") > 0).distinct()


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    width = least(size("window"), lit(shingle_words))
    return (
        windows.select("window", width.alias("width"))
        .distinct()
        .select("*", explode(shingle_starts("window", col("width"))).alias("offset"))
        .select("*", _shingle_hash("window", "offset", col("width"), shingle_words))
    )


def _build_document_shingles(
    docs: DataFrame, shingles: DataFrame, context_words: int
) -> DataFrame:
    """Explode documents into shingles, with ``context_words`` words of context on each side."""
    widths = sorted(shingles.agg(collect_set("width")).first()[0]) or [1]
    width, position = col("width"), col("at")
    context_start = greatest(position - context_words, lit(0))
    return (
        docs.select(document_key(), _tokenize_text())
        .select("*", explode(lit(widths)).alias("width"))
        .select("*", explode(shingle_starts("words", width)).alias("at"))
        .select(
            _shingle_hash("words", "at", width, max(widths)),
            "document",
            size("words").alias("n_words"),
            position,
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, width + 2 * context_words).alias(
                "context"
            ),
        )
    )


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's rarest shingles in the corpus: one more than the allowed mismatches."""
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    num_shingles = size("window") - col("width") + 1
    return (
        skew_safe_join(shingles, frequencies, ["shingle"], "left")
        .withColumn(
            "may_lack", num_shingles - ceil(F.round(num_shingles * min_containment, 9))
        )
        .withColumn("rank", row_number().over(rarest_first))
        .filter((col("rank") <= col("may_lack") + 1) & col("frequency").isNotNull())
        .select("shingle", "window", "width", "offset", "may_lack")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return ``(document, window, span)`` for candidates that meet the containment threshold."""
    window_length = size("window")
    width = col("width")
    start = col("at") - col("offset")
    context_offset = start - col("context_start")
    mismatches = F.filter(
        shingle_starts("window", width),
        lambda i: F.slice("window", i + 1, width)
        != F.slice("context", context_offset + i + 1, width),
    )
    is_long_enough = col("n_words") >= window_length
    is_in_bounds = (start >= 0) & (start + window_length <= col("n_words"))
    is_contained = when(
        is_long_enough & is_in_bounds, size(mismatches) <= col("may_lack")
    )
    return candidates.filter(is_contained).select(
        "document", "window", span(start, start + window_length).alias("span")
    )


def _aggregate_hits_by_document(matches: DataFrame, windows: DataFrame) -> DataFrame:
    spans_by_window = matches.groupBy("document", "window").agg(
        collect_set("span").alias("spans")
    )
    return (
        skew_safe_join(spans_by_window, windows, ["window"])
        .groupBy("document")
        .agg(
            flatten(collect_set("spans")).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .select("document", merge_spans("spans").alias("hit_spans"), "item_ids")
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
    filter_bits: int = WORD_ADDRESS_BITS,
) -> DataFrame:
    """Flag the spans of each document that match a window of an ``(item_id, text)`` benchmark.

    Adds ``n_words``, ``hit_spans`` (0-based word positions), ``n_hit``, sorted ``item_ids`` and
    ``contaminated``. Matching ignores ASCII case and punctuation. A window matches when at least
    a ``min_containment`` fraction of its shingles occur at the same relative offsets; the default
    requires an exact match.

    Null texts have no words, so such documents are clean and such items match nothing. An item
    with a null id still flags spans but is omitted from ``item_ids``, which is deduplicated.

    Preserves all input rows, including duplicates, and replaces existing columns of the same name.
    Empty input produces an empty result.
    """
    if not 0 < min_containment <= 1 or not 0 < shingle_words <= window_words:
        raise ValueError(
            "min_containment must be a share, and a shingle must fit in a window"
        )
    windows = materialize(build_item_windows(items, window_words))
    window_shingles = materialize(_build_window_shingles(windows, shingle_words))
    doc_shingles = _build_document_shingles(
        docs, window_shingles, window_words - shingle_words
    )
    bloom_matches = filter_bloom_matches(
        doc_shingles, "shingle", window_shingles.select("shingle"), filter_bits
    )
    frequencies = bloom_matches.groupBy("shingle").agg(count("*").alias("frequency"))
    prefixes = materialize(
        _select_prefix_shingles(window_shingles, frequencies, min_containment)
    )
    prefix_candidates = filter_bloom_matches(
        doc_shingles, "shingle", prefixes.select("shingle"), filter_bits
    )
    # Hint a sort-merge join: the corpus can look small enough to broadcast before it is exploded.
    matches = _verify_candidates(
        skew_safe_join(prefix_candidates.hint("merge"), prefixes, ["shingle"])
    )
    with_word_counts = docs.withColumn(
        "n_words", size(extract_words("text", WORD_PATTERN)).cast("bigint")
    )
    hit_spans = coalesce("hit_spans", array())
    return join_document_results(
        with_word_counts, materialize(_aggregate_hits_by_document(matches, windows))
    ).withColumns(
        {
            "hit_spans": hit_spans,
            "n_hit": total_span_length(hit_spans),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": size(hit_spans) > 0,
        }
    )
