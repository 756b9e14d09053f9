"""Exact substring deduplication across documents, using seed-and-extend matching.

Each sliding window of words selects its minimum-hash n-gram as an anchor (winnowing). Identical
windows select the same anchor at the same offset, so every duplicate has a seed. An anchor
represents a segment: the consecutive windows that selected it.

Each segment is joined only to the first segment in the corpus with the same anchor, and the match
is extended in both directions to the nearest mismatch. Inside a long duplicate the two segments
have equal checksums, so words need to be fetched only near its boundaries. Later documents may
share text that is absent from the first one, so windows not covered by an extension are compared
again in full, which makes the result exact.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tillbook.llm.batches import hash_words, map_text_batches
from tillbook.llm.columns import (
    SPACE,
    NON_SPACE_PATTERN,
    let,
    merge_spans,
    shingle_starts,
    span,
    total_span_length,
    extract_words,
)
from tillbook.llm.documents import document_key
from tillbook.operators.frames import named
from tillbook.storage import materialize

MIN_WORDS = 50
ANCHOR_WORDS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ANCHOR_SCHEMA = "anchor bigint, start int, length int, offset int, checksum bigint"


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each window's leftmost minimum, doubling the window width per pass."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        is_less = values[step:] < values[:-step]
        values = np.where(is_less, values[step:], values[:-step])
        indices = np.where(is_less, indices[step:], indices[:-step])
        current_width += step
    return indices


def _winnow(
    min_words: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's hash and ``offset`` in its segment, plus that segment's span and checksum."""
    for batch in batches:
        words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(batch["text"]))
        hashes, row_offsets = hash_words(words.flatten()), words.offsets.to_numpy()
        row_ids = words.value_parent_indices().to_numpy()
        windows = np.flatnonzero(
            np.arange(len(row_ids)) + min_words <= row_offsets[row_ids + 1]
        )
        if not len(windows):
            continue
        ngram_hashes = np.zeros(len(hashes) - anchor_words + 1, np.uint64)
        for i in range(anchor_words):
            ngram_hashes = (
                ngram_hashes * _HASH_MULTIPLIER + hashes[i : i + len(ngram_hashes)]
            )
        min_indices = _sliding_argmin(ngram_hashes, min_words - anchor_words + 1)[
            windows
        ]
        boundaries = np.flatnonzero(np.diff(min_indices, prepend=-1))
        anchors, starts = min_indices[boundaries], windows[boundaries]
        lengths = np.diff(boundaries, append=len(windows)) + min_words - 1
        segments = (
            hashes[start:end] for start, end in np.c_[starts, starts + lengths].tolist()
        )
        checksums = np.fromiter(map(xxhash.xxh3_64_intdigest, segments), np.uint64)
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_ids[starts]),
                "anchor": ngram_hashes[anchors].view(np.int64),
                "start": np.int32(starts - row_offsets[row_ids[starts]]),
                "length": np.int32(lengths),
                "offset": np.int32(anchors - starts),
                "checksum": checksums.view(np.int64),
            }
        )


def _find_seeds(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return later segments of anchors shared across ids, with each one's ``first`` and ``uses``."""
    texts = docs.dropna(subset=["doc_id", "text"]).select(document_key(), "text")
    schema = StructType([texts.schema["document"], *StructType.fromDDL(_ANCHOR_SCHEMA)])
    anchors = materialize(
        map_text_batches(
            texts, functools.partial(_winnow, min_words, anchor_words), schema
        )
    )
    occurrence = struct(
        "document.doc_id", "document.text_hash", "start", "length", "offset", "checksum"
    )
    shared_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(
            F.min(occurrence).alias("first"),
            F.max("document.doc_id").alias("last_id"),
            count("*").alias("uses"),
        )
        .filter(col("first.doc_id") < col("last_id"))
        .drop("last_id")
    )
    return materialize(
        anchors.join(shared_anchors, "anchor").filter(occurrence != col("first"))
    )


def _attach_seed_words(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each seed's segment text as ``stretch``, tokenizing each document only once."""
    seed = struct("anchor", "uses", "start", "length", "offset")
    return (
        texts.join(
            seeds.groupBy("document").agg(collect_set(seed).alias("seeds")), "document"
        )
        .select("document", "seeds", extract_words("text").alias("words"))
        .select("document", "words", inline("seeds"))
        .withColumn(
            "stretch", array_join(F.slice("words", col("start") + 1, "length"), " ")
        )
        .drop("words", "length")
    )


def _join_first_occurrence(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each later segment to its anchor's first occurrence, salting frequent anchors."""
    num_salts = ceil(sqrt("uses") / 4)
    first_doc = struct("first.doc_id", "first.text_hash").alias("document")
    first_segments = (
        _attach_seed_words(seeds.select("anchor", "uses", first_doc, "first.*"), texts)
        .withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
        .select(
            "anchor",
            "salt",
            struct("document.doc_id", "offset", "stretch").alias("first"),
        )
    )
    later_segments = _attach_seed_words(seeds, texts)
    salted = later_segments.withColumn(
        "salt", pmod(xxhash64("document", "start"), num_salts)
    )
    return salted.join(first_segments, ["anchor", "salt"])


def _extend_matches(pairs: DataFrame, min_words: int) -> DataFrame:
    """Return each anchor's extended match, if long enough, and the windows it does not cover.

    Each passage has a ``digest`` of its words and a ``holder``, the lowest id known to contain it.
    """
    shift = col("first.offset") - col("offset")
    mismatches = let(
        split("first.stretch", " "),
        lambda first_words: F.filter(
            shingle_starts("words", 1),
            lambda pos: ~get("words", pos).eqNullSafe(get(first_words, pos + shift)),
        ),
    )
    mismatches_before = F.filter("differences", lambda pos: pos < col("offset"))
    mismatches_after = F.filter("differences", lambda pos: pos >= col("offset"))
    left, right = col("left"), col("right")

    def build_passage(pos: Column, length: Column, id_col: str) -> Column:
        return struct(
            pos.alias("at"), length.alias("length"), col(id_col).alias("holder")
        )

    match = array(build_passage(left, right - left, "first.doc_id"))
    # A window absent from the first segment can only be a duplicate if the anchor occurs 3+ times.
    uncovered = F.filter(
        shingle_starts("words", min_words),
        lambda pos: (col("uses") > 2) & ((pos < left) | (pos + min_words > right)),
    )
    passages = concat(
        F.filter(match, lambda passage: passage["length"] >= min_words),
        transform(
            uncovered, lambda pos: build_passage(pos, lit(min_words), "document.doc_id")
        ),
    )
    start = col("start") + col("at")
    text = array_join(F.slice("words", col("at") + 1, "length"), " ")
    return (
        pairs.withColumn("words", split("stretch", " "))
        .withColumn("differences", mismatches)
        .withColumns(
            {
                "left": coalesce(array_max(mismatches_before) + 1, lit(0)),
                "right": coalesce(array_min(mismatches_after), size("words")),
            }
        )
        .select("document", "salt", "start", "words", inline(passages))
        .select(
            "document",
            "salt",
            "holder",
            span(start, start + col("length")).alias("span"),
            unhex(substring(sha2(text, 256), 1, 32)).alias("digest"),
        )
    )


def _propagate_min_doc_ids(passages: DataFrame) -> DataFrame:
    """Look for a lower id within each passage's salted group, then across the group minimums."""
    min_doc_id = F.min("holder").over(Window.partitionBy("digest", "salt"))
    return (
        passages.withColumn("holder", min_doc_id)
        .withColumn("salt", when(col("holder") < col("document.doc_id"), col("salt")))
        .select("document", min_doc_id.alias("holder"), "span")
    )


def _merge_repeated_spans(passages: DataFrame) -> DataFrame:
    """Merge each document's passages that also occur under a lower id, with a source id for each."""
    return (
        passages.filter(col("holder") < col("document.doc_id"))
        .groupBy("document")
        .agg(
            collect_list("span").alias("spans"),
            sort_array(collect_set("holder")).alias("source_ids"),
        )
        .select("document", merge_spans("spans").alias("repeats"), "source_ids")
    )


def _remove_spans(text_col: str, spans_col: str) -> Column:
    """Remove word spans from the text, preserving the whitespace after each remaining word."""
    starts = concat(array(lit(0)), col(spans_col)["end"])

    def concat_remaining(words: Column) -> Column:
        ends = concat(col(spans_col)["start"], array(size(words)))
        slices = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(slices), "")

    tokens = extract_words(text_col, f"[{SPACE}]*{NON_SPACE_PATTERN}[{SPACE}]*")
    return when(size(spans_col) > 0, let(tokens, concat_remaining)).otherwise(
        col(text_col)
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs under a lower ``doc_id``.

    Returns ``document``, ``n_words``, ``repeats`` (maximal spans of zero-based word positions),
    their ``source_ids``, ``n_removed`` and ``kept_text``. Other columns are dropped and rows are
    deduplicated so that the corpus is shuffled only once; use `documents.join_document_results`
    to restore them. Empty input produces an empty result.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected in the
    original input, not in the text left after removal. Texts with the same id are not deduplicated
    against each other, texts with a null id are excluded from matching, and a null text has no
    words and stays null. The result does not depend on ``anchor_words``: longer anchors are more
    numerous but produce fewer chance matches.
    """
    if not 0 < anchor_words < min_words:
        raise ValueError("an anchor must be shorter than the shortest repeat")
    texts = docs.select(document_key(), "text").dropDuplicates(["document"])
    seeds = _find_seeds(docs, min_words, anchor_words)
    is_exact = col("checksum") == col("first.checksum")
    start = col("start")
    exact_matches = seeds.filter(is_exact).select(
        "document",
        *named(holder=col("first.doc_id"), span=span(start, start + col("length"))),
    )
    extended = _extend_matches(
        _join_first_occurrence(seeds.filter(~is_exact), texts), min_words
    )
    repeats = _merge_repeated_spans(
        exact_matches.unionByName(_propagate_min_doc_ids(extended))
    )
    return (
        texts.join(repeats, "document", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("repeats", "source_ids")}
        )
        .select(
            "document",
            size(extract_words("text")).cast("bigint").alias("n_words"),
            "repeats",
            "source_ids",
            total_span_length("repeats").alias("n_removed"),
            _remove_spans("text", "repeats").alias("kept_text"),
        )
    )
