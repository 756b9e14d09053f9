"""Cluster documents with similar shingle sets using MinHash and a Chosen Path similarity join.

Identical shingle sets are deduplicated first, then the join runs in two passes. The first uses only
signatures to build candidate clusters, which prunes most of the corpus. The second fetches each
cluster's texts once, rather than once per tree or pair, and keeps only the edges within the cluster
that are verified against the full shingle sets.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillbook.functions import null_as_false
from tillbook.llm.batches import with_arrow_columns
from tillbook.llm.chosen_path import ChosenPathTrees
from tillbook.llm.columns import to_valid_utf8
from tillbook.llm.documents import join_document_results, document_key
from tillbook.llm.minhash import build_shingle_sets, compute_signatures
from tillbook.llm.path_join import BLOCK_BYTES, SimilarityMatcher, find_spanning_edges
from tillbook.operators.bloom import filter_bloom_matches
from tillbook.operators.graphs import connected_components
from tillbook.operators.relational import first_per_key, skew_safe_join
from tillbook.storage import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8


def sketch_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each ``document`` with its shingle set's hash ``id``, ``n_shingles`` and ``signature``."""

    def sketch_batch(texts: pa.Array) -> list:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        set_ids = np.fromiter(
            map(xxhash.xxh3_64_intdigest, shingle_sets), np.uint64
        ).view(np.int64)
        return [
            set_ids,
            list(map(len, shingle_sets)),
            [signature.tobytes() for signature in compute_signatures(shingle_sets)],
        ]

    schema = "id bigint, n_shingles bigint, signature binary"
    keyed_docs = docs.select(document_key(), "text")
    return with_arrow_columns(
        keyed_docs, [to_valid_utf8()], schema, lambda: sketch_batch
    ).drop("text")


def _label_components(edges: DataFrame, label_col: str) -> DataFrame:
    """Label each ``id`` in ``edges``, including component roots, with its component's minimum ID."""
    members = connected_components(edges).toDF("id", label_col)
    return members.union(members.select(label_col, label_col).distinct())


def _group_shingle_sets(
    docs: DataFrame,
    shingle_sets: DataFrame,
    matcher: SimilarityMatcher,
    block_bytes: int,
) -> DataFrame:
    signatures = shingle_sets.select(
        "id", "signature", lit(None).cast("string").alias("text")
    )
    candidate_clusters = _label_components(
        find_spanning_edges(signatures, SimilarityMatcher(matcher.trees), block_bytes),
        "node",
    )
    candidates = materialize(shingle_sets.join(candidate_clusters, "id"))
    texts = docs.select(document_key(), to_valid_utf8().alias("text"))
    texts = filter_bloom_matches(texts, "document", candidates.select("document"))
    candidate_texts = (
        skew_safe_join(texts, candidates, ["document"])
        .drop("document")
        .dropDuplicates(["id"])
    )
    return _label_components(
        find_spanning_edges(materialize(candidate_texts), matcher, block_bytes), "group"
    )


def group_similar_documents(
    docs: DataFrame,
    trees: ChosenPathTrees = ChosenPathTrees(MIN_SIMILARITY),
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster similar documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least the
    threshold of ``trees``. There are no false positives, barring 64-bit hash collisions, and the
    recall of ``trees`` bounds the false-negative rate. ``component_id`` is the minimum ``doc_id``
    in the connected component, and ``kept`` is true for rows with that ID.

    Texts are split on ASCII whitespace with A-Z lowercased, and are never truncated. A text shorter
    than ``shingle_words`` words forms a single shingle. Null and blank texts have no shingles and
    match nothing. Rows with a null or duplicate ID are clustered by their own text. A row with a
    null ID is never marked ``kept``, and its ``component_id`` is null if no member has an ID.

    Preserves all input rows, including duplicates, and all columns that are not overwritten. Empty
    input produces empty output.
    """
    sketches = materialize(sketch_documents(docs, shingle_words)).filter(
        col("n_shingles") > 0
    )
    min_doc_id = F.min("document.doc_id")
    unique_sets = materialize(
        first_per_key(sketches, ["id"], ["document"], first=min_doc_id)
    )
    groups = _group_shingle_sets(
        docs, unique_sets, SimilarityMatcher(trees, shingle_words), block_bytes
    )
    matched_sets = materialize(unique_sets.select("id", "first").join(groups, "id"))
    group_min_ids = matched_sets.groupBy("group").agg(
        F.min("first").alias("component_id")
    )
    labelled_sets = unique_sets.join(
        skew_safe_join(matched_sets.drop("first"), group_min_ids, ["group"]),
        "id",
        "left",
    )
    components = labelled_sets.select(
        "id", coalesce("component_id", "first").alias("component_id")
    )
    doc_set_ids = sketches.select("document", "id", "n_shingles").distinct()
    labelled_docs = join_document_results(
        docs, skew_safe_join(doc_set_ids, components, ["id"]).drop("id")
    )
    component_id = coalesce("component_id", "doc_id")
    return labelled_docs.withColumns(
        {
            "n_shingles": coalesce("n_shingles", lit(0)),
            "component_id": component_id,
            "kept": null_as_false(col("doc_id") == component_id),
        }
    )
