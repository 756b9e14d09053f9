"""Assign texts to cross-validation folds so that near-duplicates are held out together.

Texts that share a short band of their MinHash signatures form one cluster. Candidate matches are
not verified, because an oversized cluster only makes the folds slightly less balanced.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, xxhash64

from tillbook.llm.batches import with_arrow_columns
from tillbook.llm.minhash import build_shingle_sets, compute_signatures
from tillbook.operators.graphs import connected_components
from tillbook.operators.relational import skew_safe_join

# Texts with 70% of their word trigrams in common share a band with 99% probability.
_SHINGLE_WORDS, _BANDS, _BAND_TOKENS = 3, 12, 3


def _compute_bands(texts: pa.Array) -> list:
    signatures = compute_signatures(
        build_shingle_sets(texts, _SHINGLE_WORDS), _BANDS * _BAND_TOKENS
    )
    band_indices = np.broadcast_to(
        np.arange(_BANDS, dtype=np.uint16), (len(signatures), _BANDS)
    )
    packed = np.dstack([signatures.reshape(-1, _BANDS, _BAND_TOKENS), band_indices])
    return [list(np.ascontiguousarray(packed).view(np.int64)[:, :, 0])]


def with_bands(texts: DataFrame) -> DataFrame:
    """Add LSH ``bands``, each packing its tokens and index into a bigint. Texts must be non-null."""
    return with_arrow_columns(
        texts, [col("text")], "bands array<bigint>", lambda: _compute_bands
    )


def assign_folds(banded: DataFrame, folds: int) -> DataFrame:
    """Return ``(document, fold)`` per distinct document in a materialized table with ``bands``."""
    doc_bands = banded.select("document", explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("document").alias("a"), F.max("document").alias("last")
    )
    edges = skew_safe_join(doc_bands, buckets.filter("a < last"), ["band"]).selectExpr(
        "a", "document AS b"
    )
    components = connected_components(edges).toDF("document", "family")
    documents = (
        banded.select("document").distinct().join(components, "document", "left")
    )
    fold = pmod(xxhash64(coalesce("family", "document")), lit(folds))
    return documents.select("document", fold.alias("fold"))
