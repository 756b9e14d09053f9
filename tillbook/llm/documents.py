"""Helpers for building document keys and joining per-document results back to input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when, xxhash64

from tillbook.operators.relational import skew_safe_join


def document_key() -> Column:
    """Build the ``document`` join key: a struct of ``doc_id`` and a hash of the text.

    The key is never null and distinguishes texts with null or duplicate ids. Rows with equal
    keys are duplicates of the same document.
    """
    # Keep the field nullable to match stored keys, or joining them adds a cast and another shuffle.
    text_hash = when(col("text").isNotNull(), xxhash64("text")).alias("text_hash")
    return struct("doc_id", text_hash).alias("document")


def join_document_results(
    docs: DataFrame, results: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Left join ``results`` to ``docs`` on the ``document`` key.

    ``results`` must have at most one row per document. Its columns replace those of the same name.
    ``join_key`` overrides the default `document_key`.
    """
    result_columns = [name for name in results.columns if name != "document"]
    base_df = docs.drop(*result_columns)
    # Use temporary positional aliases to avoid column name collisions in the join.
    temp_columns = [f"column_{i}" for i in range(len(base_df.columns))]
    keyed_df = base_df.select(
        document_key() if join_key is None else join_key, "*"
    ).toDF("document", *temp_columns)
    joined_df = skew_safe_join(keyed_df, results, ["document"], "left")
    return joined_df.select(*temp_columns, *result_columns).toDF(
        *base_df.columns, *result_columns
    )
