"""Corpus-wide reports, one per operator, with long outputs replaced by SHA-256 hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from tillbook.functions import null_as_false
from tillbook.llm import bpe
from tillbook.llm.chosen_path import ChosenPathTrees
from tillbook.llm.columns import hash_to_hex, extract_words
from tillbook.llm.corpus import (
    read_table,
    train_default_secret_model,
    load_vocabulary,
    with_small_batches,
)
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.documents import join_document_results
from tillbook.llm.fill_in_middle import fill_in_middle, restore_texts
from tillbook.llm.filter_audit import audit_filters, quality_filters
from tillbook.llm.html_examples import generate_synthetic_pages
from tillbook.llm.html_text import extract_main_text, train_content_model
from tillbook.llm.language import identify_languages, train_language_model
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.lm_scoring import score_documents
from tillbook.llm.near_duplicates import group_near_duplicates
from tillbook.llm.secret_scan import scan_secrets
from tillbook.llm.similar_documents import group_similar_documents
from tillbook.llm.substrings import remove_repeats


@with_small_batches
def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of the token IDs and decoded bytes."""
    vocabulary = load_vocabulary(tokenizer_dir=tokenizer_dir)
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@with_small_batches
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in passages duplicated from earlier documents, and hash the rest."""
    docs = read_table(spark, data_dir, "documents")
    kept_hash = sha2(array_join(extract_words("kept_text"), " "), 256).alias(
        "kept_sha256"
    )
    dedup_stats = remove_repeats(docs).select(
        "document", "n_words", "n_removed", kept_hash
    )
    return join_document_results(docs, dedup_stats).select(
        "doc_id", "n_words", "n_removed", "kept_sha256"
    )


@with_small_batches
def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    is_held_out = null_as_false(crc32(col("doc_id").cast("string")) % 3 == 1)
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


@with_small_batches
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ID in its near-duplicate cluster."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", hash_to_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


@with_small_batches
def leaked_secrets(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the spans of the secrets in each document and a hash of its redacted text."""
    docs = read_table(spark, data_dir, "documents")
    return scan_secrets(
        docs, train_default_secret_model(spark, tokenizer_dir), col("source")
    ).select(
        "doc_id",
        "n_candidates",
        size("secrets").alias("n_secrets"),
        "secrets",
        sha2("redacted_text", 256).alias("redacted_sha256"),
    )


@with_small_batches
def likeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents against those labelled high-quality and not toxic; lower is more similar."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target_labels = labels.filter(
        (col("quality") == 1) & ~null_as_false(col("toxic") == 1)
    )
    return score_documents(docs, target_labels).select(
        "doc_id",
        "n_tokens",
        "target_entropy",
        "background_entropy",
        "entropy_difference",
    )


@with_small_batches
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on synthetic pages."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(
        pages, train_content_model(generate_synthetic_pages(spark))
    ).select("page_id", "url", "text", length("text").cast("bigint").alias("n_chars"))


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document declares and the IDs of the supporting sentences."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "license_category", "sentence_ids"
    )


@with_small_batches
def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per source for every ordering of four quality filters and deduplication."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(docs, labels, quality_filters(), col("source"))


@with_small_batches
def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half the documents, and hash the output and restored text."""
    return restore_texts(
        fill_in_middle(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2("restored", 256).alias("restored_sha256"),
    )


@with_small_batches
def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 0.85, labelling each cluster by its minimum ID."""
    groups = group_similar_documents(
        read_table(spark, data_dir, "documents"), ChosenPathTrees(0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
