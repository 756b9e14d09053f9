"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, and each stage's output is materialized as Parquet before the next stage reads it.

Every stage processes texts of any length without truncation, passes through extra columns
regardless of their names, and returns an empty DataFrame for empty input. Duplicate rows are
retained until the near-deduplication stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from tillbook.llm import bpe
from tillbook.llm.corpus import (
    read_table,
    train_default_secret_model,
    load_vocabulary,
    with_small_batches,
)
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.language import identify_languages, train_language_model
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.secret_scan import scan_secrets
from tillbook.storage import materialize

MIN_LANGUAGE_SCORE = 0.65


def _wrap_input_row(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest all columns in ``row`` so they cannot be overwritten."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


@with_small_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Null texts and texts without letters are dropped. A null ``lang`` is filled with the prediction.
    If no document is labelled, there is no training data and every text with a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    labelled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return (
        identify_languages(_wrap_input_row(docs), model)
        .filter(col("lang_score") >= MIN_LANGUAGE_SCORE)
        .select(labelled_row.alias("row"))
        .select("row.*")
    )


@with_small_batches
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Null ids sort last, ties are broken by content, and all null or empty texts form one group.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Items shorter than ten words must match in full. Null and empty documents are kept, and null
    and empty items never match.
    """
    flagged_df = find_contamination(
        _wrap_input_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


@with_small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``; other rows are unchanged.

    No rows are dropped. ``source`` is used as the file path. Both it and ``text`` may be null.
    """
    redacted_row = (
        col("row")
        .withField("text", col("redacted_text"))
        .withField("n_chars", length("redacted_text").cast("bigint"))
    )
    return (
        scan_secrets(
            _wrap_input_row(docs), train_default_secret_model(spark), col("row.source")
        )
        .select(
            when(size("secrets") > 0, redacted_row).otherwise(col("row")).alias("row")
        )
        .select("row.*")
    )


@with_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens.

    The ids are decoded in the same pass; ``round_trips`` is true if they reproduce the input text.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    tokenized_row = (
        col("row")
        .withField("token_ids", col("token_ids"))
        .withField("n_tokens", size("token_ids").cast("bigint"))
        .withField("round_trips", col("decoded") == text_bytes)
    )
    encoded_df = bpe.round_trip(_wrap_input_row(docs), load_vocabulary())
    return encoded_df.select(tokenized_row.alias("row")).select("row.*").drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_text),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
