"""Corpus table readers and the models shared by the corpus reports and pipeline."""

import functools
import os
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.bpe import read_vocabulary
from tillbook.llm.secret_examples import generate_synthetic_findings
from tillbook.llm.secret_features import build_dictionary
from tillbook.llm.secret_scan import SecretModel, train_secret_model
from tillbook.session import SPARK_CONF

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
ENGLISH_RANKS = "byte_bpe_50k.tiktoken"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to apply `build_session`'s Arrow batch size limit if none is configured."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, SPARK_CONF[_ARROW_BATCH_BYTES_KEY])
        return job(spark, *args, **kwargs)

    return wrapper


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``pages`` Parquet table."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def load_vocabulary(
    filename: str = MULTILINGUAL_RANKS, tokenizer_dir: str | None = None
) -> list[bytes]:
    """Load a rank file from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
    )


def train_default_secret_model(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SecretModel:
    """Train a secret detector on synthetic findings, using the English vocabulary as a dictionary."""
    dictionary = build_dictionary(load_vocabulary(ENGLISH_RANKS, tokenizer_dir))
    return train_secret_model(
        generate_synthetic_findings(spark, dictionary), dictionary
    )
