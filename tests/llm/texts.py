"""Test helpers for building synthetic documents and inspecting results and query plans."""

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The operators' output and intermediate column names, plus a dotted name that needs quoting.
CONFLICTING_COLUMNS = (
    "a.b at component_id contaminated count document fingerprint group hash item_ids lang_pred"
    " licenses n_tokens n_words repeat row secrets text_hash token_ids window words _key_hash"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_table(spark, rows, schema: str, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most ``partitions`` partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        partitions
    )


def make_docs(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    """Create a documents DataFrame with each of `CONFLICTING_COLUMNS` added and set to "extra"."""
    return make_table(spark, rows, schema).select(
        "*", *(lit("extra").alias(n) for n in CONFLICTING_COLUMNS)
    )


def prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words; with a large vocabulary, different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_clustered_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate distinct fingerprints: random values, a dense cluster and near-duplicate chains."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(count // 4)] + [0, 2**64 - 1]
    while len(values) < count:
        value = rng.choice((values[0], values[-1], rng.choice(values)))
        values.append(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(values, np.uint64))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def uses_python_worker(df: DataFrame) -> bool:
    return re.search("Python|Pandas|Arrow", get_physical_plan(df)) is not None
