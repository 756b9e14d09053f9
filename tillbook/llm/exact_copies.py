"""Flag exact duplicates of a text with a smaller id by comparing full texts in compressed tries.

Each scan task first deduplicates its own rows, so a text that makes up a third of the corpus is
shuffled only once per trie. The remaining texts are range-partitioned into roughly equal byte sizes,
using the shortest distinguishing prefixes as bounds. Each range is sorted on disk and processed in
tries of bounded size. Hashes only affect partitioning and order; equality is checked byte by byte.
"""

import bisect
import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    lpad,
    octet_length,
    pmod,
    substring,
    unhex,
    xxhash64,
)

from tillbook.llm.batches import map_text_batches
from tillbook.llm.text_trie import TextTrie, common_prefix_length
from tillbook.operators.frames import quoted
from tillbook.operators.running import with_row_number
from tillbook.storage import materialize

TRIE_BYTES = 16 << 20
# Cap the number of range bounds because they are broadcast. Each is at most 72 bytes.
MAX_RANGES = 1 << 18
_PREFIX_BYTES = 64
_SAMPLES_PER_RANGE = 32
# Approximate per-row memory overhead in a trie, excluding the text.
_ROW_BYTES = 512


def _sort_key(text: Column) -> Column:
    """Build a sort key from the text's prefix and hash. The hash avoids skew on shared prefixes."""
    text_hash = unhex(lpad(F.hex(xxhash64(text)), 16, "0"))
    return concat(substring(text, 1, _PREFIX_BYTES), text_hash).alias("key")


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def compute_range_bounds(docs: DataFrame, range_bytes: int = TRIE_BYTES) -> list[bytes]:
    """Return the shortest prefixes that split distinct texts into ranges of about ``range_bytes``.

    The bounds come from a size-weighted sample, which affects partition balance but not results.
    """
    text, scale = _text_bytes(), 1 << 40
    sample_rate = (octet_length(text) + _ROW_BYTES) / (range_bytes / _SAMPLES_PER_RANGE)
    sampled_docs = docs.filter(pmod(xxhash64(text), lit(scale)) < sample_rate * scale)
    sample = materialize(sampled_docs.select(_sort_key(text)).distinct())
    sample_size = sample.count()
    step = max(_SAMPLES_PER_RANGE, math.ceil(sample_size / MAX_RANGES))
    if sample_size <= step:
        return []
    boundary_keys = (
        with_row_number(sample, "place", order=["key"])
        .filter((col("place") >= step) & (col("place") % step <= 1))
        .groupBy(floor(col("place") / step))
        .agg(F.min("key"), F.max("key"))
    )
    return sorted(
        high[: common_prefix_length(low, high) + 1]
        for _, low, high in boundary_keys.collect()
    )


class _RowBuffer:
    """Row buffer that stores texts in a trie and the remaining columns in Arrow batches."""

    def __init__(self) -> None:
        self.trie = TextTrie()
        self.batches = []
        self.count = 0
        self.size = 0

    def add(self, batch: pa.RecordBatch) -> None:
        records = zip(
            batch["text"].to_pylist(), batch["doc_id"].to_pylist(), strict=True
        )
        for row_idx, (text, doc_id) in enumerate(records, self.count):
            self.trie.insert(text, doc_id, row_idx)
            self.size += len(text) + _ROW_BYTES
        self.count += len(batch)
        # Copy the columns, since the originals share one buffer with the batch's texts.
        self.batches.append(batch.drop_columns("text").take(np.arange(len(batch))))

    def flagged(self) -> tuple[pa.Table, list[bytes]]:
        """Return the rows with ``is_copy`` and a ``terminal`` index, plus each terminal's text."""
        terminals = np.zeros(self.count, np.int64)
        texts = []
        min_ids = []
        for text, min_id, row_indices in self.trie.terminals():
            terminals[row_indices] = len(texts)
            texts.append(text)
            min_ids.append(min_id)
        table = pa.Table.from_batches(self.batches).drop_columns("is_copy")
        row_min_ids = pa.array(min_ids, table["doc_id"].type).take(terminals)
        is_duplicate = pc.coalesce(
            pc.greater(table["doc_id"], row_min_ids), row_min_ids.is_valid()
        )
        table = table.append_column("is_copy", is_duplicate)
        return table.append_column("terminal", pa.array(terminals)), texts


def _assign_partitions(
    buffer: _RowBuffer, bounds: list[bytes], schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Merge identical rows and assign partitions.

    Known duplicates have their text nulled and are spread across partitions. Other rows go to
    the range that contains their sort key.
    """
    table, texts = buffer.flagged()
    grouped = table.group_by(
        [name for name in table.column_names if name != "row_count"], False
    )
    table = grouped.aggregate([("row_count", "sum")]).rename_columns(
        {"row_count_sum": "row_count"}
    )
    is_duplicate = table["is_copy"].to_numpy()
    range_ids = [bisect.bisect(bounds, key) for key in table["key"].to_pylist()]
    salted_ids = (np.array(range_ids) + np.arange(len(table))) % (len(bounds) + 1)
    text_indices = pa.array(table["terminal"].to_numpy(), mask=is_duplicate)
    table = table.append_column(
        "text", pa.array(texts, schema.field("text").type).take(text_indices)
    )
    partition_ids = pa.array(np.where(is_duplicate, salted_ids, range_ids), pa.int32())
    return table.select(schema.names).append_column("range", partition_ids).to_batches()


def _flag_local_duplicates(
    bounds: Broadcast, trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = _RowBuffer()
    for batch in batches:
        buffer.add(batch)
        if buffer.size >= trie_bytes:
            yield from _assign_partitions(buffer, bounds.value, batch.schema)
            buffer = _RowBuffer()
    if buffer.count:
        yield from _assign_partitions(buffer, bounds.value, batch.schema)


def _flag_range_duplicates(
    trie_bytes: int, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Flag duplicates in a sorted range partition.

    Known duplicates pass through. A full trie is flushed at the next change of sort key.
    """
    buffer, last_key = _RowBuffer(), None
    for batch in batches:
        yield batch.select(columns).filter(batch["is_copy"])
        batch = batch.filter(pc.invert(batch["is_copy"]))
        if buffer.size >= trie_bytes:
            split_idx = pc.index(pc.not_equal(batch["key"], last_key), True).as_py()
            if split_idx >= 0:
                buffer.add(batch[:split_idx])
                yield from buffer.flagged()[0].select(columns).to_batches()
                buffer, batch = _RowBuffer(), batch[split_idx:]
        if len(batch):
            buffer.add(batch)
            last_key = batch["key"][-1]
    if buffer.count:
        yield from buffer.flagged()[0].select(columns).to_batches()


def flag_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Replace ``text`` with ``is_copy``, true if a smaller ``doc_id`` has exactly the same text.

    Rows that are equal in every column may be merged, so each output row has a ``row_count``.
    Other columns must have primitive types and are preserved unless they use one of these two names.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows tied
    for a text's minimum id are not flagged. Null ids sort last. Empty input gives empty output.
    """
    extra_cols = [
        name
        for name in docs.columns
        if name not in ("doc_id", "text", "is_copy", "row_count")
    ]
    # Alias pass-through columns by position to avoid name collisions with internal columns.
    aliased_cols = [
        col(quoted(name)).alias(f"column_{i}") for i, name in enumerate(extra_cols)
    ]
    keyed = docs.select(
        "doc_id",
        *aliased_cols,
        lit(False).alias("is_copy"),
        lit(1).cast("bigint").alias("row_count"),
        _sort_key(_text_bytes()),
        _text_bytes().alias("text"),
    )
    bounds = compute_range_bounds(docs, trie_bytes)
    broadcast_bounds = docs.sparkSession.sparkContext.broadcast(bounds)
    locally_flagged = map_text_batches(
        keyed,
        functools.partial(_flag_local_duplicates, broadcast_bounds, trie_bytes),
        keyed.withColumn("range", lit(0)).schema.toNullable(),
    )
    output_schema = keyed.drop("key", "text").schema
    flagged = map_text_batches(
        locally_flagged.repartitionById(len(bounds) + 1, "range")
        .drop("range")
        .sortWithinPartitions("key"),
        functools.partial(_flag_range_duplicates, trie_bytes, output_schema.names),
        output_schema,
    )
    return flagged.toDF("doc_id", *extra_cols, "is_copy", "row_count")
