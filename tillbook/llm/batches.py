"""Running numpy over texts inside tasks, a bounded amount at a time."""

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Working arrays are some tens of times larger than the text that they describe.
SLICE_SIZE = 1 << 20


def _release_memory() -> None:
    """A worker outlives its task, and would keep its largest buffers for good."""
    pa.default_memory_pool().release_unused()
    if trim_heap := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim_heap(0)


def iter_bounded_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Cut texts or lists into runs of about so many bytes or items; no row is split."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(measure(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = int(np.searchsorted(ends, ends[start] + size))
        yield slice(start, stop)
        start = stop


def iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose ``text`` column is of bounded size."""
    for batch in batches:
        for rows in iter_bounded_slices(batch["text"]):
            yield batch[rows]


def map_text_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    layout: StructType | str,
) -> DataFrame:
    """Like ``mapInArrow``, with the rows in `text_slices`."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(iter_text_batches(batches))
        _release_memory()

    return rows.mapInArrow(mapped, layout)


def with_arrow_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    fields: str,
    prepare: Callable[[], Callable[..., Sequence]],
) -> DataFrame:
    """Add the columns ``fields`` in one pass without a shuffle, replacing any of their names.

    Each task calls ``prepare`` once. The function that it returns gets one Arrow array per input,
    sliced by the size of the first, and gives one array or list per field.
    """
    result = StructType.fromDDL(fields)
    layout = list(to_arrow_type(result))

    @arrow_udf(result)
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for batch in batches:
            for part in iter_bounded_slices(batch.field(0), SLICE_SIZE // 4):
                columns = zip(compute(*batch[part].flatten()), layout, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=layout)
        del compute
        _release_memory()

    # As a generator's output the fields are computed once, even under a later filter.
    values = inline(array(computed(struct(*inputs))))
    return rows.drop(*result.names).select("*", values)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def from_byte_buffer(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The reverse of `bytes_of`: the bytes between each two edges, without a copy."""
    buffers = [
        None,
        pa.py_buffer(edges.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)


def code_points(data: np.ndarray) -> np.ndarray:
    """The code points of UTF-8 bytes."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Where each character of UTF-8 bytes starts, and where the last one ends."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def all_characters() -> pa.Array:
    """Every code point as a text of its own, with a question mark for each surrogate."""
    text = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    data = np.frombuffer(text.encode(errors="replace"), np.uint8)
    return from_byte_buffer(data, character_offsets(data)).cast(pa.large_string())


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, worked out once per distinct word."""
    coded = words.cast(pa.large_binary()).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[coded.indices.to_numpy()]
