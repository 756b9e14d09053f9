"""Generate fill-in-the-middle (FIM) examples by reversibly moving a text's middle to its end.

Each text is copied once into a bytearray. Sentinels are inserted at the two split points, and one
rotation, implemented as three in-place reversals, moves the suffix forward. Restoring locates the
sentinels, applies the inverse rotation and removes them. No shuffle is needed, and all random
choices derive from a hash of ``doc_id``, so task retries produce the same examples.
"""

import functools
import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    when,
)

from tillbook.llm.batches import to_byte_buffer, with_arrow_columns
from tillbook.llm.columns import to_valid_utf8

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
_EXAMPLE_SCHEMA = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SWAP_BYTES = 1 << 16


class Sentinels(NamedTuple):
    """Sentinel tokens that start the three segments, in original text order."""

    prefix: bytes = b"<P>"
    middle: bytes = b"<M>"
    suffix: bytes = b"<S>"

    def check(self) -> None:
        """Reject nested or overlapping sentinels, which could falsely match, e.g. across a split."""
        is_nested = any(
            inner in outer for inner, outer in itertools.permutations(self, 2)
        )
        suffixes = [sentinel[i:] for sentinel in self for i in range(1, len(sentinel))]
        if is_nested or any(
            sentinel.startswith(suffix) for sentinel in self for suffix in suffixes
        ):
            raise ValueError(f"the sentinels {self} contain or overlap each other")


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    while step := min((end - start) // 2, _SWAP_BYTES):
        head = slice(start, start + step)
        tail = slice(end - step, end)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, end = start + step, end - step


def rotate(buffer: bytearray, start: int, split: int, end: int) -> None:
    """Swap the two blocks on either side of ``split`` in place, using constant extra memory."""
    _reverse(buffer, start, split)
    _reverse(buffer, split, end)
    _reverse(buffer, start, end)


def _rearrange(
    buffer: bytearray, middle_start: int, middle_end: int, form: str, marks: Sentinels
) -> None:
    for pos, sentinel in (
        (middle_end, marks.suffix),
        (middle_start, marks.middle),
        (0, marks.prefix),
    ):
        buffer[pos:pos] = sentinel
    middle_pos = middle_start + len(marks.prefix)
    suffix_pos = middle_end + len(marks.prefix) + len(marks.middle)
    rotate(buffer, middle_pos if form == PREFIX_FIRST else 0, suffix_pos, len(buffer))


def _restore_text(
    output: bytes | None, form: str | None, marks: Sentinels
) -> str | None:
    if output is None or form not in (PREFIX_FIRST, SUFFIX_FIRST):
        return output.decode() if output is not None and form == PLAIN else None
    buffer = bytearray(output)
    prefix_pos, middle_pos, suffix_pos = map(buffer.find, marks)
    first, second = (
        (prefix_pos, suffix_pos) if form == PREFIX_FIRST else (suffix_pos, prefix_pos)
    )
    if not 0 == first < second < middle_pos:
        return None
    rotate(
        buffer,
        suffix_pos,
        middle_pos if form == PREFIX_FIRST else prefix_pos,
        len(buffer),
    )
    for pos, sentinel in sorted(
        ((buffer.find(sentinel), sentinel) for sentinel in marks), reverse=True
    ):
        del buffer[pos : pos + len(sentinel)]
    return buffer.decode()


def _find_unit_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return all valid split offsets: the start and end of each text, and the end of each word."""
    is_space = _IS_SPACE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~is_space[:-1] & is_space[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _build_examples(
    marks: Sentinels, texts: pa.Array, forms: pa.Array, *draws: pa.Array
) -> list:
    data, offsets = to_byte_buffer(texts)
    unit_offsets = _find_unit_boundaries(data, offsets)
    first_units = np.searchsorted(unit_offsets, offsets)
    n_units = np.diff(first_units)
    split_units = np.sort([draw.to_numpy() % (n_units + 1) for draw in draws], axis=0)
    bounds = np.vstack(
        [offsets[:-1], unit_offsets[first_units[:-1] + split_units], offsets[1:]]
    )
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    char_counts = np.diff(
        bounds - np.searchsorted(continuation_offsets, bounds), axis=0
    )
    row_forms, outputs = forms.to_pylist(), []
    for row_idx, (start, middle_start, middle_end, end) in enumerate(bounds.T.tolist()):
        buffer = bytearray(data[start:end])
        if not buffer or any(sentinel in buffer for sentinel in marks):
            row_forms[row_idx] = PLAIN
        if row_forms[row_idx] != PLAIN:
            _rearrange(
                buffer,
                middle_start - start,
                middle_end - start,
                row_forms[row_idx],
                marks,
            )
        outputs.append(buffer)
    is_plain = np.array(row_forms) == PLAIN
    return [
        n_units,
        row_forms,
        *(pa.array(count, mask=is_plain) for count in char_counts[:2]),
        outputs,
    ]


def _seeded_random_values(seed: int) -> list[Column]:
    """Derive four integers below 2**32 from the SHA-256 of the seed and ``doc_id``."""
    digest = sha2(concat_ws(":", lit(seed), col("doc_id").cast("string")), 256)
    return [
        conv(substring(digest, pos, 8), 16, 10).cast("bigint") for pos in (1, 9, 17, 25)
    ]


def fill_in_middle(
    docs: DataFrame,
    percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to about ``percent`` percent of the texts, splitting each at two unit boundaries.

    A unit is a word with its leading ASCII whitespace, or a text's trailing whitespace. Adds
    ``n_units``, ``output``, the code point counts ``prefix_chars`` and ``middle_chars``, and
    ``form``: ``psm`` or ``spm`` for the order of prefix, suffix and middle, or ``plain`` for
    unchanged text with null code point counts. Equal split points give an empty middle.

    Null text is treated as empty. Empty texts and texts that already contain a sentinel stay plain.
    Rows with the same id share their random values, as do all rows with a null id. Texts are never
    truncated. All rows are preserved, including duplicates, along with any columns that are not
    overwritten. Empty input gives empty output.
    """
    sentinels.check()
    first_split_draw, second_split_draw, fim_draw, order_draw = _seeded_random_values(
        seed
    )
    form = (
        when(fim_draw % 100 >= percent, PLAIN)
        .when(order_draw % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    inputs = [to_valid_utf8(), form, first_split_draw, second_split_draw]
    return with_arrow_columns(
        docs,
        inputs,
        _EXAMPLE_SCHEMA,
        lambda: functools.partial(_build_examples, sentinels),
    )


def restore_texts(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add ``restored``, the exact original text reconstructed from ``output`` and ``form`` alone.

    The result is null if either input is null or the sentinel positions do not match the form. All
    rows and other columns are preserved, including duplicate rows. Empty input gives empty output.
    """
    sentinels.check()

    def restore_batch(outputs: pa.Array, forms: pa.Array) -> list:
        rows = zip(
            outputs.cast(pa.large_binary()).to_pylist(), forms.to_pylist(), strict=True
        )
        return [[_restore_text(output, form, sentinels) for output, form in rows]]

    inputs = [make_valid_utf8("output"), col("form")]
    return with_arrow_columns(
        examples, inputs, "restored string", lambda: restore_batch
    )
