"""Column expressions for words, spans and hash bits. All of them run inside the JVM."""

import itertools
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    expr,
    get,
    greatest,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    zip_with,
)

from tillbook.functions import ColumnOrName, column

SPACE = r"\x20\x09-\x0D"
NON_SPACE_PATTERN = f"[^{SPACE}]+"
HASH_BITS = 64


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` reuses it inside higher-order functions."""
    return transform(array(value), body)[0]


def to_valid_utf8(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: ColumnOrName, pattern: str = NON_SPACE_PATTERN) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def shingle_starts(words: ColumnOrName, width: Column | int) -> Column:
    """Return the 0-based start of each ``width``-word shingle. A shorter array is one shingle."""
    return sequence(lit(0), greatest(size(words) - width, lit(0)))


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: ColumnOrName) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(
        array(*(sort_array(column(spans)[field]) for field in ("start", "end"))), merge
    )


def total_span_length(spans: ColumnOrName) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def simhash_agg(hash_col: str, weight_col: str) -> Column:
    """Aggregate hashes into a weighted SimHash.

    An output bit is 1 if the hashes with that bit set outweigh those without it; ties give 0.
    """
    bit_exprs = (
        f"shiftleft(bigint(sum(if(getbit({hash_col}, {bit}) = 1, {weight_col}, -{weight_col})) > 0), {bit})"
        for bit in range(HASH_BITS)
    )
    return expr(" | ".join(bit_exprs))


def block_masks(num_blocks: int, radius: int) -> Column:
    """Build bit masks so that hashes within Hamming distance ``radius`` match under at least one.

    The bits are split into blocks. At most ``radius`` blocks can differ, so there is one mask for
    each combination of ``num_blocks - radius`` blocks.
    """
    if not 0 <= radius < num_blocks <= HASH_BITS:
        raise ValueError(
            f"a radius of {radius} bits cannot be searched with {num_blocks} blocks"
        )
    bounds = [HASH_BITS * block // num_blocks for block in range(num_blocks + 1)]
    single_block_masks = [
        (1 << high) - (1 << low) for low, high in itertools.pairwise(bounds)
    ]
    masks = map(sum, itertools.combinations(single_block_masks, num_blocks - radius))
    signed_masks = (int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks)
    return array(*(lit(mask).cast("bigint") for mask in signed_masks))


def hamming_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Count the bits that differ between two hashes."""
    return bit_count(column(left).bitwiseXOR(column(right)))


def hash_to_hex(hash_col: ColumnOrName) -> Column:
    """Format a hash as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(hash_col), HASH_BITS // 4, "0"))
