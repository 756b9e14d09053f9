"""Byte-level BPE encoding and decoding with a published vocabulary of ranked tokens."""

import base64
import functools
import heapq
import struct
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tillbook.llm.batches import to_byte_buffer, from_byte_buffer, with_arrow_columns
from tillbook.llm.columns import to_valid_utf8
from tillbook.llm.pieces import PreTokenizer

# Vocabularies are broadcast to every executor. Published ones are at most a quarter of this size.
MAX_VOCABULARY_SIZE = 1 << 20
_PIECE_CACHE_SIZE = 1 << 17
_MAX_CACHED_PIECE_LENGTH = 64
_ENCODED_SCHEMA = "token_ids array<int>, token_offsets array<int>"


def read_vocabulary(path: str) -> list[bytes]:
    """Read tokens in rank order from a file with one base64 token and its rank per line."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
    if sorted(tokens) != list(range(len(entries))):
        raise ValueError(f"the ranks in {path} do not count up from 0")
    return [tokens[rank] for rank in range(len(tokens))]


def _broadcast_vocabulary(df: DataFrame, vocabulary: Sequence[bytes]) -> Broadcast:
    if len(vocabulary) > MAX_VOCABULARY_SIZE:
        raise ValueError(f"a vocabulary may have {MAX_VOCABULARY_SIZE} tokens at most")
    if len({token for token in vocabulary if len(token) == 1}) < 256:
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return df.sparkSession.sparkContext.broadcast(vocabulary)


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece as token ids by repeatedly merging the lowest-ranked adjacent pair.

    Ties go to the leftmost pair. A heap of candidate merges keeps this O(n log n), even for a
    million-byte piece.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Doubly linked list indexed by token start offset: the token's end offset (0 once merged into
    # its predecessor) and the previous token's start offset.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class Encoder:
    """Batch BPE encoder with an LRU cache of token ids per piece."""

    def __init__(self, vocabulary: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(vocabulary)}

        def encode_piece(piece: bytes) -> bytes:
            ids = merge_pairs(piece, ranks)
            return struct.pack(f"<{len(ids)}i", *ids)

        self._merge = encode_piece
        self._cached_merge = functools.lru_cache(_PIECE_CACHE_SIZE)(encode_piece)
        self._token_sizes = np.array([len(token) for token in vocabulary])
        self._splitter = PreTokenizer()

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and the starting byte offset of each token."""
        pieces, first_piece_indices = self._splitter.split(texts)
        dict_encoded = pieces.dictionary_encode()
        piece_token_ids = [
            (
                self._cached_merge
                if len(piece) <= _MAX_CACHED_PIECE_LENGTH
                else self._merge
            )(piece)
            for piece in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed_ids, piece_offsets = to_byte_buffer(
            pa.array(piece_token_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        ids = packed_ids.view("<i4")
        list_offsets = piece_offsets[first_piece_indices] // ids.itemsize
        token_starts = np.cumulative_sum(
            self._token_sizes.take(ids), include_initial=True
        )
        token_offsets = token_starts[:-1] - np.repeat(
            token_starts[list_offsets[:-1]], np.diff(list_offsets)
        )
        return pa.ListArray.from_arrays(list_offsets, ids), pa.ListArray.from_arrays(
            list_offsets, token_offsets
        )


def _get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def _decode(tokens: pa.Array, ids: pa.ListArray) -> tuple[pa.Array]:
    data, token_offsets = to_byte_buffer(tokens.take(ids.flatten()))
    return (from_byte_buffer(data, token_offsets[_get_list_offsets(ids)]),)


def _round_trip(
    encoder: Encoder, tokens: pa.Array, texts: pa.Array
) -> tuple[pa.Array, ...]:
    ids, offsets = encoder(texts)
    flat_ids = ids.flatten().to_numpy().astype("<u4")
    return (
        ids,
        offsets,
        from_byte_buffer(flat_ids, _get_list_offsets(ids) * flat_ids.itemsize),
        *_decode(tokens, ids),
    )


def encode(docs: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``token_ids`` and ``token_offsets`` without a shuffle.

    Offsets are each token's starting byte in the UTF-8 text, so any token range can be located in
    or sliced from the decoded text. Special tokens are treated as ordinary text. Null and empty
    texts produce no tokens, and ties between equally ranked merges go to the leftmost.

    Preserves all input rows, including duplicates, and replaces existing columns of the same name.
    Empty input produces an empty result.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)
    return with_arrow_columns(
        docs, [to_valid_utf8()], _ENCODED_SCHEMA, lambda: Encoder(broadcast_vocab.value)
    )


def decode(df: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a token sequence may end mid-character. A null list or id decodes
    to empty bytes, and an out-of-vocabulary id raises an error.
    """
    broadcast_vocab = _broadcast_vocabulary(df, vocabulary)
    return with_arrow_columns(
        df,
        [coalesce("token_ids", array())],
        "decoded binary",
        lambda: functools.partial(
            _decode, pa.array(broadcast_vocab.value, pa.large_binary())
        ),
    )


def round_trip(docs: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Run `encode` then `decode`, using one Python worker per task instead of one per step.

    Also adds ``packed_ids``: the ids as little-endian 32-bit integers, the format trainers read.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)
    return with_arrow_columns(
        docs,
        [to_valid_utf8()],
        f"{_ENCODED_SCHEMA}, packed_ids binary, decoded binary",
        lambda: functools.partial(
            _round_trip,
            Encoder(broadcast_vocab.value),
            pa.array(broadcast_vocab.value, pa.large_binary()),
        ),
    )
