"""A Hamming-distance index over a bounded batch of fingerprints sorted in Gray code order.

Adjacent values in Gray order share most of their leading bits, even across a carry. Each tree node
stores the bits common to all fingerprints in its subtree, excluding those stored by an ancestor.
A search accumulates the Hamming distance over those bits as it descends, and prunes a subtree as
soon as the distance exceeds the radius.
"""

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
# Maximum number of (query, node) pairs passed to the next level in one batch.
_MAX_FRONTIER_SIZE = 1 << 16


class GrayIndex:
    """Search tree over unsigned fingerprints, which must already be sorted by Gray rank."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._levels = []
        and_bits = or_bits = fingerprints
        while True:
            padding = (0, -len(and_bits) % FAN_OUT)
            patterns = np.pad(and_bits, padding, "edge").reshape(-1, FAN_OUT)
            child_or_bits = np.pad(or_bits, padding, "edge").reshape(-1, FAN_OUT)
            and_bits = np.bitwise_and.reduce(patterns, axis=1)
            or_bits = np.bitwise_or.reduce(child_or_bits, axis=1)
            masks = ~(patterns ^ child_or_bits) & (and_bits ^ or_bits)[:, None]
            self._levels.append((masks, patterns))
            if len(and_bits) == 1:
                break
        self._root_mask = ~(and_bits ^ or_bits)
        self._root_pattern = and_bits

    def search(
        self, queries: np.ndarray, radius: int, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(query index, position)`` matches within ``radius``.

        Each query only matches positions below its entry in ``limits``.
        """
        distances = np.bitwise_count((queries ^ self._root_pattern) & self._root_mask)
        query_ids = np.flatnonzero(distances <= radius)
        stack = [
            (
                len(self._levels),
                query_ids,
                np.zeros_like(query_ids),
                distances[query_ids],
            )
        ]
        while stack:
            height, query_ids, nodes, distances = stack.pop()
            if not height:
                yield query_ids, nodes
                continue
            masks, patterns = (
                arr.take(nodes, axis=0) for arr in self._levels[height - 1]
            )
            distances = distances[:, None] + np.bitwise_count(
                (queries[query_ids, None] ^ patterns) & masks
            )
            parents, branches = np.nonzero(distances <= radius)
            query_ids, nodes = query_ids[parents], nodes[parents] * FAN_OUT + branches
            distances = distances[parents, branches]
            candidates = np.flatnonzero(
                nodes * FAN_OUT ** (height - 1) < limits[query_ids]
            )
            for start in range(0, len(candidates), _MAX_FRONTIER_SIZE):
                batch = candidates[start : start + _MAX_FRONTIER_SIZE]
                stack.append(
                    (height - 1, query_ids[batch], nodes[batch], distances[batch])
                )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components joined by each edge, mapping every node to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_spanning_edges(
    indexed: np.ndarray, queries: np.ndarray | None, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint pairs with the same connected components as all query-to-index matches.

    If ``queries`` is None, the index is searched against itself. There are always fewer edges than
    fingerprints, regardless of how dense the match graph is.
    """
    if queries is None:
        nodes = indexed
        queries = indexed
        limits = np.arange(len(indexed))
    else:
        nodes = np.concatenate([indexed, queries])
        limits = np.full(len(queries), len(indexed))
    roots = np.arange(len(nodes))
    for query_ids, match_ids in GrayIndex(indexed).search(queries, radius, limits):
        roots = _merge_components(
            roots, query_ids + len(nodes) - len(queries), match_ids
        )
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]
