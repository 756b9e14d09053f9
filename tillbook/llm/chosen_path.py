"""Chosen-path trees, based on Christiani, Pagh and Sivertsen's set similarity join (ICDE 2018).

Each node is a 64-bit id that determines which MinHash signature positions it samples. For each
position, members are assigned to a child by their token at that position. The branching factor is
chosen so that a pair at the similarity threshold shares one child on average, while dissimilar
pairs separate quickly. Any task can compute a node's children independently, so the same trees
can be traversed both across Spark shuffles and within tasks.
"""

import itertools
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillbook.llm.minhash import NUM_PERMUTATIONS, ShingleSets, mix64

# Tree depth assumed when estimating recall. Most pairs are compared by half this depth.
RECALL_DEPTH = 8


@dataclass(frozen=True)
class ChosenPathTrees:
    """A forest of independent trees, sized to achieve ``recall`` for pairs at the threshold.

    Pairs that are more similar, or compared before `RECALL_DEPTH`, are missed far less often.
    """

    threshold: float
    recall: float = 0.999
    leaf_size: int = 128

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "the threshold must be from 0.5 to 1, and the recall a share below 1"
            )

    @cached_property
    def _chances(self) -> np.ndarray:
        """Binomial distribution of the number of matching tokens for a pair at the threshold."""
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        counts = range(NUM_PERMUTATIONS + 1)
        return np.array(
            [
                math.comb(NUM_PERMUTATIONS, k)
                * p_match**k
                * p_mismatch ** (NUM_PERMUTATIONS - k)
                for k in counts
            ]
        )

    @cached_property
    def min_equal_tokens(self) -> int:
        """Minimum matching tokens for a candidate pair; uses 0.1% of the false negative budget."""
        return int(np.searchsorted(np.cumsum(self._chances), (1 - self.recall) / 1000))

    @cached_property
    def count(self) -> int:
        """Number of trees needed, given the probability that a single tree misses a pair."""
        match_rate = np.arange(NUM_PERMUTATIONS + 1) / NUM_PERMUTATIONS
        p_survival = 1.0
        p_extra_branch, min_branches = math.modf(1 / self.threshold)
        for _ in range(RECALL_DEPTH - 1):
            p_branch_miss = 1 - match_rate * p_survival
            p_survival = 1 - p_branch_miss**min_branches * (
                1 - p_extra_branch + p_extra_branch * p_branch_miss
            )
        p_tree_miss = 1 - match_rate * p_survival
        return next(
            n
            for n in itertools.count(1)
            if self._chances @ p_tree_miss**n <= 1 - self.recall
        )

    def descend(
        self, nodes: np.ndarray, signatures: np.ndarray, depth: int, levels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend ``levels`` from each row's node; return the nodes reached and their row indices.

        At depth 0 there is one branch per tree.
        """
        row_indices = np.arange(len(nodes))
        for level in range(depth, depth + levels):
            branching_factor = 1 / self.threshold if level else self.count
            branch_counts = (branching_factor + (mix64(nodes) >> 32) / 2**32).astype(
                np.int64
            )
            parents = np.repeat(np.arange(len(nodes)), branch_counts)
            branch_indices = (
                np.arange(len(parents))
                - (np.cumsum(branch_counts) - branch_counts)[parents]
            )
            branch_hashes = mix64(
                mix64(nodes[parents]) + branch_indices.astype(np.uint64)
            )
            row_indices = row_indices[parents]
            nodes = mix64(
                branch_hashes
                ^ signatures[row_indices, branch_hashes % NUM_PERMUTATIONS]
            )
        return nodes, row_indices

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the signatures match in enough positions to be a candidate pair."""
        return (left == right).sum(axis=-1, dtype=np.uint16) >= self.min_equal_tokens


class NodeSearch:
    """Finds connected components among the members of a node that fits in one task.

    ``groups`` holds the components known so far. Only pairs in different components are compared,
    so a cluster of near-duplicates takes one pass. Without ``sets``, matching uses signatures only.
    """

    def __init__(
        self,
        trees: ChosenPathTrees,
        groups: np.ndarray,
        signatures: np.ndarray,
        sets: ShingleSets | None,
    ) -> None:
        self.groups = groups.copy()
        self._trees = trees
        self._signatures = signatures
        self._sets = sets

    def search(self, node: int, depth: int) -> None:
        """Link similar members, splitting nodes until they are small or splitting adds comparisons.

        A root is expanded into all trees if, on average, a tree's first split separates more than
        half of the root's pairs.
        """
        stack = [(node, depth, np.arange(len(self.groups)))]
        while stack:
            node, depth, members = stack.pop()
            if len(members) > self._trees.leaf_size:
                self._compare(members[node % len(members)], members)
                if (
                    node_cost := self._open_pairs(members)
                ) > self._trees.leaf_size * len(members):
                    children = self._children(node, depth, members)
                    cost_limit = (
                        node_cost if depth else node_cost * self._trees.count / 2
                    )
                    if (
                        sum(self._open_pairs(child) for *_, child in children)
                        < cost_limit
                    ):
                        stack += children
                        continue
            self._compare_all(members)

    def _children(self, node: int, depth: int, members: np.ndarray) -> list[tuple]:
        parent_nodes = np.full(len(members), node, np.uint64)
        nodes, row_indices = self._trees.descend(
            parent_nodes, self._signatures[members], depth, 1
        )
        order = np.argsort(nodes)
        child_runs = np.unique(nodes[order], return_index=True, return_counts=True)
        return [
            (child, depth + 1, members[row_indices[order[start : start + size]]])
            for child, start, size in zip(
                *(array.tolist() for array in child_runs), strict=True
            )
            if size > 1
        ]

    def _open_pairs(self, members: np.ndarray) -> int:
        """Return twice the number of pairs whose members are in different components."""
        sizes = np.unique(self.groups[members], return_counts=True)[1]
        return len(members) ** 2 - int(sizes @ sizes)

    def _compare_all(self, members: np.ndarray) -> None:
        group_ids, sizes = np.unique(self.groups[members], return_counts=True)
        largest_group_last = members[
            np.argsort(self.groups[members] == group_ids[sizes.argmax()])
        ]
        for i in range(len(members) - sizes.max()):
            self._compare(largest_group_last[i], largest_group_last[i + 1 :])

    def _compare(self, pivot: int, candidates: np.ndarray) -> None:
        candidates = candidates[self.groups[candidates] != self.groups[pivot]]
        candidates = candidates[
            self._trees.may_link(self._signatures[candidates], self._signatures[pivot])
        ]
        if self._sets is not None and len(candidates):
            candidates = candidates[
                self._sets.similarities(pivot, candidates) >= self._trees.threshold
            ]
        if len(candidates):
            self.groups[np.isin(self.groups, self.groups[candidates])] = self.groups[
                pivot
            ]
