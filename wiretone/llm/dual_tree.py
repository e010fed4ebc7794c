"""Exact top-k maximum inner product search between two sets of sparse vectors, using dual trees.

Following Ram and Gray (2012), both sets are indexed in trees. Here each node stores the
coordinate-wise maxima of its vectors. Values are non-negative, so the inner product of two nodes is
an upper bound on the score of every pair in their subtrees. If that bound is below the lowest
kth-best score among the item node's items, all of those pairs are pruned at once.

This module handles one batch of documents within one task; `lexical_search` distributes the search.
"""

from typing import NamedTuple

import numpy as np

from wiretone.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)

VALUE_BITS = 20
ITEM_FANOUT = 4
DOCUMENT_FANOUT = 8

_ORDERING_COORDINATES = 63


class Vectors(NamedTuple):
    """Sparse vectors in CSR layout. Trees require non-empty vectors with `VALUE_BITS`-bit values."""

    coordinates: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return Vectors(
            self.coordinates[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def maxima(self, fanout: int) -> "Vectors":
        """Return the coordinate-wise maxima of each group of `fanout` consecutive vectors."""
        n_dims = int(self.coordinates.max()) + 1
        group_keys = (
            offsets_to_segment_ids(self.offsets) // fanout * n_dims + self.coordinates
        )
        entries = np.sort(group_keys << VALUE_BITS | self.values)
        max_entries = entries[run_offsets(entries >> VALUE_BITS)[1:] - 1]
        nodes, coordinates = np.divmod(max_entries >> VALUE_BITS, n_dims)
        return Vectors(
            coordinates, max_entries & (2**VALUE_BITS - 1), run_offsets(nodes)
        )


class MaxTree:
    """Tree with the vectors in `levels[0]`, permuted by `order`, and their maxima in each level up."""

    def __init__(self, vectors: Vectors, fanout: int):
        self.fanout = fanout
        self.order = _order_by_similarity(vectors)
        self.levels = [vectors.take(self.order)]
        while self.levels[-1].size > fanout:
            self.levels.append(self.levels[-1].maxima(fanout))

    def children(self, parents: np.ndarray, level: int) -> np.ndarray:
        """Return the indices of the nodes at `level` that are children of `parents`."""
        child_nodes = (parents[:, None] * self.fanout + np.arange(self.fanout)).ravel()
        return child_nodes[child_nodes < self.levels[level].size]


class TopKSearch:
    """Tracks the top `k` documents for each item across batches of documents.

    `min_scores` holds a known lower bound on each item's kth-best score, which must be at least 1.
    `n_scored` counts the pairs that were not pruned.
    """

    def __init__(
        self, item_tree: MaxTree, n_coordinates: int, k: int, min_scores: np.ndarray
    ):
        self._items, self._k = item_tree, k
        self._columns = np.zeros((n_coordinates, DOCUMENT_FANOUT), np.int64)
        self._weakest = [min_scores[item_tree.order]]
        self._found: list[np.ndarray] = []
        self._n_unsettled = self.n_scored = 0
        self._raise_bars()

    def search(self, documents: Vectors, labels: np.ndarray) -> None:
        """Search a batch of documents. Ties go to the lexicographically smaller row of `labels`."""
        doc_tree = MaxTree(documents, DOCUMENT_FANOUT)
        root = np.zeros(1, np.int64)
        top_level = len(self._items.levels) - 1
        item_args = top_level, self._items.children(root, top_level)
        self._visit(
            doc_tree, labels[doc_tree.order], len(doc_tree.levels) - 1, root, *item_args
        )

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Return the item indices, scores and document labels of the top pairs so far, or None."""
        if not self._found:
            return None
        self._settle()
        (top_pairs,) = self._found
        return self._items.order[top_pairs[:, 0]], -top_pairs[:, 1], top_pairs[:, 2:]

    def _visit(
        self,
        doc_tree: MaxTree,
        labels: np.ndarray,
        doc_level: int,
        parent: np.ndarray,
        item_level: int,
        items: np.ndarray,
    ) -> None:
        """Recursively compare item nodes with the children of `parent` at `doc_level`."""
        doc_nodes = doc_tree.children(parent, doc_level)
        maxima = doc_tree.levels[doc_level].take(doc_nodes)
        dense_indices = maxima.coordinates, offsets_to_segment_ids(maxima.offsets)
        self._columns[dense_indices] = maxima.values
        bounds = self._bounds(item_level, items)
        # Descend the item tree one level ahead, so document leaves are compared with item leaves.
        while item_level >= max(doc_level, 1) and len(items):
            is_candidate = (bounds >= self._weakest[item_level][items, None]).any(
                axis=1
            )
            item_level -= 1
            items = self._items.children(items[is_candidate], item_level)
            bounds = self._bounds(item_level, items)
        self._columns[dense_indices] = 0

        if doc_level == 0:
            self.n_scored += len(items) * len(doc_nodes)
            rows, columns = np.nonzero(bounds >= self._weakest[0][items, None])
            self._offer(items[rows], bounds[rows, columns], labels[doc_nodes[columns]])
            return
        for child in np.argsort(-bounds[:, : len(doc_nodes)].sum(axis=0)):
            is_candidate = bounds[:, child] >= self._weakest[item_level][items]
            if is_candidate.any():
                self._visit(
                    doc_tree,
                    labels,
                    doc_level - 1,
                    doc_nodes[[child]],
                    item_level,
                    items[is_candidate],
                )

    def _bounds(self, level: int, item_nodes: np.ndarray) -> np.ndarray:
        """Return upper bounds on scores against the document nodes in `_columns`; exact at leaves."""
        maxima = self._items.levels[level].take(item_nodes)
        products = self._columns.take(maxima.coordinates, axis=0)
        products *= maxima.values[:, None]
        return np.add.reduceat(products, maxima.offsets[:-1])

    def _offer(self, items: np.ndarray, scores: np.ndarray, labels: np.ndarray) -> None:
        if len(items):
            self._found.append(np.column_stack([items, -scores, labels]))
            self._n_unsettled += len(items)
        if 8 * self._n_unsettled > self._k * len(self._items.order):
            self._settle()

    def _settle(self) -> None:
        """Keep each item's top `k` candidates and set its pruning threshold to the kth score."""
        candidates = np.concatenate(self._found)
        candidates = candidates[np.lexsort(candidates.T[::-1])]
        offsets = run_offsets(candidates[:, 0])
        ranks = (
            np.arange(1, len(candidates) + 1) - offsets[offsets_to_segment_ids(offsets)]
        )
        self._found, self._n_unsettled = [candidates[ranks <= self._k]], 0
        kth_best = candidates[ranks == self._k]
        self._weakest[0][kth_best[:, 0]] = -kth_best[:, 1]
        self._raise_bars()

    def _raise_bars(self) -> None:
        del self._weakest[1:]
        for child_level in self._items.levels[:-1]:
            group_starts = np.arange(0, child_level.size, self._items.fanout)
            self._weakest.append(np.minimum.reduceat(self._weakest[-1], group_starts))


def _order_by_similarity(vectors: Vectors) -> np.ndarray:
    """Return indices that sort vectors by presence of the most frequent coordinate, then the next, etc.

    For text, this groups by language first and then by length. It affects only performance.
    """
    frequencies = np.bincount(vectors.coordinates)
    most_frequent = np.argsort(frequencies)[-_ORDERING_COORDINATES:]
    bits = np.zeros(len(frequencies), np.int64)
    bits[most_frequent] = 1 << np.arange(len(most_frequent))
    return np.argsort(
        np.bitwise_or.reduceat(bits[vectors.coordinates], vectors.offsets[:-1])
    )
