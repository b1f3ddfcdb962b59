"""Per-shard proximity graph over unit vectors, with robust pruning and range search (Subramanya et al., 2019)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_NODES_AT_ONCE = 64
_QUERIES_AT_ONCE = 512
_PAIRS_AT_ONCE = 4096
# Gathering the vectors of one pair costs as much as computing this many entries of a matrix product.
_GATHER_COST = 16
# Larger than any distance, so penalised candidates are selected only after all others.
_SECOND_CHOICE_PENALTY = np.float32(4)


def robust_prune(vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Return the row indices of up to `degree` neighbours per vector, padded with -1.

    Each step selects the nearest candidate and prunes those that are `alpha` times closer to it than to the vector.
    Candidates that are closer by a smaller factor are deferred, so that even dense clusters get outgoing edges.
    """
    distances = np.maximum(1 - vectors @ vectors.T, 0)
    neighbours = np.full((len(vectors), degree), -1)
    for start in range(0, len(vectors), _NODES_AT_ONCE):
        batch_distances = distances[start : start + _NODES_AT_ONCE]
        rows = np.arange(len(batch_distances))
        queue = batch_distances.copy()
        penalised = batch_distances + _SECOND_CHOICE_PENALTY
        prune_threshold = batch_distances / np.float32(alpha**2)
        queue[rows, start + rows] = np.inf
        for slot in range(degree):
            selected = queue.argmin(axis=1)
            neighbours[start + rows, slot] = np.where(
                np.isfinite(queue[rows, selected]), selected, -1
            )
            selected_distances = distances[selected]
            np.maximum(
                queue, penalised * (selected_distances <= batch_distances), out=queue
            )
            queue[selected_distances <= prune_threshold] = np.inf
            queue[rows, selected] = np.inf
    return neighbours


class SearchGraph:
    """An undirected search graph over vectors, built from (src, dst) edges between their row indices."""

    def __init__(
        self, vectors: np.ndarray, src: np.ndarray, dst: np.ndarray, fan_out: int
    ):
        self._vectors, num_nodes = vectors, len(vectors)
        self.medoid = int((vectors @ vectors.mean(axis=0)).argmax())
        nodes = np.arange(num_nodes)
        edges, positions = np.unique(
            np.r_[src, dst, nodes] * num_nodes + np.r_[dst, src, nodes],
            return_index=True,
        )
        src, self._dst = np.divmod(
            edges[np.lexsort((positions, edges // num_nodes))], num_nodes
        )
        self._firsts = np.searchsorted(src, nodes)
        # Beam search follows a node's outgoing edges, plus as many incoming edges as fit within `fan_out`.
        slots = np.arange(len(src)) - self._firsts[src]
        self._table = np.repeat(nodes[:, None], fan_out, axis=1)
        self._table[src[slots < fan_out], slots[slots < fan_out]] = self._dst[
            slots < fan_out
        ]

    def within(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        min_cosine: float,
        beam_width: int,
    ) -> Iterator[tuple]:
        """Yield (batch slice, query rows in the batch, vector rows) for the pairs found with at least `min_cosine`.

        A greedy beam search from the medoid and the query's row in `entry_points` finds its neighbourhood. Range
        expansion then checks all neighbours of every matching vector until it finds no new matches.
        """
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            vector_rows, query_rows = self._expand(
                queries[batch],
                self._walk(queries[batch], entry_points[batch], beam_width),
                min_cosine,
            )
            yield batch, query_rows, vector_rows

    def _walk(
        self, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> np.ndarray:
        """Return each query's `beam_width` nearest visited vectors, searching until all of them are expanded."""
        visited = np.zeros((len(queries), len(self._vectors)), bool)
        beam = np.full((len(queries), beam_width), self.medoid)
        scores = np.full((len(queries), beam_width), -np.inf, "f4")
        unexpanded = np.zeros(beam.shape, bool)
        active = np.arange(len(queries))
        candidates = np.c_[beam[:, 0], entry_points]
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            cosines = np.where(
                is_new,
                (self._vectors[candidates] @ queries[active, :, None])[..., 0],
                -np.inf,
            )
            top_k = np.argsort(-np.c_[scores[active], cosines], axis=1, kind="stable")[
                :, :beam_width
            ]
            for current, new in (
                (beam, candidates),
                (scores, cosines),
                (unexpanded, is_new),
            ):
                current[active] = np.take_along_axis(
                    np.c_[current[active], new], top_k, axis=1
                )
            active = active[unexpanded[active].any(axis=1)]
            next_slot = unexpanded[active].argmax(axis=1)
            unexpanded[active, next_slot] = False
            candidates = self._table[beam[active, next_slot]]
        return beam

    def _expand(
        self, queries: np.ndarray, beam: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, ...]:
        in_range, visited, frontier = np.zeros(
            (3, len(self._vectors), len(queries)), bool
        )
        frontier[beam, np.arange(len(queries))[:, None]] = True
        while frontier.any():
            visited |= frontier
            vector_rows, query_rows = np.nonzero(frontier)
            in_range[vector_rows, query_rows] = (
                pair_cosines(self._vectors, vector_rows, queries, query_rows)
                >= min_cosine
            )
            # Bit-pack eight queries per byte so that a single pass over the edges handles all of them.
            reached = np.bitwise_or.reduceat(
                np.packbits(in_range & frontier, axis=1)[self._dst], self._firsts
            )
            frontier = (
                np.unpackbits(reached, axis=1, count=len(queries)).view(bool) & ~visited
            )
        return np.nonzero(in_range)


def pair_cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the dot products of the given row pairs, in the precision of the input arrays."""
    if len(left_rows) * _GATHER_COST > len(left) * len(right):
        return (left @ right.T)[left_rows, right_rows]
    cosines = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(left_rows), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        cosines[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    return cosines
