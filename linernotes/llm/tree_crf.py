"""Exact content marginals for a forest of DOM trees, computed by sum-product message passing.

Each node is labelled content, noise, or frame: a wrapper around exactly one child, whose siblings are noise. All
descendants of a noise node are noise. This leaves four parent-child edge types with their own potentials.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Edge types: frame to frame, frame to content, content to content, and content to noise.
NARROW, BEGIN, KEEP, DROP = range(4)


def edge_marginals(
    parents: np.ndarray, levels: Sequence[np.ndarray], potentials: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each edge type for every node's parent edge.

    Both the result and the log-space `potentials` are indexed by (edge type, node). `levels` lists the nodes at each
    depth, which are processed as one batch. Each root has a virtual frame as its parent, which may remain empty.
    """
    frame_scores = np.full(len(parents), -np.inf)
    content_scores = np.zeros(len(parents))
    messages = potentials.astype(float)
    for depth, level in reversed(list(enumerate(levels))):
        messages[NARROW, level] += frame_scores[level]
        messages[BEGIN : KEEP + 1, level] += content_scores[level]
        if depth:
            narrow, begin, keep, drop = messages[:, level]
            np.logaddexp.at(frame_scores, parents[level], np.logaddexp(narrow, begin))
            np.add.at(content_scores, parents[level], np.logaddexp(keep, drop))

    marginals = np.zeros(messages.shape)
    roots = levels[0]
    frame_edges = slice(NARROW, BEGIN + 1)
    content_edges = slice(KEEP, DROP + 1)
    log_normalizers = np.logaddexp(np.logaddexp(*messages[frame_edges, roots]), 0)
    marginals[frame_edges, roots] = np.exp(
        messages[frame_edges, roots] - log_normalizers
    )
    for level in levels[1:]:
        narrow, begin, keep, _ = marginals[:, parents[level]]
        marginals[frame_edges, level] = narrow * np.exp(
            messages[frame_edges, level] - frame_scores[parents[level]]
        )
        content_messages = messages[content_edges, level]
        marginals[content_edges, level] = (begin + keep) * np.exp(
            content_messages - np.logaddexp(*content_messages)
        )
    return marginals
