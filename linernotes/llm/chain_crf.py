"""Linear-chain conditional random field (CRF) over precomputed emission scores. Tag 0 is the outside (O) tag."""

from __future__ import annotations

from functools import reduce

import numpy as np


def compute_nll_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the gradients of the negative log-likelihood of (time, sequence) `tags` using forward-backward.

    Returns the gradients with respect to the (time, tag, sequence) scores and the (from, to) transitions.
    """
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
    exp_trans = np.exp(transitions, dtype=float)
    alpha, beta = exp_scores.copy(), exp_scores.copy()
    for step in range(1, len(exp_scores)):
        alpha[step] *= exp_trans.T @ (alpha[step - 1] / alpha[step - 1].sum(axis=0))
        beta[-1 - step] *= exp_trans @ (beta[-step] / beta[-step].sum(axis=0))
    pair_normalizers = (alpha[:-1] * (exp_trans @ beta[1:])).sum(axis=1, keepdims=True)
    expected_transitions = exp_trans * (
        (alpha[:-1] / pair_normalizers) @ beta[1:].swapaxes(1, 2)
    ).sum(axis=0)
    alpha[:-1] *= exp_trans @ beta[1:]
    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        scores.dtype
    )
    score_grads = alpha / alpha.sum(axis=1, keepdims=True) - one_hot
    return score_grads.astype(scores.dtype), expected_transitions - (
        one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)
    ).sum(axis=0)


def find_span_candidates(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is false where the best path is guaranteed to have tag 0, which is nearly every position.

    A run of span tags can only be on the best path if an upper bound on its gain over tag 0 covers the cost of the
    cheapest exit transition. The bound uses an entry transition for the first position and in-span transitions for
    the rest. `scores` has shape (time, tag), or (time, tag, window) for consecutive windows.
    """
    outside_transition = transitions[0, 0]

    def compute_max_gains(incoming: np.ndarray) -> np.ndarray:
        best_scores = reduce(
            np.maximum,
            (
                scores[:, tag] + delta
                for tag, delta in enumerate(incoming - outside_transition, 1)
            ),
        )
        return (best_scores - scores[:, 0]).T.ravel()

    prefix_sums = np.cumsum(
        compute_max_gains(transitions[1:, 1:].max(axis=0)), dtype=float
    )
    max_run_gain = np.maximum.accumulate(prefix_sums[::-1])[::-1]
    max_run_gain += np.maximum.accumulate(
        np.subtract(
            compute_max_gains(transitions[0, 1:]), prefix_sums, out=prefix_sums
        ),
        out=prefix_sums,
    )
    return max_run_gain >= outside_transition - transitions[1:, 0].max()


def decode_best_path(
    scores: np.ndarray, transitions: np.ndarray, length: int | None = None
) -> np.ndarray:
    """Decode the exact highest-scoring tags for one sequence, using tag 0 as the start and end state.

    `scores` has shape (time, tag), or (time, tag, window) for consecutive windows. Only the first `length`
    positions are decoded.
    """
    candidate_mask = find_span_candidates(scores, transitions)[:length]
    tags = np.zeros(len(candidate_mask), np.uint8)
    for start, end in np.flatnonzero(
        np.diff(candidate_mask, prepend=False, append=False)
    ).reshape(-1, 2):
        windows, steps = np.divmod(np.arange(start, end), len(scores))
        tags[start:end] = viterbi(np.atleast_3d(scores)[steps, :, windows], transitions)
    return tags


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Run full Viterbi decoding, without the pruning that `decode_best_path` applies."""
    trellis = scores.astype(float)
    trellis[0] += transitions[0]
    for step in range(1, len(trellis)):
        trellis[step] += (trellis[step - 1] + transitions.T).max(axis=1)
    path = [0]
    for path_scores in trellis[::-1]:
        path.append((path_scores + transitions[:, path[-1]]).argmax())
    return path[:0:-1]
