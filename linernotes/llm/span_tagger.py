"""Span tagging for texts of any length with a character-level BiLSTM-CRF (Huang, Xu and Yu, 2015).

The network processes a text in overlapping windows. Each character takes its emission scores from the window in
which it has context on both sides. Viterbi decoding then runs over the whole text, so spans can cross windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linernotes.llm.adam import Adam
from linernotes.llm.batches import encode_characters
from linernotes.llm.chain_crf import (
    decode_best_path,
    find_span_candidates,
    compute_nll_gradients,
)
from linernotes.llm.lstm import BiLstm

# The margin keeps the keyword that precedes a long key in context up to the end of that key.
STRIDE, MARGIN = 504, 56
TRAINING_WINDOW = 96

_EMBEDDING_WIDTH, _HIDDEN = 5, 14
_WINDOWS_AT_ONCE, _WINDOWS_PER_STEP = 768, 48
_RATE, _MAX_GRADIENT_NORM = 0.02, 5.0
# ASCII characters map to their own symbols, except that all digits share one. Others map to their character class.
_PAD_CHAR = "\0"
_LETTER, _CAPITAL, _SIGN, _SYMBOLS = range(128, 132)


class Span(NamedTuple):
    """A labelled span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class SpanTagger:
    """BIO tagger. Tag 0 is outside; each of the `kinds` has an odd begin tag, followed by its inside tag."""

    kinds: tuple[str, ...]
    network: BiLstm
    transitions: np.ndarray

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans found in each text. Texts are tagged independently and never truncated."""
        n_windows = np.array([len(text) // STRIDE + 1 for text in texts])
        offsets = np.cumsum(n_windows) - n_windows
        padding = _PAD_CHAR * MARGIN
        padded = (
            f"{padding}{text.ljust(count * STRIDE, _PAD_CHAR)}{padding}"
            for text, count in zip(texts, n_windows)
        )
        windows = sliding_window_view(
            _encode_symbols("".join(padded)), STRIDE + 2 * MARGIN
        )
        starts = STRIDE * np.arange(n_windows.sum()) + 2 * MARGIN * np.repeat(
            np.arange(len(texts)), n_windows
        )
        scores = np.empty((STRIDE, len(self.transitions), len(starts)), np.float32)
        for batch in np.array_split(
            np.arange(len(starts)), 1 + len(starts) // _WINDOWS_AT_ONCE
        ):
            scores[:, :, batch[0] : batch[-1] + 1] = self.network.scores(
                windows[starts[batch]].T, margin=MARGIN
            )

        spans_by_text = [[] for _ in texts]
        for idx in np.flatnonzero(
            np.logical_or.reduceat(
                find_span_candidates(scores, self.transitions), offsets * STRIDE
            )
        ):
            text_scores = scores[:, :, offsets[idx] : offsets[idx] + n_windows[idx]]
            spans_by_text[idx] = self._spans(
                decode_best_path(text_scores, self.transitions, len(texts[idx]))
            )
        return spans_by_text

    def _spans(self, tags: np.ndarray) -> list[Span]:
        kind_ids = (tags + 1) // 2
        bounds = [
            *np.flatnonzero(
                (np.diff(kind_ids, prepend=0) != 0) | (tags % 2 == 1)
            ).tolist(),
            len(tags),
        ]
        return [
            Span(self.kinds[kind_ids[start] - 1], start, end)
            for start, end in zip(bounds, bounds[1:])
            if kind_ids[start]
        ]


def fit_tagger(
    examples: Sequence[Example], steps: int = 1200, seed: int = 0
) -> SpanTagger:
    """Jointly train the network and CRF transitions by maximizing the likelihood of the examples' tags."""
    rng = np.random.default_rng(seed)
    kinds = tuple(sorted({span.kind for example in examples for span in example.spans}))
    if not kinds:
        raise ValueError("no example has a span to learn from")
    symbols, tags = (
        np.stack(arrays, axis=1)
        for arrays in zip(*_generate_training_windows(examples, kinds, rng))
    )
    n_tags = 1 + 2 * len(kinds)
    network = BiLstm.initial(_SYMBOLS, _EMBEDDING_WIDTH, _HIDDEN, n_tags, rng)
    transitions = np.zeros((n_tags, n_tags), np.float32)
    optimizer = Adam(
        [*network.parameters, transitions], _RATE * np.array([2, 0.5, 3, 3, 3]), steps
    )
    for _ in range(steps):
        batch = rng.integers(symbols.shape[1], size=_WINDOWS_PER_STEP)
        tape = []
        scores = network.scores(symbols[:, batch], tape)
        score_grads, transition_grads = compute_nll_gradients(
            scores, transitions, tags[:, batch]
        )
        gradients = [
            *network.gradients(symbols[:, batch], tape, score_grads),
            transition_grads,
        ]
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        optimizer.step(
            [
                gradient / max(_WINDOWS_PER_STEP, norm / _MAX_GRADIENT_NORM)
                for gradient in gradients
            ]
        )
    return SpanTagger(kinds, network, transitions)


def _generate_training_windows(
    examples: Iterable[Example], kinds: Sequence[str], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (symbols, tags) for windows with 50% overlap.

    Windows that split a span are skipped, so the model is not trained on partial spans.
    """
    for text, spans in examples:
        left_pad = int(rng.integers(max(TRAINING_WINDOW - len(text), 0) + 1))
        symbols = _encode_symbols(
            _PAD_CHAR * left_pad + text + _PAD_CHAR * (TRAINING_WINDOW + 1)
        )
        tags = np.zeros(len(symbols), np.uint8)
        for kind, start, end in spans:
            tags[left_pad + start : left_pad + end] = 2 + 2 * kinds.index(kind)
            tags[left_pad + start] -= 1
        is_inside_tag = (tags > 0) & (tags % 2 == 0)
        for start in range(
            0, max(left_pad + len(text) - TRAINING_WINDOW // 2, 1), TRAINING_WINDOW // 2
        ):
            end = start + TRAINING_WINDOW
            if not (is_inside_tag[start] or is_inside_tag[end]):
                yield symbols[start:end], tags[start:end]


def _encode_symbols(text: str) -> np.ndarray:
    return encode_characters(text, _char_to_symbol, np.uint8)


def _char_to_symbol(character: str) -> int:
    if character.isdigit():
        return ord("0")
    if character.isspace():
        return ord(" ")
    if character.isascii():
        return ord(character)
    return (
        _CAPITAL if character.isupper() else _LETTER if character.isalpha() else _SIGN
    )
