"""Main text extraction using a conditional random field (CRF) over a page's DOM tree.

Each node is labelled *frame* (an ancestor of the article), *content* or *noise*. Parent-child potentials depend on
the child's features, so evidence propagates in both directions: an article marks its anonymous ancestors as frames,
and a comment section marks the paragraphs inside it as noise even if they look like content.
Text is kept if its content probability is at least half the highest on its page. During decoding, each node's
keep-or-drop decision relative to its parent is rounded to 0 or 1, so uncertainty does not compound with nesting depth.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame

from linernotes.llm.adam import Adam
from linernotes.llm.batches import apply_batch_udf
from linernotes.llm.html_features import LAYOUT_FEATURES, Forest
from linernotes.llm.html_tree import NEW_BLOCK, join_runs, parse_page
from linernotes.llm.tables import bounded_sample, sanitize_text
from linernotes.llm.tree_crf import BEGIN, DROP, KEEP, edge_marginals

MAX_TRAINING_PAGES = 5000

_PAGES_PER_STEP, _STEPS, _RATE = 50, 400, 0.25
# Element names generalise across sites better than layouts do, so layout features get stronger L2 regularisation.
_LAYOUT_L2, _NAME_L2 = 1e-3, 1e-5


@dataclass(frozen=True)
class ContentModel:
    """A trained CRF. `names` maps the names seen in training to feature ids, and `weights` has five per feature.

    The first three weights score a node as framing the article, beginning it, and being content given that its parent
    is. The fourth is added to all three, so what is learned about a name in one role transfers to the others. The
    fifth scores how much the node's text looks like content.
    """

    names: dict[str, int]
    weights: np.ndarray

    def main_text(self, html: Column | str) -> Column:
        """Extract a page's content blocks in order, decoding character references and joining words with single spaces.

        Returns the empty string for a page that is null, empty or has no content. Malformed markup is accepted.
        Rows are processed independently and without truncation, so duplicate pages get the same result, other columns
        have no effect, and empty input produces empty output.
        """
        return apply_batch_udf(self._main_texts, "string", sanitize_text(html))

    def blocks(self, html: Column | str) -> Column:
        """Return a page's blocks, or their text runs, in order, each with its marginal probability of being content."""
        return apply_batch_udf(
            self._blocks,
            "array<struct<text string, content double>>",
            sanitize_text(html),
        )

    def _potentials(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the edge log-potentials and each node's local probability of being noise under a content parent.

        A node's text score is weighted by its share of the page's text, so that a large number of paragraphs cannot
        outweigh a name feature.
        """
        scores = np.add.reduceat(
            self.weights.take(forest.features, axis=1), forest.feature_starts, axis=1
        )
        (frame_score, begin_score, keep_logit), text_score = (
            scores[:3] + scores[3],
            scores[4],
        )
        keep_logit = keep_logit - np.log(forest.damping)
        keep = -np.logaddexp(0, -keep_logit)
        drop = -np.logaddexp(0, keep_logit)
        return np.stack(
            [
                frame_score * forest.damping,
                begin_score,
                keep + text_score * forest.shares,
                drop,
            ]
        ), np.exp(drop)

    def _gradient(self, forest: Forest, true_edges: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient. Each potential's derivative is its marginal minus its label."""
        potentials, drop_prob = self._potentials(forest)
        d_frame, d_begin, d_keep, d_drop = (
            edge_marginals(forest.parents, forest.levels, potentials) - true_edges
        )
        role_grads = [
            d_frame * forest.damping,
            d_begin,
            (d_keep + d_drop) * drop_prob - d_drop,
        ]
        feature_counts = np.diff(forest.feature_starts, append=len(forest.features))
        feature_grads = np.repeat(
            [*role_grads, sum(role_grads), d_keep * forest.shares],
            feature_counts,
            axis=1,
        )
        return np.stack(
            [
                np.bincount(forest.features, grad, self.weights.shape[1])
                for grad in feature_grads
            ]
        )

    def _marginals(self, pages: list[str]) -> tuple[Forest, np.ndarray]:
        forest = Forest([parse_page(page) for page in pages], self.names.get)
        return forest, edge_marginals(
            forest.parents, forest.levels, self._potentials(forest)[0]
        )

    def _blocks(self, pages: list[str]) -> list[list[tuple[str, float]]]:
        forest, marginals = self._marginals(pages)
        nodes = list(zip(forest.texts, (marginals[BEGIN] + marginals[KEEP]).tolist()))
        return [
            [node for node in nodes[root:end] if node[0]]
            for root, end in pairwise(forest.starts)
        ]

    def _main_texts(self, pages: list[str]) -> list[str]:
        forest, marginals = self._marginals(pages)
        content_prob = marginals[BEGIN].copy()
        inherits_parent = marginals[KEEP] >= marginals[DROP]
        texts = []
        for level in forest.levels[1:]:
            content_prob[level] += (
                content_prob[forest.parents[level]] * inherits_parent[level]
            )
        nodes = list(zip(forest.texts, forest.joints, content_prob.tolist()))
        for root, end in pairwise(forest.starts):
            runs = (
                [node for node in nodes[root:end] if node[0]]
                if marginals[:, root].sum() >= 0.5
                else []
            )
            threshold = max((prob for _, _, prob in runs), default=0) / 2
            texts.append(
                join_runs(
                    (text * (prob >= threshold), separator)
                    for text, separator, prob in runs
                )
            )
        return texts


def train_content_model(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ContentModel:
    """Train on at most `max_pages` distinct (html, main_text) rows, where `main_text` has one line per block.

    Null is treated as the empty string, and other columns are ignored. Empty input leaves all weights at zero.
    """
    rows = bounded_sample(
        labelled_pages.select(sanitize_text("html"), sanitize_text("main_text")),
        max_pages,
    ).collect()
    return fit_content_model(rows)


def fit_content_model(examples: Sequence[tuple[str, str]]) -> ContentModel:
    """Fit the model by maximising the conditional likelihood of the examples' node labels."""
    vocabulary = defaultdict(count(LAYOUT_FEATURES).__next__)
    chunks = (
        examples[start : start + _PAGES_PER_STEP]
        for start in range(0, len(examples), _PAGES_PER_STEP)
    )
    batches = [
        _build_labelled_forest(*zip(*chunk), vocabulary.__getitem__) for chunk in chunks
    ]
    model = ContentModel(
        dict(vocabulary), np.zeros((5, LAYOUT_FEATURES + len(vocabulary)), np.float32)
    )
    optimiser = Adam([model.weights], _RATE, _STEPS)
    decay = np.repeat([_LAYOUT_L2, _NAME_L2], [LAYOUT_FEATURES, len(vocabulary)])
    for step in range(_STEPS if batches else 0):
        optimiser.step(
            [
                model._gradient(*batches[step % len(batches)]) / _PAGES_PER_STEP
                + decay * model.weights
            ]
        )
    return model


def _build_labelled_forest(
    pages: Sequence[str],
    main_texts: Sequence[str],
    get_feature_id: Callable[[str], int | None],
) -> tuple[Forest, np.ndarray]:
    """Build a forest and its ground-truth edge labels.

    Content begins at the deepest container that holds all of the main text. Nodes with no main text are noise.
    """
    forest = Forest([parse_page(page) for page in pages], get_feature_id)
    is_main = []
    for main_text, start, end in zip(main_texts, forest.starts, forest.starts[1:]):
        target_lines = {"".join(line.split()) for line in main_text.splitlines()} - {""}
        is_main += _label_main_text_runs(
            forest.texts[start:end], forest.joints[start:end], target_lines
        )
    counts = forest.subtree_sums(np.array(is_main))
    is_root = forest.depths == 0
    has_all = (
        (counts > 0)
        & (counts == counts[forest.roots])
        & ~(is_root | forest.is_prose | forest.is_inline | is_main)
    )
    is_frame = np.bincount(forest.parents[has_all], minlength=len(counts)) > 0
    is_content = (counts > 0) & ~is_frame
    in_content = is_content[forest.parents] & ~is_root
    return forest, np.stack(
        [
            is_frame,
            is_content & ~in_content,
            is_content & in_content,
            ~is_content & in_content,
        ]
    )


def _label_main_text_runs(
    texts: Sequence[str], separators: Sequence[int], target_lines: set[str]
) -> list[bool]:
    """Flag the nodes whose text runs, concatenated within one block, match a target line, ignoring spaces."""
    blocks, main_nodes = [], set()
    for node, (text, separator) in enumerate(zip(texts, separators)):
        if text:
            blocks += [[]] if separator == NEW_BLOCK else []
            blocks[-1].append((node, text.replace(" ", "")))
    for block in blocks:
        block_text = "".join(text for _, text in block)
        for line in (
            [block_text]
            if block_text in target_lines
            else target_lines if len(block) > 1 else []
        ):
            offset, matched_nodes = 0, []
            for node, text in block:
                if line.startswith(text, offset):
                    offset += len(text)
                    matched_nodes.append(node)
            main_nodes.update(matched_nodes if offset == len(line) else [])
    return [node in main_nodes for node in range(len(texts))]
