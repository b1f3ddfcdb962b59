"""Name and layout features for the DOM nodes of a batch of pages, stored as a single forest."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from linernotes.llm.html_tree import (
    INLINE_TAGS,
    NEW_BLOCK,
    TEXT,
    Node,
    parse_attributes,
    is_hidden,
)

# Feature ids below this value are layout features; the rest are name features.
LAYOUT_FEATURES = 2048

_NAMING_ATTRIBUTES = ("id", "class", "role", "itemprop", "aria-label")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Elements that hold prose, as opposed to containers.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd figcaption".split()
)
# Caps the combined weight of nested elements that wrap the same text at this many elements.
_MAX_WRAPPER_COUNT = 4
_RATIO_BIN_EDGES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.95)


class Forest:
    """The nodes of several pages in flat arrays. Page `i` spans the indices from `starts[i]` to `starts[i + 1]`.

    Node `i`'s `features` begin at `feature_starts[i]`, and `shares[i]` is the fraction of page text in its subtree.
    `levels` groups node indices by depth. `get_feature_id` maps a name to its feature id, or None if it is unknown.
    `damping` is below 1 for deeply nested wrappers and is already applied to `shares`.
    """

    def __init__(
        self, pages: Sequence[list[Node]], get_feature_id: Callable[[str], int | None]
    ):
        page_sizes = [len(nodes) for nodes in pages]
        parents, depths, tags, attributes, self.texts, link_chars, self.joints = zip(
            *chain.from_iterable(pages)
        )
        self.starts = np.cumsum([0, *page_sizes])
        self.roots = np.repeat(self.starts[:-1], page_sizes)
        self.parents = self.roots + np.maximum(parents, 0)
        self.depths = np.array(depths)
        self.levels = np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )
        self._lengths = np.fromiter(map(len, self.texts), int, len(self.texts))
        self.damping = np.minimum(_MAX_WRAPPER_COUNT / self._nest_sizes(), 1)
        self.shares = self._of_page(self.subtree_sums(self._lengths)) * self.damping

        # An inline element that wraps block elements is treated as a regular container.
        is_block = np.fromiter(
            (tag != TEXT and tag not in INLINE_TAGS for tag in tags), bool, len(tags)
        )
        self.is_inline = (self.subtree_sums(is_block) == 0) & (self._lengths == 0)
        kind_ids: dict[tuple[str, str, bool], int] = {}
        elements = zip(tags, attributes, self.is_inline.tolist())
        kinds = np.array(
            [kind_ids.setdefault(element, len(kind_ids)) for element in elements]
        )
        name_ids = [
            list(filter(None, map(get_feature_id, _extract_name_features(*element))))
            for element in kind_ids
        ]
        self.is_prose = np.array([tag in _PROSE_TAGS for tag, *_ in kind_ids])[kinds]
        layout_ids = self._layout_features(
            np.array([tag for tag, *_ in kind_ids], object), kinds, np.array(link_chars)
        )
        feature_counts = (
            np.array([len(features) for features in name_ids])[kinds]
            + layout_ids.shape[1]
        )
        self.feature_starts = np.cumsum(feature_counts) - feature_counts
        self.features = np.full(feature_counts.sum(), -1)
        self.features[self.feature_starts[:, None] + np.arange(layout_ids.shape[1])] = (
            layout_ids
        )
        self.features[self.features < 0] = list(
            chain.from_iterable(map(name_ids.__getitem__, kinds.tolist()))
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in reversed(self.levels[1:]):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def _nest_sizes(self) -> np.ndarray:
        """Count, for each node, the nodes that span exactly the same text.

        Relies on document order, in which an only child immediately follows its parent.
        """
        child_counts = np.bincount(
            self.parents[self.depths > 0], minlength=len(self.parents)
        )
        group_ids = np.cumsum((self.depths == 0) | (child_counts[self.parents] > 1))
        return np.bincount(group_ids)[group_ids]

    def _chain_lengths(self, continues_parent: np.ndarray) -> np.ndarray:
        """Return the chain length for each node that continues its parent's text, as unclosed elements do."""
        heads = np.where(
            continues_parent, self.parents, np.arange(len(continues_parent))
        )
        while not np.array_equal(next_heads := heads[heads], heads):
            heads = next_heads
        return (
            np.bincount(heads, continues_parent)[heads]
            * continues_parent
            * (self.depths > 0)
        )

    def _of_page(self, sums: np.ndarray) -> np.ndarray:
        return sums / np.maximum(sums[self.roots], 1)

    def _layout_features(
        self, tags: np.ndarray, kinds: np.ndarray, link_chars: np.ndarray
    ) -> np.ndarray:
        """Return one column of feature ids per metric, crossed with node role: text, prose, container or fragment."""
        num_nodes, lengths = len(kinds), self._lengths
        is_text = (tags == TEXT)[kinds]
        is_title = (tags == "h1")[kinds]
        is_prose = self.is_prose
        total_chars = self.subtree_sums(lengths)
        non_link_chars = self.subtree_sums(lengths - link_chars)

        # A container's density is based on the non-link text that it holds directly or in its own paragraphs.
        blocks = self.parents
        while (is_inline := self.is_inline[blocks]).any():
            blocks = np.where(is_inline, blocks[blocks], blocks)
        containers = np.where(is_prose[blocks], blocks[blocks], blocks)
        density = np.bincount(containers, lengths - link_chars, num_nodes)
        density /= np.maximum(
            np.repeat(
                np.maximum.reduceat(density, self.starts[:-1]), np.diff(self.starts)
            ),
            1,
        )

        def encode_position(mask: np.ndarray) -> np.ndarray:
            """Encode position relative to the page's masked nodes: 0 none, 1 self, 2 ancestor, 3 before, 4 after."""
            counts = self.subtree_sums(mask)
            prior = np.cumsum(mask) - mask
            return np.select(
                [counts[self.roots] == 0, mask, counts > 0, prior == prior[self.roots]],
                [0, 1, 2, 3],
                4,
            )

        title_pos = encode_position(is_title)
        densest_pos = encode_position(density == 1)
        article_pos = encode_position(((tags == "article") | (tags == "main"))[kinds])
        has_densest = self.subtree_sums(density == 1) > 0
        proximity = np.select(
            [has_densest, density[self.parents] == 1, has_densest[self.parents]],
            [0, 1, 2],
            3,
        )
        title_counts = self.subtree_sums(is_title)
        opens_block = is_text & (np.array(self.joints) == NEW_BLOCK)
        _, group_ids, group_sizes = np.unique(
            self.parents * len(tags) + kinds, return_inverse=True, return_counts=True
        )
        metrics = (
            np.digitize(total_chars, (15, 40, 100, 300, 1000)),
            np.digitize(
                1 - non_link_chars / np.maximum(total_chars, 1), _RATIO_BIN_EDGES
            ),
            np.digitize(self._of_page(non_link_chars), _RATIO_BIN_EDGES),
            np.digitize(density, _RATIO_BIN_EDGES),
            np.digitize(self.subtree_sums(opens_block), (2, 3, 6)),
            np.digitize(group_sizes[group_ids], (2, 3)),
            title_pos + 5 * (np.bincount(self.parents, is_title, num_nodes) > 0),
            densest_pos,
            article_pos,
            5 * title_pos + densest_pos,
            5 * proximity + densest_pos,
            5 * proximity + title_pos,
            5 * proximity + article_pos,
            2 * np.minimum(title_counts[self.roots], 2).astype(int)
            + (title_counts > 0)
            + 6 * proximity,
            np.digitize(self.subtree_sums(opens_block & is_prose[blocks]), (1, 2, 4))
            + 4 * proximity,
            np.digitize(
                self._chain_lengths(
                    (kinds == kinds[self.parents]) & (density[self.parents] > 0)
                ),
                (1, 2, 4, 8),
            ),
        )
        # Position is uninformative for a span of a few words, so block fragments are scored by name features only.
        text_nodes = np.flatnonzero(is_text)
        is_fragment = self.is_inline | self.is_inline[self.parents]
        is_fragment[text_nodes] |= ~(
            opens_block[text_nodes] & np.roll(opens_block[text_nodes], -1)
        )
        role = np.select([is_fragment, is_text, is_prose], [3, 0, 1], 2)
        values = (np.where(is_fragment, is_text, value) for value in metrics)
        return np.stack(
            [(i * 4 + role) * 32 + value for i, value in enumerate(values)], axis=1
        )


def _extract_name_features(tag: str, attributes: str, is_inline: bool) -> list[str]:
    """Return the tag and the whole-word tokens of the element's naming attributes.

    Inline elements get separate features because a name such as "tag" is a much weaker signal within a sentence.
    """
    values = parse_attributes(attributes)
    words = {
        word.lower()
        for name in _NAMING_ATTRIBUTES
        for word in _NAME_WORD.findall(values.get(name, ""))
    }
    names = {"inline " * is_inline + name for name in (f"<{tag}>", *words)}
    return sorted(names | {"[hidden]"} if is_hidden(attributes) else names)
