"""Union-find construction of the part of a prefix trie covered by one block of sorted paths.

A path is a conversation chunk, encoded as its concatenated turn digests and rooted at the node identified by `anchor`.
Each block also includes the preceding and following path, with `own` set to false. These boundary paths show which
nodes extend into other blocks. For those nodes, the block emits partial counts that can be summed across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash

DIGEST_BYTES = 16
_NO_SHARED_PREFIX = -1


@dataclass(slots=True)
class _Component:
    """A union-find component: paths `first` through `last` and their shared, not yet finalized node at `depth`."""

    first: int
    last: int
    depth: int
    conv_id: int | None
    n_children: int
    n_leaves: int
    saved_tokens: int
    ended: list[int | None]
    children: list[dict] = field(default_factory=list)

    @property
    def n_convs(self) -> int:
        return self.last - self.first + 1

    def absorb(self, other: _Component) -> None:
        self.first, self.last = min(self.first, other.first), max(self.last, other.last)
        self.conv_id = min(self.conv_id, other.conv_id, key=_nulls_last_key)
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.ended += other.ended
        self.children += other.children


def contributions(block: list[dict]) -> Iterator[dict]:
    """Yield each path's contribution to its anchor node: child and leaf counts (0 or 1) and shared prefix tokens."""
    paths, prefix_lengths = _get_paths_and_prefix_lengths(block)
    for path, shared_with_prev, shared_with_next in zip(
        paths, prefix_lengths, prefix_lengths[1:]
    ):
        yield {
            "conv_id": path["conv_id"],
            "chunk_no": path["chunk_no"],
            "children": int(shared_with_prev <= 0),
            "leaves": int(_is_leaf(path, shared_with_next)),
            "saved": sum(path["tokens"][: max(shared_with_prev, 0)]),
        }


def forest(block: list[dict], chunk_turns: int) -> list[dict]:
    """Build the block's trie nodes. Partial nodes get a `key`, which their children reference as `parent_key`.

    Adjacent paths are merged in descending order of common prefix length. When two components merge, all of their
    deeper nodes are complete, and the merged component represents the node at which they branch.
    """
    (paths, prefix_lengths), nodes = _get_paths_and_prefix_lengths(block), []
    parents = list(range(len(paths)))
    components = [
        _Component(
            first=idx,
            last=idx,
            depth=len(path["tokens"]),
            conv_id=path["conv_id"],
            n_children=path["children"],
            n_leaves=path["leaves"] + _is_leaf(path, prefix_lengths[idx + 1]),
            saved_tokens=path["saved"],
            ended=[] if path["goes_on"] else [path["conv_id"]],
        )
        for idx, path in enumerate(paths)
    ]

    def find(idx: int) -> int:
        while parents[idx] != idx:
            parents[idx] = idx = parents[parents[idx]]
        return idx

    def finalize_node(component: _Component) -> None:
        path = paths[component.first]
        depth = component.depth
        starts_in_block = prefix_lengths[component.first] < depth
        is_complete = (
            starts_in_block
            and prefix_lengths[component.last + 1] < depth
            and 0 < depth < chunk_turns
        )
        key = None if is_complete else _node_key(path, depth, chunk_turns)
        for child in component.children:
            child["parent_key"], child["parent_conv_id"] = key, component.conv_id
        if depth:
            component.saved_tokens += (component.n_convs - starts_in_block) * path[
                "tokens"
            ][depth - 1]
        elif path["chunk_no"]:
            # The anchor node of a later chunk is counted with the preceding chunks.
            return
        nodes.append(
            {
                "key": key,
                "conv_id": component.conv_id,
                "depth": path["chunk_no"] * chunk_turns + depth,
                "n_convs": component.n_convs,
                "n_children": component.n_children,
                "n_leaves": component.n_leaves,
                "saved_tokens": component.saved_tokens,
                "ended": sorted(component.ended, key=_nulls_last_key),
            }
        )
        component.n_children, component.ended, component.children = (
            int(starts_in_block),
            [],
            nodes[-1:],
        )

    def finalize_nodes_below(component: _Component, depth: int) -> None:
        while component.depth > depth:
            finalize_node(component)
            component.depth -= 1

    edges = [
        idx for idx in range(1, len(paths)) if prefix_lengths[idx] != _NO_SHARED_PREFIX
    ]
    for idx in sorted(edges, key=lambda idx: -prefix_lengths[idx]):
        smaller, larger = sorted(
            (find(idx - 1), find(idx)), key=lambda root: components[root].n_convs
        )
        for root in (smaller, larger):
            finalize_nodes_below(components[root], prefix_lengths[idx])
        components[larger].absorb(components[smaller])
        parents[smaller] = larger
    for idx, parent in enumerate(parents):
        if idx == parent:
            finalize_nodes_below(components[parent], _NO_SHARED_PREFIX)
    return nodes


def _get_paths_and_prefix_lengths(block: list[dict]) -> tuple[list[dict], list[int]]:
    """Return the block's own paths and the common prefix length, in turns, of each with its predecessor.

    One extra entry holds the common prefix length of the last path and its successor.
    """
    padded = [None] * block[0]["own"] + block + [None] * block[-1]["own"]
    return padded[1:-1], list(map(_common_prefix_length, padded, padded[1:]))


def _common_prefix_length(one: dict | None, other: dict | None) -> int:
    if one is None or other is None or one["anchor"] != other["anchor"]:
        return _NO_SHARED_PREFIX
    n_bytes = min(len(one["path"]), len(other["path"]))
    diff_bits = int.from_bytes(one["path"][:n_bytes], "big") ^ int.from_bytes(
        other["path"][:n_bytes], "big"
    )
    return (8 * n_bytes - diff_bits.bit_length()) // (8 * DIGEST_BYTES)


def _is_leaf(path: dict, shared_with_next: int) -> bool:
    """Return whether the path ends at a leaf.

    Duplicates and extensions of a path sort directly after it, so only the last of identical conversations can count.
    """
    return not path["goes_on"] and shared_with_next < len(path["tokens"])


def _node_key(path: dict, depth: int, chunk_turns: int) -> str:
    if 0 < depth < chunk_turns:
        return xxhash.xxh128_hexdigest(
            path["anchor"].encode() + path["path"][: depth * DIGEST_BYTES]
        )
    return path["next_anchor"] if depth else path["anchor"]


def _nulls_last_key(conv_id: int | None) -> tuple:
    return conv_id is None, conv_id
