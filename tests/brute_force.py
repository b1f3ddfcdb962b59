"""Brute-force reference implementations of the jobs in plain Python."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import regex

from linernotes.plans.feed.records import FIELDS, FLOAT_FIELDS, TEXT_FIELDS

TRIM_CHARS = "".join(map(chr, range(33)))

Edges = dict[tuple[int, int], int]


def normalize_name(name: str) -> str:
    unaccented = regex.sub(
        r"\p{M}",
        "",
        unicodedata.normalize("NFD", unicodedata.normalize("NFKC", name).lower()),
    )
    return "".join(
        regex.findall(
            r"[a-z0-9\p{Script=Hangul}]", unicodedata.normalize("NFC", unaccented)
        )
    )


def decode_line(line: str) -> tuple[str, dict | None]:
    """Return a line's parse status and, if it is a valid record, its fields."""
    if not line.strip(TRIM_CHARS):
        return "blank", None
    try:
        payload = json.loads(line, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        return "bad_json", None
    if not isinstance(payload, dict):
        return "bad_json", None
    try:
        return "record", {
            name: _cast_field(name, payload.get(field))
            for name, field in FIELDS.items()
        }
    except ValueError:
        return "bad_value", None


def _cast_field(name: str, value):
    if isinstance(value, list | dict):
        raise ValueError(value)
    text = json.dumps(value) if isinstance(value, bool) else value
    if name in TEXT_FIELDS or text is None:
        return text
    number = text.strip(TRIM_CHARS)
    if not number:
        return None
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", number):
        raise ValueError(value)
    if name in FLOAT_FIELDS:
        return float(number)
    if not -(2**31) - 1 < Decimal(number) < 2**31:
        raise ValueError(value)
    return int(Decimal(number))


def build_cooccurrence_edges(groups: list[list[int]]) -> Edges:
    return Counter(pair for group in groups for pair in permutations(group, 2))


def modularity(edges: Edges, community: dict[int, int]) -> float:
    total_weight = sum(edges.values())
    volumes = Counter()
    for (src, _), weight in edges.items():
        volumes[community[src]] += weight
    internal_weight = sum(
        weight
        for (src, dst), weight in edges.items()
        if community[src] == community[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def louvain_modularity(edges: Edges) -> float:
    """Return the modularity achieved by the sequential Louvain method (Blondel et al., 2008)."""
    total_weight = sum(edges.values())
    adjacency = defaultdict(dict)
    for (src, dst), weight in sorted(edges.items()):
        adjacency[src][dst] = weight
    strength = {node: sum(weights.values()) for node, weights in adjacency.items()}
    community = {node: node for node in strength}
    volume = dict(strength)
    moved = True
    while moved:
        moved = False
        for node, current in list(community.items()):
            weight_to = Counter({current: 0})
            for neighbor, weight in adjacency[node].items():
                weight_to[community[neighbor]] += weight * (neighbor != node)
            volume[current] -= strength[node]
            best = max(
                weight_to,
                key=lambda c: (
                    weight_to[c] * total_weight - volume[c] * strength[node],
                    c == current,
                ),
            )
            volume[best] += strength[node]
            community[node], moved = best, moved or best != current
    if len(set(community.values())) == len(community):
        return modularity(edges, community)
    community_edges = Counter()
    for (src, dst), weight in edges.items():
        community_edges[community[src], community[dst]] += weight
    return louvain_modularity(community_edges)
