"""Brute-force reference implementations of conversation repair and the prefix trie."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
_WHITESPACE = " \t\n\v\f\r"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_sorted_turns(rows: list[tuple], conv_ids=()) -> dict:
    """Group (turn, role, text) tuples by conversation, sorted by turn (nulls first), role and text."""
    chats = {conv_id: [] for conv_id in conv_ids}
    for conv_id, turn, role, text in rows:
        chats.setdefault(conv_id, []).append((turn, role or "", text or ""))
    for chat in chats.values():
        chat.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return chats


def find_violations(chat: list[tuple]) -> list[str | None]:
    seen, violations = set(), []
    for _, role, text in chat:
        last_char = text.rstrip(_WHITESPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(next((name for name in checks if checks[name]), None))
        seen.add((role, text))
    return violations


def find_min_cost_repair(chat: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cheapest (cost, audit, turns) by trying every edit on each prefix and keeping the best per last role."""

    def encode_roles(turns):
        return "".join(role[:1] or "?" for role, _ in turns)

    def prune(candidates):
        by_last_role = defaultdict(list)
        for repair in candidates:
            if re.fullmatch("s?(ua)*u?", encode_roles(repair[2])):
                by_last_role[encode_roles(repair[2][-1:])].append(repair)
        # If one audit string is a prefix of another, either may sort first once more edits are appended.
        return [
            min(cheapest, key=lambda repair: repair[1] + suffix)
            for repairs in by_last_role.values()
            for cheapest in [
                [repair for repair in repairs if repair[0] == min(repairs)[0]]
            ]
            for suffix in ("", "Z")
        ]

    def with_insertions(repairs):
        for _ in range(3):
            inserted = [
                (c + 3, a + "I", (*t, (role, "")))
                for c, a, t in repairs
                for role in ("user", "assistant")
            ]
            repairs = prune(repairs + inserted)
        return repairs

    repairs = with_insertions([(0, "", ())])
    for (_, role, text), violation in zip(chat, find_violations(chat)):
        candidates = [(cost + 4, audit + "D", turns) for cost, audit, turns in repairs]
        if violation in (None, "truncated"):
            for edit_cost, op, new_role in (
                (0, "K", role),
                (3, "R", "user"),
                (3, "R", "assistant"),
            ):
                candidates += [
                    (
                        c + edit_cost + 3 * bool(violation),
                        a + op,
                        (*t, (new_role, text)),
                    )
                    for c, a, t in repairs
                ]
        repairs = with_insertions(prune(candidates))
    return min(
        repair
        for repair in repairs
        if re.fullmatch("(s?(ua)+)?", encode_roles(repair[2]))
    )


def expected_repair_row(conv_id: int | None, chat: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, _, _ in chat if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(chat)
    )
    cost, audit, turns = find_min_cost_repair(chat)
    violation_counts = map(
        find_violations(chat).count, ("blank", "duplicate", "truncated")
    )
    return (
        conv_id,
        gaps,
        *violation_counts,
        invalid_transitions,
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in turns)),
    )


def expected_trie_rows(chats: dict) -> set[tuple]:
    """Return one expected row per trie node for conversations given as lists of (role, text)."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])

    def min_conv_id(node):
        return min(
            (conv_id for conv_id in members[node] if conv_id is not None), default=None
        )

    def build_row(node):
        subtree = [prefix for prefix in members if prefix[: len(node)] == node]
        leaf_count = sum(not children[prefix] for prefix in subtree)
        saved_chars = sum(
            (len(members[prefix]) - 1) * len(prefix[-1][1])
            for prefix in subtree
            if prefix
        )
        terminal_ids = sorted(
            key
            for key in members[node]
            if len(chats[key]) == len(node) and key is not None
        )
        parent_id = min_conv_id(node[:-1]) if node else None
        totals = len(members[node]), len(children[node]), leaf_count, saved_chars
        return (
            min_conv_id(node),
            len(node),
            parent_id,
            *totals,
            sha256(",".join(map(str, terminal_ids))),
        )

    return set(map(build_row, members))
