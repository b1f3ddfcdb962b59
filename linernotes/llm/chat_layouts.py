"""Normalize JSON chat records with different layouts into a common schema: a list of (role, text) turns.

A record's *fingerprint* is a hash of its nested field paths, such as `messages[].role`. It selects one of the
declared layouts, so supporting a new dataset only requires a new declaration.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import cycle
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.batches import apply_batch_udf
from linernotes.llm.tables import sanitize_text

TURNS_SCHEMA = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Turn:
    """Extracts one turn with a fixed role, joining the non-empty values at `paths` with blank lines.

    The first path is required unless the turn is `optional`. An optional turn is skipped if no path has a value.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def needs(self) -> list[str]:
        return [] if self.optional else [self.paths[0]]

    def uses(self) -> list[str]:
        return list(self.paths)

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        if not self.optional or any(
            _get_path_values(record, path) for path in self.paths
        ):
            yield self.role, "\n\n".join(
                filter(None, (_get_path_text(record, path) for path in self.paths))
            )


@dataclass(frozen=True)
class MessageList:
    """Extracts one turn per element of the list at `path`. The `role` and `text` paths are relative to the element."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def needs(self) -> list[str]:
        return [f"{self.path}.{self.role}", f"{self.path}.{self.text}"]

    def uses(self) -> list[str]:
        return self.needs()

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        for message in _get_path_values(record, self.path):
            role = _get_path_text(message, self.role)
            yield self.role_names.get(role, role), _get_path_text(message, self.text)


@dataclass(frozen=True)
class ExchangeList:
    """Extracts the given `turns` from each element of the list at `path`."""

    path: str
    turns: tuple[Turn, ...]

    def needs(self) -> list[str]:
        return [f"{self.path}.{path}" for turn in self.turns for path in turn.needs()]

    def uses(self) -> list[str]:
        return [f"{self.path}.{path}" for turn in self.turns for path in turn.uses()]

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        return (
            message
            for item in _get_path_values(record, self.path)
            for turn in self.turns
            for message in turn.read(item)
        )


@dataclass(frozen=True)
class PairList:
    """Extracts alternating user and assistant turns from each list of texts in the optional list at `path`."""

    path: str

    def needs(self) -> list[str]:
        return []

    def uses(self) -> list[str]:
        return [f"{self.path}[]"]

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        for pair in _get_path_values(record, self.path):
            for role, text in zip(
                cycle(("user", "assistant")), pair if isinstance(pair, list) else []
            ):
                yield role, _get_path_text({"text": text}, "text")


Layouts = Mapping[str, Sequence[Turn | MessageList | ExchangeList | PairList]]

_SYSTEM_TURN = Turn("system", ("system", "system_prompt"), optional=True)
# Suffix appended to the path of an empty list.
_EMPTY_LIST_MARKER = "[empty]"


def _build_exchange(prompt_path: str, response_path: str) -> tuple[Turn, Turn]:
    return Turn("user", (prompt_path, "context", "input")), Turn(
        "assistant", (response_path,)
    )


def _build_exchange_with_history(
    prompt_path: str, response_path: str
) -> tuple[Turn | PairList, ...]:
    return (
        _SYSTEM_TURN,
        PairList("history[]"),
        *_build_exchange(prompt_path, response_path),
    )


_PROMPT_AND_RESPONSE = _build_exchange("prompt", "response")

LAYOUTS: Layouts = {
    "messages": (_SYSTEM_TURN, MessageList("messages[]", "role", "content")),
    "speakers": (
        _SYSTEM_TURN,
        MessageList(
            "conversations[]", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "parts": (
        _SYSTEM_TURN,
        MessageList("contents[]", "role", "parts[].text", {"model": "assistant"}),
    ),
    "instruction": _build_exchange_with_history("instruction", "output"),
    "context": _build_exchange_with_history("instruction", "response"),
    "completion": _build_exchange_with_history("prompt", "completion"),
    "response": _build_exchange_with_history("prompt", "response"),
    "history": (
        _SYSTEM_TURN,
        ExchangeList("history[]", _PROMPT_AND_RESPONSE),
        *_PROMPT_AND_RESPONSE,
    ),
    "question": _build_exchange_with_history("question", "answer"),
}


def normalize_chat(record: Column | str, layouts: Layouts = LAYOUTS) -> Column:
    """Parse a JSON record into a struct of (fingerprint, layout, turns, unused).

    Among the layouts whose required paths are present, the one matching the most paths is selected, with ties
    broken by declaration order. Extra fields, field order and list lengths do not affect the choice. A null role or
    text becomes an empty string, a list of text parts is concatenated, and other non-string values are serialized
    as JSON. A record that matches no layout keeps its fingerprint and has null turns; null or invalid JSON also
    has a null fingerprint. An empty message list produces no turns. `unused` lists the paths containing text that
    the layout did not extract, so no text is dropped silently.

    Rows are processed independently and in full: duplicates produce identical results, other columns are ignored,
    and empty input produces empty output.
    """
    return_type = f"struct<fingerprint string, layout string, turns {TURNS_SCHEMA}, unused array<string>>"
    return apply_batch_udf(
        partial(_convert_records, layouts=layouts), return_type, sanitize_text(record)
    )


def collect_conversation_turns(conversations_df: DataFrame) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) rows into (conv_id, turns), sorted by turn (nulls last), role and text.

    A null role or text becomes an empty string, and duplicate rows are kept as separate turns. Each conversation is
    collected into a single array because it forms one training example.
    """
    turn = F.struct(
        F.isnull("turn"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    turns = F.transform(
        F.sort_array(F.collect_list(turn)), lambda row: F.struct(row.role, row.text)
    )
    return conversations_df.groupBy("conv_id").agg(
        turns.cast(TURNS_SCHEMA).alias("turns")
    )


def profile_layouts(
    records_df: DataFrame, column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Summarize each fingerprint: its `layout` (if any), count of `records`, an `example` and all `unused` paths."""
    chats_df = records_df.select(
        normalize_chat(column, layouts).alias("chat"), F.col(column).alias("record")
    )
    by_fingerprint = chats_df.groupBy("chat.fingerprint", "chat.layout")
    unused_paths = F.array_sort(
        F.array_distinct(F.flatten(F.collect_set("chat.unused")))
    ).alias("unused")
    return by_fingerprint.agg(
        F.count("*").alias("records"), F.min("record").alias("example"), unused_paths
    )


def _convert_records(lines: list[str], layouts: Layouts) -> list[tuple]:
    layout_cache, results = {}, []
    for line in lines:
        try:
            record = json.loads(line)
            fields = list(_flatten_fields(record, ""))
        except (ValueError, RecursionError):
            results.append((None, None, None, None))
            continue
        paths = {path for path, _ in fields}
        fingerprint = hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[
            :16
        ]
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = _select_layout(paths, layouts)
        layout_name, ignored_paths = layout_cache[fingerprint]
        unused_paths = {
            path
            for path, value in fields
            if path in ignored_paths and isinstance(value, str) and value
        }
        turns = layout_name and [
            turn for rule in layouts[layout_name] for turn in rule.read(record)
        ]
        results.append(
            (
                fingerprint,
                layout_name,
                turns,
                sorted(map(_sanitize_surrogates, unused_paths)),
            )
        )
    return results


def _select_layout(paths: set[str], layouts: Layouts) -> tuple[str | None, set[str]]:
    """Return the name of the best-matching layout (or None) and the subset of `paths` it does not read."""
    empty_list_prefixes = tuple(
        f"{path.removesuffix(_EMPTY_LIST_MARKER)}[]"
        for path in paths
        if path.endswith(_EMPTY_LIST_MARKER)
    )
    required_paths = {
        name: {path for rule in rules for path in rule.needs()}
        for name, rules in layouts.items()
    }
    candidates = (
        name
        for name in required_paths
        if all(
            path.startswith(empty_list_prefixes)
            for path in required_paths[name] - paths
        )
    )
    name = max(
        candidates, key=lambda name: len(required_paths[name] & paths), default=None
    )
    used_prefixes = tuple(
        path + separator
        for rule in layouts.get(name, ())
        for path in rule.uses()
        for separator in ".["
    )
    return name, {path for path in paths if not f"{path}.".startswith(used_prefixes)}


def _flatten_fields(value: Any, path: str) -> Iterator[tuple[str, Any]]:
    yield path, value
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _flatten_fields(child, f"{path}.{name}" if path else name)
    elif value == []:
        yield path + _EMPTY_LIST_MARKER, None
    elif isinstance(value, list):
        for child in value:
            yield from _flatten_fields(child, f"{path}[]")


def _get_path_values(record: Any, path: str) -> list:
    """Return the non-null values at `path`."""
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return [value for value in values if value is not None]


def _get_path_text(record: Any, path: str) -> str:
    return _sanitize_surrogates("".join(map(_as_text, _get_path_values(record, path))))


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON can represent but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()


def _as_text(value: Any) -> str:
    if isinstance(value, list) and all(
        isinstance(part, dict) and isinstance(part.get("text"), str) for part in value
    ):
        return "".join(part["text"] for part in value)
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
