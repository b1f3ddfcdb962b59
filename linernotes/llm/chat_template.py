"""Serialize chat turns to a single training text with a loss mask, and parse them back.

    <|im_start|>user
    Hello<|im_end|>

To prevent special token injection, an extra backslash is inserted after any `<` that is followed by zero or more
backslashes and a `|`.
"""

from __future__ import annotations

import re
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column

from linernotes.llm.batches import apply_row_udf
from linernotes.llm.chat_layouts import TURNS_SCHEMA

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_CONTROL = re.compile(r"<(?=\\*\|)")
_ESCAPED_CONTROL = re.compile(r"<\\(?=\\*\|)")


def format_chat(turns: Column, loss_roles: tuple[str, ...] = ("assistant",)) -> Column:
    """Format an array of (role, text) turns as a (text, loss_spans) struct.

    Spans are code point offsets covering exactly the text of turns in `loss_roles`. Roles are percent-encoded.
    A null turn, role or text is treated as empty. An empty array returns empty text, and a null array returns null.
    Turns are never truncated or deduplicated.
    """
    return_type = "struct<text string, loss_spans array<struct<start int, end int>>>"
    return apply_row_udf(partial(_format, loss_roles=loss_roles), return_type, turns)


def parse_chat(formatted: Column) -> Column:
    """Parse the output of `format_chat` into its `turns` and the unescaped `loss_text` covered by the loss mask."""
    return apply_row_udf(
        _parse, f"struct<turns {TURNS_SCHEMA}, loss_text string>", formatted
    )


def _format(turns: list[dict] | None, loss_roles: tuple[str, ...]) -> tuple | None:
    if turns is None:
        return None
    parts, spans, offset = [], [], 0
    for turn in turns:
        role, text = (((turn or {}).get(field) or "") for field in ("role", "text"))
        header = f"{TURN_START}{quote(role)}\n"
        body = _CONTROL.sub(r"<\\", text)
        if role in loss_roles:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts += [header, body, TURN_END]
        offset += len(header) + len(body) + len(TURN_END)
    return "".join(parts), spans


def _parse(formatted: dict | None) -> tuple | None:
    if formatted is None:
        return None
    text = formatted["text"]
    raw_turns = (
        turn.removeprefix(TURN_START).partition("\n")
        for turn in text.split(TURN_END)[:-1]
    )
    turns = [(unquote(role), _unescape(body)) for role, _, body in raw_turns]
    return turns, "".join(
        _unescape(text[span["start"] : span["end"]]) for span in formatted["loss_spans"]
    )


def _unescape(text: str) -> str:
    return _ESCAPED_CONTROL.sub("<", text)
