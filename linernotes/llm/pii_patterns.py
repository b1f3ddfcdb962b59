"""Detect unambiguous PII with regular expressions and checksums. Every scan runs in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from linernotes.llm.span_tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind is only an optimization: it avoids retrying the match at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers, sorted by start, then kind.

    Matches of one kind are leftmost-longest and non-overlapping, but different kinds may overlap. A match that
    fails validation is discarded entirely: IP octets must be at most 255, card numbers need 12 to 19 digits and a
    valid Luhn checksum, and phone numbers need 9 to 15 digits.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by scanning outward from each @, since almost any word could start an address."""
    prev_end = 0
    for match in _AT_DOMAIN.finditer(text):
        min_start = max(prev_end, text.rfind("@", 0, match.start()))
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < match.start():
            prev_end = match.end()
            yield Span("email", start, match.end())


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]
