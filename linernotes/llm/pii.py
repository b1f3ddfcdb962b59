"""Detect and redact personally identifiable information (PII).

Regex patterns detect the unambiguous cases. A character-level BiLSTM-CRF also runs on every text to catch what they
miss: obfuscated email addresses, local phone formats, numbers labelled as a card or account, and credentials.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.batches import apply_batch_udf
from linernotes.llm.pii_examples import (
    collect_annotated_examples,
    build_synthetic_examples,
)
from linernotes.llm.pii_patterns import find_pattern_spans
from linernotes.llm.span_tagger import Span, SpanTagger, fit_tagger
from linernotes.llm.tables import sanitize_text

# Every value of a synthetic kind matches its pattern. These filter out the few false positives that the tagger
# produces over billions of words.
_PLAUSIBILITY_PATTERNS = {
    "contact": r"(?i)\w(@| ?[(\[]at[)\]] ?)\w",
    # A single trailing check digit indicates an ISBN.
    "number": r"\d.*(?<!-[\dX])$",
    "secret": r"\d|[a-z][A-Z]|[A-Z]{20}",
}


def train_pii_tagger(
    docs: DataFrame, annotated_docs: DataFrame | None = None, seed: int = 0
) -> SpanTagger:
    """Train a tagger on synthetic PII injected into a bounded sample of `docs`.

    A bounded sample of `annotated_docs` is included if given. The synthetic kinds are `contact`, `number` and
    `secret`. If `docs` is empty, random words are used instead.
    """
    examples = build_synthetic_examples(docs, seed=seed)
    return fit_tagger(
        (
            examples
            if annotated_docs is None
            else examples + collect_annotated_examples(annotated_docs)
        ),
        seed=seed,
    )


def detect_pii_spans(text: Column | str, tagger: SpanTagger) -> Column:
    """Return the (kind, start, end, by_pattern) PII spans in a text, sorted by start. Offsets are in code points.

    Pattern spans are always kept and sort first on ties. A tagger span is added unless a pattern span contains it.
    Null and empty texts have no spans.

    Each text is processed independently and in full, whatever its length, so duplicates get identical results and
    other columns have no effect. Empty input produces empty output.
    """
    return_type = "array<struct<kind string, start int, end int, by_pattern boolean>>"
    return apply_batch_udf(
        partial(_detect_spans, tagger=tagger), return_type, sanitize_text(text)
    )


def redact_pii(
    docs: DataFrame, tagger: SpanTagger, kinds: Collection[str] | None = None
) -> DataFrame:
    """Replace each span that `detect_pii_spans` finds in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share one placeholder. If `kinds` is given, only spans of those kinds are redacted.

    All rows are preserved, including duplicates, and no shuffle is needed. Null texts, texts without spans and all
    other columns are unchanged, except that `n_chars`, if present, is recomputed for redacted texts.
    """
    redacted_text = apply_batch_udf(
        partial(_redact, tagger=tagger, kinds=kinds), "string", sanitize_text("text")
    )
    with_redactions = docs.select(
        F.struct("*").alias("row"), redacted_text.alias("changed")
    )
    row = F.col("row").withField("text", F.coalesce("changed", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("changed").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return with_redactions.select(row.alias("row")).select("row.*")


def _detect_spans(
    texts: list[str], tagger: SpanTagger, kinds: Collection[str] | None = None
) -> list[list[tuple]]:
    def filter_by_kind(spans: list[Span]) -> list[Span]:
        return [span for span in spans if kinds is None or span.kind in kinds]

    return [
        _merge_spans(
            filter_by_kind(find_pattern_spans(text)),
            [
                span
                for span in filter_by_kind(tagger_spans)
                if _is_plausible(span, text)
            ],
        )
        for text, tagger_spans in zip(texts, tagger.find(texts))
    ]


def _is_plausible(span: Span, text: str) -> bool:
    return bool(
        re.search(
            _PLAUSIBILITY_PATTERNS.get(span.kind, ""), text[span.start : span.end]
        )
    )


def _merge_spans(pattern_spans: list[Span], tagger_spans: list[Span]) -> list[tuple]:
    candidates = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in tagger_spans
    ]
    merged, max_end = [], 0
    for kind, start, end, by_pattern in sorted(candidates, key=lambda span: span[1]):
        if by_pattern or end > max_end:
            merged.append((kind, start, end, by_pattern))
            max_end = max(max_end, end)
    return merged


def _redact(
    texts: list[str], tagger: SpanTagger, kinds: Collection[str] | None
) -> list[str | None]:
    """Redact a batch of texts, returning None for unchanged ones to avoid serializing them back to the JVM."""
    redacted = []
    for text, spans in zip(texts, _detect_spans(texts, tagger, kinds)):
        parts, offset = [], 0
        for kind, start, end, _ in spans:
            if start >= offset:
                parts += [text[offset:start], f"[{kind.upper()}]"]
            offset = max(offset, end)
        redacted.append("".join(parts) + text[offset:] if spans else None)
    return redacted
