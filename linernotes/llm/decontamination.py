"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the tokens selected by a fixed mask and skips the rest, which makes it tolerant of substitutions.
Benchmark items and documents are joined on their seeds, and each hit is verified against the surrounding tokens.

Tokens are lowercased runs of letters, marks and digits; each ideograph or kana is a separate token. An
*overlap* is 12 matching tokens in an aligned window of 16, which includes any 12 consecutive matches. A shorter item
is allowed one substitution for every two tokens beyond eight. An item with fewer than eight tokens must match
exactly, and uses a mask that selects all of its tokens.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.batches import encode_characters, apply_batch_udf, runs
from linernotes.llm.tables import (
    broadcast_if_small,
    content_hash,
    document_key,
    sanitize_text,
)
from linernotes.operators.relational import with_columns_evaluated_once, lookup
from linernotes.session import materialize, materialize_and_measure

WINDOW_TOKENS = 16
EXACT_TOKENS = 8
# A 1 selects a token. For any placement of substitutions in an overlap, at least one mask avoids them all.
SEED_MASKS = (
    "11110011",
    "1100101011",
    "1101010011",
    "110000011011",
    "110100000111",
    "1101010000101",
)

# A document's seed hits are grouped into passages that span at most this many seed positions.
_MAX_SEEDS_PER_PASSAGE = 64
# The Bloom filter of item seeds is capped at 32 MB. Saturating it only lets more false positives reach the join.
_FILTER_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 1 << 28
_FILTER_PROBES = 6
_UNSPACED_SCRIPT_FLAG = 1 << 24
_SEEDS_SCHEMA = "seeds array<long>, places array<int>"


class _TokenBatch(NamedTuple):
    """A batch of tokenized texts: token hashes, code point spans, text indices, and each text's first token index."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find overlaps between documents (doc_id, text) and benchmark items (item_id, text).

    Returns (doc_id, document_key, item_id, start, end) for each document-item alignment that has an overlap. The span,
    in code points, extends from the alignment's first overlap to its last. Texts are never truncated or shuffled.

    Null texts and texts without tokens never match. All other items are matched however short they are, so exclude
    bare answers such as "yes" from the benchmark. Null ids are reported as null, and duplicate rows in either
    table are reported once. Other columns are ignored. Empty input gives empty output.
    """
    passages, matches = _match_passages(docs, benchmark)
    matched_passages = lookup(passages, matches, "wording")
    alignments = matched_passages.groupBy(
        "doc_id", "document_key", "item_id", F.col("first") - F.col("shift")
    )
    start = F.min(F.get("starts", "from_place"))
    end = F.max(F.get("ends", "to_place"))
    spans = alignments.agg(start.alias("start"), end.alias("end"))
    return spans.select("doc_id", "document_key", "item_id", "start", "end")


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return doc_id, `contaminated`, the overlapping item count `n_items` and any first overlap per row of `docs`."""
    first_overlap = F.min(F.struct("start", "end", "item_id")).alias("first")
    per_item = (
        find_overlaps(docs, benchmark)
        .groupBy("document_key", "item_id")
        .agg(first_overlap)
    )
    per_document = per_item.groupBy("document_key").agg(
        F.count("*").alias("n_items"), F.min("first").alias("first")
    )
    joined = lookup(
        docs.select("doc_id", document_key().alias("document_key")),
        per_document,
        "document_key",
        "left",
    )
    return joined.select(
        "doc_id",
        F.isnotnull("first").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *(
            F.col("first")[name].alias(f"first_{name}")
            for name in ("item_id", "start", "end")
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the uncontaminated rows of `docs` unchanged, including duplicates. Avoids building document-item pairs."""
    passages, matches = _match_passages(docs, benchmark)
    contaminated = lookup(
        passages, matches.select("wording").distinct(), "wording", "left_semi"
    )
    contaminated_keys = contaminated.select("document_key").distinct()
    contaminated_keys, key_count = materialize_and_measure(
        contaminated_keys, "contaminated", F.count("*")
    )
    keyed_docs = docs.select(
        document_key().alias("document_key"), F.struct("*").alias("row")
    )
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys, key_count), "document_key", "left_anti"
    ).select("row.*")


def _match_passages(
    docs: DataFrame, benchmark: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate passages and the verified alignments for each distinct passage hash (`wording`).

    Passages with identical tokens are deduplicated before the join and verification. This avoids a join explosion
    when text shared by many documents matches many items generated from the same template.
    """
    item_seeds = apply_batch_udf(
        _extract_item_seeds,
        f"struct<tokens array<long>, {_SEEDS_SCHEMA}>",
        sanitize_text("text"),
    )
    items = benchmark.select("item_id", item_seeds.alias("item")).select(
        "item_id", "item.*", _unique_row_id("item_no")
    )
    lengths = F.collect_set(F.least(F.size("tokens"), F.lit(EXACT_TOKENS)))
    summary = F.array_prepend(
        lengths.cast("array<long>"), F.coalesce(F.sum(F.size("seeds")), F.lit(0))
    )
    items, (seed_count, *lengths) = materialize_and_measure(items, "items", summary)
    masks = [
        *SEED_MASKS,
        *("1" * length for length in sorted(lengths) if 0 < length < EXACT_TOKENS),
    ]
    seed_index = items.select("item_no", _explode_seeds()).toDF(
        "item_no", "seed", "item_place"
    )

    passage_schema = f"struct<first int, tokens array<long>, starts array<int>, ends array<int>, {_SEEDS_SCHEMA}>"
    find_candidates = partial(
        _find_candidate_passages,
        masks=masks,
        seed_filter=_build_bloom_filter(seed_index, seed_count),
    )
    candidates = apply_batch_udf(
        find_candidates, f"array<{passage_schema}>", sanitize_text("text")
    ).alias("found")
    scanned = docs.select("doc_id", document_key().alias("document_key"), candidates)
    passage_hash = content_hash("tokens", "places").alias("wording")
    passages = materialize(
        scanned.select("doc_id", "document_key", F.inline("found")).select(
            "*", passage_hash
        ),
        "passages",
    )
    distinct_passages = passages.select(
        "wording", "tokens", "seeds", "places"
    ).dropDuplicates(["wording"])
    distinct_passages = materialize(distinct_passages, "wordings")

    hits = distinct_passages.select("wording", _explode_seeds()).toDF(
        "wording", "seed", "place"
    )
    hits = hits.join(broadcast_if_small(seed_index, seed_count), "seed")
    alignments = hits.select(
        "wording", "item_no", (F.col("item_place") - F.col("place")).alias("shift")
    ).distinct()
    alignments = lookup(
        alignments, distinct_passages.select("wording", "tokens"), "wording"
    )
    alignments = lookup(
        alignments,
        items.select("item_no", "item_id", F.col("tokens").alias("item_tokens")),
        "item_no",
    )
    matches = _verify_alignments(alignments).select(
        "wording", "item_id", "shift", "from_place", "to_place"
    )
    return passages.drop("tokens", "seeds", "places"), matches


def _verify_alignments(alignments: DataFrame) -> DataFrame:
    """Filter to passage-item alignments with an overlap, and add the first and last overlapping token positions."""
    positions = F.sequence(F.lit(0), F.size("tokens") - 1)
    match_positions = F.filter(
        positions,
        lambda pos: F.get("tokens", pos) == F.get("item_tokens", pos + F.col("shift")),
    )
    window_size = F.least(F.size("item_tokens"), F.lit(WINDOW_TOKENS))
    min_matches = F.least(
        window_size, F.ceil((window_size + EXACT_TOKENS) / 2).cast("int")
    )
    spans = F.transform(
        "equal", lambda start, i: F.array(start, F.get("equal", i + min_matches - 1))
    )
    overlaps = F.filter(spans, lambda span: span[1] - span[0] < WINDOW_TOKENS)
    verified = with_columns_evaluated_once(
        with_columns_evaluated_once(alignments, equal=match_positions),
        overlaps=overlaps,
    ).filter(F.size("overlaps") > 0)
    return verified.withColumns(
        {
            "from_place": F.array_min("overlaps")[0],
            "to_place": F.array_max("overlaps")[1],
        }
    )


def _explode_seeds() -> Column:
    return F.inline(F.arrays_zip("seeds", "places"))


def _unique_row_id(name: str) -> Column:
    """Return a unique row id column. Its values are stable only after the rows are materialized."""
    return F.monotonically_increasing_id().alias(name)


def _build_bloom_filter(seed_index: DataFrame, seed_count: int) -> np.ndarray:
    """Build a Bloom filter of the seeds as an array of 64-bit words."""
    num_bits = min(_MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << seed_count.bit_length())
    low = F.col("seed").bitwiseAND(num_bits - 1)
    high = F.shiftright("seed", 32)
    probes = F.array(
        *(
            (low + probe * high).bitwiseAND(num_bits - 1)
            for probe in range(_FILTER_PROBES)
        )
    )
    bits = seed_index.select(F.explode(probes).alias("bit"))
    nonzero_words = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words


def _probe_bloom_filter(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that may be in the Bloom filter."""

    def is_set(bits: np.ndarray) -> np.ndarray:
        return (words.take((bits >> 6) & (len(words) - 1)) >> (bits & 63) & 1).astype(
            bool
        )

    positions = np.flatnonzero(is_set(seeds))
    for probe in range(1, _FILTER_PROBES):
        remaining = seeds[positions]
        positions = positions[is_set(remaining + probe * (remaining >> 32))]
    return positions


def _extract_item_seeds(texts: list[str]) -> list[tuple]:
    tokens = _tokenize(texts)
    seeds, positions = _compute_seeds(tokens, SEED_MASKS)
    seed_offsets = np.searchsorted(positions, tokens.firsts)
    items = []
    for token_start, token_end, seed_start, seed_end in zip(
        tokens.firsts, tokens.firsts[1:], seed_offsets, seed_offsets[1:]
    ):
        item_hashes = tokens.hashes[token_start:token_end]
        if 0 < len(item_hashes) < EXACT_TOKENS:
            items.append(
                (
                    item_hashes,
                    *_masked_hashes(item_hashes, ["1" * len(item_hashes)]),
                    np.zeros(1, np.int32),
                )
            )
        else:
            items.append(
                (
                    item_hashes,
                    seeds[seed_start:seed_end],
                    (positions[seed_start:seed_end] - token_start).astype(np.int32),
                )
            )
    return items


def _find_candidate_passages(
    texts: list[str], masks: Sequence[str], seed_filter: np.ndarray
) -> list[list[tuple]]:
    """Group each text's seeds that pass the Bloom filter into passages, with a context window on both sides."""
    tokens = _tokenize(texts)
    seeds, positions = _compute_seeds(tokens, masks, seed_filter)
    text_indices = tokens.texts[positions]
    bucket_starts = (
        positions - (positions - tokens.firsts[text_indices]) % _MAX_SEEDS_PER_PASSAGE
    )
    boundaries = [*np.flatnonzero(np.diff(bucket_starts, prepend=-1)), len(positions)]
    passages = [[] for _ in texts]
    for seed_start, seed_end in zip(boundaries, boundaries[1:]):
        token_start, token_end = tokens.firsts[
            text_indices[seed_start] : text_indices[seed_start] + 2
        ]
        window = slice(
            max(token_start, positions[seed_start] - WINDOW_TOKENS),
            min(token_end, positions[seed_end - 1] + WINDOW_TOKENS),
        )
        context = tokens.hashes[window], tokens.starts[window], tokens.ends[window]
        hits = seeds[seed_start:seed_end], (
            positions[seed_start:seed_end] - window.start
        ).astype(np.int32)
        passages[text_indices[seed_start]].append(
            (int(window.start - token_start), *context, *hits)
        )
    return passages


def _compute_seeds(
    tokens: _TokenBatch, masks: Sequence[str], seed_filter: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the seeds that lie within a single text and pass the optional filter, with their ascending positions."""
    valid_seeds, valid_positions = [], []
    for mask, seeds in zip(masks, _masked_hashes(tokens.hashes, masks)):
        positions = (
            np.arange(len(seeds))
            if seed_filter is None
            else _probe_bloom_filter(seeds, seed_filter)
        )
        positions = positions[
            tokens.texts[positions] == tokens.texts[positions + len(mask) - 1]
        ]
        valid_seeds.append(seeds[positions])
        valid_positions.append(positions)
    order = np.argsort(np.concatenate(valid_positions), kind="stable")
    return np.concatenate(valid_seeds)[order], np.concatenate(valid_positions)[order]


def _masked_hashes(hashes: np.ndarray, masks: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield one array per mask, containing its seed at every token position."""
    slots = [hashes]
    while len(slots) < max(mask.count("1") for mask in masks):
        slots.append(_splitmix64(slots[-1]))
    for mask in masks:
        seeds = np.full(max(len(hashes) - len(mask) + 1, 0), int(mask, 2), np.int64)
        for slot, offset in zip(
            slots, (offset for offset, bit in enumerate(mask) if bit == "1")
        ):
            seeds += slot[offset : offset + len(seeds)]
        yield seeds


def _tokenize(texts: list[str]) -> _TokenBatch:
    codes = encode_characters(f" {' '.join(texts)} ", _token_code)
    is_token_char = codes > 0
    is_joinable = is_token_char & (codes < _UNSPACED_SCRIPT_FLAG)
    is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
    starts, ends = np.flatnonzero(is_boundary & is_token_char[1:]), np.flatnonzero(
        is_boundary & is_token_char[:-1]
    )
    hashes = _hash_tokens(codes[is_token_char], ends - starts)

    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    first_token_indices = np.searchsorted(starts, text_offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(first_token_indices))
    starts, ends = (
        (positions - text_offsets[text_indices]).astype(np.int32)
        for positions in (starts, ends)
    )
    return _TokenBatch(hashes, starts, ends, text_indices, first_token_indices)


def _hash_tokens(char_codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each token by summing its (position, character) hashes. A token may span several processing chunks."""
    token_starts = np.cumsum(lengths) - lengths
    hashes = np.zeros(len(lengths), np.int64)
    for chunk in runs(len(char_codes)):
        token_slice = slice(
            np.searchsorted(token_starts, chunk.start, side="right") - 1,
            np.searchsorted(token_starts, chunk.stop),
        )
        boundaries = token_starts[token_slice].clip(chunk.start)
        char_positions = np.arange(chunk.start, chunk.stop) - np.repeat(
            token_starts[token_slice], np.diff(boundaries, append=chunk.stop)
        )
        hashes[token_slice] += np.add.reduceat(
            _splitmix64(char_positions << 32 | char_codes[chunk]),
            boundaries - chunk.start,
        )
    return hashes


def _token_code(character: str) -> int:
    """Return 0 for a separator, otherwise the lowercase code point, flagged if its script is written without spaces."""
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    is_unspaced = unicodedata.name(character, "").startswith(
        ("CJK", "HIRAGANA", "KATAKANA")
    )
    return ord(character.lower()[0]) + is_unspaced * _UNSPACED_SCRIPT_FLAG


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each value."""
    bits = values.view(np.uint64)
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> np.uint64(31)).view(np.int64)
