"""Exact deduplication by progressive filtering: compare by length, then by prefix, then by SHA-256.

A text that is the only member of its group at any stage has no duplicate and skips the later stages, so only texts
that share a length and prefix with another are fully hashed. All stages use built-in DataFrame functions and
pre-aggregate group counts before shuffling. Candidate groups are broadcast so that filtering never shuffles the texts.

Texts are compared byte for byte, without truncation. Null is treated as the empty string. Extra columns may have any
name, and empty input produces empty output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.tables import broadcast_if_small
from linernotes.operators.relational import last_per_key, lookup
from linernotes.session import materialize, materialize_and_measure

PREFIX_BYTES = 256
# Maximum row count of the broadcast Bloom filter of candidate groups. Each row holds an index and a 64-bit word.
MAX_FILTER_WORDS = 1 << 22
_FILTER_BITS_PER_GROUP = 5


def group_exact_duplicates(
    docs: DataFrame,
    *extra_cols: Column,
    length: Column | None = None,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `extra_cols` for each row of `docs` (doc_id, text).

    `keep_id` is the largest id among identical texts, with null ids ordered first. Rows with the same id and text
    each count towards `group_size` and get the same result. If a stored column depends only on the text, such as its
    size, pass it as `length` so that the first stage does not need to read the text.
    """
    flagged = _flag_duplicate_candidates(
        docs, F.struct(*extra_cols or [F.lit(0)]), length, prefix_bytes
    )
    digest = F.when(F.col("survives"), _full_hash()).alias("digest")
    digests = materialize(flagged.select("doc_id", "row", digest), "digests")
    candidates = digests.filter(F.isnotnull("digest"))
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = broadcast_if_small(
        *materialize_and_measure(
            groups.filter("group_size > 1"), "copies", F.count("*")
        )
    )
    all_docs = lookup(candidates, groups, "digest", "left").unionByName(
        digests.filter(F.isnull("digest")), True
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return all_docs.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        *(["row.*"] if extra_cols else []),
    )


def drop_exact_duplicates(
    docs: DataFrame, length: Column | None = None, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return one unmodified row per distinct text, keeping the largest id. Only duplicate candidates are shuffled."""
    flagged = _flag_duplicate_candidates(docs, F.struct("*"), length, prefix_bytes)
    candidates = flagged.filter("survives").select(
        _full_hash().alias("digest"), "doc_id", "row"
    )
    deduplicated = last_per_key(candidates, ["digest"], F.struct("doc_id"))
    return (
        flagged.filter(~F.col("survives"))
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _flag_duplicate_candidates(
    docs: DataFrame, payload: Column, length: Column | None, prefix_bytes: int
) -> DataFrame:
    """Return `doc_id`, `content` and `row`, with `survives` set on rows that pass the length and prefix filters."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    length = F.length(content) if length is None else F.coalesce(length, F.lit(0))
    texts = docs.select(
        "doc_id", content.alias("content"), length.alias("length"), payload.alias("row")
    )
    texts = texts.withColumn("survives", F.lit(True))
    for group_key in (
        F.xxhash64("length"),
        F.xxhash64("length", F.substring("content", 1, prefix_bytes)),
    ):
        texts = _rule_out_singletons(
            texts.withColumn("group", F.when(F.col("survives"), group_key))
        )
    return texts


def _rule_out_singletons(texts: DataFrame) -> DataFrame:
    """Set `survives` to false for single-row groups. A Bloom filter false positive only costs an extra hash."""
    shared_keys = (
        texts.filter("survives")
        .groupBy("group")
        .count()
        .filter("count > 1")
        .select("group")
    )
    shared_keys, num_keys = materialize_and_measure(shared_keys, "groups", F.count("*"))
    word_index = F.shiftrightunsigned("group", 6 * _FILTER_BITS_PER_GROUP) % min(
        num_keys + 1, MAX_FILTER_WORDS
    )
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(group, {6 * i}) & 63))")
        for i in range(_FILTER_BITS_PER_GROUP)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = shared_keys.groupBy(word_index.alias("word_no")).agg(
        F.bit_or(mask).alias("word")
    )
    probed = texts.withColumn("word_no", word_index).join(
        F.broadcast(bloom_filter), "word_no", "left"
    )
    is_candidate = F.coalesce(F.col("word").bitwiseAND(mask) == mask, F.lit(False))
    return probed.withColumn("survives", is_candidate).drop("group", "word_no", "word")


def _full_hash() -> Column:
    return F.unhex(F.sha2("content", 256))
