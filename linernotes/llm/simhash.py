"""Near-duplicate document detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints differ in at most r bits if and only if some value lies within r/2 bits of both. Each distinct
fingerprint therefore emits its Hamming ball of half the radius, and a shuffle on those variants co-locates all
near-duplicate pairs.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.llm.batches import apply_row_udf
from linernotes.llm.components import label_components
from linernotes.llm.tables import document_key, sanitize_text
from linernotes.operators.ordering import bigint_array
from linernotes.operators.relational import lookup
from linernotes.session import materialize, shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
# Long texts are tokenized in chunks that end on a word boundary.
_WORD_CHUNK_PATTERN = re.compile(rb".{1,100000}\S*", re.DOTALL)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint as a long: the bits set in over half of its word shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle is counted. A text
    with fewer than `shingle_words` words forms a single shingle. Null texts and texts without words hash to 0.
    """
    return apply_row_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words),
        "long",
        sanitize_text(text).cast("binary"),
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return enough verified (src, dst) edges between distinct `fingerprint` values to connect all near-duplicates.

    Regardless of data skew, the number of fingerprints per variant is bounded by the size of the Hamming ball (65
    for a distance of 2). All of them are within `max_distance` of any fingerprint at most `max_distance // 2` bits
    from the variant, so each is paired with the smallest such fingerprint instead of with all the others.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6; beyond that, a ball has over 600,000 variants"
        )
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    # Repartition before the explode: the input is small and the output large, so the scan yields too few partitions.
    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    exploded = repartitioned.select(
        "fingerprint",
        F.explode(bigint_array(_bit_flip_masks(outer_radius))).alias("flip"),
    )
    variants = exploded.select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")
    )
    inner_fingerprint = F.when(
        _hamming_distance("fingerprint", "variant") <= inner_radius,
        F.col("fingerprint"),
    )
    candidates = variants.select(
        F.min(inner_fingerprint).over(Window.partitionBy("variant")), "fingerprint"
    ).toDF("src", "dst")
    pairs = candidates.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst"), F.least("src", "dst")
    )
    # Partition by src to co-locate a fingerprint's edges for the connected components step.
    return (
        pairs.toDF("src", "dst")
        .repartition("src")
        .distinct()
        .filter(_hamming_distance("src", "dst") <= max_distance)
    )


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each (doc_id, text) row to a near-duplicate group.

    Returns `doc_id`, `document_key`, `fingerprint`, `root` and `component_id`. The last two are the smallest
    fingerprint and `doc_id` reachable in steps of at most `max_distance` bits.

    Null and empty texts form one group with fingerprint 0. Duplicate rows are preserved, and rows that share only
    an id are separate documents. Rows with a null id are linked as usual, but `component_id` is null only if all ids
    in the group are null. Texts are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    columns = [
        "doc_id",
        document_key().alias("document_key"),
        simhash("text", shingle_words).alias("fingerprint"),
    ]
    hashed = materialize(docs.select(*columns), "fingerprints")
    nodes = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes"
    )
    groups = label_components(
        nodes.withColumnRenamed("fingerprint", "node"),
        find_near_duplicate_edges(nodes, max_distance),
    )
    return lookup(
        hashed,
        groups.select(F.col("node").alias("fingerprint"), "root", "component_id"),
        "fingerprint",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `group_by_simhash` group: the one with the smallest id, nulls last.

    Ties are broken by a hash of the text. All columns pass through unchanged.
    """
    groups = group_by_simhash(docs, shingle_words, max_distance)
    canonical_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "document_key"))[
        "document_key"
    ]
    canonical_keys_df = (
        groups.groupBy("root").agg(canonical_key.alias("key")).select("key")
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    # Duplicates are reduced map-side before the only shuffle of the texts, and the join reuses that partitioning.
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys_df, "key", "left_semi")
        .select("row.*")
    )


def _compute_fingerprint(data: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _WORD_CHUNK_PATTERN.finditer(data)
    )
    head = list(islice(words, shingle_words))
    shifted = (
        islice(stream, offset, None)
        for offset, stream in enumerate(tee(chain(head, words), len(head)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += batch.size
    return np.packbits(2 * bit_counts > n_shingles).view("<i8").item()


def _bit_flip_masks(radius: int) -> list[int]:
    """Return every mask with at most `radius` bits set, as a signed long."""
    masks = (
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(_BITS), size)
    )
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))
