import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from linernotes.llm.queries import simhash_components
from linernotes.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash,
    group_by_simhash,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
    find_connected_components,
    random_text,
    min_group_id,
    read_parquet_rows,
    table,
    collect_values,
)
from tests.support import collect_sorted_tuples


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def expected_rows(docs):
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [fingerprint(text) for _, text in docs]
    components = find_connected_components(
        len(docs), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    return Counter(
        zip(
            ids,
            fingerprints,
            (min_group_id(ids, component) for component in components),
        )
    )


def test_components_match_brute_force(spark, sample):
    rows = collect_sorted_tuples(simhash_components(spark, sample))
    assert all(re.fullmatch("[0-9a-f]{16}", row[1]) for row in rows)
    actual = Counter(
        (doc_id, int(hex_fingerprint, 16), component)
        for doc_id, hex_fingerprint, component in rows
    )
    assert actual == expected_rows(
        read_parquet_rows(sample, "documents", "doc_id", "text")
    )


def test_single_shingle_fingerprint_equals_xxhash64(spark):
    docs_df = table(spark, DOCUMENTS_SCHEMA, [(1, " One\tÉ ")])
    assert collect_values(docs_df, simhash("text")) == collect_values(
        docs_df, F.xxhash64(F.lit("one É"))
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_are_within_hamming_distance_and_connect_all_near_duplicates(
    spark, distance
):
    rng = random.Random(distance)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < 150:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed = [(value + 2**63) % 2**64 - 2**63 for value in set(fingerprints)]
    edges = collect_sorted_tuples(
        find_near_duplicate_edges(
            table(spark, "fingerprint long", [(value,) for value in signed]), distance
        )
    )
    pairs = set(map(frozenset, edges))
    assert len(pairs) == len(edges) and all(
        ((a ^ b) % 2**64).bit_count() <= distance for a, b in edges
    )
    expected = find_connected_components(
        len(signed),
        lambda i, j: ((signed[i] ^ signed[j]) % 2**64).bit_count() <= distance,
    )
    assert (
        find_connected_components(
            len(signed), lambda i, j: {signed[i], signed[j]} in pairs
        )
        == expected
    )


def test_edge_case_rows(spark, scattered):
    long_text = random_text(70_000, 0)
    rows = [
        (3, None),
        (2, ""),
        (None, " \n"),
        (4, "a b c d"),
        (5, "A\x0bB C\x0cD"),
        (6, "a b"),
        (6, "other"),
    ]
    rows += [
        (9, long_text),
        (8, f"{long_text} end"),
        (7, "x y z " * 30_000),
        *[(10, "twice")] * 2,
        (None, "p"),
        (None, "q"),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    groups = collect_sorted_tuples(
        group_by_simhash(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert Counter(
        (doc_id, value % 2**64, component) for doc_id, value, component in groups
    ) == expected_rows(rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, None, 2, 4, 6, 6, 7, 8, 10]


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, DOCUMENTS_SCHEMA, [])).collect() == []
