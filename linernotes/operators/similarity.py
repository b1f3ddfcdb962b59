"""Similarity join for strings at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remove_char_at(word: Column, position: Column) -> Column:
    """Remove the character at the 1-based `position` from `word`."""
    return F.overlay(word, F.lit(""), position, F.lit(1))


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair (`word_a`, `word_b`) from the `word` column at edit distance 1, without duplicates.

    A word of n characters has 2n + 1 patterns, each with a wildcard that replaces a character or is inserted at
    some position. Two words share a pattern if and only if they are one edit apart, so joining on patterns
    yields only true matches, and the number of words per pattern is bounded by the alphabet size. Patterns are
    shuffled as hashes; the edit distance is verified afterwards to rule out collisions.
    """
    word, position = F.col("word"), F.col("place")
    words = words.select("word").distinct()

    def build_patterns(num_positions: Column, fixed_chars: Column) -> DataFrame:
        exploded = words.filter(num_positions > 0).select(
            "word", F.explode(F.sequence(F.lit(1), num_positions)).alias("place")
        )
        return exploded.select(
            "word", F.xxhash64(position, fixed_chars).alias("pattern")
        )

    substitutions = build_patterns(F.length(word), remove_char_at(word, position))
    insertions = build_patterns(F.length(word) + 1, word)
    left = substitutions.unionByName(insertions).withColumnRenamed("word", "word_a")
    # Force a sort-merge join: Spark's size estimate misses that there are many times more patterns than words.
    right = substitutions.withColumnRenamed("word", "word_b").hint("merge")
    is_ordered = F.struct(F.length("word_a"), "word_a") < F.struct(
        F.length("word_b"), "word_b"
    )
    pairs = left.join(right, "pattern").filter(
        is_ordered & (F.levenshtein("word_a", "word_b", 1) == 1)
    )
    return pairs.select("word_a", "word_b").distinct()
