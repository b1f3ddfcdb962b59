"""Mix sources to target weights with capped water-filling, using only DataFrame functions.

Each source is allocated `words_per_weight * weight` words. Sources that would exceed the epoch limit are capped,
and `words_per_weight` is raised until the others absorb the excess. All documents in a source are repeated once
per full epoch. For the fractional epoch, documents are sampled in seeded hash order until the target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.llm.tables import SAMPLING_HASH_BITS, draw
from linernotes.operators.ordering import add_global_row_number
from linernotes.operators.relational import lookup
from linernotes.session import materialize

# Split each source's hash range into 2 ** 14 buckets, so only the bucket containing the cutoff needs sorting.
_BUCKET_SHIFT = SAMPLING_HASH_BITS - 14


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan that determines how many times each document is repeated.

    `sources` has one row per `source`, with its `source_size` and `target` in words, its number of full `epochs`,
    and the cutoff `cut`. Documents whose sampling hash is below the cutoff get one extra repetition.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def allotments(self) -> DataFrame:
        """Return each document's doc_id, source, size, source_size, target, `repetitions` and words `taken`."""
        joined = lookup(self.sizes, self.sources, "source").withColumn(
            "repetitions", _repeat_count()
        )
        sampled_words = (F.col("repetitions") * F.col("size")).alias("taken")
        return joined.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "repetitions",
            sampled_words,
        )

    def rows(self) -> DataFrame:
        """Return the mixed corpus, with one copy of each row per repetition and a zero-based `epoch` column."""
        hashed = self.docs.select(
            F.struct("*").alias("row"), "source", _sampling_hash(self.seed)
        )
        sampled = lookup(
            hashed, self.sources.select("source", "epochs", "cut"), "source"
        ).filter(_repeat_count() > 0)
        repeated = sampled.select(
            "row", F.explode(F.sequence(F.lit(0), _repeat_count() - 1)).alias("epoch")
        )
        return repeated.select(
            F.col("row").withField("epoch", F.col("epoch")).alias("row")
        ).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> SourceMix:
    """Allocate `budget` times the corpus word count across sources in proportion to their weights.

    `docs` has columns (doc_id, source, text) and `weights` has (source, weight). Each target is capped at
    `max_epochs` times the source's size. If every source hits its cap, the remaining budget is unused. A source's
    sampled word count is within half a document of its target. Results are deterministic on any cluster.

    A null source is treated as a regular source. Sources with no positive weight or no words are not sampled. If a
    source has several weights, the largest is used. Null and empty texts count as zero words, and texts are never
    truncated. Rows with the same id and text are counted separately but are included or excluded together. Other
    columns pass through `rows`, except that `epoch` is overwritten. Empty input produces empty output.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs cannot be negative")
    sizes = materialize(
        docs.select(
            "doc_id", "source", word_count("text").alias("size"), _sampling_hash(seed)
        ),
        "sizes",
    )
    buckets = materialize(
        sizes.groupBy("source", _sampling_bucket()).agg(F.sum("size").alias("size")),
        "slices",
    )
    totals = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight")
    )
    sources = lookup(totals, weights, "source", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources = materialize(
        sources.withColumn("cap", F.col("source_size") * float(max_epochs)), "sources"
    )

    target = F.least("cap", F.col("weight") * _solve_words_per_weight(sources, budget))
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    targets = sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )
    plan = lookup(
        targets, _compute_sampling_cutoffs(sizes, buckets, targets), "source", "left"
    ).fillna(0, "cut")
    return SourceMix(docs, sizes, materialize(plan, "plan"), seed)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning `weight_cycle` round-robin in code point order, nulls last."""
    ranked = add_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    ).rows
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source",
        weights[((F.col("place") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit of weight by repeatedly capping sources and redistributing the remaining budget."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0.0)
        )
        remaining_words, uncapped_weight, num_capped = sources.agg(
            remaining_budget,
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def _compute_sampling_cutoffs(
    sizes: DataFrame, buckets: DataFrame, targets: DataFrame
) -> DataFrame:
    """For each source with a fractional epoch, find the hash cutoff whose cumulative word count best matches it."""
    partial_epoch_words = (
        F.col("target") - F.col("epochs") * F.col("source_size")
    ).alias("wanted")
    bucket_quotas = lookup(
        buckets,
        targets.select("source", partial_epoch_words).filter(F.col("wanted") > 0),
        "source",
    )
    bucket_quotas = bucket_quotas.withColumn(
        "wanted", F.col("wanted") - _cumulative_words_before("slice_no")
    )
    cutoff_buckets = bucket_quotas.filter(
        (F.col("wanted") > 0) & (F.col("wanted") <= F.col("size"))
    ).drop("size")

    candidates = lookup(
        sizes.select("source", _sampling_bucket(), "draw", "size"),
        cutoff_buckets,
        ["source", "slice_no"],
    )
    words_by_hash = candidates.groupBy("source", "wanted", "draw").agg(
        F.sum("size").alias("size")
    )
    is_selected = _cumulative_words_before("draw") + F.col("size") / 2 <= F.col(
        "wanted"
    )
    cutoffs = words_by_hash.withColumn("past", F.when(is_selected, F.col("draw") + 1))
    return cutoffs.groupBy("source").agg(
        F.coalesce(F.max("past"), F.min("draw")).alias("cut")
    )


def _cumulative_words_before(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order_col)) - F.col(
        "size"
    )


def _sampling_hash(seed: int) -> Column:
    return draw(seed, "doc_id", "text").alias("draw")


def _sampling_bucket() -> Column:
    return F.shiftright("draw", _BUCKET_SHIFT).alias("slice_no")


def _repeat_count() -> Column:
    return F.col("epochs") + (F.col("draw") < F.col("cut")).cast("long")
