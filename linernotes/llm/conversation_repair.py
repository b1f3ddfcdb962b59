"""Repair conversations with minimum-cost edits using rank-convergence parallel Viterbi (Maleki et al., 2014).

Each conversation is split into chunks. Every chunk computes its backward costs speculatively from a guessed vector,
without waiting for the next chunk. Fix-up passes rerun the chunks from their actual boundary vectors until the costs
change only by a constant, which usually takes a few rows. The resolved costs then determine each chunk's part of the
lexicographically smallest audit string. These passes use only one symbol per row; the text stays in its chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm import repair_lattice as lattice
from linernotes.llm.batches import apply_row_udf
from linernotes.llm.tables import sanitize_text
from linernotes.llm.turn_chunks import hand_on, chunk_conversations
from linernotes.operators.relational import with_columns_evaluated_once, lookup
from linernotes.session import materialize, materialize_and_measure

CHUNK_TURNS = 128
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_CHUNK_KEYS = ["conv_id", "chunk_no"]
_STRING_MAP_TYPE = "map<string, string>"


@dataclass(frozen=True)
class RepairResult:
    """Repaired chunks with conv_id, chunk_no, per-chunk `METRIC_COLUMNS` and `audit`, and the `repaired` turns.

    `whole` holds single-chunk conversations and `parts` holds the chunks of multi-chunk conversations.
    """

    whole: DataFrame
    parts: DataFrame
    chunk_turns: int

    def turns(self) -> DataFrame:
        """Return the repaired turns: conv_id, an increasing `turn`, role, text, `edit` (K, R or I), `source_turn`."""
        exploded = self.whole.union(self.parts).select(
            *_CHUNK_KEYS, F.posexplode("repaired").alias("nth", "repaired")
        )
        # Upper bound per chunk: one turn inserted before each row, plus two after the last row.
        turn = F.col("chunk_no") * (2 * self.chunk_turns + 2) + F.col("nth")
        return exploded.select("conv_id", turn.alias("turn"), "repaired.*")

    def report(self) -> DataFrame:
        """Return the `METRIC_COLUMNS` and `audit` string for each conversation."""
        return self.whole.select("conv_id", *METRIC_COLUMNS, "audit").union(
            aggregate_repair_metrics(self.parts)
        )


def repair_conversations(
    conversations: DataFrame, chunk_turns: int = CHUNK_TURNS
) -> RepairResult:
    """Repair each conversation (conv_id, turn, role, text) to an optional system turn followed by complete exchanges.

    A repaired conversation may be empty. Roles are identified by their first letter. Each row is assigned the first
    fault that applies: `blank` if it is all whitespace, `duplicate` if its role and text occurred earlier, `truncated`
    if it does not end in `.`, `!` or `?`. The edits are Keep (cost 0), Rerole (3), Insert an empty turn (3) and
    Delete (4). Blank and duplicate rows are always deleted, and retaining a truncated row costs 3. Ties between
    minimum-cost repairs are broken by the lexicographically smallest `audit`, the string of edit initials. `gaps`
    counts missing turn numbers and `illegal` counts invalid role transitions, both measured before the repair.

    Rows are ordered by turn (nulls first), role and text. A null role or text is treated as empty, rows with a null
    `conv_id` form one conversation, and repeated rows count as duplicates. Texts and conversations are never
    truncated, and `chunk_turns` does not affect the result. Other columns are ignored. Empty input gives empty output.
    """
    sanitized = conversations.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    chunks = chunk_conversations(sanitized, chunk_turns)
    boundary_defaults = {
        "previous": F.when(F.lit(False), _summarize_turn(F.col("turns")[0])),
        "seen_before": F.lit(None).cast("array<int>"),
        "behind": F.lit(lattice.FINAL_SHAPE),
        "state": F.lit(lattice.START),
    }
    single_chunk = _apply_edits(
        _detect_faults(chunks.whole.withColumns(boundary_defaults))
    )
    if chunks.longest == 1:
        return RepairResult(single_chunk, single_chunk.limit(0), chunk_turns)
    context = _compute_chunk_context(chunks.parts)
    symbols = _detect_faults(lookup(chunks.parts, context, _CHUNK_KEYS, "left")).drop(
        "turns"
    )
    resolved = _resolve_chunk_boundaries(
        materialize(symbols, "symbols"), chunks.longest
    )
    return RepairResult(
        single_chunk,
        _apply_edits(
            lookup(chunks.parts.select(*_CHUNK_KEYS, "turns"), resolved, _CHUNK_KEYS)
        ),
        chunk_turns,
    )


def aggregate_repair_metrics(parts: DataFrame) -> DataFrame:
    """Aggregate the per-chunk `METRIC_COLUMNS` and `audit` strings by conversation."""
    audit = F.array_join(
        F.sort_array(F.collect_list(F.struct("chunk_no", "audit")))["audit"], ""
    )
    return parts.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS), audit.alias("audit")
    )


def _compute_chunk_context(parts: DataFrame) -> DataFrame:
    """Return each chunk's `previous` row and the positions of its rows that occur in earlier chunks (`seen_before`)."""
    last_row = _summarize_turn(F.element_at("turns", -1)).alias("previous")
    previous = parts.select(
        "conv_id", (F.col("chunk_no") + 1).alias("chunk_no"), last_row
    )
    messages = parts.select(*_CHUNK_KEYS, F.posexplode("turns").alias("nth", "said"))
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.length("said.role"), "said.role", "said.text"), 256)
    )
    messages = messages.groupBy(*_CHUNK_KEYS, digest.alias("digest")).agg(
        F.min("nth").alias("nth")
    )
    first_seen = messages.groupBy("conv_id", "digest").agg(
        F.min("chunk_no").alias("first"), F.count("*").alias("holders")
    )
    duplicates = lookup(
        messages, first_seen.filter("holders > 1"), ["conv_id", "digest"]
    ).filter("first < chunk_no")
    return lookup(
        previous,
        duplicates.groupBy(*_CHUNK_KEYS).agg(
            F.collect_list("nth").alias("seen_before")
        ),
        _CHUNK_KEYS,
        "left",
    )


def _detect_faults(chunks: DataFrame) -> DataFrame:
    """Add each chunk's fault counts and its input `symbols` for the lattice."""

    def classify_fault(message: Column, index: Column) -> Column:
        last_char = F.right(F.rtrim(message.text, F.lit(_WHITE_SPACE)), F.lit(1))
        is_duplicate = (F.array_position("said", message) <= index) | F.array_contains(
            "seen_before", index
        )
        return (
            F.when(last_char == "", BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(~last_char.isin(*".!?"), TRUNCATED)
        )

    def encode_symbol(row: Column, fault: Column) -> Column:
        initial = F.when(row.initial.isin(*"sua"), row.initial).otherwise(
            lattice.OTHER_ROLE
        )
        return (
            F.when(fault.isNull(), initial)
            .when(fault == TRUNCATED, F.upper(initial))
            .otherwise(lattice.UNUSABLE)
        )

    def sum_over_adjacent_turns(count_fn: Callable[[Column, Column], Column]) -> Column:
        lagged = F.slice(
            F.array_prepend("outlines", F.col("previous")), 1, F.size("outlines")
        )
        counts = F.zip_with(lagged, "outlines", count_fn).cast("array<long>")
        return F.aggregate(
            counts, F.lit(0).cast("long"), lambda acc, x: acc + F.greatest(x, F.lit(0))
        )

    def count_faults(name: str) -> Column:
        return F.size(F.filter("faults", lambda fault: fault == name)).cast("long")

    messages = F.transform("turns", lambda row: row.dropFields("turn"))
    chunks = with_columns_evaluated_once(
        chunks, said=messages, outlines=F.transform("turns", _summarize_turn)
    )
    annotated = with_columns_evaluated_once(
        chunks, faults=F.transform("said", classify_fault)
    ).withColumns(
        {
            "symbols": F.array_join(
                F.zip_with("outlines", "faults", encode_symbol), ""
            ),
            "gaps": sum_over_adjacent_turns(
                lambda prev, curr: curr.turn - prev.turn - 1
            ),
            "illegal": sum_over_adjacent_turns(
                lambda prev, curr: ~F.concat(prev.initial, curr.initial).isin(
                    "su", "ua", "au"
                )
            ),
            **{name: count_faults(name) for name in FAULTS},
        }
    )
    return annotated.drop("said", "outlines", "faults", "previous", "seen_before")


def _resolve_chunk_boundaries(chunks: DataFrame, max_chunks: int) -> DataFrame:
    """Add the shape of the true costs after each chunk (`behind`) and its entry `state` on the optimal path.

    Some row sequences never converge, such as consecutive user turns, where the result depends on parity. To avoid
    propagating a correction by only one chunk per pass, each pass evaluates every newly observed shape on all chunks.
    There are few distinct shapes, so few passes are needed.
    """
    chunks = chunks.withColumn("place", F.col("chunks") - 1 - F.col("chunk_no"))
    runs = chunks.select("conv_id", "place", "symbols")
    mapping = apply_row_udf(lattice.speculate, _STRING_MAP_TYPE, F.col("symbols"))
    evaluated_shapes = []
    pending_shapes = [lattice.FINAL_SHAPE]
    while pending_shapes:
        runs = materialize(runs.withColumn("mapping", mapping), "runs")
        evaluated_shapes = evaluated_shapes + pending_shapes
        propagated = hand_on(runs, lattice.FINAL_SHAPE, max_chunks).withColumnRenamed(
            "received", "behind"
        )
        propagated, observed_shapes = materialize_and_measure(
            propagated, "shapes", F.collect_set("behind")
        )
        pending_shapes = sorted(set(observed_shapes) - set(evaluated_shapes))
        mapping = apply_row_udf(
            partial(lattice.fix_up, shapes=pending_shapes),
            _STRING_MAP_TYPE,
            F.col("symbols"),
            F.col("mapping"),
        )

    chunks = lookup(chunks, propagated, ["conv_id", "place"])
    exit_states = apply_row_udf(
        lattice.exits, _STRING_MAP_TYPE, F.col("symbols"), F.col("behind")
    )
    exit_states = materialize(
        chunks.select("conv_id", "chunk_no", exit_states).toDF(
            "conv_id", "place", "mapping"
        ),
        "exits",
    )
    entry_states = hand_on(exit_states, str(lattice.START), max_chunks).toDF(
        *_CHUNK_KEYS, "state"
    )
    return materialize(
        lookup(chunks, entry_states, _CHUNK_KEYS).withColumn(
            "state", F.col("state").cast("int")
        ),
        "stitched",
    )


def _apply_edits(chunks: DataFrame) -> DataFrame:
    def build_repaired_turn(step: Column) -> Column:
        row = F.get("turns", step.row)
        return F.struct(
            F.coalesce(step.role, row.role).alias("role"),
            F.coalesce(row.text, F.lit("")).alias("text"),
            F.when(step.row.isNull(), "I")
            .when(step.role.isNull(), "K")
            .otherwise("R")
            .alias("edit"),
            row.turn.alias("source_turn"),
        )

    is_last = F.col("chunk_no") + 1 == F.col("chunks")
    return_type = "struct<audit: string, cost: long, steps: array<struct<row: int, role: string>>>"
    trace = apply_row_udf(
        lattice.trace,
        return_type,
        F.col("symbols"),
        F.col("behind"),
        F.col("state"),
        is_last,
    )
    traced = chunks.withColumn("traced", trace).select("*", "traced.*")
    return traced.select(
        *_CHUNK_KEYS,
        *METRIC_COLUMNS,
        "audit",
        F.transform("steps", build_repaired_turn).alias("repaired"),
    )


def _summarize_turn(row: Column) -> Column:
    return F.struct(row.turn.alias("turn"), F.left(row.role, F.lit(1)).alias("initial"))
