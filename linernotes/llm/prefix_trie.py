"""Build a prefix trie over conversations and compute the tokens saved by packing each subtree.

Conversations are sorted by their turn digests, so that each node's members are adjacent, then split into blocks.
Each block builds a forest using union-find over the longest common prefixes of adjacent paths. Nodes interior to a
block are final, and their metrics roll up into the few nodes on the block's two boundaries, which are merged across
blocks. This handles skew: a prefix shared by a third of all conversations costs one row per block. No text is shuffled.

A long conversation is split into several paths, each anchored by a hash of all preceding turns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linernotes.llm.tables import broadcast_if_small, sanitize_text
from linernotes.llm.trie_forest import DIGEST_BYTES, contributions, forest
from linernotes.llm.turn_chunks import Chunks, chunk_conversations
from linernotes.operators.ordering import (
    SLICE_COLUMN,
    aggregate_preceding_rows,
    add_global_row_number,
)
from linernotes.operators.relational import lookup
from linernotes.session import materialize, materialize_and_measure

CHUNK_TURNS = 128
PATHS_PER_BLOCK = 1024
METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *METRIC_COLUMNS)
_ENDING_COLUMNS = ("conv_id", "depth", "ended")
_DESCENDANT_COLUMNS = ("children", "leaves", "saved")
_CHUNKS_PER_SLICE = 10_000
_HASH_SEEDS = (0, 1)
_CONTRIBUTION_SCHEMA = (
    "conv_id long, chunk_no long, children long, leaves long, saved long"
)
_NODE_SCHEMA = (
    "key string, parent_key string, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ended array<long>"
)


@dataclass(frozen=True)
class Trie:
    """A prefix trie whose nodes are keyed by (`conv_id`, `depth`).

    `conv_id` is the node's smallest member id, and the node represents that conversation's first `depth` turns.

    Nearly all nodes are in `inner`: they lie within one block and store the ids of the conversations that end there
    in `ended`. An unbounded number of conversations can end at a boundary node in `borders`, so those ids are stored
    separately in `border_endings`.
    """

    inner: DataFrame
    borders: DataFrame
    border_endings: DataFrame

    @property
    def nodes(self) -> DataFrame:
        """All nodes, with their `parent_conv_id` and `METRIC_COLUMNS`.

        The metrics count the node's conversations, its children, the leaves in its subtree, and the tokens saved
        in that subtree by storing each shared turn once.
        """
        return self.inner.select(*_NODE_COLUMNS).union(self.borders)

    @property
    def endings(self) -> DataFrame:
        """The ids of the conversations that end at each node, ascending in `ended`. Long lists span several rows."""
        return (
            self.inner.where(F.size("ended") > 0)
            .select(*_ENDING_COLUMNS)
            .union(self.border_endings)
        )


def build_prefix_trie(
    conversations: DataFrame,
    roster: DataFrame | None = None,
    tokens: Column | None = None,
    chunk_turns: int = CHUNK_TURNS,
    block_paths: int = PATHS_PER_BLOCK,
) -> Trie:
    """Build a prefix trie from (conv_id, turn, role, text) rows, with an empty root at depth 0.

    `tokens` is a turn's token count and must depend only on its role and text. It defaults to the text length in code
    points. Ids in `roster` that have no turns belong to the root. `conversations` is evaluated only once.

    Turns are ordered by `turn`, nulls first, with ties broken by digest. Duplicate rows count as separate turns. A
    null role or text is treated as empty. Rows with a null `conv_id` form one conversation, and a node's id is null
    only if that is its sole member. Texts and conversations are never truncated, and neither `chunk_turns` nor
    `block_paths` affects the result. Other columns are ignored. Empty input produces no nodes, not even a root.
    """
    role = sanitize_text("role")
    text = sanitize_text("text")
    digest = F.unhex(
        F.left(
            F.sha2(F.concat_ws(":", F.length(role), role, text), 256),
            F.lit(2 * DIGEST_BYTES),
        )
    )
    tokens = (F.length(text) if tokens is None else F.coalesce(tokens, F.lit(0))).cast(
        "long"
    )
    turns = conversations.select(
        "conv_id", "turn", digest.alias("digest"), tokens.alias("tokens")
    )
    turns = materialize(turns, "turns")
    chunks = chunk_conversations(turns, chunk_turns)
    if roster is not None:
        empty_convs = (
            roster.select("conv_id")
            .distinct()
            .subtract(turns.select("conv_id").distinct())
        )
        chunks = chunks._replace(
            whole=chunks.whole.union(
                empty_convs.selectExpr("conv_id", "0L", "1L", "array()")
            )
        )
    paths = materialize(_build_chunk_paths(chunks), "paths")
    ranked = add_global_row_number(
        paths,
        ["chunk_no", "anchor", "path", "goes_on", F.asc_nulls_last("conv_id")],
        "rank",
    ).rows
    if chunks.longest > 1:
        ranked = lookup(
            ranked,
            _compute_descendant_totals(ranked, block_paths),
            ["conv_id", "chunk_no"],
            "left",
        ).fillna(0, _DESCENDANT_COLUMNS)
    else:
        ranked = ranked.withColumns(dict.fromkeys(_DESCENDANT_COLUMNS, F.lit(0)))
    forests = _apply_in_blocks(
        ranked, block_paths, partial(forest, chunk_turns=chunk_turns), _NODE_SCHEMA
    )
    return _merge_forests(materialize(forests, "forests"))


def _build_chunk_paths(chunks: Chunks) -> DataFrame:
    """Return each chunk's digests and token counts, with prefix hashes at its start (`anchor`) and at its end."""
    path = F.unhex(
        F.array_join(F.transform("turns", lambda turn: F.hex(turn.digest)), "")
    ).alias("path")
    has_next_chunk = (F.col("chunk_no") + 1 < F.col("chunks")).alias("goes_on")
    single_chunk, multi_chunk = (
        df.select("conv_id", "chunk_no", has_next_chunk, path, "turns.tokens")
        for df in chunks[:2]
    )
    chunk_hashes = {
        f"earlier_{seed}": F.xxhash64(F.lit(seed), "chunk_no", "path")
        for seed in _HASH_SEEDS
    }
    multi_chunk = multi_chunk.withColumn(
        SLICE_COLUMN, F.floor(F.col("chunk_no") / _CHUNKS_PER_SLICE)
    )
    for name, chunk_hash in chunk_hashes.items():
        multi_chunk = aggregate_preceding_rows(
            multi_chunk, ["conv_id"], ["chunk_no"], chunk_hash, name, F.bit_xor
        )
    paths = single_chunk.unionByName(multi_chunk, allowMissingColumns=True)
    start_hashes = [F.coalesce(name, F.lit(0)) for name in chunk_hashes]
    end_hashes = [
        start_hash.bitwiseXOR(chunk_hash)
        for start_hash, chunk_hash in zip(start_hashes, chunk_hashes.values())
    ]
    anchors = F.concat_ws(":", *start_hashes).alias("anchor"), F.concat_ws(
        ":", *end_hashes
    ).alias("next_anchor")
    return paths.select(*single_chunk.columns, *anchors)


def _compute_descendant_totals(ranked: DataFrame, block_paths: int) -> DataFrame:
    """For each non-final chunk of a conversation, compute what the later chunks contribute to its last node."""
    totals = materialize(
        _apply_in_blocks(
            ranked.where("chunk_no > 0"),
            block_paths,
            contributions,
            _CONTRIBUTION_SCHEMA,
        ),
        "later",
    )
    totals = totals.withColumn(
        SLICE_COLUMN, -F.floor(F.col("chunk_no") / _CHUNKS_PER_SLICE)
    )
    for name in ("leaves", "saved"):
        totals = aggregate_preceding_rows(
            totals, ["conv_id"], [F.desc("chunk_no")], F.col(name), "deeper"
        )
        totals = totals.withColumn(
            name, F.col(name) + F.coalesce("deeper", F.lit(0))
        ).drop("deeper")
    return totals.select(
        "conv_id", (F.col("chunk_no") - 1).alias("chunk_no"), *_DESCENDANT_COLUMNS
    )


def _apply_in_blocks(
    ranked: DataFrame, size: int, func: Callable[[list[dict]], Iterable[dict]], ddl: str
) -> DataFrame:
    """Apply `func` to each block of `size` consecutive paths, plus one adjacent path on each side."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_block(block: pa.Table) -> pa.Table:
        paths = block.sort_by("rank").to_pylist()
        return pa.Table.from_pylist(
            list(func(paths)) if any(path["own"] for path in paths) else [], schema
        )

    prev_row_block, row_block, next_row_block = (
        F.expr(f"(rank + {offset}) DIV {size}") for offset in (-1, 0, 1)
    )
    exploded = ranked.withColumn(
        "block",
        F.explode(F.array_distinct(F.array(prev_row_block, row_block, next_row_block))),
    )
    return (
        exploded.withColumn("own", F.col("block") == row_block)
        .groupBy("block")
        .applyInArrow(process_block, ddl)
    )


def _merge_forests(forests: DataFrame) -> Trie:
    """Merge the per-block partial aggregates of each boundary node and resolve its children's `parent_conv_id`."""
    complete_nodes = forests.where(F.isnull("key"))
    partial_nodes = forests.where(F.isnotnull("key"))
    min_ids = (F.min(name).alias(name) for name in ("conv_id", "parent_conv_id"))
    boundary_nodes = partial_nodes.groupBy("key", "parent_key", "depth").agg(
        *min_ids, *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
    )
    boundary_nodes, boundary_count = materialize_and_measure(
        boundary_nodes, "borders", F.count("*")
    )
    boundary_ids = broadcast_if_small(
        boundary_nodes.select("key", "conv_id"), boundary_count
    )

    def resolve_parent_ids(children: DataFrame) -> DataFrame:
        children = lookup(
            children,
            boundary_ids.toDF("parent_key", "parent_name"),
            "parent_key",
            "left",
        )
        return children.withColumn(
            "parent_conv_id", F.coalesce("parent_name", "parent_conv_id")
        ).drop("parent_name")

    inner_nodes = complete_nodes.where(F.isnull("parent_key")).unionByName(
        resolve_parent_ids(complete_nodes.where(F.isnotnull("parent_key")))
    )
    return Trie(
        inner_nodes.select(*_NODE_COLUMNS, "ended"),
        resolve_parent_ids(boundary_nodes).select(*_NODE_COLUMNS),
        lookup(
            partial_nodes.where(F.size("ended") > 0).drop("conv_id"),
            boundary_ids,
            "key",
        ).select(*_ENDING_COLUMNS),
    )
