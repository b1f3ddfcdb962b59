"""Queries that run the operators with production settings on the full tables in a data directory."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm.chat_layouts import normalize_chat
from linernotes.llm.chat_template import format_chat, parse_chat
from linernotes.llm.conversation_repair import (
    METRIC_COLUMNS,
    repair_conversations,
    aggregate_repair_metrics,
)
from linernotes.llm.decontamination import flag_contamination
from linernotes.llm.embedding_dedup import group_similar_embeddings
from linernotes.llm.exact_dedup import group_exact_duplicates
from linernotes.llm.html_examples import generate_synthetic_pages
from linernotes.llm.html_extraction import MAX_TRAINING_PAGES, train_content_model
from linernotes.llm.mixing import SourceMix, assign_cyclic_weights, mix_sources
from linernotes.llm.pii import detect_pii_spans, train_pii_tagger
from linernotes.llm.pii_patterns import PII_KINDS
from linernotes.llm.prefix_trie import build_prefix_trie
from linernotes.llm.simhash import group_by_simhash
from linernotes.llm.tables import read_table
from linernotes.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from linernotes.llm.turn_chunks import sha256_by_group
from linernotes.llm.url_lists import classify_captures
from linernotes.llm.warc import read_archives, write_archives
from linernotes.operators.relational import lookup, ensure_min_parallelism
from linernotes.session import materialize, scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
_EMPTY_SHA256 = hashlib.sha256().hexdigest()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a mix of 150% of the corpus, capped at two epochs."""
    allocations = build_standard_mix(
        read_table(spark, data_dir, "documents")
    ).allotments()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repetitions"
    )


def build_standard_mix(docs: DataFrame) -> SourceMix:
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC and read back the record metadata, resolving each revisit to its original page."""
    archive_dir = output_dir or scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = materialize(
        read_archives(spark, archive_dir, payloads=False).drop(
            "url", "date", "payload"
        ),
        "records",
    )
    responses = records.filter(F.col("record_type") == "response")
    originals = (
        responses.select("record_id", "page_id")
        .distinct()
        .toDF("refers_to_id", "refers_to")
    )
    revisits = lookup(
        records.filter(F.col("record_type") == "revisit"),
        originals,
        "refers_to_id",
        "left",
    )
    combined = responses.unionByName(revisits, allowMissingColumns=True)
    return combined.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at a cosine threshold of 0.95, its component, and the search's audited recall."""
    groups = group_similar_embeddings(read_table(spark, data_dir, "embeddings"))
    audit_columns = {
        "audited_recall": F.lit(groups.recall).cast("double"),
        "audited_links": F.lit(groups.links).cast("long"),
    }
    return groups.rows.withColumns(audit_columns)


def chat_report(records: DataFrame) -> DataFrame:
    """Format each (conv_id, record) row, parse it back, and return digests of the parsed turns and loss text."""
    chats = records.select("conv_id", normalize_chat("record").alias("chat"))
    chats = chats.select(
        "conv_id", "chat.layout", format_chat(F.col("chat.turns")).alias("formatted")
    )
    chats = chats.withColumn("parsed", parse_chat(F.col("formatted")))
    lines = F.transform(
        "parsed.turns",
        lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
    )
    return chats.select(
        "conv_id",
        F.size("parsed.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("parsed.loss_text").cast("long").alias("loss_chars"),
        F.sha2("parsed.loss_text", 256).alias("loss_sha256"),
        F.length("formatted.text").cast("long").alias("formatted_chars"),
        "layout",
    )


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on synthetic pages."""
    text = train_content_model(
        materialize(generate_synthetic_pages(spark, MAX_TRAINING_PAGES), "labelled")
    ).main_text("html")
    pages = ensure_min_parallelism(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def capture_report(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return whether each capture was blocked as of its fetch time, with the URL list entry that determined it."""
    classified = classify_captures(captures, entries)
    return classified.select(
        "page_id",
        "url",
        "fetched_at",
        "verdict.blocked",
        "verdict.n_active",
        "verdict.entry.*",
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern span counts by kind, a digest of those spans, and all spans as kind:start:end."""
    docs = read_table(spark, data_dir, "documents")
    detections = ensure_min_parallelism(docs).select(
        "doc_id", detect_pii_spans("text", train_pii_tagger(docs)).alias("found")
    )
    detections = detections.withColumn(
        "base", F.filter("found", lambda span: span.by_pattern)
    )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    digest = F.sha2(format_spans("base"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        format_spans("found").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the labels of the 20% `held_out` split."""
    score = build_toxicity_model(spark, data_dir).score("text")
    docs = ensure_min_parallelism(read_table(spark, data_dir, "documents"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = group_by_simhash(
        ensure_min_parallelism(read_table(spark, data_dir, "documents"))
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark passage, with the number of items matched and the first match position."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and size of each document's exact-duplicate group, and the SHA-256 of its text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return group_exact_duplicates(read_table(spark, data_dir, "documents"), digest)


def repair_report(
    conversations: DataFrame, roster: DataFrame, **options: int
) -> DataFrame:
    """Return the violations, repair cost, audit trail and digest of the repaired turns for each id in `roster`."""
    repairs = repair_conversations(conversations, **options)
    repaired_text = F.array_join(
        F.transform("repaired", lambda turn: F.concat_ws(":", turn.role, turn.text)),
        "\n",
    )
    single_chunk = repairs.whole.select(
        "conv_id",
        *METRIC_COLUMNS,
        "audit",
        F.sha2(repaired_text, 256).alias("repaired_sha256"),
    )
    digests = sha256_by_group(
        repairs.parts.filter(F.size("repaired") > 0),
        ["conv_id"],
        "chunk_no",
        repaired_text,
        "\n",
    )
    multi_chunk = lookup(
        aggregate_repair_metrics(repairs.parts), digests, "conv_id", "left"
    )
    report = lookup(
        roster.select("conv_id").distinct(),
        single_chunk.union(multi_chunk),
        "conv_id",
        "left",
    )
    return report.fillna(
        {
            **dict.fromkeys(METRIC_COLUMNS, 0),
            "audit": "",
            "repaired_sha256": _EMPTY_SHA256,
        }
    )


def trie_report(
    conversations: DataFrame, roster: DataFrame | None = None, **options: int
) -> DataFrame:
    """Return each prefix trie node with a digest of the ids of the conversations that end there."""
    trie = build_prefix_trie(conversations, roster, **options)
    ended_ids = F.array_join(F.col("ended").cast("array<string>"), ",")
    inner_nodes = trie.inner.withColumn("ends_sha256", F.sha2(ended_ids, 256)).drop(
        "ended"
    )
    digests = sha256_by_group(
        trie.border_endings.filter(ended_ids != ""),
        ["conv_id", "depth"],
        F.array_min("ended"),
        ended_ids,
        ",",
    )
    boundary_nodes = lookup(
        trie.borders,
        digests.withColumnRenamed("sha256", "ends_sha256"),
        ["conv_id", "depth"],
        "left",
    )
    return inner_nodes.unionByName(
        boundary_nodes.fillna({"ends_sha256": _EMPTY_SHA256})
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
