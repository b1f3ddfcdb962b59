import random

import pyarrow as pa
from pyspark.sql import functions as F

from linernotes.llm import components
from linernotes.llm.batches import apply_row_udf, split_batch
from linernotes.llm.components import label_components
from linernotes.llm.tables import bounded_sample, sanitize_text
from tests.llm.support import table, collect_values
from tests.support import collect_sorted_tuples


def test_split_batch_preserves_rows_in_order_and_only_single_row_chunks_exceed_limit():
    batch = pa.record_batch({"text": ["a"] * 50 + ["b" * 400] * 5 + ["c" * 5000, None]})
    chunks = list(split_batch(batch, limit=1000))
    assert pa.Table.from_batches(chunks) == pa.Table.from_batches([batch])
    assert [len(chunk) for chunk in chunks if chunk.nbytes > 1000] == [1]


def test_invalid_utf8_reaches_udf_as_replacement_characters(spark):
    df = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    assert collect_values(
        df, apply_row_udf(str.upper, "string", sanitize_text("text"))
    ) == ["A�B"]


def test_bounded_sample_is_capped_distinct_and_independent_of_partitioning(spark):
    df = spark.range(6000).select(F.greatest("id", F.lit(2000)).alias("draw"))
    sampled_rows = bounded_sample(df, 100).collect()
    assert len(set(sampled_rows)) == 100
    assert (
        bounded_sample(df.repartition(3), 100).collect()
        == sampled_rows
        != bounded_sample(df, 100, seed=1).collect()
    )


def test_labels_components_of_shuffled_chain_and_star_centred_on_highest_node(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 100)
    chain = random.Random(0).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (450, 450),
        (999, 500),
    ]
    nodes_df = table(
        spark, "node long, first_id long", [(node, -node) for node in range(1000)]
    )
    labelled_df = label_components(
        nodes_df, table(spark, "a long, b long", edges).repartition(8)
    )
    expected = [
        (node, -399 if node < 400 else -999 if 500 <= node < 900 else -node)
        for node in range(1000)
    ]
    assert collect_sorted_tuples(labelled_df, "node", "component_id") == expected
