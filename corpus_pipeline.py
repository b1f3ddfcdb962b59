"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the output of the previous one. Results are written as Parquet to the directory set by
`spark.checkpoint.dir`, so losing an executor only costs its running tasks. To also recover from a failure of the
whole application, pass an output directory for the stage checkpoints::

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
import json
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm.decontamination import drop_contaminated
from linernotes.llm.pii import redact_pii, train_pii_tagger
from linernotes.llm.queries import build_standard_mix, build_toxicity_model
from linernotes.llm.simhash import drop_near_duplicates
from linernotes.llm.tables import read_table
from linernotes.llm.toxicity import drop_toxic
from linernotes.session import (
    build_session,
    materialize,
    materialize_and_measure,
    workspace,
)
from linernotes.sources.files import FileSystemClient

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`.

    Null texts, empty texts and duplicates are kept. Long texts are scored in full and dropped if any window is toxic.
    """
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each SimHash cluster.

    Texts with no words, including nulls, form one cluster. Duplicate rows collapse to one. Long texts are not truncated.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`, regardless of position or text length.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, regardless of position or text length.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return redact_pii(docs, train_pii_tagger(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, repeating each at most twice.

    The `epoch` column numbers the repetitions and overwrites any existing column of that name. A null source is
    treated as a separate source, null and empty texts have zero words, and duplicate rows are counted separately.
    Texts are never truncated.
    """
    return build_standard_mix(docs).rows()


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Extra columns other than `epoch` pass through. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, dict]:
    """Like `run`, but checkpoint each stage to `output_dir`. Return the `path` and row count (`rows`) per stage.

    A stage is committed once `NAME.json` points to its table, so rerunning resumes after any failure and never
    reads partial output. Raises `ValueError` if the input paths or sizes differ from those of the earlier run.
    """
    source_fs = FileSystemClient(spark, sf_dir)
    target_fs = FileSystemClient(spark, output_dir)
    input_sizes = {
        path: source_fs.size(path)
        for path in (f"{source_fs.root}/{name}.parquet" for name in INPUT_TABLES)
    }
    if (
        target_fs.remembered(f"{target_fs.root}/input.json", lambda: input_sizes)
        != input_sizes
    ):
        raise ValueError(f"{target_fs.root} holds the stages of other input")

    def write_stage(name: str, stage: Callable, docs: DataFrame) -> dict:
        stage_dir = f"{name}-{uuid.uuid4().hex}"
        with workspace(spark):
            _, row_count = materialize_and_measure(
                stage(spark, docs, sf_dir), stage_dir, F.count("*"), target_fs.root
            )
        return {"path": f"{target_fs.root}/{stage_dir}", "rows": row_count}

    docs, checkpoints = read_table(spark, sf_dir, "documents"), {}
    for name, stage in STAGES:
        checkpoints[name] = target_fs.remembered(
            f"{target_fs.root}/{name}.json", partial(write_stage, name, stage, docs)
        )
        docs = spark.read.parquet(checkpoints[name]["path"])
    return checkpoints


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix. Run it again to resume."
    )
    parser.add_argument(
        "input_dir",
        help="holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="gets one table per stage")
    args = parser.parse_args()
    print(
        json.dumps(
            run_with_checkpoints(build_session(), args.input_dir, args.output_dir),
            indent=2,
        )
    )


if __name__ == "__main__":
    main()
