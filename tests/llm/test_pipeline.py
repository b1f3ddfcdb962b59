"""Test the corpus pipeline end to end. The toxic term, benchmark item and email address are synthetic."""

import pytest

import corpus_pipeline
from linernotes.llm.tables import read_table
from linernotes.session import materialize
from tests.llm.support import with_conflicting_columns, random_text, table
from tests.support import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, docs, labels=(), benchmark_items=()):
    with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, docs)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_or_modifies_only_expected_rows(spark, tmp_path):
    benchmark_text = random_text(30, "item")
    long_text = random_text(100_000, "long")
    texts = {
        n: random_text(60, n) + " zurbuk zurbuk" * (n % 4 == 0) for n in range(120)
    }
    texts |= {
        200: long_text,
        201: f"{long_text} again",
        202: texts[1],
        203: None,
        204: "",
    }
    texts |= {
        205: f"{random_text(60, 205)} {benchmark_text}",
        206: "write to ann@host.example today",
        None: random_text(60, "no id"),
    }
    docs = [
        (n, text, None, [None, "a", "b"][(n or 0) % 3], text and len(text) or 0)
        for n, text in texts.items()
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(120)]
    data_dir = write_corpus(
        spark, tmp_path, docs + docs[2:3], labels, [(1, benchmark_text)]
    )

    df, affected_ids = read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, df = df, materialize(stage(spark, df, data_dir), name)
        assert df.dtypes == previous_df.dtypes
        affected_ids.append(
            [n for (n,) in collect_sorted_tuples(previous_df.exceptAll(df), "doc_id")]
        )
    assert affected_ids == [list(range(0, 120, 4)), [2, 201, 202, 204], [205], [206]]
    assert collect_sorted_tuples(df.filter("doc_id = 206"), "text", "n_chars") == [
        ("write to [EMAIL] today", 22)
    ]

    mixed_df = corpus_pipeline.STAGES[-1][1](
        spark, df.selectExpr("*", "'earlier' AS epoch"), data_dir
    )
    assert mixed_df.columns == [*df.columns, "epoch"] and set(
        collect_sorted_tuples(mixed_df, "epoch")
    ) == {(0,), (1,)}
    assert mixed_df.drop("epoch").subtract(df).count() == 0
    assert (
        mixed_df.filter("source IS NULL").count()
        == 2 * df.filter("source IS NULL").count()
    )


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(
        spark, tmp_path / "input", [(n, "text", None, "a", 4) for n in range(10)]
    )
    output_dir, calls = str(tmp_path / "output"), []

    def make_filter_stage(condition):
        def stage(_spark, docs_df, _data_dir):
            calls.append(condition)
            return docs_df.filter(condition)

        return stage

    def run_pipeline(*conditions):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            list(zip("abc", map(make_filter_stage, conditions))),
        )
        return corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)

    with pytest.raises(Exception, match="out of order"):
        run_pipeline("doc_id < 8", "doc_id < 7 OR isnull(raise_error('out of order'))")
    calls.clear()
    completed_stages = run_pipeline("doc_id < 8", "doc_id > 5", "false")
    assert calls == ["doc_id > 5", "false"] and [
        stage["rows"] for stage in completed_stages.values()
    ] == [8, 2, 0]
    assert collect_sorted_tuples(
        spark.read.parquet(completed_stages["b"]["path"]), "doc_id"
    ) == [(6,), (7,)]

    table(spark, "doc_id long, toxic int", [(1, 1)]).write.parquet(
        f"{data_dir}/labels.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other input"):
        run_pipeline("true")


@pytest.mark.parametrize("docs", [[], [(None,) * 5]])
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, docs):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs)).collect() == []
    )
