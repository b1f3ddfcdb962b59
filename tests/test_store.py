import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linernotes.plans.catalog.upkeep import compact_tables
from linernotes.schemas import ALBUM_ARTIST, LIKE_EVENT, TRACK, Table
from linernotes.session import run_concurrently, materialize, scratch_path, workspace
from linernotes.sources.files import FileSystemClient
from linernotes.sources.store import (
    FRESH,
    MAX_FOLDERS,
    CommitConflictError,
    Store,
    open_tables,
)
from tests.support import (
    timestamp_at,
    frame,
    count_scanned_files,
    count_scanned_rows,
    collect_sorted_tuples,
    write_table,
)

SCORE = Table("score", {"name": "string", "points": "int"}, key=("name",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def publish(store, operation, rows, **options):
    txn = store.begin()
    getattr(txn, operation)(SCORE, frame(store.spark, SCORE, rows), **options)
    return txn.commit()


def test_version_is_visible_to_readers_only_after_commit(store):
    first_snapshot = publish(store, "append", [("a", 1)])
    txn = store.begin()
    txn.replace(SCORE, frame(store.spark, SCORE, [("b", 2), ("c", 3)]))
    assert collect_sorted_tuples(txn.read(SCORE)) == [("b", 2), ("c", 3)]
    assert collect_sorted_tuples(store.snapshot().read(SCORE)) == [("a", 1)]
    assert txn.commit().rows_written == {"score": 2}
    assert collect_sorted_tuples(open_tables(store.spark, store.root).read(SCORE)) == [
        ("b", 2),
        ("c", 3),
    ]
    assert (
        collect_sorted_tuples(first_snapshot.read(SCORE))
        == collect_sorted_tuples(store.snapshot(1).read(SCORE))
        == [("a", 1)]
    )


def test_failed_write_leaves_store_unchanged(store):
    publish(store, "append", [("a", 1)])
    failing_df = frame(store.spark, SCORE, [("b", 2)]).withColumn(
        "points", F.raise_error("made-up failure").cast("int")
    )
    with pytest.raises(PySparkException):
        store.begin().replace(SCORE, failing_df)
    assert collect_sorted_tuples(store.snapshot().read(SCORE)) == [("a", 1)]


def test_stale_transaction_raises_commit_conflict(store):
    stale_txn = store.begin()
    publish(store, "append", [("a", 1)])
    with pytest.raises(CommitConflictError):
        stale_txn.commit()
    assert collect_sorted_tuples(store.snapshot().read(SCORE)) == [("a", 1)]


def test_latest_version_increments_with_each_commit(store):
    for version in range(20):
        assert store.latest_version() == version
        store.begin().commit()


def test_upsert_applies_updates_and_deletes_and_writes_only_changed_rows(store):
    filler_rows = [(f"other {i}", i) for i in range(2000)]
    publish(store, "upsert", [("a", 1), ("b", 2), ("c", 3), *filler_rows])
    publish(
        store,
        "upsert",
        [("a", 5), ("d", 4)],
        removed=frame(store.spark, SCORE, [("b",), ("c",)]),
    )
    latest = publish(store, "upsert", [("a", None), ("b", 6)])
    expected = sorted([("a", None), ("b", 6), ("d", 4), *filler_rows])
    assert latest.rows_written == {"score": 2}
    assert collect_sorted_tuples(latest.read(SCORE)) == expected
    compacted = compact_tables(store, [SCORE])
    assert len(compacted.folders["score"]) == 1
    assert collect_sorted_tuples(compacted.read(SCORE)) == expected


def test_patch_folder_count_stays_bounded(store):
    for _ in range(5):
        latest = publish(store, "accumulate", [("a", 1), ("a", 2)], points=F.sum)
    assert collect_sorted_tuples(latest.read(SCORE)) == [("a", 15)]
    assert len(latest.folders["score"]) <= 3


def test_small_batches_are_compacted_without_rewriting_large_folder(spark, store):
    txn = store.begin()
    txn.append(
        SCORE, spark.range(50_000).selectExpr("md5(string(id)) AS name", "-1 AS points")
    )
    (large_folder,), expected = txn.commit().folders["score"], {}
    for batch in range(50):
        operation, name = (
            ("append", f"new {batch}") if batch % 2 else ("upsert", f"hot {batch % 3}")
        )
        latest, expected[name] = publish(store, operation, [(name, batch)]), batch
        assert len(latest.folders["score"]) <= MAX_FOLDERS and latest.rows_written == {
            "score": 1
        }
    assert large_folder in latest.folders["score"]
    assert collect_sorted_tuples(latest.read(SCORE).filter("points >= 0")) == sorted(
        expected.items()
    )


def test_artist_filter_skips_most_album_artist_rows(spark, store):
    txn = store.begin()
    txn.append(
        ALBUM_ARTIST,
        spark.range(0, 400_000, 1, 1).selectExpr(
            "id AS album_id", "id % 1000 AS artist_id"
        ),
    )
    album_artist_df = txn.commit().read(ALBUM_ARTIST).filter("artist_id = 507")
    assert (
        album_artist_df.count() == 400 and count_scanned_rows(album_artist_df) <= 40_000
    )


def test_date_filter_prunes_other_partitions(store):
    for first_id in (0, 10):
        txn = store.begin()
        events = [
            (first_id + day, 1, timestamp_at(days=day, hours=23)) for day in range(3)
        ]
        txn.append(LIKE_EVENT, frame(store.spark, LIKE_EVENT, events))
        txn.commit()
    day = (
        store.snapshot().read(LIKE_EVENT).filter(F.col("like_date") == date(2025, 3, 2))
    )
    assert collect_sorted_tuples(day, "event_id") == [(1,), (11,)]
    assert count_scanned_files(day) == 2


def test_store_inherits_seed_rows_without_modifying_seed(spark, tmp_path):
    write_table(tmp_path / "plain/score.parquet", SCORE, [("a", 1), ("b", 2)])
    seed = open_tables(spark, str(tmp_path / "plain"))
    latest = publish(Store(spark, str(tmp_path / "store"), seed), "upsert", [("a", 9)])
    assert collect_sorted_tuples(latest.read(SCORE)) == [("a", 9), ("b", 2)]
    assert collect_sorted_tuples(seed.read(SCORE)) == [("a", 1), ("b", 2)]


def test_upsert_overrides_patches_inherited_from_seed_store(store, tmp_path):
    publish(store, "append", [(f"other {i}", i) for i in range(2000)])
    seed = publish(store, "upsert", [("a", 1)])
    latest = publish(
        Store(store.spark, str(tmp_path / "branch"), seed), "upsert", [("a", 2)]
    )
    assert collect_sorted_tuples(latest.read(SCORE).filter("name = 'a'")) == [("a", 2)]


def test_copied_store_reads_files_from_new_location(store, tmp_path):
    publish(store, "append", [("a", 1)])
    shutil.copytree(tmp_path / "store", tmp_path / "copy")
    (input_file,) = (
        open_tables(store.spark, str(tmp_path / "copy")).read(SCORE).inputFiles()
    )
    assert "/copy/score/" in input_file


def test_open_tables_combines_store_and_pending_input_paths(store, tmp_path):
    publish(store, "append", [("a", 1)])
    write_table(tmp_path / "pending/track_like_event.parquet", LIKE_EVENT, [(1, 1)])
    combined = open_tables(store.spark, f"{store.root},{tmp_path}/pending")
    assert combined.read(SCORE).count() == combined.read(LIKE_EVENT).count() == 1


def test_comma_in_folder_name_is_not_treated_as_delimiter(spark, tmp_path):
    write_table(tmp_path / "May 1, 2025/score.parquet", SCORE, [("a", 1)])
    assert open_tables(spark, str(tmp_path / "May 1, 2025")).read(SCORE).count() == 1


def test_unused_folders_excludes_retained_versions_and_open_transactions(store):
    first_snapshot = publish(store, "append", [("a", 1)])
    publish(store, "replace", [("a", 2)])
    store.begin().replace(SCORE, frame(store.spark, SCORE, [("still running", 3)]))
    assert store.unused_folders(keep_versions=2) == []
    assert store.unused_folders(keep_versions=1) == [
        first_snapshot.folders["score"][0].path
    ]


def test_missing_inputs_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_tables(spark, str(tmp_path))
    write_table(tmp_path / "score.parquet", SCORE, [])
    with pytest.raises(FileNotFoundError, match="track.parquet"):
        open_tables(spark, str(tmp_path)).read(TRACK)


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert Path(scratch_path(configured_session, "x")).is_relative_to("/shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "x")


def test_workspace_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "earlier")
    with workspace(spark):
        (inner_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inner")
        )
        inner_file = inner_df.inputFiles()[0]
    assert not FileSystemClient(spark, inner_file).exists(inner_file)
    assert outer_df.count() == materialize(spark.range(3), "later").count() == 3


def test_new_keys_are_appended_outside_patch_and_later_patches_apply_to_them(store):
    def commit_upsert(rows, is_new_key, deletes_df=None):
        txn = store.begin()
        txn.upsert(
            SCORE,
            frame(store.spark, SCORE, rows).withColumn(FRESH, is_new_key),
            deletes_df,
        )
        return txn.commit()

    publish(store, "append", [(f"a{i}", i) for i in range(2000)])
    second_snapshot = commit_upsert(
        [("a0", -1), ("x", 1), ("y", 2)], is_new_key=F.col("name") >= "x"
    )
    assert [
        (folder.patch, folder.rows) for folder in second_snapshot.folders["score"]
    ] == [(False, 2000), (True, 1), (False, 2)]
    assert (second_snapshot.rows_written, second_snapshot.read(SCORE).count()) == (
        {"score": 3},
        2002,
    )
    deletes_df = frame(store.spark, SCORE, [("y", None)])
    third_snapshot = commit_upsert(
        [("x", 3), ("z", 4)], deletes_df=deletes_df, is_new_key=F.col("name") >= "z"
    )
    assert collect_sorted_tuples(
        third_snapshot.read(SCORE).filter("name = 'a0' OR name >= 'x'")
    ) == [("a0", -1), ("x", 3), ("z", 4)]
    assert store.unused_folders(keep_versions=1) == []
