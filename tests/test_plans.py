"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from linernotes.plans.albums.rankings import top_artists_per_year
from linernotes.plans.feed.records import decode_track_feed, split_artist_credits
from linernotes.plans.feed.staging import stage_table
from linernotes.plans.ingest.merge import FeedMerge
from linernotes.schemas import AUDIO_FEATURE, TRACK, TRACK_ARTIST, TRACK_FEED
from linernotes.sources.store import open_tables
from tests.support import executed_plan, collect_sorted_tuples


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def test_lines_are_decoded_in_the_jvm(spark, odd):
    assert "Python" not in executed_plan(decode_track_feed(spark, odd))


def test_each_line_is_parsed_and_normalized_once(spark, odd):
    plan = executed_plan(split_artist_credits(spark, odd))
    assert plan.count('{"items":[') == 1
    assert plan.count("ArrowEvalPython") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, odd):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        executed_plan(top_artists_per_year(spark, odd)),
    )


def test_merge_shuffles_by_track_hash_only_for_id_lookup(spark, odd):
    snapshot = open_tables(spark, odd)
    merge = FeedMerge(stage_table(snapshot.read(TRACK_FEED)).records, snapshot)
    for table in (TRACK, AUDIO_FEATURE, TRACK_ARTIST):
        plan = executed_plan(merge.offered(table).select(*table.columns, "outcome"))
        assert (
            len(re.findall(r"Exchange hashpartitioning\(.*track_hash", plan)) == 2
        ), table.name


def test_merge_shuffles_track_hashes_as_binary_and_returns_them_as_strings(spark, odd):
    snapshot = open_tables(spark, odd)
    records_df = stage_table(snapshot.read(TRACK_FEED)).records
    incoming_df = FeedMerge(records_df, snapshot).offered(AUDIO_FEATURE)
    assert executed_plan(incoming_df).count("unhex(track_hash") >= 2
    assert collect_sorted_tuples(incoming_df, "track_hash") == collect_sorted_tuples(
        records_df.select("track_hash").distinct()
    )
