"""Exactly-once processing of like requests into events and counters.

The event log, counters and ledger of processed requests are committed atomically in one version, so job reruns
and redelivered requests are idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.clock import floor_div
from linernotes.operators.ordering import (
    SLICE_COLUMN,
    aggregate_preceding_rows,
    add_global_row_number,
    get_slice_count,
)
from linernotes.operators.relational import lookup, union_all
from linernotes.plans.likes.counters import add_to_counters
from linernotes.plans.likes.events import LAST_EVENT_ID, note_last_event_id
from linernotes.plans.requests.parameters import LIKE
from linernotes.plans.requests.validation import OK, REFUSED_REQUEST, is_ok, with_status
from linernotes.schemas import API_REQUEST, LIKE_COUNTER, LIKE_EVENT, Table
from linernotes.session import run_concurrently, materialize
from linernotes.sources.store import (
    Transaction,
    Snapshot,
    Store,
    make_minute_filter_builder,
    open_tables,
    open_output_store,
)

ACCEPTED_LIKE = Table(
    "accepted_like",
    {"request_id": "bigint", "track_id": "bigint", "created_at": "timestamp"},
    key=("request_id",),
    dated_by="created_at",
)
REFUSED_LIKE = Table(
    "refused_like", REFUSED_REQUEST.columns, key=("request_id",), dated_by="received_at"
)
LIKE_ANSWER = Table(
    "like_answer",
    {
        "request_id": "bigint",
        "track_id": "bigint",
        "status": "string",
        "like_count": "bigint",
    },
    key=("request_id",),
)
LOGGED_LIKE = replace(ACCEPTED_LIKE, name="logged_like")
REJECTED_LIKE = replace(REFUSED_LIKE, name="rejected_like")


@dataclass(frozen=True)
class RequestLedger:
    """The pair of tables in which one job type records the like requests it has processed."""

    accepted: Table
    refused: Table

    def seen(self, snapshot: Snapshot, likes: DataFrame) -> DataFrame | None:
        """Return a superset of the already processed request ids in `likes`, or None if neither table exists.

        Duplicates of a request share its timestamp, so only the minutes in `likes` are scanned, regardless of
        how late a duplicate arrives or how long the history is.
        """
        if not (snapshot.has(self.accepted) or snapshot.has(self.refused)):
            return None
        build_filter = make_minute_filter_builder(likes, "received_at")
        return union_all(
            snapshot.read(t).filter(build_filter(t)).select("request_id")
            for t in (self.accepted, self.refused)
        )

    def unseen(self, draft: Transaction, requests: DataFrame) -> DataFrame:
        """Return the like requests that have not been processed yet, with their validation `status`."""
        likes = requests.filter(F.col("endpoint") == LIKE)
        if (processed_ids := self.seen(draft, likes)) is not None:
            likes = lookup(likes, processed_ids, "request_id", "left_anti")
        validated = with_status(likes, draft.base, LIKE)
        return materialize(
            validated.withColumn("created_at", F.col("received_at")), "likes"
        )

    def note(self, draft: Transaction, likes: DataFrame) -> None:
        """Record each like returned by `unseen` as accepted or refused."""
        run_concurrently(
            draft.spark,
            partial(draft.append, self.accepted, likes.filter(is_ok())),
            partial(draft.append, self.refused, likes.filter(~is_ok())),
        )


# Logging a like does not count it, so each job type has its own ledger and never skips likes processed by the other.
COUNTED = RequestLedger(ACCEPTED_LIKE, REFUSED_LIKE)
LOGGED = RequestLedger(LOGGED_LIKE, REJECTED_LIKE)


def append_events(draft: Transaction, likes: DataFrame) -> DataFrame:
    """Append one event per accepted like, with ids in arrival order. Return the events with a `slice_no` column."""
    id_offset = note_last_event_id(draft)
    accepted = likes.filter(is_ok()).select(*ACCEPTED_LIKE.columns)
    events, last_id = add_global_row_number(
        accepted, ["created_at", "request_id"], "event_id", id_offset
    )
    draft.append(LIKE_EVENT, events)
    draft.progress[LAST_EVENT_ID] = last_id
    slice_size = (last_id - id_offset) // get_slice_count(draft.spark) + 1
    return events.withColumn(SLICE_COLUMN, floor_div(F.col("event_id"), slice_size))


def apply_likes(draft: Transaction, likes: DataFrame) -> DataFrame:
    """Apply likes not yet in the `COUNTED` ledger to both the log and the counters. Return the new events."""
    events, *_ = run_concurrently(
        draft.spark,
        partial(append_events, draft, likes),
        partial(add_to_counters, draft, likes.filter(is_ok())),
        partial(COUNTED.note, draft, likes),
    )
    return events


def process_like_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Apply like requests and return a response for each, with its status and the track's count right after it.

    A request already answered in this store changes nothing and gets its stored response. A request already
    counted by a streaming job raises `ValueError`, since the count right after it is no longer known.
    """
    draft = store.begin()
    requests = requests.filter(F.col("endpoint") == LIKE)
    request_ids = requests.select("request_id").distinct()
    stored_responses = draft.base.read(LIKE_ANSWER).join(
        request_ids, "request_id", "left_semi"
    )
    processed_ids = COUNTED.seen(draft, requests)
    if (
        processed_ids is not None
        and not request_ids.join(processed_ids, "request_id")
        .join(stored_responses, "request_id", "left_anti")
        .isEmpty()
    ):
        raise ValueError(
            f"a stream has already counted some of these likes in {store.root}, without answering them"
        )
    likes = COUNTED.unseen(draft, requests)
    events = aggregate_preceding_rows(
        apply_likes(draft, likes), ["track_id"], ["event_id"], F.lit(1), "earlier"
    )
    events_with_counts = lookup(
        events, draft.base.read(LIKE_COUNTER), "track_id", "left"
    ).fillna(0, ["like_count", "earlier"])
    responses = events_with_counts.withColumns(
        {"status": F.lit(OK), "like_count": F.col("like_count") + F.col("earlier") + 1}
    )
    draft.append(
        LIKE_ANSWER,
        responses.unionByName(likes.filter(~is_ok()), allowMissingColumns=True),
    )
    draft.commit()
    return draft.written(LIKE_ANSWER).unionByName(stored_responses)


def record_likes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending like requests to the stored log and counters, and return responses with the new counts."""
    snapshot = open_tables(spark, data_dir)
    return process_like_requests(
        open_output_store(spark, output_dir, seed=snapshot), snapshot.read(API_REQUEST)
    )
