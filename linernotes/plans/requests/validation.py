"""Validate API requests and quarantine the rejected ones with their rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.clock import MICROS_PER_HOUR, period_start
from linernotes.functions.cursors import (
    ALBUM_LIST_CURSOR,
    RANKING_CURSOR,
    is_blank_cursor,
)
from linernotes.operators.relational import (
    with_columns_evaluated_once,
    lookup,
    filter_by_keys,
)
from linernotes.plans.requests.parameters import (
    ARTIST_ALBUMS,
    ARTIST_STATS,
    LIKE,
    PAGE_SIZE,
    RELEASE_YEAR,
    TOP_LIKES,
    TOP_LIMIT,
    WINDOW_MINUTES,
)
from linernotes.schemas import API_REQUEST, ARTISTS, TRACKS, Table
from linernotes.session import materialize
from linernotes.sources.store import Snapshot, open_tables, open_output_store

OK, UNKNOWN_ENDPOINT = "ok", "unknown_endpoint"

REFUSED_REQUEST = Table(
    "refused_request", {**API_REQUEST.columns, "status": "string"}, key=("request_id",)
)

# Maps an endpoint to the entity its requests reference and the status to assign if that entity is not found.
_ENDPOINT_TARGETS = {
    ARTIST_ALBUMS: (ARTISTS, "artist_not_found"),
    LIKE: (TRACKS, "unknown_track"),
}
_PAGINATED_ENDPOINTS = (ARTIST_STATS, ARTIST_ALBUMS)


def is_ok() -> Column:
    return F.col("status") == OK


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its `deliveries` count. Redelivered requests are exact duplicates."""
    return requests.groupBy(*API_REQUEST.columns).agg(F.count("*").alias("deliveries"))


def with_cursor(requests: DataFrame) -> DataFrame:
    """Add `cursor_state` ('none', 'ok' or 'bad') and, for a valid cursor, its decoded count or year and id."""
    endpoint = F.col("endpoint")
    cursor = F.col("page_cursor")
    decoded = with_columns_evaluated_once(
        requests,
        _ranking=F.when(
            (endpoint == ARTIST_STATS) & cursor.isNotNull(),
            RANKING_CURSOR.decode(cursor),
        ),
        _albums=F.when(
            (endpoint == ARTIST_ALBUMS) & cursor.isNotNull(),
            ALBUM_LIST_CURSOR.decode(cursor),
        ),
    )
    ranking_cursor = F.col("_ranking")
    album_cursor = F.col("_albums")
    is_valid = ranking_cursor.isNotNull() | album_cursor.isNotNull()
    cursor_id = F.coalesce(
        ranking_cursor[RANKING_CURSOR.id_field],
        album_cursor[ALBUM_LIST_CURSOR.id_field],
        F.lit(0),
    )
    cursor_cols = {
        "cursor_state": F.when(is_blank_cursor(cursor), "none")
        .when(is_valid, "ok")
        .otherwise("bad"),
        "cursor_count": F.when(
            ranking_cursor.isNotNull(),
            F.coalesce(ranking_cursor[RANKING_CURSOR.value_field], F.lit(0)),
        ),
        "cursor_year": album_cursor[ALBUM_LIST_CURSOR.value_field],
        "cursor_id": F.when(is_valid, cursor_id),
    }
    return decoded.withColumns(cursor_cols).drop("_ranking", "_albums")


def with_status(
    requests: DataFrame, tables: Snapshot, endpoint_filter: str | None = None
) -> DataFrame:
    """Deduplicate requests and add the first `status` that applies, keeping only `endpoint_filter` if it is set.

    Paginated requests also get their decoded cursor. Parameters that belong to other endpoints are ignored.
    """
    endpoint = F.col("endpoint")
    raw_requests = (
        requests.filter(endpoint == endpoint_filter) if endpoint_filter else requests
    )
    requests = deduplicate_requests(raw_requests)
    has_valid_page_params = RELEASE_YEAR.is_valid() & PAGE_SIZE.is_valid()
    has_valid_params = (
        F.when(endpoint == LIKE, _is_positive("track_id"))
        .when(endpoint == ARTIST_STATS, has_valid_page_params)
        .when(
            endpoint == ARTIST_ALBUMS, has_valid_page_params & _is_positive("artist_id")
        )
        .when(endpoint == TOP_LIKES, WINDOW_MINUTES.is_valid() & TOP_LIMIT.is_valid())
    )
    status = F.when(has_valid_params.isNull(), UNKNOWN_ENDPOINT).when(
        ~has_valid_params, "invalid"
    )
    if endpoint_filter in (None, *_PAGINATED_ENDPOINTS):
        requests = with_cursor(requests)
        status = status.when(
            endpoint.isin(*_PAGINATED_ENDPOINTS) & (F.col("cursor_state") == "bad"),
            "bad_cursor",
        )
    for endpoint_name, (entity, not_found_status) in _ENDPOINT_TARGETS.items():
        if endpoint_filter in (None, endpoint_name):
            targets = filter_by_keys(
                tables.read_for(entity.table, raw_requests), raw_requests, entity.id
            )
            existing_ids = targets.select(
                entity.id, F.lit(True).alias(f"_{entity.name}_found")
            )
            requests = lookup(requests, existing_ids, entity.id, "left")
            status = status.when(
                (endpoint == endpoint_name) & F.col(f"_{entity.name}_found").isNull(),
                not_found_status,
            )
    return requests.withColumn("status", status.otherwise(OK)).drop(
        "_artist_found", "_track_found"
    )


def accept_valid_requests(
    tables: Snapshot, endpoint: str, output_dir: str | None
) -> DataFrame:
    """Return the valid pending requests for `endpoint` and write the rest to the `refused_request` table."""
    return _publish_refused_requests(
        with_status(tables.read(API_REQUEST), tables, endpoint), output_dir
    ).filter(is_ok())


def validate_api_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each request's endpoint, parameters, cursor and target entity, and publish the rejected requests."""
    tables = open_tables(spark, data_dir)
    validated = _publish_refused_requests(
        with_status(tables.read(API_REQUEST), tables), output_dir
    )
    return validated.select("request_id", "endpoint", "deliveries", "status")


def request_outcomes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and deliveries by UTC hour, endpoint and status, for monitoring the service and its clients."""
    tables = open_tables(spark, data_dir)
    validated = with_status(tables.read(API_REQUEST), tables)
    endpoint = F.when(F.col("status") != UNKNOWN_ENDPOINT, F.col("endpoint")).otherwise(
        "other"
    )
    hour_start = period_start("received_at", MICROS_PER_HOUR).alias("hour_start")
    return validated.groupBy(hour_start, endpoint.alias("endpoint"), "status").agg(
        F.count("*").alias("requests"), F.sum("deliveries").alias("deliveries")
    )


def decode_page_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each paginated request's cursor. A malformed cursor is marked 'bad', never treated as the first page."""
    paginated = (
        open_tables(spark, data_dir)
        .read(API_REQUEST)
        .filter(F.col("endpoint").isin(*_PAGINATED_ENDPOINTS))
    )
    decoded = with_cursor(
        paginated.select("request_id", "endpoint", "page_cursor").distinct()
    )
    return decoded.select(
        "request_id", "cursor_state", "cursor_count", "cursor_year", "cursor_id"
    )


def _is_positive(column: str) -> Column:
    return F.coalesce(column, F.lit(0)) > 0


def _publish_refused_requests(
    validated: DataFrame, output_dir: str | None
) -> DataFrame:
    validated = materialize(validated, "requests")
    transaction = open_output_store(validated.sparkSession, output_dir).begin()
    newly_refused = validated.filter(~is_ok()).join(
        transaction.read(REFUSED_REQUEST), "request_id", "left_anti"
    )
    transaction.append(REFUSED_REQUEST, newly_refused)
    transaction.commit()
    return validated
