"""Command-line interface for loading feeds, running streams and queries, and maintaining a store."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.plans.catalog.upkeep import compact_tables, publish_snapshot
from linernotes.plans.ingest.batches import load_files_in_batches
from linernotes.plans.ingest.changes import CHANGE_LOG, follow
from linernotes.plans.ingest.loads import FILE_REPORT, load_files, load_files_strictly
from linernotes.registry import all_queries, all_tables
from linernotes.schemas import API_REQUEST, LIKE_EVENT
from linernotes.session import build_session
from linernotes.sources import ndjson
from linernotes.sources.inbox import stream_table
from linernotes.sources.store import Snapshot, Store, open_tables
from linernotes.streaming import alerts, charts, feed, requests, settled
from linernotes.streaming.runner import run_stream, stream_progress

# Stream name -> (source table, micro-batch handler). Tables arrive as Parquet files; None means NDJSON feed lines.
STREAMS = {
    "catalog": (None, feed.load_lines),
    "logged-catalog": (None, feed.log_lines),
    "year-counts": (None, feed.count_album_credits),
    "like-log": (API_REQUEST, requests.log_requests),
    "like-counters": (API_REQUEST, requests.count_requests),
    "likes": (API_REQUEST, requests.count_and_chart_requests),
    "top-likes": (LIKE_EVENT, charts.update_rolling_chart),
    "settled-charts": (LIKE_EVENT, settled.publish_settled_hours),
    "artist-likes": (LIKE_EVENT, charts.update_artist_hours),
    "milestones": (LIKE_EVENT, alerts.announce_milestones),
    "bursts": (LIKE_EVENT, alerts.detect_bursts),
}

_PARSERS = {int: int, float: float, str: str, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a strict load rejected a file and 2 for invalid input."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linernotes").setLevel(logging.INFO)
    try:
        return (
            options.handle(
                SparkSession.getActiveSession() or build_session(options.master),
                options,
            )
            or 0
        )
    except (ValueError, LookupError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linernotes", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    load_cmd = commands.add_parser("load", help="load NDJSON files into a store")
    load_cmd.add_argument("feed", help="a file, folder or glob")
    load_cmd.add_argument("store")
    mode_group = load_cmd.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--strict",
        action="store_true",
        help="refuse every file that has a malformed line",
    )
    mode_group.add_argument(
        "--batches",
        type=int,
        help="commit in batches; run it again to resume after a failure",
    )
    load_cmd.set_defaults(handle=_run_load)

    stream_cmd = commands.add_parser(
        "stream", help="start or resume a stream from an inbox folder into a store"
    )
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument("inbox")
    stream_cmd.add_argument("store")
    stream_cmd.add_argument(
        "--interval",
        help="such as '1 minute'; without it, handle what has arrived and end",
    )
    limit_group = stream_cmd.add_mutually_exclusive_group()
    limit_group.add_argument("--files-per-batch", type=int)
    limit_group.add_argument(
        "--bytes-per-batch", type=_parse_byte_size, help="such as 500000, 64m or 10g"
    )
    stream_cmd.add_argument(
        "--wait-minutes",
        type=int,
        default=settled.WAIT_MINUTES,
        help="for settled-charts",
    )
    stream_cmd.set_defaults(handle=_run_stream)

    progress_cmd = commands.add_parser(
        "progress",
        help="show the latest batches of a store's streams, and their late rows",
    )
    progress_cmd.add_argument("store")
    progress_cmd.add_argument(
        "--show", metavar="BATCHES", type=int, default=20, help="default: %(default)s"
    )
    progress_cmd.set_defaults(handle=_show_progress)

    follow_cmd = commands.add_parser(
        "follow", help="bring a copy of a catalogue up to date from its change log"
    )
    follow_cmd.add_argument("store")
    follow_cmd.add_argument("copy")
    follow_cmd.set_defaults(handle=_sync_replica)

    compact_cmd = commands.add_parser(
        "compact", help="rewrite a store's scattered tables"
    )
    compact_cmd.add_argument("store")
    compact_cmd.add_argument(
        "--table",
        action="append",
        choices=all_tables(),
        metavar="NAME",
        help="default: all",
    )
    compact_cmd.set_defaults(handle=_run_compaction)

    unused_cmd = commands.add_parser(
        "unused", help="list a store's folders that no recent version needs"
    )
    unused_cmd.add_argument("store")
    unused_cmd.add_argument(
        "--keep-versions", type=int, default=10, help="default: %(default)s"
    )
    unused_cmd.set_defaults(handle=_list_unused_folders)

    query_cmds = commands.add_parser("run", help="run a query").add_subparsers(
        required=True, metavar="QUERY"
    )
    for name, query in all_queries().items():
        description = inspect.getdoc(query)
        _add_query_options(
            query_cmds.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            query,
        )
    return parser


def _add_query_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Expose a query's keyword parameters as command-line options."""
    parser.add_argument(
        "data_dir",
        help="a store or a folder of NAME.parquet tables, or several joined by commas",
    )
    type_hints = typing.get_type_hints(query)
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        param_type = (
            typing.get_args(type_hints[parameter.name]) or [type_hints[parameter.name]]
        )[0]
        flag = "--" + parameter.name.replace("_", "-")
        required = parameter.default is parameter.empty
        help_text = (
            None if required or parameter.default is None else "default: %(default)s"
        )
        parser.add_argument(
            flag,
            type=_PARSERS[param_type],
            required=required,
            default=parameter.default,
            help=help_text,
        )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print otherwise"
    )
    parser.set_defaults(handle=_run, query=query)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> int:
    store = Store(spark, options.store)
    if options.batches:
        snapshot = load_files_in_batches(store, options.feed, options.batches)
    else:
        snapshot = (load_files_strictly if options.strict else load_files)(
            store, options.feed
        )
    _print_rows_written(snapshot)
    failed_files_df = snapshot.read(FILE_REPORT).filter(F.col("status") == "failed")
    if options.strict and not failed_files_df.isEmpty():
        failed_files_df.select(
            F.col("first_bad_origin").alias("refused for this line")
        ).show(truncate=False)
        return 1
    return 0


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    table, batch_handler = STREAMS[options.name]
    batch_limits = {
        "files_per_batch": options.files_per_batch,
        "bytes_per_batch": options.bytes_per_batch,
    }
    if table is None:
        source_df = ndjson.stream_lines(spark, options.inbox, **batch_limits)
    else:
        source_df = stream_table(spark, table, options.inbox, **batch_limits)
    if batch_handler is settled.publish_settled_hours:
        source_df = settled.settled_hours(source_df, options.wait_minutes)
    run_stream(
        source_df,
        Store(spark, options.store),
        options.name,
        batch_handler,
        options.interval,
    )


def _parse_byte_size(text: str) -> int:
    """Parse a byte count with an optional k, m, g or t suffix (powers of 1024)."""
    power = "kmgt".find(text[-1:].lower()) + 1
    return int(text[:-1] if power else text) * 1024**power


def _show_progress(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_progress(Store(spark, options.store)).orderBy(F.desc("started_at")).show(
        options.show, truncate=False
    )


def _sync_replica(spark: SparkSession, options: argparse.Namespace) -> None:
    source = open_tables(spark, options.store)
    replica = Store(spark, options.copy)
    _print_rows_written(
        follow(replica, source.read(CHANGE_LOG))
        if replica.latest_version()
        else publish_snapshot(replica, source)
    )


def _run_compaction(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = all_tables()
    _print_rows_written(
        compact_tables(
            Store(spark, options.store),
            [tables[name] for name in options.table or tables],
        )
    )


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in Store(spark, options.store).unused_folders(options.keep_versions):
        print(folder)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    param_names = list(inspect.signature(options.query).parameters)[1:]
    result_df = options.query(
        spark, **{name: getattr(options, name) for name in param_names}
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)


def _print_rows_written(snapshot: Snapshot) -> None:
    print(f"version {snapshot.version}")
    for table_name, row_count in sorted(snapshot.rows_written.items()):
        print(f"{row_count:>14,} rows written to {table_name}")
