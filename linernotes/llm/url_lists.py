"""Classify captures against the URL blocklists and allowlists that were in effect at fetch time.

Timestamped entries are converted to validity intervals. The as-of join is a plain equi-join on pattern and time
bucket, so Spark can split a skewed host, and a capture joins few intervals however often its pattern has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.operators.relational import with_columns_evaluated_once, lookup
from linernotes.session import materialize_and_measure

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

_OPEN_ENDED_MICROS = 2**63 - 1
# An entry's changes are sorted within window partitions of 2 ** 36 microseconds (about 19 hours).
_PERIOD_BITS = 36
# Matches scheme and user info, host (group 1), port, and path (group 2).
_URL = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert (list_name, pattern, action, dated) entries to (list_name, pattern, action, valid_from, valid_to).

    A pattern is a domain, which also matches its subdomains, plus an optional path, which also matches its subpaths.
    An entry is valid from its timestamp up to, but excluding, the next one for that list and pattern; a null
    `valid_to` means open-ended. `remove` only closes the previous interval. On equal timestamps the precedence is
    `remove`, `allow`, `block`. Duplicates count once. Entries without a host, timestamp or known action are ignored.
    """
    valid_entries = entries.filter(
        F.col("action").isin(BLOCK, ALLOW, REMOVE) & F.isnotnull("dated")
    )
    labels = _host_labels("pattern")
    segments = _path_segments("pattern")
    valid_entries = valid_entries.filter(F.size(labels) > 0).select(
        "list_name",
        _build_url_pattern(labels, segments).alias("pattern"),
        "action",
        F.col("dated").cast("timestamp"),
    )
    priority = F.array_position(F.lit([BLOCK, ALLOW, REMOVE]), F.col("action"))
    changes = valid_entries.groupBy("list_name", "pattern", "dated").agg(
        F.max_by("action", priority).alias("action")
    )
    changes = changes.withColumn(
        "period", F.shiftright(F.unix_micros("dated"), _PERIOD_BITS)
    )

    period_key = ["list_name", "pattern", "period"]
    next_period_start = F.lead(F.min("dated")).over(
        Window.partitionBy("list_name", "pattern").orderBy("period")
    )
    periods = changes.groupBy(*period_key).agg(
        next_period_start.alias("next_period_from")
    )
    valid_to = F.coalesce(
        F.lead("dated").over(Window.partitionBy(*period_key).orderBy("dated")),
        "next_period_from",
    )
    intervals = (
        lookup(changes, periods, period_key)
        .withColumn("valid_to", valid_to)
        .filter(F.col("action") != REMOVE)
    )
    return intervals.select(
        "list_name", "pattern", "action", F.col("dated").alias("valid_from"), "valid_to"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `verdict` struct (blocked, n_active, and the deciding `entry`) to each row with (url, fetched_at).

    Of the `n_active` matching entries valid at fetch time, the one with the longest domain, then path, decides. Ties
    go to `allow`, then to the last list by name. Case, scheme, user info, port, query and fragment are ignored.

    All rows are preserved, including duplicates. A row with a null URL, no host or a null timestamp has no active
    entry and is not blocked; with no entries, nothing is blocked. URLs may be of any length. Other columns pass
    through, but an existing `verdict` is overwritten. Empty input gives empty output.
    """
    max_depths = F.array(
        F.max(F.size(_host_labels("pattern"))), F.max(F.size(_path_segments("pattern")))
    )
    intervals, (max_labels, max_segments) = materialize_and_measure(
        build_validity_intervals(entries), "intervals", max_depths
    )
    buckets = _bucket_intervals(intervals)
    levels = buckets.groupBy("pattern").agg(F.collect_set("level").alias("levels"))

    fetch_micros = F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("moment")
    probes = _explode_candidate_patterns(
        captures.select("url", fetch_micros).dropna(),
        max_labels or 1,
        max_segments or 0,
    )
    probes = lookup(probes, levels, "pattern").select(
        "url", "moment", "pattern", F.explode("levels").alias("level")
    )
    matches = lookup(
        probes.withColumn("cell", F.expr("shiftright(moment, level)")),
        buckets,
        ["pattern", "level", "cell"],
    )
    active = matches.filter(
        F.col("moment").between(F.col("first"), F.col("last"))
    ).select("url", "moment", "ranked")
    verdict_aggs = F.count("*").alias("n_active"), F.max("ranked")["entry"].alias(
        "entry"
    )
    verdicts = active.distinct().groupBy("url", "moment").agg(*verdict_aggs)

    joined = lookup(
        captures.select(F.struct("*").alias("row"), "url", fetch_micros),
        verdicts,
        ["url", "moment"],
        "left",
    )
    is_blocked = F.col("entry.action").eqNullSafe(BLOCK).alias("blocked")
    verdict = F.struct(
        is_blocked, F.coalesce("n_active", F.lit(0)).alias("n_active"), "entry"
    )
    return joined.select(
        F.col("row").withField("verdict", verdict).alias("row")
    ).select("row.*")


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Assign each interval to the one or two time buckets it overlaps, using the smallest bucket size that fits it.

    A bucket (`cell`) at a given `level` spans 2 ** level microseconds, and bucket sizes grow by a factor of 16.
    No bucket therefore holds more than 17 intervals of the same list and pattern.
    """
    precedence = (
        F.size(_host_labels("pattern")),
        F.size(_path_segments("pattern")),
        F.col("action") == ALLOW,
    )
    spans = intervals.select(
        "pattern",
        F.unix_micros("valid_from").alias("first"),
        F.coalesce(F.unix_micros("valid_to") - 1, F.lit(_OPEN_ENDED_MICROS)).alias(
            "last"
        ),
        F.struct(*precedence, F.struct("*").alias("entry")).alias("ranked"),
    )
    spans = spans.withColumn(
        "level",
        F.least(4 * F.length(F.hex(F.try_subtract("last", "first"))), F.lit(63)),
    )
    return spans.withColumn(
        "cell",
        F.expr("explode(sequence(shiftright(first, level), shiftright(last, level)))"),
    )


def _explode_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Return one row per `pattern` that matches the URL, up to the maximum host and path depth in any list."""
    parsed = with_columns_evaluated_once(
        captures, labels=_host_labels("url"), segments=_path_segments("url")
    ).filter(F.size("labels") > 0)
    parsed = parsed.withColumn(
        "up",
        F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))),
    )
    parsed = parsed.withColumn(
        "down",
        F.explode(
            F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(max_segments)))
        ),
    )
    pattern = _build_url_pattern(
        F.slice("labels", -F.col("up"), "up"), F.slice("segments", 1, "down")
    )
    return parsed.select(*captures.columns, pattern.alias("pattern"))


def _host_labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.regexp_extract(F.lower(url_col), _URL, 1), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return F.array_remove(F.split(F.regexp_extract(F.lower(url_col), _URL, 2), "/"), "")


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
