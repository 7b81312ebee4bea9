"""Evaluate captured URLs against blocklists and allowlists as of fetch time, without Python UDFs.

A list is a change log with columns ``target``, ``action``, ``category``, ``effective_at`` and
``expires_at``. A target is a domain (including its subdomains) with an optional path prefix. The
action is ``block``, ``allow`` or ``remove``. An entry is valid until it expires or the next entry
for the same target takes effect.

The lookup is an as-of join: captures and validity intervals are range-sorted together by target and
time, and each capture takes the latest preceding interval. A capture therefore matches at most one
entry per target, and a skewed host with a third of all captures is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.operators.scans import (
    running_max,
    with_preceding_aggregates,
    running_min,
)
from broadsheet.session import materialize_to_parquet

# In ascending precedence, to break ties between entries with the same target and timestamp.
ACTIONS = ("remove", "allow", "block")

AUTHORITY_PREFIX_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?"
HOST_AND_PATH_PATTERN = (
    AUTHORITY_PREFIX_PATTERN + r"(\[[^\]/?#]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host without user info, port or leading and trailing dots; null if missing."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)), F.lit(".")),
        F.lit(""),
    )


def _extract_host_labels(url_col: str) -> Column:
    return F.split(extract_host(url_col), r"\.")


def _extract_path_segments(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.regexp_extract(url_col, HOST_AND_PATH_PATTERN, 2), "/"), ""
    )


def _build_target_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the half-open interval ``[valid_from, valid_to)`` of each block and allow entry.

    A null bound is open-ended, so an entry without ``effective_at`` is valid from the beginning.
    Entries without a host or a known action are dropped, and the rest are deduplicated.
    """
    precedence = F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
    valid_entries = entries.filter(
        extract_host("target").isNotNull() & (precedence > 0)
    ).select(
        _build_target_key(
            _extract_host_labels("target"), _extract_path_segments("target")
        ).alias("target"),
        F.size(_extract_host_labels("target")).alias("labels"),
        F.size(_extract_path_segments("target")).alias("segments"),
        F.col("effective_at").alias("valid_from"),
        F.struct(
            precedence, F.lower("action").alias("action"), "category", "expires_at"
        ).alias("entry"),
    )
    changes = valid_entries.groupBy("target", "labels", "segments", "valid_from").agg(
        F.max("entry").alias("entry")
    )
    newest_first = [F.col("valid_from").desc_nulls_last()]
    with_next_change = with_preceding_aggregates(
        materialize_to_parquet(changes),
        ["target"],
        newest_first,
        next_at=running_min("valid_from"),
    )
    return with_next_change.filter(F.col("entry.action") != "remove").select(
        "target",
        "labels",
        "segments",
        "entry.action",
        "entry.category",
        "valid_from",
        F.least("next_at", "entry.expires_at").alias("valid_to"),
    )


def _match_visits_to_targets(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per visit and listed target that matches its URL."""
    max_depths = intervals.agg(F.max("labels"), F.max("segments")).first()
    parsed = visits.select(
        "url",
        "fetched_at",
        _extract_host_labels("url").alias("labels"),
        _extract_path_segments("url").alias("segments"),
    )
    labels = F.col("labels")
    segments = F.col("segments")
    # Skip domain suffixes and path prefixes longer than any listed target, since they cannot match.
    domains = parsed.filter(labels.isNotNull()).withColumn(
        "kept_labels",
        F.explode(
            F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_depths[0] or 1)))
        ),
    )
    paths = domains.withColumn(
        "kept_segments",
        F.explode(
            F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_depths[1] or 0)))
        ),
    )
    target = _build_target_key(
        F.slice(labels, -F.col("kept_labels"), "kept_labels"),
        F.slice(segments, 1, "kept_segments"),
    )
    listed_targets = broadcast_if_small(intervals.select("target").distinct())
    return join_null_safe(
        paths.select("url", "fetched_at", target.alias("target")),
        listed_targets,
        ["target"],
        "left_semi",
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the matching ``rule`` to ``captures``, which must have ``url`` and ``fetched_at``.

    ``rule`` is the most specific interval valid at fetch time: longest domain first, then longest
    path. Interval starts are inclusive and ends are exclusive. Hosts are case-insensitive; paths are
    case-sensitive. A capture without a matching rule, host or timestamp is not blocked.
    Duplicate rows are preserved, existing ``blocked`` and ``rule`` columns are overwritten, and
    either input may be empty.
    """
    intervals = materialize_to_parquet(build_validity_intervals(entries))
    visits = captures.select("url", "fetched_at").dropna().distinct()
    rule = F.struct(
        "valid_from", "labels", "segments", "target", "action", "category", "valid_to"
    )
    interval_starts = intervals.select(
        "target", F.col("valid_from").alias("at"), rule.alias("opened")
    )
    lookups = _match_visits_to_targets(visits, intervals).withColumnRenamed(
        "fetched_at", "at"
    )
    events = materialize_to_parquet(
        interval_starts.unionByName(lookups, allowMissingColumns=True)
    )
    with_latest_rule = with_preceding_aggregates(
        events, ["target"], ["at", "url"], rule=running_max("opened")
    )

    is_active = F.col("rule").isNotNull() & F.coalesce(
        F.col("at") < F.col("rule.valid_to"), F.lit(True)
    )
    matches_by_visit = with_latest_rule.filter(
        F.col("url").isNotNull() & is_active
    ).groupBy("url", F.col("at").alias("fetched_at"))
    output_rule = F.struct(
        "rule.target",
        "rule.action",
        "rule.category",
        "rule.valid_from",
        "rule.valid_to",
    )
    best_matches = matches_by_visit.agg(
        F.max_by(output_rule, F.struct("rule.labels", "rule.segments")).alias("rule")
    )
    nested_captures = captures.drop("blocked", "rule").select(
        F.struct("*").alias("capture"), "url", "fetched_at"
    )
    is_blocked = F.col("rule.action").eqNullSafe("block")
    return join_null_safe(
        nested_captures, best_matches, ["url", "fetched_at"], "left"
    ).select("capture.*", is_blocked.alias("blocked"), "rule")
