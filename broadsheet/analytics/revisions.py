"""Revision history for each article URL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.identity import require_article_ids
from broadsheet.functions.text import TEXT_FIELDS, fingerprint
from broadsheet.operators.joins import split_hot_keys
from broadsheet.operators.ordering import SLICE_COLUMN, sort_into_slices
from broadsheet.operators.scans import running_max, with_preceding_aggregates, total
from broadsheet.schemas import ORIGIN_SCHEMA

FETCH_ORDER = ("fetched_at", "article_id")

# Hot key threshold: a URL with up to this many observations is processed by a single task.
OBSERVATIONS_PER_TASK = 100_000


def revision_history(
    articles: DataFrame, task_sightings: int = OBSERVATIONS_PER_TASK
) -> DataFrame:
    """Return one row per URL and text version, with its validity interval (SCD Type 2).

    A new version starts whenever the title, description or content differs from the previous fetch,
    even if it reverts to earlier text. Texts are compared by fingerprint to avoid shuffling them.
    """
    text_hash = fingerprint(*TEXT_FIELDS).alias("text")
    observations = (
        require_article_ids(articles)
        .filter(F.col("url").isNotNull())
        .select("url", *FETCH_ORDER, "title", text_hash)
    )
    regular_rows, hot_rows = split_hot_keys(observations, ["url"], task_sightings)
    history = _build_history_by_url(regular_rows)
    return (
        history
        if hot_rows is None
        else history.unionByName(_build_history_by_slice(hot_rows))
    )


def stored_versions(stored: DataFrame) -> DataFrame:
    """Map each ``article_id`` that has a URL to the 1-based ``version`` of that URL's text.

    Takes rows from a stored table and numbers versions in the order their article lists were fetched.
    """
    sort_keys = ["fetched_at", *ORIGIN_SCHEMA.names, "article_id"]
    observation = F.struct(*sort_keys, fingerprint(*TEXT_FIELDS).alias("text")).alias(
        "sighting"
    )
    observations = (
        require_article_ids(stored)
        .filter(F.col("url").isNotNull())
        .select("url", observation)
        .distinct()
    )
    with_previous = with_preceding_aggregates(
        observations, ["url"], ["sighting"], previous=running_max("sighting")
    )
    is_new_version = (~F.col("sighting.text").eqNullSafe(F.col("previous.text"))).cast(
        "int"
    )
    with_version_counts = with_preceding_aggregates(
        with_previous.select("url", "sighting", is_new_version.alias("starts")),
        ["url"],
        ["sighting"],
        earlier=total("starts"),
    )
    return with_version_counts.select(
        "sighting.article_id",
        (F.col("earlier") + F.col("starts")).cast("int").alias("version"),
    )


def _build_history_by_url(observations: DataFrame) -> DataFrame:
    """Build the history with a single shuffle by URL. Relies on duplicates being adjacent in fetch order."""
    url_window = Window.partitionBy("url").orderBy(*FETCH_ORDER)
    cumulative_window = url_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def has_changed(column: str) -> Column:
        return ~F.col(column).eqNullSafe(F.lag(column).over(url_window))

    flagged = observations.withColumns(
        {"starts": has_changed("text"), "is_first": has_changed("article_id")}
    )
    numbered = flagged.filter("is_first").withColumn(
        "version", F.count_if("starts").over(cumulative_window)
    )
    versions = numbered.groupBy(
        "url", F.col("version").cast("int").alias("version"), "title"
    ).agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("sightings"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.select(
        "url", "version", "title", "valid_from", valid_to.alias("valid_to"), "sightings"
    )


def _build_history_by_slice(observations: DataFrame) -> DataFrame:
    """Detect versions within each slice of the fetch order, then number them consecutively across slices."""
    sliced = sort_into_slices(observations.distinct(), ["url", *FETCH_ORDER])

    # Only a slice's first URL can continue from the previous slice, so this broadcasts at most one row per slice.
    start_versions = F.broadcast(_compute_slice_start_versions(sliced))
    runs = _find_unchanged_text_runs(sliced).join(
        start_versions, [SLICE_COLUMN, "url"], "left"
    )
    version = F.coalesce("first_version", F.lit(1)) + F.col("run")

    # Each run contributes to its own version and supplies valid_to for the previous version.
    numbered = runs.withColumn("version", F.explode(F.array(version, version - 1)))
    is_own_version = F.col("version") == version
    by_version = numbered.filter(F.col("version") > 0).groupBy("url", "version")
    return by_version.agg(
        F.max(F.when(is_own_version, F.col("title"))).alias("title"),
        F.min(F.when(is_own_version, F.col("since"))).alias("valid_from"),
        F.min(F.when(~is_own_version, F.col("since"))).alias("valid_to"),
        F.sum(F.when(is_own_version, F.col("sightings"))).alias("sightings"),
    ).withColumn("version", F.col("version").cast("int"))


def _find_unchanged_text_runs(sliced: DataFrame) -> DataFrame:
    """Group consecutive rows with identical text into runs, numbered from 0 per slice and URL."""
    slice_window = Window.partitionBy(SLICE_COLUMN, "url").orderBy("_seq")
    flagged = sliced.withColumn(
        "changed", F.col("text") != F.lag("text").over(slice_window)
    )
    numbered = flagged.withColumn("run", F.count_if("changed").over(slice_window))
    return numbered.groupBy(SLICE_COLUMN, "url", "run", "text", "title").agg(
        F.min("fetched_at").alias("since"), F.count("*").alias("sightings")
    )


def _compute_slice_start_versions(sliced: DataFrame) -> DataFrame:
    """Compute each URL's starting version in each slice, omitting those that start at version 1."""
    first_urls = (
        sliced.groupBy(SLICE_COLUMN).agg(F.min("url").alias("url")).select("url")
    )
    slice_summaries = (
        _find_unchanged_text_runs(
            sliced.join(F.broadcast(first_urls), "url", "left_semi")
        )
        .groupBy(SLICE_COLUMN, "url")
        .agg(
            F.max("run").alias("changes"),
            F.min_by("text", "run").alias("opening"),
            F.max_by("text", "run").alias("closing"),
        )
    )
    url_window = Window.partitionBy("url").orderBy(SLICE_COLUMN)
    is_new_version = ~F.col("opening").eqNullSafe(F.lag("closing").over(url_window))
    with_version_counts = slice_summaries.withColumn(
        "versions", is_new_version.cast("long") + F.col("changes")
    )
    first_version = F.sum("versions").over(url_window) - F.col("changes")
    start_versions = with_version_counts.select(
        SLICE_COLUMN, "url", first_version.alias("first_version")
    )
    return start_versions.filter(F.col("first_version") > 1)
