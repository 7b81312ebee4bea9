"""Trend and overlap analytics for tracked phrases and headline terms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.text import extract_words
from broadsheet.functions.times import utc_day
from broadsheet.operators.joins import join_null_safe
from broadsheet.operators.ordering import top_n_per_group, with_rank_and_total
from broadsheet.operators.report import count_by_day, filter_dated
from broadsheet.session import checkpoint

DAYS_PER_WEEK = 7
BLOCK_SIZE = 256


def _sum_preceding_days(
    measure: str, key: str, day: str, max_lag: int, min_lag: int
) -> Column:
    """Sum ``measure`` per key from ``max_lag`` to ``min_lag`` days earlier. Missing days count as 0."""
    lookback_window = (
        Window.partitionBy(key)
        .orderBy(F.unix_date(day))
        .rangeBetween(-max_lag, -min_lag)
    )
    return F.coalesce(F.sum(measure).over(lookback_window), F.lit(0))


def detect_volume_spikes(
    articles: DataFrame, min_articles: int = 10, min_ratio: int = 3
) -> DataFrame:
    """Find days when a phrase's volume is at least ``min_ratio`` times its mean over the previous 7 days."""
    daily_counts = count_by_day(articles, "phrase").select(
        "phrase",
        F.col("day").cast("string").alias("date_col"),
        F.col("num_articles").alias("articles"),
        _sum_preceding_days("num_articles", "phrase", "day", DAYS_PER_WEEK, 1).alias(
            "previous_week"
        ),
    )
    count = F.col("articles")
    baseline = F.col("previous_week")
    spikes = daily_counts.filter(
        (count >= min_articles)
        & (baseline > 0)
        & (DAYS_PER_WEEK * count >= min_ratio * baseline)
    )
    return spikes.withColumn("ratio", DAYS_PER_WEEK * count / baseline)


def compute_share_of_voice(articles: DataFrame) -> DataFrame:
    """Count distinct URLs per phrase and week (starting Monday), with share, rank and week-over-week change."""
    day = utc_day("published_at")
    with_url = filter_dated(articles).filter(F.col("url").isNotNull())
    by_week = with_url.groupBy(
        "phrase", F.date_sub(day, F.weekday(day)).alias("week_start")
    )
    counts = by_week.agg(F.count_distinct("url").alias("urls"))
    change = F.col("urls") - _sum_preceding_days(
        "urls", "phrase", "week_start", DAYS_PER_WEEK, DAYS_PER_WEEK
    )
    ranked = with_rank_and_total(
        checkpoint(counts.withColumn("change", change)), ["week_start"], "urls"
    )
    share = (F.col("urls") / F.col("group_total")).alias("share")
    return ranked.select("phrase", "week_start", "urls", share, "rnk", "change")


def compute_phrase_overlap(
    articles: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the phrase pairs that share a URL, with their shared URL count and Jaccard index."""
    url_phrases = checkpoint(
        articles.filter(F.col("url").isNotNull()).select("url", "phrase").distinct()
    )
    url_counts = url_phrases.groupBy("phrase").agg(F.count("*").alias("urls"))
    pairs = _count_shared_urls(url_phrases, block_size)
    for side in "ab":
        side_counts = url_counts.toDF(f"phrase_{side}", f"urls_{side}")
        pairs = join_null_safe(pairs, side_counts, [f"phrase_{side}"])
    jaccard = F.col("shared") / (F.col("urls_a") + F.col("urls_b") - F.col("shared"))
    return pairs.withColumn("jaccard", jaccard)


def _count_shared_urls(url_phrases: DataFrame, block_size: int) -> DataFrame:
    """Count the URLs shared by each phrase pair without generating the pairs for every URL.

    URLs with a single phrase are dropped. The phrases of each remaining URL are hashed into blocks
    of about ``block_size``, and identical block pairs are counted across URLs. Only distinct block
    pairs are exploded, and the work for each is bounded regardless of how many phrases a URL has.
    """
    shared_urls = (
        url_phrases.groupBy("url")
        .agg(F.count("*").alias("phrases"))
        .filter(F.col("phrases") > 1)
    )
    num_blocks = F.ceil(F.col("phrases") / block_size).alias("blocks")
    blocks = (
        join_null_safe(url_phrases, shared_urls.select("url", num_blocks), ["url"])
        .groupBy(
            "url",
            "blocks",
            F.pmod(F.xxhash64("phrase"), F.col("blocks")).alias("block"),
        )
        .agg(F.sort_array(F.collect_list("phrase")).alias("members"))
    )
    block = F.col("block")
    other_block = F.col("other")
    replicated_blocks = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block_pairs = (
        replicated_blocks.groupBy(
            "url", F.least(block, other_block), F.greatest(block, other_block)
        )
        .agg(
            F.max(F.when(block <= other_block, F.col("members"))).alias("left"),
            F.max(F.when(block >= other_block, F.col("members"))).alias("right"),
        )
        .groupBy("left", "right")
        .agg(F.count("*").alias("links"))
    )
    is_cross_block = (F.col("left") != F.col("right")).alias("across")
    left_exploded = block_pairs.select(
        "links", is_cross_block, "right", F.explode("left").alias("a")
    )
    pairs = left_exploded.select("links", "across", "a", F.explode("right").alias("b"))
    return (
        pairs.filter(F.col("across") | (F.col("a") < F.col("b")))
        .groupBy(
            F.least("a", "b").alias("phrase_a"), F.greatest("a", "b").alias("phrase_b")
        )
        .agg(F.sum("links").alias("shared"))
    )


def find_trending_terms(
    articles: DataFrame, top_n: int = 10, min_articles: int = 3
) -> DataFrame:
    """Find each day's top headline terms by day-over-day growth, counting a term once per article."""
    with_title = filter_dated(articles).filter(F.col("title").isNotNull())
    titles = with_title.select(
        "article_id", utc_day("published_at").alias("day"), "title"
    ).distinct()
    terms = F.explode(
        F.array_distinct(
            F.transform(extract_words("title"), lambda word: F.lower(word))
        )
    )
    by_day_and_term = titles.select("day", terms.alias("term")).groupBy("day", "term")
    daily_counts = by_day_and_term.agg(F.count("*").alias("articles")).withColumn(
        "previous", _sum_preceding_days("articles", "term", "day", 1, 1)
    )
    current_count = F.col("articles")
    previous_count = F.col("previous")
    trending = daily_counts.filter(
        (current_count >= min_articles) & (current_count > previous_count)
    )
    scored = trending.withColumn("rise", (current_count + 1) / (previous_count + 1))
    top_terms = top_n_per_group(
        scored, [F.desc("rise"), F.desc("articles"), "term"], top_n, ["day"]
    )
    return top_terms.select(
        F.col("day").cast("string").alias("date_col"),
        F.col("position").cast("int"),
        "term",
        "articles",
        "previous",
        "rise",
    )
