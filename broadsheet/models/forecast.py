"""Forecast each source's daily article count as its recent level times a weekday factor.

Most sources have too little data to estimate their own weekly seasonality, so it is pooled across
all sources. The estimate uses medians, which are robust to single-day spikes.
"""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.arguments import Day, check_date
from broadsheet.operators.report import count_by_day
from broadsheet.operators.search import filter_date_range
from broadsheet.session import checkpoint

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 28


def compute_weekday_factors(daily_totals: dict[date, int]) -> list[float]:
    """Return seasonal factors for Monday to Sunday: each weekday's median total over the mean of the medians."""
    daily_mean = sum(daily_totals.values()) / len(daily_totals)
    weekday_medians = [
        median(
            [n for day, n in daily_totals.items() if day.weekday() == weekday]
            or [daily_mean]
        )
        for weekday in range(DAYS_PER_WEEK)
    ]
    # Add-one smoothing keeps every factor positive, even when the history is nearly empty.
    mean_of_medians = sum(weekday_medians) / DAYS_PER_WEEK
    return [(n + 1) / (mean_of_medians + 1) for n in weekday_medians]


def forecast_week(
    articles: DataFrame,
    first_day: Day,
    last_day: Day,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Fit on ``first_day`` through ``last_day`` and forecast the next week for each source in that range.

    Each row has the ``forecast``, the ``actual`` count and ``last_week`` as a seasonal naive baseline.
    """
    first_day, last_day = check_date(first_day), check_date(last_day)
    history_days = [
        first_day + timedelta(i) for i in range((last_day - first_day).days + 1)
    ]
    if not history_days:
        raise ValueError("the history must hold at least one day")
    with_source = articles.filter(F.col("source_id").isNotNull())
    in_range = filter_date_range(
        with_source, first_day, last_day + timedelta(DAYS_PER_WEEK)
    )
    counts = checkpoint(count_by_day(in_range, "source_id"))
    history = counts.filter(F.col("day") <= last_day)

    daily_totals = dict(history.groupBy("day").agg(F.sum("num_articles")).collect())
    factors = compute_weekday_factors(
        {day: daily_totals.get(day, 0) for day in history_days}
    )
    decay = 0.5 ** (1 / half_life)
    exposure = sum(
        decay ** (last_day - day).days * factors[day.weekday()] for day in history_days
    )
    weighted_count = F.col("num_articles") * F.pow(
        decay, F.datediff(F.lit(last_day), "day")
    )
    levels = history.groupBy("source_id").agg(
        (F.sum(weighted_count) / exposure).alias("level")
    )

    forecast_days = F.sequence(
        F.lit(last_day + timedelta(1)), F.lit(last_day + timedelta(DAYS_PER_WEEK))
    )
    actuals = counts.select("source_id", "day", F.col("num_articles").alias("actual"))
    baseline = history.select(
        "source_id",
        F.date_add("day", DAYS_PER_WEEK).alias("day"),
        F.col("num_articles").alias("last_week"),
    )
    source_days = levels.withColumn("day", F.explode(forecast_days))
    joined = source_days.join(actuals, ["source_id", "day"], "left").join(
        baseline, ["source_id", "day"], "left"
    )
    return joined.fillna(0, ["actual", "last_week"]).select(
        "source_id",
        F.col("day").cast("string").alias("date_col"),
        "actual",
        "last_week",
        (F.col("level") * F.get(F.lit(factors), F.weekday("day"))).alias("forecast"),
    )
