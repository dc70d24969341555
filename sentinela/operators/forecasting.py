"""Forecasts of weekly estimated cases, learnt from all places together.

A place's next weeks are forecast as the mean of its last weeks. How many weeks to
look back is learnt: every span in ``SPANS`` is tried at past dates around the same
season of earlier years, over all places and diseases, and the one with the least
error is taken. A short span follows an epidemic, a long one evens out noise; which
is better depends on the season more than on the place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.weeks import epi_week_col, epi_year_col, week_start, week_start_col
from sentinela.operators.surveillance import place_of, week_of

SPANS = (1, 2, 4, 6, 8, 12, 16)
UNTRIED_SPAN = 8  # without earlier years
AHEAD = 4
YEARS_BACK = (1, 2, 3, 4)
AROUND = (-8, -4, 0, 4, 8)  # weeks around the same date of an earlier year
KEY = ("disease", "cod_municipio")


def week_number(year: Column, week: Column) -> Column:
    """Weeks since 1970, without gaps between years."""
    return F.floor((F.unix_date(week_start_col(year, week)) + 4) / 7)


def number_of_week(year: int, week: int) -> int:
    """``week_number`` of one week."""
    return ((week_start(year, week) - dt.date(1970, 1, 1)).days + 4) // 7


def weekly_cases(facts: DataFrame) -> DataFrame:
    """Estimated cases by disease, place and week number, from facts of one row per key."""
    week = week_of(F.col("id"))
    dated = facts.where("casos_est is not null and id is not null").select("disease", place_of(F.col("id")).alias("cod_municipio"), F.floor(week / 100).cast("int").alias("year"), (week % 100).cast("int").alias("w"), F.col("casos_est").cast("double").alias("cases"))
    return dated.where(F.col("year").between(1970, 2200) & F.col("w").between(1, 53)).select(*KEY, week_number(F.col("year"), F.col("w")).alias("week"), "cases")


def recent_means(cases: DataFrame, dates: list[int]) -> DataFrame:
    """For each date (a week number) and place, the mean of the last weeks over every span."""
    seen = cases.withColumn("date", F.explode(F.filter(F.array(*map(F.lit, dates)), lambda d: (F.col("week") <= d) & (F.col("week") > d - max(SPANS)))))
    means = [F.avg(F.when(F.col("week") > F.col("date") - n, F.col("cases"))).alias(f"m{n}") for n in SPANS]
    found = seen.groupBy("date", *KEY).agg(*means)
    # a span without any week takes the next longer one that has some
    return found.select("date", *KEY, *(F.coalesce(*(f"m{m}" for m in SPANS if m >= n)).alias(f"m{n}") for n in SPANS))


def best_span(cases: DataFrame, last: int) -> int:
    """The span with the least absolute error around the same season of earlier years."""
    dates = [last - 52 * y + d for y in YEARS_BACK for d in AROUND]
    dates = [d for d in dates if d + AHEAD <= last]
    came = cases.select(*KEY, "cases", F.explode(F.sequence(F.col("week") - AHEAD, F.col("week") - 1)).alias("date"))
    both = came.where(F.col("date").isin(dates)).join(recent_means(cases, dates), ["date", *KEY])
    errors = both.agg(*(F.sum(F.abs(F.col("cases") - F.col(f"m{n}"))).alias(f"m{n}") for n in SPANS)).first()
    return min(SPANS, key=lambda n: errors[f"m{n}"]) if errors["m1"] is not None else UNTRIED_SPAN


def forecast(facts: DataFrame, last: int) -> DataFrame:
    """Cases of the ``AHEAD`` weeks after ``last`` (a week number) for every disease
    and place with cases up to then; facts of later weeks are not looked at."""
    cases = weekly_cases(facts).where(F.col("week") <= last)
    recent = recent_means(cases, [last]).select(*KEY, F.col(f"m{best_span(cases, last)}").alias("mean"))
    latest = cases.groupBy(*KEY).agg(F.max_by("cases", "week").alias("latest"))
    level = latest.join(recent, [*KEY], "left").select(*KEY, F.greatest(F.coalesce("mean", "latest"), F.lit(0.0)).alias("forecast"), "latest")
    day = F.date_from_unix_date((F.col("week") * 7 - 4).cast("int"))
    ahead = level.withColumn("week", F.explode(F.sequence(F.lit(last + 1), F.lit(last + AHEAD))))
    return ahead.withColumn("SE", epi_year_col(day) * 100 + epi_week_col(day))


def forecast_error(forecasts: DataFrame, facts: DataFrame) -> DataFrame:
    """Mean absolute error by disease, beside that of repeating the latest value."""
    came = forecasts.join(weekly_cases(facts), [*KEY, "week"])
    error = lambda name: F.avg(F.abs(F.col("cases") - F.col(name)))
    return came.groupBy("disease").agg(F.count("*").alias("weeks"), error("forecast").alias("error"), error("latest").alias("error_of_repeating"))
