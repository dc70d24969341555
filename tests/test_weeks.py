"""Epidemiological week rules, checked against a brute-force calendar walk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sentinela.functions import weeks as W


def brute_week(day: dt.date) -> tuple[int, int]:
    """Find the Sunday-start week holding ``day`` by walking back to Sunday
    and counting weeks from the Sunday on or before 4 January."""
    sunday = day
    while sunday.weekday() != 6:
        sunday -= dt.timedelta(days=1)
    for year in (sunday.year + 1, sunday.year, sunday.year - 1):
        jan4 = dt.date(year, 1, 4)
        start = jan4
        while start.weekday() != 6:
            start -= dt.timedelta(days=1)
        if sunday >= start:
            return year, (sunday - start).days // 7 + 1
    raise AssertionError(day)


def test_python_rule_matches_brute_force():
    day = dt.date(1995, 1, 1)
    while day < dt.date(2035, 1, 1):
        assert W.epi_week(day) == brute_week(day), day
        day += dt.timedelta(days=1)


def test_column_rule_matches_python(spark):
    df = spark.range(0, 365 * 30).select(F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    rows = df.select("d", W.epi_year_col(F.col("d")).alias("y"), W.epi_week_col(F.col("d")).alias("w")).collect()
    for r in rows:
        assert (r.y, r.w) == W.epi_week(r.d), r.d


def test_year_lengths():
    assert W.weeks_in_year(2020) == 53
    assert W.weeks_in_year(2025) == 53
    assert [W.weeks_in_year(y) for y in (2021, 2022, 2023, 2024, 2026)] == [52] * 5
    assert W.week_start(2026, 45) == dt.date(2026, 11, 8)
    assert W.year_start(2025) == dt.date(2024, 12, 29)


def test_column_lengths_match(spark):
    rows = spark.range(1990, 2060).select(
        F.col("id").cast("int").alias("y"), W.weeks_in_year_col(F.col("id").cast("int")).alias("n")
    ).collect()
    assert all(r.n == W.weeks_in_year(r.y) for r in rows)


def test_targets_around_year_ends():
    # (as_of, legacy target, target) pairs around year ends
    cases = [
        (dt.date(2024, 1, 3), (2024, 0), (2023, 52)),
        (dt.date(2024, 12, 30), (2024, 0), (2024, 52)),
        (dt.date(2026, 3, 11), (2026, 10), (2026, 9)),
        (dt.date(2027, 1, 1), (2027, 52), (2026, 51)),
        (dt.date(2026, 11, 18), (2026, 46), (2026, 45)),
    ]
    for as_of, legacy, fixed in cases:
        assert W.target_week_compat(as_of) == legacy
        assert W.target_week(as_of) == fixed
