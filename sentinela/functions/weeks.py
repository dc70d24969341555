"""Epidemiological week arithmetic.

Epidemiological weeks start on Sunday and week 1 is the week holding
4 January. A day's week is found from the Wednesday of its Sunday-start
week: that Wednesday's calendar year is the epidemiological year, and its
day of year gives the week number.

Each rule exists twice: as plain Python on dates, for run parameters such as
the target week that become literals in a plan, and as Column expressions for
per-row use inside Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epi_week(day: dt.date) -> tuple[int, int]:
    """(year, week) of the epidemiological week holding ``day``."""
    # Python: Monday=0 .. Sunday=6; days since the week's Sunday:
    since_sunday = (day.weekday() + 1) % 7
    wednesday = day + dt.timedelta(days=3 - since_sunday)
    return wednesday.year, (wednesday.timetuple().tm_yday - 1) // 7 + 1


def year_start(year: int) -> dt.date:
    """The Sunday that starts epidemiological week 1 of ``year``."""
    jan4 = dt.date(year, 1, 4)
    return jan4 - dt.timedelta(days=(jan4.weekday() + 1) % 7)


def weeks_in_year(year: int) -> int:
    """Number of epidemiological weeks in ``year`` (52 or 53)."""
    return (year_start(year + 1) - year_start(year)).days // 7


def week_start(year: int, week: int) -> dt.date:
    """First day (a Sunday) of week ``week`` of ``year``; any week number."""
    return year_start(year) + dt.timedelta(days=7 * (week - 1))


def target_week(as_of: dt.date) -> tuple[int, int]:
    """Last complete epidemiological week before ``as_of``.

    A run on ``as_of`` collects up to the week of the day one week earlier,
    so year and week always come from the same calendar rule.
    """
    return epi_week(as_of - dt.timedelta(days=7))


def target_week_compat(as_of: dt.date) -> tuple[int, int]:
    """The legacy target: calendar year paired with ISO week minus one.

    Kept to reproduce the original collector and ingestor. It disagrees with
    :func:`target_week` around year ends (ISO week 1 gives week 0).
    """
    return as_of.year, as_of.isocalendar()[1] - 1


def history_years(as_of: dt.date, years: int = 5) -> tuple[int, int]:
    """First and last calendar year of the collection window, inclusive."""
    return as_of.year - (years - 1), as_of.year


# Column versions -----------------------------------------------------------


def epi_wednesday_col(day: Column) -> Column:
    """Wednesday of the Sunday-start week holding ``day`` (Spark: Sunday=1)."""
    return F.date_add(day, 4 - F.dayofweek(day))


def epi_year_col(day: Column) -> Column:
    return F.year(epi_wednesday_col(day))


def epi_week_col(day: Column) -> Column:
    return (F.floor((F.dayofyear(epi_wednesday_col(day)) - 1) / 7) + 1).cast("int")


def year_start_col(year: Column) -> Column:
    """Sunday starting epidemiological week 1 of ``year``."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    return F.date_sub(jan4, F.dayofweek(jan4) - 1)


def weeks_in_year_col(year: Column) -> Column:
    return (F.datediff(year_start_col(year + 1), year_start_col(year)) / 7).cast("int")


def week_start_col(year: Column, week: Column) -> Column:
    return F.date_add(year_start_col(year), (week - 1) * 7)


def wall_clock(moment: dt.datetime) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``), independent of the
    session's and the machine's time zones."""
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
