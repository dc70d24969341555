"""Request planning: which week ranges each key still needs, one request per
key and year, and the service parameters of each request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.weeks import weeks_in_year_col


def _years(first, last):
    """Years ``first..last`` as an array; empty when ``first > last``.

    ``sequence`` counts down when its start exceeds its end, so the empty
    case is explicit.
    """
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def plan_requests(stale: DataFrame, target: tuple[int, int], first_year: int) -> DataFrame:
    """Week ranges that tile each stale key's gap up to the target week.

    One row per year from ``max(first_year, cy)`` to the target's year:
    weeks start after the cursor in the cursor's year, else at 1, and end at
    the target week in the target's year, else at the year's real length.
    Empty ranges are dropped.
    """
    ty, tw = target
    years = _years(F.greatest(F.lit(first_year), F.col("cy")), F.lit(ty))
    p = stale.select(
        F.col("cod_municipio").alias("geocode"), "disease", "cy", "cw", F.explode(years).alias("year")
    )
    p = p.select(
        "geocode",
        "disease",
        "year",
        F.when(F.col("year") == F.col("cy"), F.col("cw") + 1).otherwise(F.lit(1)).alias("ew_start"),
        F.when(F.col("year") == F.lit(ty), F.lit(tw)).otherwise(weeks_in_year_col(F.col("year"))).alias("ew_end"),
    )
    return p.filter(F.col("ew_start") <= F.col("ew_end"))


def plan_requests_compat(lookup: DataFrame, year: int, week: int, first_year: int) -> DataFrame:
    """The legacy plan, reproduced: week ``week`` of ``year`` is the target,
    past years always end at week 53, a past-year cursor at or beyond
    ``week`` restarts its year at week 1, and no range is dropped.
    """
    fresh = (F.col("cy") == F.lit(year)) & (F.col("cw") >= F.lit(week))
    years = _years(F.greatest(F.lit(first_year), F.col("cy")), F.lit(year))
    p = lookup.filter(~fresh).select(
        F.col("cod_municipio").alias("geocode"), "disease", "cy", "cw", F.explode(years).alias("year")
    )
    resume = (F.col("year") == F.col("cy")) & (F.col("cw") < F.lit(week))
    return p.select(
        "geocode",
        "disease",
        "year",
        F.when(resume, F.col("cw") + 1).otherwise(F.lit(1)).alias("ew_start"),
        F.when(F.col("year") == F.lit(year), F.lit(week)).otherwise(F.lit(53)).alias("ew_end"),
    )


def request_params(plan: DataFrame) -> DataFrame:
    """Service query parameters of each planned request, all as text."""
    year = F.col("year").cast("string")
    return plan.select(
        F.col("geocode").cast("int").alias("geocode"),
        "disease",
        F.lit("csv").alias("format"),
        F.col("ew_start").cast("string").alias("ew_start"),
        F.col("ew_end").cast("string").alias("ew_end"),
        year.alias("ey_start"),
        year.alias("ey_end"),
    )
