"""Collection cursors: one row per (place, disease) saying how far collection
got (last year and week requested successfully, and when that changed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.weeks import week_start, week_start_col

YEAR = "ano_ultima_coleta"
WEEK = "semana_ultima_coleta"
STAMP = "data_ultima_coleta"
CURSOR_COLUMNS = ("cod_municipio", "disease", YEAR, WEEK, STAMP)


def before(year, week, t_year: int, t_week: int):
    """(year, week) strictly before the target, in (year, week) order."""
    return (year < F.lit(t_year)) | ((year == F.lit(t_year)) & (week < F.lit(t_week)))


def at_or_before(year, week, t_year: int, t_week: int):
    return (year < F.lit(t_year)) | ((year == F.lit(t_year)) & (week <= F.lit(t_week)))


def latest_cursors(cursors: DataFrame) -> DataFrame:
    """One row per cursor key: the latest ``data_ultima_coleta`` wins, ties
    go to the greater year, then week (nulls lose).

    A max over a struct is a partial aggregate, so repeated keys collapse on
    the map side before the shuffle.
    """
    best = F.max(F.struct(F.col(STAMP), F.col(YEAR), F.col(WEEK))).alias("c")
    return cursors.groupBy("cod_municipio", "disease").agg(best).select(
        "cod_municipio", "disease", F.col(f"c.{YEAR}").alias(YEAR), F.col(f"c.{WEEK}").alias(WEEK),
        F.col(f"c.{STAMP}").alias(STAMP),
    )


def cursor_lookup(keys: DataFrame, cursors: DataFrame, first_year: int) -> DataFrame:
    """Attach each key's cursor; a missing one reads as week 0 of ``first_year``.

    ``keys`` holds integer ``cod_municipio`` and ``disease``; ``cursors`` is
    already one row per key. A cursor with a null year or week is missing.
    Output adds ``cy``, ``cw`` and ``has_cursor``.
    """
    c = cursors.select(
        F.col("cod_municipio").alias("c_code"), F.col("disease").alias("c_disease"), YEAR, WEEK
    )
    k = keys.withColumn("_code", F.col("cod_municipio").cast("string"))
    j = k.join(c, (k["_code"] == c["c_code"]) & (k["disease"] == c["c_disease"]), "left")
    usable = F.col(YEAR).isNotNull() & F.col(WEEK).isNotNull()
    return j.select(
        "cod_municipio",
        "disease",
        F.when(usable, F.col(YEAR)).otherwise(F.lit(first_year)).alias("cy"),
        F.when(usable, F.col(WEEK)).otherwise(F.lit(0)).alias("cw"),
        usable.alias("has_cursor"),
    )


def stale_keys(lookup: DataFrame, target: tuple[int, int]) -> DataFrame:
    """Keys whose (cy, cw) is before the target week."""
    ty, tw = target
    return lookup.filter(before(F.col("cy"), F.col("cw"), ty, tw)).select("cod_municipio", "disease", "cy", "cw")


def stale_keys_compat(lookup: DataFrame, year: int, week: int) -> DataFrame:
    """Legacy freshness test: stale unless in ``year`` at or past ``week``."""
    fresh = (F.col("cy") == F.lit(year)) & (F.col("cw") >= F.lit(week))
    return lookup.filter(~fresh).select("cod_municipio", "disease", "cy", "cw")


def ready_cursors(cursors: DataFrame, target: tuple[int, int]) -> DataFrame:
    """Cursors with both parts set and at or before the target week."""
    ty, tw = target
    return cursors.filter(
        F.col(YEAR).isNotNull() & F.col(WEEK).isNotNull() & at_or_before(F.col(YEAR), F.col(WEEK), ty, tw)
    )


def ready_cursors_compat(cursors: DataFrame, year: int, week: int) -> DataFrame:
    """Legacy readiness: any earlier year, or exactly ``week`` of ``year``.
    A cursor without a year or week is not ready."""
    return cursors.filter(F.col(WEEK).isNotNull()).filter(
        (F.col(YEAR) < F.lit(year)) | ((F.col(YEAR) == F.lit(year)) & (F.col(WEEK) == F.lit(week)))
    )


def cursor_lag(cursors: DataFrame, target: tuple[int, int]) -> DataFrame:
    """Weeks between each cursor's week and the target; negative when ahead."""
    start = F.lit(week_start(*target))
    lag = F.datediff(start, week_start_col(F.col(YEAR), F.col(WEEK))) / 7
    return cursors.select("cod_municipio", "disease", lag.cast("int").alias("weeks_behind"))


def duplicate_cursor_keys(cursors: DataFrame) -> DataFrame:
    """Cursor keys held by more than one row, with their distinct row count."""
    return (
        cursors.groupBy("cod_municipio", "disease")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in CURSOR_COLUMNS])).alias("n_distinct"),
        )
        .filter(F.col("n_rows") > 1)
    )


def orphan_cursors(cursors: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct cursor keys whose place code text names no report place."""
    codes = places.select(F.col("cod_municipio").cast("string").alias("code")).distinct()
    keys = cursors.select("cod_municipio", "disease").distinct()
    return keys.join(codes, keys["cod_municipio"] == codes["code"], "left_anti")
