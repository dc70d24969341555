"""Weeks that are worth asking the service for again, and what came of it.

Collection never goes back: a week answered with an empty body stays missing, and
one stored while notifications were still coming in stays too low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.parsing import parse_fact_lines
from sentinela.operators.surveillance import place_of, week_of
from sentinela.sources.landing import LANDED_COLUMNS, response_lines

LANDING = ("recovered", "revised")


def due_weeks(missing: DataFrame, late: DataFrame, places: DataFrame) -> DataFrame:
    """``disease``, ``id`` and ``missing``, once for each due week of ``places``.

    ``missing`` holds weeks by place, year and week, ``late`` the keys whose counts
    may still rise."""
    place = F.col("cod_municipio").try_cast("long")
    gaps = missing.select("disease", (place * 1_000_000 + F.col("year") * 100 + F.col("week")).alias("id"), F.lit(True).alias("missing"))
    due = gaps.union(late.select("disease", "id", F.lit(False))).groupBy("disease", "id").agg(F.max("missing").alias("missing"))
    return due.join(places.distinct(), place_of(F.col("id")) == F.col("cod_municipio"), "left_semi")


def revisit_plan(due: DataFrame) -> DataFrame:
    """One request for each place, disease and year, from its first due week to its last."""
    week = week_of(F.col("id"))
    return due.groupBy(place_of(F.col("id")).alias("geocode"), "disease", F.floor(week / 100).cast("int").alias("year")).agg(
        F.min(week % 100).alias("ew_start"), F.max(week % 100).alias("ew_end")
    )


def revisit_outcomes(due: DataFrame, answers: DataFrame, facts: DataFrame) -> DataFrame:
    """Each due week with its ``outcome``, the answer's row and line, and the stored count.

    A week's row comes from the answer for its place and year: the newest model
    version (null oldest), then the last line. ``facts`` has one row per key.
    """
    rows = parse_fact_lines(response_lines(answers)).where(
        F.col("ok") & (place_of(F.col("id")) == F.col("cod_municipio")) & (F.floor(week_of(F.col("id")) / 100) == F.col("year"))
    )
    kept = [c for c in LANDED_COLUMNS if c not in ("disease", "line_no")]
    newest = rows.groupBy("disease", "id").agg(F.max(F.struct("versao_modelo", "line_no", "casos", *kept)).alias("found"))
    asked = answers.select(
        F.col("geocode").alias("asked_place"), "disease", F.col("ey_start").cast("int").alias("asked_year"), (F.col("status") == 200).alias("answered")
    )
    stored = facts.select("disease", "id", F.struct("versao_modelo", "casos").alias("stored"))
    weeks = due.withColumns({"asked_place": place_of(F.col("id")), "asked_year": F.floor(week_of(F.col("id")) / 100).cast("int")})
    all_known = (
        weeks.join(asked, ["asked_place", "disease", "asked_year"], "left")
        .join(newest, ["disease", "id"], "left")
        .join(stored, ["disease", "id"], "left")
    )
    new, old = F.col("found.versao_modelo"), F.col("stored.versao_modelo")
    outcome = (
        F.when(~F.coalesce("answered", F.lit(False)), "failed")
        .when(F.col("found").isNull(), "empty")
        .when(F.col("missing"), LANDING[0])
        .when(new.isNotNull() & (old.isNull() | (new > old)), LANDING[1])
        .otherwise("unchanged")
    )
    return all_known.select(
        "disease", "id", outcome.alias("outcome"), "found.versao_modelo", "found.casos", F.col("stored.casos").alias("casos_before"),
        "found.line_no", *[f"found.{c}" for c in kept],
    )
