"""The weekly panel: every place and week, with the diseases side by side."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions.weeks import epi_week_col, epi_year_col, week_start_col
from sentinela.operators.surveillance import place_of, week_of

MEASURES = ("casos_est", "Rt", "nivel")


@F.pandas_udf(T.StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode, so that equal names compare equal."""
    return names.str.normalize("NFC")


def weekly_panel(facts: DataFrame, names: DataFrame, diseases: tuple[str, ...]) -> DataFrame:
    """One row for each place and each week from the first fact to the last.

    ``facts`` holds one row per (disease, id) and is read more than once; ``names``
    has one row per place. Places come from both. Gaps are null. Without facts
    there are no weeks, so the panel is empty.
    """
    week = F.col("SE")
    keyed = facts.select(place_of(F.col("id")).alias("cod_municipio"), week_of(F.col("id")).alias("SE"), "disease", *MEASURES)
    measures = [F.max(F.when(F.col("disease") == d, F.col(m))).alias(f"{d}_{m}") for d in diseases for m in MEASURES]
    wide = keyed.groupBy("cod_municipio", "SE").agg(*measures)

    first, last = keyed.agg(F.min(week), F.max(week)).select(
        *[week_start_col(F.floor(F.col(c) / 100).cast("int"), F.col(c) % 100) for c in ("min(SE)", "max(SE)")]
    ).first()
    days = F.sequence(F.lit(first), F.lit(last), F.expr("interval 7 days")) if first else F.array().cast("array<date>")
    places = keyed.select("cod_municipio").union(names.select("cod_municipio")).where("cod_municipio is not null").distinct()
    grid = places.select("cod_municipio", F.explode(days).alias("day")).select(
        "cod_municipio", (epi_year_col(F.col("day")) * 100 + epi_week_col(F.col("day"))).alias("SE")
    )
    tidy = names.select("cod_municipio", *[composed(F.trim(c)).alias(c) for c in ("municipio", "uf")])
    return grid.join(wide, ["cod_municipio", "SE"], "left").join(tidy, "cod_municipio", "left").select(
        "cod_municipio", "municipio", "uf", "SE", *[f"{d}_{m}" for d in diseases for m in MEASURES]
    )
