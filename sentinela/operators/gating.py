"""The ingest gate: which raw rows may enter the facts table.

A raw row's key is its disease (from the path) and its place, the first
seven characters of its ``id``. Keys without any cursor pass ungated; keys
with a cursor pass only when that cursor is ready.

The raw side is large and may be dominated by one hot place, so the cursor
side is broadcast after a size check; otherwise adaptive execution splits the
hot key's partition of the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.keys import id_prefix
from sentinela.operators.cursors import WEEK, YEAR, at_or_before


def _cursor_side(cursors: DataFrame) -> DataFrame:
    return (
        cursors.select(
            F.col("cod_municipio").alias("_c_code"),
            F.col("disease").alias("_c_disease"),
            F.col(YEAR).alias("_c_year"),
            F.col(WEEK).alias("_c_week"),
            F.lit(True).alias("_c_present"),
        )
    )


def _join_cursors(rows: DataFrame, cursors: DataFrame, how: str) -> DataFrame:
    r = rows.withColumn("_key_place", id_prefix(F.col("id")))
    c = _cursor_side(cursors)
    cond = (r["_key_place"] == c["_c_code"]) & (r["disease"] == c["_c_disease"])
    return r.join(c, cond, how)


def attach_cursor(rows: DataFrame, cursors: DataFrame) -> DataFrame:
    """Each raw row with every cursor row of its key (or nulls when none).

    Repeated cursor rows repeat the raw row, as a plain left join does.
    """
    j = _join_cursors(rows, cursors, "left")
    return j.select(
        "path", "line_no", "disease", "id", F.col("_c_year").alias(YEAR), F.col("_c_week").alias(WEEK)
    )


def untracked_rows(rows: DataFrame, cursors: DataFrame) -> DataFrame:
    """Raw rows whose key has no cursor row at all (null ids included)."""
    return _join_cursors(rows, cursors, "left_anti").drop("_key_place")


def gate_updates(rows: DataFrame, cursors: DataFrame, target: tuple[int, int]) -> DataFrame:
    """Raw rows with an id whose key is untracked or whose cursor is ready.

    ``cursors`` must hold one row per key (see ``latest_cursors``). A cursor
    with a null part blocks its key; the row's own week is not tested.
    """
    ty, tw = target
    j = _join_cursors(rows.filter(F.col("id").isNotNull()), cursors, "left")
    untracked = F.col("_c_present").isNull()
    ready = F.col("_c_year").isNotNull() & F.col("_c_week").isNotNull() & at_or_before(
        F.col("_c_year"), F.col("_c_week"), ty, tw
    )
    return j.filter(untracked | ready).select(*rows.columns)


def gate_updates_compat(rows: DataFrame, cursors: DataFrame, year: int, week: int) -> DataFrame:
    """The legacy gate: untracked rows pass once; tracked rows pass once per
    matching cursor row that is from an earlier year or exactly at ``week``
    of ``year``. Null ids are untracked; duplicate cursors duplicate rows."""
    j = _join_cursors(rows, cursors, "left")
    untracked = F.col("_c_present").isNull()
    ready = (F.col("_c_year") < F.lit(year)) | ((F.col("_c_year") == F.lit(year)) & (F.col("_c_week") == F.lit(week)))
    return j.filter(untracked | ready).select(*rows.columns)


def update_counts(gated: DataFrame, diseases: tuple[str, ...]) -> DataFrame:
    """Gated rows per disease, zero for a disease without rows.

    The disease list is a literal, so the zero rows come from a small
    literal frame joined to a partial-aggregated count.
    """
    counts = gated.groupBy("disease").agg(F.count(F.lit(1)).alias("n"))
    spark = gated.sparkSession
    names = spark.createDataFrame([(d,) for d in diseases], "disease string")
    return names.join(counts, "disease", "left").select("disease", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
