"""The weekly facts through time: what each key's row was, from when until when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.weeks import wall_clock
from sentinela.operators.merging import FACT_KEY, FACT_OUTPUT
from sentinela.schemas import FACT_NAMES


def fact_history(rows: DataFrame) -> DataFrame:
    """One row per key and unbroken spell in which its current row kept its values.

    ``rows`` are landed rows with ``line_at``, ``line_no`` and ``path``. At any
    moment the current row of a key is the newest model version landed by then
    (null oldest), then the latest landing. Spells run from ``valid_from`` up to
    ``valid_to``, which is null for the last one. Rows are gathered by key once;
    sorted by moment, those that land together reduce to the one that wins, and
    the spells follow from the same order without another shuffle.
    """
    values = [c for c in FACT_NAMES if c != "id"]
    winner = F.max(F.struct("versao_modelo", "line_no", "path", F.struct(*values).alias("fact")))
    moments = rows.repartition(*FACT_KEY).groupBy(*FACT_KEY, "line_at").agg(winner.alias("won"))
    in_order = Window.partitionBy(*FACT_KEY).orderBy("line_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = F.max(F.struct("won.versao_modelo", "line_at", "won.fact")).over(so_far)
    states = moments.select(*FACT_KEY, "line_at", current["fact"].alias("fact"))
    before = states.withColumn("before", F.lag("fact").over(in_order))
    spells = before.where(~F.col("fact").eqNullSafe(F.col("before"))).select(
        *FACT_KEY, "fact.*", F.col("line_at").alias("valid_from"), F.lead("line_at").over(in_order).alias("valid_to")
    )
    return spells.select(*FACT_OUTPUT, "valid_from", "valid_to")


def facts_on(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The facts as they were known at ``moment``, one row per key."""
    at = wall_clock(moment)
    known = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(known).select(*FACT_OUTPUT)
