"""Upserts: newest row per key, cursor merges and fact-table merges.

Spark has no MERGE on plain files, so each merge is expressed as joins and
a union whose result replaces the partitions it belongs to (see
``sentinela.sources.stored_tables``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.parsing import fields_of, typed_facts
from sentinela.functions.weeks import wall_clock
from sentinela.operators.cursors import STAMP, WEEK, YEAR
from sentinela.schemas import FACT_NAMES

FACT_KEY = ("disease", "id")
FACT_OUTPUT = (*FACT_NAMES, "disease")


def latest_per_key(rows: DataFrame, keys: tuple[str, ...] = FACT_KEY) -> DataFrame:
    """One row per key: newest ``versao_modelo`` (null oldest), then the
    latest landing (``line_at``), then the greatest ``line_no``; ``path``
    breaks any remaining tie so the result never depends on partitioning.

    Expressed as a max over a struct, a partial aggregate: copies of a key
    collapse on the map side, so a key landed thousands of times ships one
    row per partition into the shuffle.
    """
    payload = [c for c in FACT_OUTPUT if c not in keys]
    order = [F.col("versao_modelo").alias("_v"), F.col("line_at").alias("_t"), F.col("line_no").alias("_l"),
             F.col("path").alias("_p")]
    best = F.max(F.struct(*order, *[F.col(c) for c in payload])).alias("b")
    picked = rows.groupBy(*keys).agg(best)
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"b.{c}").alias(c) for c in payload]).select(
        *FACT_OUTPUT
    )


def newest_lines(judged: DataFrame) -> DataFrame:
    """``disease``, ``id``, ``versao_modelo`` and text of each key's newest line, by the
    order of ``latest_per_key``, among well-formed lines with an id that are not
    typed yet (see ``sources.raw_zone.judged_lines``)."""
    newest = F.max(F.struct("versao_modelo", "line_at", "line_no", "path", "line")).alias("newest")
    # ids differ more than diseases do, so rows sort faster by id first
    picked = judged.where(F.col("ok") & F.col("id").isNotNull()).groupBy("id", "disease").agg(newest)
    return picked.select("disease", "id", "newest.versao_modelo", "newest.line")


def latest_lines(judged: DataFrame, measures: tuple[str, ...] | None = None) -> DataFrame:
    """``latest_per_key`` of lines that are not typed yet; only the key and
    ``measures``, when given.

    Lines travel as text, cut down to the fields asked for, and only each key's
    newest one is typed, so copies and older versions cost little.
    """
    if measures is None:
        return typed_facts(newest_lines(judged).select("disease", "line")).select(*FACT_OUTPUT)
    # the id keeps a line from being empty, which would not be a record
    columns = ("id", *measures)
    good = judged.where(F.col("ok")).withColumn("line", fields_of(F.col("line"), columns))
    return typed_facts(newest_lines(good).select("disease", "line"), columns)


def upsert(target: DataFrame, updates: DataFrame, keys: tuple[str, ...] = FACT_KEY) -> DataFrame:
    """Target rows whose key has no update, unchanged, plus every update.

    Updates must hold one row per key. A matched key's target rows, however
    many, are replaced whole (nulls included); nothing is deleted; target
    rows with a null key never match and stay.
    """
    cols = list(target.columns)
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*cols))


def merge_outcomes(target: DataFrame, updates: DataFrame, diseases: tuple[str, ...]) -> DataFrame:
    """Per disease: update keys inserted, updated (some target row of the key
    differs in any column, nulls equal) and unchanged (all rows equal)."""
    cols = [c for c in FACT_OUTPUT if c not in FACT_KEY]
    t = target.select(*FACT_KEY, F.struct(*cols).alias("_t"))
    u = updates.select(*FACT_KEY, F.struct(*cols).alias("_u"))
    j = u.join(t, list(FACT_KEY), "left")
    differs = F.when(F.col("_t").isNotNull(), ~F.col("_t").eqNullSafe(F.col("_u")))
    per_key = j.groupBy(*FACT_KEY).agg(
        F.count("_t").alias("n_target"), F.max(differs.cast("int")).alias("any_diff")
    )
    outcome = (
        F.when(F.col("n_target") == 0, F.lit("inserted"))
        .when(F.col("any_diff") == 1, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    agg = per_key.groupBy("disease").agg(
        *[F.count(F.when(outcome == F.lit(o), 1)).alias(o) for o in ("inserted", "updated", "unchanged")]
    )
    names = updates.sparkSession.createDataFrame([(d,) for d in diseases], "disease string")
    return names.join(agg, "disease", "left").select(
        "disease", *[F.coalesce(F.col(o), F.lit(0)).cast("long").alias(o) for o in ("inserted", "updated", "unchanged")]
    )


def merge_cursors(cursors: DataFrame, proposals: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge per-key progress into cursors (one row per key on both sides).

    New keys are inserted with stamp ``now``. A stored key moves to its
    proposal, stamped ``now``, when the proposal is later in (year, week)
    order or the stored year or week is null; otherwise it stays exactly as
    it was, so a cursor never moves backwards. Keys without a proposal are
    unchanged.
    """
    p = proposals.select(
        F.col("geocode").cast("string").alias("cod_municipio"),
        "disease",
        F.col("year").alias("_p_year"),
        F.col("week").alias("_p_week"),
    )
    c = cursors.withColumn("_present", F.lit(True))
    j = c.join(p, ["cod_municipio", "disease"], "full_outer")
    has_p = F.col("_p_year").isNotNull() & F.col("_p_week").isNotNull()
    later = (F.col("_p_year") > F.col(YEAR)) | ((F.col("_p_year") == F.col(YEAR)) & (F.col("_p_week") > F.col(WEEK)))
    stored_null = F.col(YEAR).isNull() | F.col(WEEK).isNull()
    move = has_p & (F.col("_present").isNull() | stored_null | later)
    stamp = wall_clock(now)
    return j.select(
        "cod_municipio",
        "disease",
        F.when(move, F.col("_p_year")).otherwise(F.col(YEAR)).alias(YEAR),
        F.when(move, F.col("_p_week")).otherwise(F.col(WEEK)).alias(WEEK),
        F.when(move, stamp).otherwise(F.col(STAMP)).alias(STAMP),
    )
