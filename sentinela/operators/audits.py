"""Data-quality audits over raw rows, cursors and stored tables.

All are aggregations keyed by (disease, id) or by file, with map-side
combining, or sketches (HyperLogLog, quantile summaries) whose partial
states are tiny, so a hot key or disease never concentrates raw rows in one
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.keys import id_prefix, path_place, path_place_text
from sentinela.functions.weeks import wall_clock, weeks_in_year_col
from sentinela.operators.cursors import WEEK, YEAR


def fact_key_conflicts(rows: DataFrame) -> DataFrame:
    """Raw rows whose id names another place than their file ('place'), or
    else another week than their ``SE`` ('week')."""
    r = rows.filter(F.col("id").isNotNull())
    file_place = path_place(F.col("path")).cast("string")
    place_bad = file_place.isNotNull() & (id_prefix(F.col("id")) != file_place)
    week_bad = F.col("SE").isNotNull() & ((F.col("id") % F.lit(1_000_000)) != F.col("SE"))
    reason = F.when(place_bad, F.lit("place")).when(week_bad, F.lit("week"))
    return r.select("path", "line_no", "id", "SE", reason.alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_raw_rows(rows: DataFrame) -> DataFrame:
    """Keys landed more than once: row count and distinct model versions."""
    return (
        rows.filter(F.col("id").isNotNull())
        .groupBy("disease", "id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("versao_modelo").alias("n_versions"))
        .filter(F.col("n_rows") >= 2)
    )


def revised_weeks(rows: DataFrame) -> DataFrame:
    """Keys landed under two or more model versions: the oldest and newest
    version, and ``casos`` of the row chosen at each (latest landing, then
    last line, within a version)."""
    r = rows.filter(F.col("id").isNotNull() & F.col("versao_modelo").isNotNull())
    per_version = r.groupBy("disease", "id", "versao_modelo").agg(
        F.max(F.struct("line_at", "line_no", "path", "casos")).alias("b")
    )
    per_key = per_version.groupBy("disease", "id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.struct("versao_modelo", F.col("b.casos").alias("casos"))).alias("first"),
        F.max(F.struct("versao_modelo", F.col("b.casos").alias("casos"))).alias("last"),
    )
    return per_key.filter(F.col("n_versions") >= 2).select(
        "disease",
        "id",
        F.col("first.versao_modelo").alias("first_version"),
        F.col("last.versao_modelo").alias("last_version"),
        F.col("first.casos").alias("casos_first"),
        F.col("last.casos").alias("casos_last"),
    )


def series_completeness(rows: DataFrame, target: tuple[int, int]) -> DataFrame:
    """Distinct weeks present per (disease, place, year) against the weeks
    the year has (up to the target week in the target's year; null for years
    that no calendar has)."""
    ty, tw = target
    r = rows.filter(F.col("SE").isNotNull()).select(
        "disease",
        path_place(F.col("path")).alias("cod_municipio"),
        F.floor(F.col("SE") / 100).cast("int").alias("year"),
        "SE",
    )
    g = r.groupBy("disease", "cod_municipio", "year").agg(F.count_distinct("SE").cast("int").alias("weeks_present"))
    expected = F.when(F.col("year") == F.lit(ty), F.lit(tw)).when(F.col("year").between(1, 9998), weeks_in_year_col(F.col("year")))
    return g.withColumn("weeks_expected", expected.cast("int"))


def _per_disease(spark: SparkSession, diseases: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in diseases], "disease string")


def approx_distinct_ids(rows: DataFrame, diseases: tuple[str, ...], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null ids per disease (zero when
    a disease has no rows)."""
    est = rows.groupBy("disease").agg(F.approx_count_distinct("id", rsd).alias("approx_ids"))
    return _per_disease(rows.sparkSession, diseases).join(est, "disease", "left").select(
        "disease", F.coalesce("approx_ids", F.lit(0)).cast("long").alias("approx_ids")
    )


def measure_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of ``casos`` per disease."""
    q = rows.filter(F.col("casos").isNotNull()).groupBy("disease").agg(
        F.percentile_approx("casos", [0.5, 0.95], accuracy).alias("q")
    )
    return q.select("disease", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"))


def claimed_weeks(cursors: DataFrame, first_year: int) -> DataFrame:
    """Every week a cursor claims: from week 1 of ``first_year`` through its
    (year, week), the week capped at the year's length."""
    c = cursors.filter(F.col(YEAR).isNotNull() & F.col(WEEK).isNotNull())
    years = F.when(F.lit(first_year) <= F.col(YEAR), F.sequence(F.lit(first_year), F.col(YEAR))).otherwise(
        F.array().cast("array<int>")
    )
    y = c.select("cod_municipio", "disease", YEAR, WEEK, F.explode(years).alias("year"))
    last = F.when(
        F.col("year") == F.col(YEAR), F.least(F.col(WEEK), weeks_in_year_col(F.col("year")))
    ).when(F.col("year").between(1, 9998), weeks_in_year_col(F.col("year")))
    weeks = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return y.select("cod_municipio", "disease", "year", F.explode(weeks).alias("week"))


def missing_weeks(cursors: DataFrame, rows: DataFrame, first_year: int) -> DataFrame:
    """Claimed weeks that no raw row of the key holds (matched on disease,
    the file's place code text and ``SE``)."""
    held = rows.filter(F.col("SE").isNotNull()).select(
        "disease", path_place_text(F.col("path")).alias("cod_municipio"), "SE"
    ).distinct()
    claimed = claimed_weeks(cursors, first_year).withColumn("SE", F.col("year") * 100 + F.col("week"))
    return claimed.join(held, ["disease", "cod_municipio", "SE"], "left_anti").select(
        "cod_municipio", "disease", "year", "week"
    )


def expired_files(log: DataFrame, files: DataFrame, now: dt.datetime, retention_hours: int = 240) -> DataFrame:
    """Stored files that no table references and that have been unreferenced
    for longer than the retention: what a vacuum would remove.

    ``log`` tells when commits added or removed files. A file is referenced
    while its last action is an ``add``; one that was never committed counts
    from the time it was written.
    """
    actions = log.groupBy("file_path").agg(
        F.max_by("action", F.struct("committed_at", "action_id")).alias("last_action"),
        F.max(F.when(F.col("action") == "remove", F.col("committed_at"))).alias("removed_at"),
    )
    since = F.greatest("modified_at", "removed_at")
    loose = files.join(actions, "file_path", "left").where(~F.col("last_action").eqNullSafe("add"))
    return loose.select("file_path", "size_bytes", since.alias("unreferenced_since")).where(
        F.col("unreferenced_since") < wall_clock(now - dt.timedelta(hours=retention_hours))
    )


def write_volume(appends: DataFrame) -> DataFrame:
    """Per disease and landing day: files written, writes, empty writes,
    non-empty writes without a final LF (the next write of their file glues
    onto their last record) and bytes written (UTF-8)."""
    a = appends.select(
        F.substring_index("path", "/", 1).alias("disease"),
        F.to_date("appended_at").alias("day"),
        "path",
        F.octet_length("chunk").alias("_bytes"),
        (F.length("chunk") == 0).alias("_empty"),
        ((F.length("chunk") > 0) & ~F.col("chunk").endswith("\n")).alias("_open"),
    )
    return a.groupBy("disease", "day").agg(
        F.count_distinct("path").alias("n_files"),
        F.count(F.lit(1)).alias("n_writes"),
        F.count(F.when(F.col("_empty"), 1)).alias("n_empty"),
        F.count(F.when(F.col("_open"), 1)).alias("n_unterminated"),
        F.sum("_bytes").cast("long").alias("size_bytes"),
    )


def facts_beyond_cursor(facts: DataFrame, cursors: DataFrame) -> DataFrame:
    """Facts rows whose week lies after their key's cursor.

    The key is (disease, first seven characters of ``id``); ``cursors`` holds
    one row per key. Rows of keys without a cursor, or with a cursor missing
    its year or week, are listed too (``cursor_state`` says which).
    """
    f = facts.filter(F.col("id").isNotNull()).select(
        id_prefix(F.col("id")).alias("cod_municipio"), "disease", "id", "SE"
    )
    c = cursors.select("cod_municipio", "disease", F.col(YEAR).alias("_cy"), F.col(WEEK).alias("_cw"),
                       F.lit(True).alias("_has"))
    j = f.join(c, ["cod_municipio", "disease"], "left")
    year, week = F.floor(F.col("SE") / 100), F.col("SE") % 100
    ahead = (year > F.col("_cy")) | ((year == F.col("_cy")) & (week > F.col("_cw")))
    state = (
        F.when(F.col("_has").isNull(), F.lit("untracked"))
        .when(F.col("_cy").isNull() | F.col("_cw").isNull(), F.lit("incomplete"))
        .when(ahead, F.lit("ahead"))
    )
    return j.select("cod_municipio", "disease", "id", "SE", state.alias("cursor_state")).filter(
        F.col("cursor_state").isNotNull()
    )
