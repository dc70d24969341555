"""Audit jobs over the input tables: report rejects, cursor problems, raw
zone duplicates and revisions, completeness and monitoring sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.operators import audits as A
from sentinela.operators import cursors as C
from sentinela.operators import dimension as D
from sentinela.operators import merging as M
from sentinela.plans.context import RunContext
from sentinela.sources import tables as TB


def report_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines after the header that cannot become dimension rows."""
    return D.report_rejects(RunContext.of(spark, tables_dir).report_lines)


def duplicate_cursor_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor keys held by more than one row."""
    return C.duplicate_cursor_keys(RunContext.of(spark, tables_dir).cursors)


def orphan_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor keys whose place the report no longer lists."""
    ctx = RunContext.of(spark, tables_dir)
    return C.orphan_cursors(ctx.cursors, D.report_places(ctx.report_lines))


def fact_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose id disagrees with their file's place or their week."""
    return A.fact_key_conflicts(RunContext.of(spark, tables_dir).raw_rows())


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys landed more than once, with their number of model versions."""
    return A.duplicate_raw_rows(RunContext.of(spark, tables_dir).raw_rows())


def revised_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How later model versions revised each week's reported cases."""
    return A.revised_weeks(RunContext.of(spark, tables_dir).raw_rows())


def cursor_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks each cursor lags the target week (negative when ahead)."""
    ctx = RunContext.of(spark, tables_dir)
    return C.cursor_lag(ctx.latest_cursors(), ctx.target)


def series_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks present per disease, place and year in the raw zone."""
    ctx = RunContext.of(spark, tables_dir)
    return A.series_completeness(ctx.raw_rows(), ctx.target)


def approx_distinct_keys_per_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct weekly keys per disease in the raw zone."""
    ctx = RunContext.of(spark, tables_dir)
    return A.approx_distinct_ids(ctx.raw_rows(), ctx.diseases)


def measure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p95 of weekly cases per disease, over the
    newest row of every key."""
    ctx = RunContext.of(spark, tables_dir)
    return A.measure_quantiles(M.latest_per_key(ctx.raw_rows().filter(F.col("id").isNotNull())))


def missing_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks cursors claim that the raw zone does not hold."""
    ctx = RunContext.of(spark, tables_dir)
    return A.missing_weeks(ctx.latest_cursors(), ctx.raw_rows(), ctx.first_year)


def expired_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files in table storage that a vacuum on the run date would remove."""
    ctx = RunContext.of(spark, tables_dir)
    midnight = dt.datetime.combine(ctx.as_of, dt.time())
    return A.expired_files(ctx.table(TB.STORAGE_LOG), ctx.table(TB.STORAGE_FILES), midnight)


def raw_write_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the collector wrote into the raw zone per disease and day."""
    return A.write_volume(RunContext.of(spark, tables_dir).appends)


def facts_cursor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts for weeks their key's cursor does not claim (or whose key
    has no usable cursor): rows the legacy gate let in ungated."""
    ctx = RunContext.of(spark, tables_dir)
    return A.facts_beyond_cursor(ctx.facts, ctx.latest_cursors())
