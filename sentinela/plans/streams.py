"""Streaming jobs over the input tables: each reads its input table as a
file stream, runs until the available input is consumed, and returns the
table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela.plans.context import RunContext
from sentinela.plans.pipelines import seeded_cursors
from sentinela.schemas import APPEND_SCHEMA, RESPONSE_SCHEMA
from sentinela.sources import landing as L
from sentinela.sources import tables as TB
from sentinela.streaming import alerts as AL
from sentinela.streaming import jobs as SJ


def _table_stream(ctx: RunContext, name: str, schema) -> DataFrame:
    """Stream a table's files, whether it is one file or a folder of them."""
    file = f"{name}.parquet"
    files = ctx.spark.read.schema(schema).parquet(f"{ctx.root}/{file}").inputFiles()
    if any(f"/{file}/" in path for path in files):
        return SJ.stream_files(ctx.spark, f"{ctx.root}/{file}", schema)
    return SJ.stream_files(ctx.spark, ctx.root, schema, name_glob=file)


def land_response_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the answers table, read as a stream, into a raw zone; returns
    the landed lines."""
    ctx = RunContext.of(spark, tables_dir)
    root = ctx.workspace_folder("raw")
    SJ.land_response_stream(
        _table_stream(ctx, TB.RESPONSES, RESPONSE_SCHEMA), root, ctx.workspace_folder("checkpoint")
    )
    return L.read_landed(spark, root).select(*L.LANDED_COLUMNS)


def cursor_progress_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the answers table, read as a stream, to the stored cursors."""
    ctx = RunContext.of(spark, tables_dir)
    table = seeded_cursors(ctx)
    SJ.cursor_progress_stream(
        _table_stream(ctx, TB.RESPONSES, RESPONSE_SCHEMA), table, ctx.workspace_folder("checkpoint")
    )
    return table.read()


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the raw zone, read as a stream of writes, into the stored facts."""
    ctx = RunContext.of(spark, tables_dir)
    tables = SJ.StreamTables.create(spark, ctx.workspace_folder("stream"), ctx.facts)
    SJ.ingest_stream(
        _table_stream(ctx, TB.APPENDS, APPEND_SCHEMA),
        lambda: ctx.appends,
        tables,
        ctx.workspace_folder("checkpoint"),
    )
    return SJ.stream_facts_view(tables)


def surge_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag estimated cases in the answers table, read as a stream, that more
    than doubled against the stored weeks before."""
    ctx = RunContext.of(spark, tables_dir)
    alerts = AL.alerts_table(spark, ctx.workspace_folder("alerts"))
    AL.surge_alert_stream(
        _table_stream(ctx, TB.RESPONSES, RESPONSE_SCHEMA), AL.stored_weeks(ctx.facts), alerts, ctx.workspace_folder("checkpoint")
    )
    return alerts.read()
