"""Runs that continue from what the last one stored.

A store is one folder with lasting places for the municipality dimension, the
cursors, the landed raw lines, the weekly facts and the rejected lines. Each run
reads its scope from the stored dimension and its plan from the stored cursors,
lands the answers beside those of earlier runs, and loads the facts. Tables that
are missing are created. A run that is repeated changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.operators import dimension as D
from sentinela.plans import ingestion as IN
from sentinela.plans import pipelines as PL
from sentinela.plans.context import RunContext
from sentinela.schemas import DIMENSION_SCHEMA
from sentinela.sources import landing as L
from sentinela.sources.stored_tables import StoredTable
from sentinela.sources.tables import SERVICE_HISTORY

RECORDED_RUNS = (dt.date(2026, 11, 4), dt.date(2026, 11, 11), dt.date(2026, 11, 18))


@dataclass
class Store:
    dimension: StoredTable
    cursors: StoredTable
    facts: StoredTable
    quarantine: StoredTable
    raw: str
    log: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Store":
        """Open the store in ``folder``; nothing is written yet."""
        return cls(
            StoredTable(spark, f"{folder}/dimension", DIMENSION_SCHEMA),
            PL.cursor_table(spark, f"{folder}/cursors"),
            IN.facts_table(spark, f"{folder}/facts"),
            IN.quarantine_table(spark, f"{folder}/quarantine"),
            f"{folder}/raw",
            f"{folder}/log",
        )

    def places(self, state: int) -> DataFrame:
        """The stored dimension's places of one state."""
        return self.dimension.read().where((F.col("cod_uf") == state) & F.col("cod_municipio").isNotNull()).select("cod_municipio")


def run_week(ctx: RunContext, store: Store, recorded: DataFrame | None = None, transport=None) -> None:
    """One weekly run for ``ctx.as_of``: collect what the stored cursors lack, then
    load the raw lines of ready cursors. Cursors are written only after landing."""
    PL.ensure_cursor_table(store.cursors)
    PL.collect(ctx, store.cursors, store.raw, store.log, transport=transport, recorded=recorded, places=store.places(ctx.state))
    lines = L.landed_raw_lines(L.read_landed(ctx.spark, store.raw))
    ready = IN.ready_paths(ctx, lines.select("path"), store.cursors.read())
    IN.ingest_lines(lines.join(ready, "path", "left_semi"), store.facts, store.quarantine, ctx.diseases)


def successive_weeks(ctx: RunContext, store: Store, days: tuple[dt.date, ...]) -> DataFrame:
    """Load the dimension, run on each of ``days`` with the answers that the
    service had given by then, and return the facts."""
    store.dimension.overwrite(D.conform_dimension(ctx.report_lines))
    history = ctx.table(SERVICE_HISTORY)
    for day in days:
        now = dt.datetime.combine(day, ctx.now.time())
        run_week(replace(ctx, as_of=day, now=now), store, history.where(F.to_date("requested_at") <= F.lit(day)))
    return store.facts.read()


def run_successive_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole pipeline from nothing on the three recorded weekly dates, in a
    new store; the facts after the last one."""
    ctx = RunContext.of(spark, tables_dir)
    return successive_weeks(ctx, Store.at(spark, ctx.workspace_folder("store")), RECORDED_RUNS)


def weekly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's run in the lasting store that ``sentinela.store`` names, with the
    dimension reloaded from the report; the facts after it."""
    folder = spark.conf.get("sentinela.store", None)
    if not folder:
        raise ValueError("set sentinela.store to the folder that keeps the tables between runs")
    ctx, store = RunContext.of(spark, tables_dir), Store.at(spark, folder)
    store.dimension.overwrite(D.conform_dimension(ctx.report_lines))
    run_week(ctx, store)
    return store.facts.read()
