"""End-to-end runs: the dimension load, a collection run, a backfill, the
weekly refresh (collect, then ingest), landing of recorded answers, and asking
again for weeks that collection never goes back to.

A collection run is one plan for every key at once: plan the missing week
ranges, fetch each request once and write the answers, log every outcome,
land the successful bodies as new raw files, and only then advance the
cursors in one table write. A stop anywhere before the cursor write leaves
the cursors as they were; landing again is harmless because landings are
keyed by (request, line) and the ingest keeps one row per key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.operators import audits as A
from sentinela.operators import cursors as C
from sentinela.operators import dimension as D
from sentinela.operators import fetching as FE
from sentinela.operators import merging as M
from sentinela.operators import planning as P
from sentinela.operators import revisits as R
from sentinela.operators import surveillance as V
from sentinela.plans import ingestion as IN
from sentinela.plans.context import RunContext
from sentinela.schemas import CURSOR_SCHEMA, DIMENSION_SCHEMA
from sentinela.sources import landing as L
from sentinela.sources.raw_zone import parsed_lines
from sentinela.sources.stored_tables import StoredTable
from sentinela.sources.tables import SERVICE_HISTORY


def cursor_table(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, CURSOR_SCHEMA)


def ensure_cursor_table(table: StoredTable, initial: DataFrame | None = None) -> None:
    """Create the cursor table when absent: empty, or holding ``initial``."""
    if not table.exists():
        spark = table.spark
        table.overwrite(initial if initial is not None else spark.createDataFrame([], CURSOR_SCHEMA))


def progress_in_year_order(answers: DataFrame) -> DataFrame:
    """Cursor proposal of a run whose requests for a key go in year order:
    (year, last week asked) of the last success before the first failure."""
    r = answers.select(
        "geocode",
        "disease",
        F.col("ey_start").try_cast("int").alias("year"),
        F.col("ew_end").try_cast("int").alias("week"),
        F.coalesce(F.col("status") == 200, F.lit(False)).alias("ok"),
    )
    first_fail = r.filter(~F.col("ok")).groupBy("geocode", "disease").agg(F.min("year").alias("_fail"))
    ok = r.filter("ok").join(first_fail, ["geocode", "disease"], "left")
    ok = ok.filter(F.col("_fail").isNull() | (F.col("year") < F.col("_fail")))
    best = ok.groupBy("geocode", "disease").agg(F.max(F.struct("year", "week")).alias("p"))
    return best.select("geocode", "disease", F.col("p.year").alias("year"), F.col("p.week").alias("week"))


@dataclass
class CollectResult:
    cursors: StoredTable
    answers: DataFrame
    landed: DataFrame
    outcomes: DataFrame


def service_url(ctx: RunContext) -> str | None:
    return ctx.spark.conf.get("sentinela.service.url", None)


def ask_service(ctx: RunContext, params: DataFrame, path: str, transport=None, recorded: DataFrame | None = None) -> DataFrame:
    """The answers to ``params``, written at ``path`` before anything reads them, so
    that each request is sent once. See ``collect`` for who answers."""
    spark = ctx.spark
    if transport is None and service_url(ctx):
        transport = FE.HttpTransport(service_url(ctx))
    if transport is not None:
        pace = float(spark.conf.get("sentinela.service.pace", "2"))
        parallelism = int(spark.conf.get("sentinela.service.parallelism", "4"))
        fetched = FE.fetch_requests(params, transport, pace, parallelism)
    else:
        fetched = FE.recorded_answers(params, ctx.responses if recorded is None else recorded)
    fetched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def collect(
    ctx: RunContext,
    cursors: StoredTable,
    landing_root: str,
    log_root: str,
    run_id: str | None = None,
    write_cursors: bool = True,
    transport=None,
    recorded: DataFrame | None = None,
    places: DataFrame | None = None,
) -> CollectResult:
    """One collection run over every key in scope: those of ``places``, or of
    the report's places in the state when not given.

    Plans the missing weeks from the cursor table, fetches each request once
    (the answers are written before anything reads them), writes the outcome
    of every request to the run log, lands successful bodies as new raw files
    and then writes the advanced cursors once. Requests go to ``transport``
    when given, else to ``sentinela.service.url`` when set, else to the
    ``recorded`` answers (by default those of the latest weekly runs).
    """
    spark = ctx.spark
    run_id = run_id or uuid.uuid4().hex[:12]
    current = C.latest_cursors(cursors.read())
    keys = ctx.scope_keys() if places is None else D.key_grid(places, ctx.diseases)
    lookup = C.cursor_lookup(keys, current, ctx.first_year)
    plan = P.plan_requests(C.stale_keys(lookup, ctx.target), ctx.target, ctx.first_year)
    params = FE.with_request_ids(P.request_params(plan), run_id)

    answers = ask_service(ctx, params, f"{log_root}/answers/run={run_id}", transport, recorded)

    outcomes = FE.split_responses(answers).withColumn("run_id", F.lit(run_id))
    outcomes.write.mode("append").parquet(f"{log_root}/outcomes")

    lines = L.response_lines(answers, within_requested_weeks=transport is None and not service_url(ctx))
    landed = L.land_lines(lines, landing_root, run_id, ctx.now)

    if write_cursors:
        merged = M.merge_cursors(current, progress_in_year_order(answers), ctx.now)
        cursors.overwrite(merged)
    return CollectResult(cursors, answers, landed, outcomes)


def seeded_cursors(ctx: RunContext) -> StoredTable:
    """A cursor table in a fresh work folder holding the input cursors."""
    table = cursor_table(ctx.spark, ctx.workspace_folder("cursors"))
    ensure_cursor_table(table, ctx.cursors)
    return table


def run_folders(ctx: RunContext) -> tuple[str, str]:
    return ctx.workspace_folder("raw"), ctx.workspace_folder("runlog")


# jobs -----------------------------------------------------------------------------


def load_municipality_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every report export into the municipality dimension, replacing
    it whole; lines that are not records go to a rejects table."""
    ctx = RunContext.of(spark, tables_dir)
    dim = StoredTable(spark, ctx.workspace_folder("dimension"), DIMENSION_SCHEMA)
    dim.overwrite(D.conform_dimension(ctx.report_lines))
    rejects = D.report_rejects(ctx.report_lines)
    rejects.write.parquet(ctx.workspace_folder("dimension-rejects"))
    return dim.read()


def merge_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the progress proposed by the recorded answers into the cursors,
    written once as a new cursor table; keys only move forwards."""
    ctx = RunContext.of(spark, tables_dir)
    table = cursor_table(spark, ctx.workspace_folder("cursors"))
    merged = M.merge_cursors(ctx.latest_cursors(), FE.reduce_progress(ctx.responses), ctx.now)
    table.overwrite(merged)
    return table.read()


def collect_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One collection run from the stored cursors; the cursor table after it."""
    ctx = RunContext.of(spark, tables_dir)
    table = seeded_cursors(ctx)
    landing, log = run_folders(ctx)
    collect(ctx, table, landing, log)
    return table.read()


def backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run with no cursor table: create it empty, fetch the whole
    history window for every key, land it, then write cursors. Without a live
    service, the recorded whole-year answers stand in."""
    ctx = RunContext.of(spark, tables_dir)
    table = cursor_table(spark, ctx.workspace_folder("cursors"))
    ensure_cursor_table(table)
    landing, log = run_folders(ctx)
    collect(ctx, table, landing, log, recorded=ctx.table(SERVICE_HISTORY))
    return table.read()


def collect_until_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat collection runs until no key in scope is behind the target
    week, or a run advances no cursor (the remaining keys keep failing)."""
    ctx = RunContext.of(spark, tables_dir)
    table = seeded_cursors(ctx)
    landing, log = run_folders(ctx)
    while True:
        before = table.read().checkpoint(eager=True)
        collect(ctx, table, landing, log)
        after = table.read()
        stale = C.stale_keys(C.cursor_lookup(ctx.scope_keys(), C.latest_cursors(after), ctx.first_year), ctx.target)
        moved = after.select("cod_municipio", "disease", C.YEAR, C.WEEK).subtract(
            before.select("cod_municipio", "disease", C.YEAR, C.WEEK)
        )
        if stale.isEmpty() or moved.isEmpty():
            break
    return table.read()


def land_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every successful recorded answer as new raw files partitioned by
    disease and year; returns the landed lines."""
    ctx = RunContext.of(spark, tables_dir)
    root = ctx.workspace_folder("raw")
    run_id = uuid.uuid4().hex[:12]
    L.land_lines(L.response_lines(ctx.responses), root, run_id, ctx.now)
    return L.read_landed(spark, root).select(*L.LANDED_COLUMNS)


def weekly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run: collect missing weeks, then ingest the files of
    ready cursors (the raw zone plus this run's landings) into the facts."""
    ctx = RunContext.of(spark, tables_dir)
    cursors = seeded_cursors(ctx)
    landing, log = run_folders(ctx)
    collect(ctx, cursors, landing, log)
    facts = IN.seeded_facts(ctx)
    quarantine = IN.quarantine_table(spark, ctx.workspace_folder("quarantine"))
    lines = IN.ready_lines(ctx, ctx.appends, cursors.read(), L.read_landed(spark, landing))
    IN.ingest_lines(lines, facts, quarantine, ctx.diseases)
    return facts.read()


def revisit(ctx: RunContext, rows: DataFrame, facts: StoredTable, landing_root: str, log_root: str, transport=None, recorded: DataFrame | None = None) -> DataFrame:
    """Ask again for weeks of the scope that are missing from the raw ``rows`` or
    whose counts may still rise; see ``operators.revisits`` for the result.

    Recovered and revised lines land as new raw files and are upserted into the
    facts. Cursors stay as they are.
    """
    run_id = uuid.uuid4().hex[:12]
    missing = A.missing_weeks(ctx.latest_cursors(), rows, ctx.first_year)
    due = R.due_weeks(missing, V.correct_reporting_delay(rows), D.scope_places(ctx.report_lines, ctx.state)).checkpoint(eager=True)
    params = FE.with_request_ids(P.request_params(R.revisit_plan(due)), run_id)
    answers = ask_service(ctx, params, f"{log_root}/answers/run={run_id}", transport, recorded)
    found = R.revisit_outcomes(due, answers, facts.read()).checkpoint(eager=True)
    lines = found.where(F.col("outcome").isin(*R.LANDING)).select(*L.LANDED_COLUMNS)
    landed = parsed_lines(L.landed_raw_lines(L.land_lines(lines, landing_root, run_id, ctx.now)))
    IN.upsert_newer(facts, M.latest_per_key(landed.where("ok")).checkpoint(eager=True))
    return found


def revisit_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks that collection never goes back to, asked for again, and what came of it."""
    ctx = RunContext.of(spark, tables_dir)
    # lines stay text but for the columns that tell which weeks are due
    rows = ctx.parsed.where("ok").select(
        "path", "line_no", "line_at", "line", "ok", "data_ini_SE", "SE", "casos", "id", "versao_modelo", "disease"
    ).checkpoint(eager=True)
    facts = IN.facts_table(spark, ctx.workspace_folder("facts"))
    facts.overwrite(M.latest_lines(rows))
    found = revisit(ctx, rows, facts, *run_folders(ctx), recorded=ctx.table(SERVICE_HISTORY))
    return found.select("disease", "id", "outcome", "versao_modelo", "casos", "casos_before")
