"""Ingestion jobs: file selection, parsing, gating, dedup and upserts.

Each ``(spark, tables_dir)`` function is one job over the input tables. The
pipeline steps they share (``ingest_lines``, ``facts_table`` ...) take
DataFrames and tables so that batch, stream and recovery runs reuse them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.operators import cursors as C
from sentinela.operators import gating as G
from sentinela.operators import manifest as MF
from sentinela.operators import merging as M
from sentinela.operators.history import fact_history
from sentinela.operators.repair import recovered_records
from sentinela.plans.context import RunContext
from sentinela.schemas import FACT_NAMES, FACTS_TABLE_SCHEMA
from sentinela.sources.landing import landed_raw_lines
from sentinela.sources.raw_zone import file_headers, judged_lines, parsed_lines, raw_lines
from sentinela.sources.stored_tables import StoredTable

QUARANTINE_COLUMNS = ("path", "line_no", "line", "reason")
QUARANTINE_SCHEMA = T.StructType().add("path", "string").add("line_no", "integer").add("line", "string").add("reason", "string").add("disease", "string")


def fact_parts() -> tuple[Column, Column]:
    """Facts are stored by disease and by the year in their id, so a key never changes its partition."""
    return F.col("disease"), F.floor(F.col("id") / 100) % 10_000


def facts_table(spark: SparkSession, path: str) -> StoredTable:
    """The weekly facts table, by disease and year."""
    return StoredTable(spark, path, FACTS_TABLE_SCHEMA, fact_parts())


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """Every state of the weekly facts, by disease and year."""
    spans = T.StructType().add("valid_from", "timestamp_ntz").add("valid_to", "timestamp_ntz")
    return StoredTable(spark, path, T.StructType([*FACTS_TABLE_SCHEMA, *spans]), fact_parts())


def quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, QUARANTINE_SCHEMA)


def upsert_into(facts: StoredTable, updates: DataFrame) -> None:
    """Upsert one row per key, rewriting only the diseases and years that have updates."""
    parts = facts.parts_of(updates)
    facts.replace(M.upsert(facts.read(parts), updates), parts)


def rejected(parsed: DataFrame) -> DataFrame:
    """Lines that fail the schema and rows without an id, with the reason."""
    bad = parsed.filter(~F.col("ok") | F.col("id").isNull())
    return bad.select(*QUARANTINE_COLUMNS[:3], F.coalesce("reason", F.lit("null_id")).alias("reason"), "disease")


def seeded_facts(ctx: RunContext) -> StoredTable:
    """A facts table in a fresh work folder holding the input facts (the table
    as earlier loads left it)."""
    table = facts_table(ctx.spark, ctx.workspace_folder("facts"))
    table.overwrite(ctx.facts)
    return table


def ingest_lines(
    lines: DataFrame, facts: StoredTable, quarantine: StoredTable | None, diseases: tuple[str, ...]
) -> dict[str, int]:
    """Parse raw lines, quarantine bad ones, upsert the newest row per key.

    ``lines`` holds ``path``, ``line_no``, ``line``, ``line_at`` of the files
    to load. Lines that fail the schema and rows without an id are
    quarantined. Kept rows reduce to one per (disease, id); only diseases and
    years with kept rows are rewritten. Returns the number of keys loaded per
    disease.
    """
    judged = judged_lines(lines).checkpoint(eager=True)
    if quarantine is not None:
        quarantine.overwrite(rejected(judged))
    updates = M.latest_lines(judged).checkpoint(eager=True)
    per_disease = {
        r["disease"]: r["n"] for r in updates.groupBy("disease").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    if per_disease:
        upsert_into(facts, updates)
    return {d: per_disease.get(d, 0) for d in diseases}


def ready_paths(ctx: RunContext, paths: DataFrame, cursors: DataFrame) -> DataFrame:
    """Paths of the files of ready cursors, every landed year up to each
    cursor's year."""
    ready = C.ready_cursors(C.latest_cursors(cursors), ctx.target)
    return (MF.file_manifest(ready, paths.distinct()).select("path"))


def ready_lines(
    ctx: RunContext, appends: DataFrame, cursors: DataFrame, landed: DataFrame | None = None
) -> DataFrame:
    """Lines of the ready files of the raw zone: the append log's files and,
    when given, landed lines (already whole)."""
    paths = appends.select("path")
    if landed is not None:
        landed_lines = landed_raw_lines(landed)
        paths = paths.unionByName(landed_lines.select("path"))
    selected = ready_paths(ctx, paths, cursors)
    lines = raw_lines(appends, paths=selected)
    if landed is not None:
        lines = lines.unionByName(landed_lines.join(selected, "path", "left_semi"))
    return lines


# jobs ---------------------------------------------------------------------------


def ready_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor rows at or before the target week, copied as they are."""
    ctx = RunContext.of(spark, tables_dir)
    return C.ready_cursors(ctx.cursors, ctx.target)


def ready_cursors_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor rows the legacy readiness test lets through."""
    ctx = RunContext.of(spark, tables_dir)
    return C.ready_cursors_compat(ctx.cursors, *ctx.compat_target)


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files to ingest: each ready key's landed years up to its cursor."""
    ctx = RunContext.of(spark, tables_dir)
    ready = C.ready_cursors(ctx.latest_cursors(), ctx.target)
    return MF.file_manifest(ready, MF.raw_paths(ctx.appends))


def file_manifest_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy file list: the cursor year's file of each ready cursor row."""
    ctx = RunContext.of(spark, tables_dir)
    return MF.file_manifest_compat(C.ready_cursors_compat(ctx.cursors, *ctx.compat_target))


def existing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy manifest paths that exist in the raw zone."""
    ctx = RunContext.of(spark, tables_dir)
    manifest = MF.file_manifest_compat(C.ready_cursors_compat(ctx.cursors, *ctx.compat_target))
    return MF.existing_files(manifest, MF.raw_paths(ctx.appends))


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files with size, last modification and number of writes."""
    return MF.file_inventory(RunContext.of(spark, tables_dir).appends)


def raw_path_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease, place and year recovered from each raw file path."""
    return MF.path_keys(MF.raw_paths(RunContext.of(spark, tables_dir).appends))


def parse_case_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed raw data line, typed by position."""
    ctx = RunContext.of(spark, tables_dir)
    return ctx.parsed.filter("ok").select("path", "line_no", *FACT_NAMES, "disease")


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw data lines that fail the schema, written to a quarantine table."""
    ctx = RunContext.of(spark, tables_dir)
    bad = ctx.parsed.filter(~F.col("ok")).select(*QUARANTINE_COLUMNS, "disease")
    table = quarantine_table(spark, ctx.workspace_folder("quarantine"))
    table.overwrite(bad)
    return table.read().select(*QUARANTINE_COLUMNS)


def header_mismatch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files whose header is not the declared column list."""
    from sentinela.schemas import FACT_HEADER

    headers = file_headers(RunContext.of(spark, tables_dir).appends)
    return headers.filter(F.col("header") != F.lit(FACT_HEADER))


def attach_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row with every cursor row of its key (or nulls)."""
    ctx = RunContext.of(spark, tables_dir)
    return G.attach_cursor(ctx.raw_rows(), ctx.cursors)


def untracked_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose key has no cursor row."""
    ctx = RunContext.of(spark, tables_dir)
    return G.untracked_rows(ctx.raw_rows(), ctx.cursors).select("path", "line_no", "disease", "id")


def gated(ctx: RunContext) -> DataFrame:
    return G.gate_updates(ctx.raw_rows(), ctx.latest_cursors(), ctx.target)


def gate_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with an id whose key is untracked or has a ready cursor."""
    return gated(RunContext.of(spark, tables_dir)).select("path", "line_no", *FACT_NAMES, "disease")


def gate_updates_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows the legacy gate lets through (duplicated per cursor row)."""
    ctx = RunContext.of(spark, tables_dir)
    rows = G.gate_updates_compat(ctx.raw_rows(), ctx.cursors, *ctx.compat_target)
    return rows.select("path", "line_no", *FACT_NAMES, "disease")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated rows reduced to the newest row per (disease, id)."""
    return M.latest_per_key(gated(RunContext.of(spark, tables_dir)))


def update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated rows per disease, zero included."""
    ctx = RunContext.of(spark, tables_dir)
    return G.update_counts(gated(ctx), ctx.diseases)


def raw_updates(ctx: RunContext, measures: tuple[str, ...] | None = None) -> DataFrame:
    """Newest raw row per (disease, id) over the whole raw zone; only the key and
    ``measures``, when given."""
    return M.latest_lines(ctx.judged, measures)


def upsert_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts table after upserting the newest raw row of every key."""
    ctx = RunContext.of(spark, tables_dir)
    table = seeded_facts(ctx)
    upsert_into(table, raw_updates(ctx).checkpoint(eager=True))
    return table.read()


def merge_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How an upsert of the raw zone would change the facts, per disease."""
    ctx = RunContext.of(spark, tables_dir)
    return M.merge_outcomes(ctx.facts, raw_updates(ctx), ctx.diseases)


def ingest_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the files of ready cursors into the facts table."""
    ctx = RunContext.of(spark, tables_dir)
    facts = seeded_facts(ctx)
    quarantine = quarantine_table(spark, ctx.workspace_folder("quarantine"))
    ingest_lines(ready_lines(ctx, ctx.appends, ctx.cursors), facts, quarantine, ctx.diseases)
    return facts.read()


def ingest_increment_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy ingest: cursor-year files of legacy-ready cursors, the
    legacy gate, and no dedup before the upsert (duplicates are kept)."""
    ctx = RunContext.of(spark, tables_dir)
    facts = seeded_facts(ctx)
    manifest = MF.file_manifest_compat(C.ready_cursors_compat(ctx.cursors, *ctx.compat_target))
    existing = (MF.existing_files(manifest, MF.raw_paths(ctx.appends)))
    lines = raw_lines(ctx.appends.join(existing, "path", "left_semi"))
    rows = parsed_lines(lines).filter("ok")
    updates = G.gate_updates_compat(rows, ctx.cursors, *ctx.compat_target).select(*FACT_NAMES, "disease")
    upsert_into(facts, updates.checkpoint(eager=True))
    return facts.read()


def rebuild_facts_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the facts table with the newest row of every key in the whole
    raw zone; malformed lines and rows without an id go to the quarantine."""
    ctx = RunContext.of(spark, tables_dir)
    judged = ctx.judged.checkpoint(eager=True)
    table = facts_table(spark, ctx.workspace_folder("facts"))
    table.overwrite(M.latest_lines(judged))
    quarantine_table(spark, ctx.workspace_folder("quarantine")).overwrite(rejected(judged))
    return table.read()


def facts_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that the facts went through as the raw zone grew, written as
    a table; ``operators.history.facts_on`` gives those of any moment."""
    ctx = RunContext.of(spark, tables_dir)
    table = history_table(spark, ctx.workspace_folder("facts-history"))
    table.overwrite(fact_history(ctx.raw_rows().where("id is not null")))
    return table.read()


def repair_lost_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the raw zone that strict reading loses or misreads.

    They are upserted into the facts unless the stored row has a newer model
    version; records that still fail go to the quarantine.
    """
    ctx = RunContext.of(spark, tables_dir)
    found, failed = recovered_records(raw_lines(ctx.appends).checkpoint(eager=True))
    quarantine_table(spark, ctx.workspace_folder("quarantine")).overwrite(failed)
    upsert_newer(seeded_facts(ctx), M.latest_per_key(found.where("id is not null")))
    return found.select("path", "line_no", "record_no", *FACT_NAMES, "disease")


def upsert_newer(facts: StoredTable, updates: DataFrame) -> None:
    """Upsert the rows whose key has no stored row of a newer model version."""
    parts = facts.parts_of(updates)
    stored = facts.read(parts).groupBy("disease", "id").agg(F.max("versao_modelo").alias("stored"))
    newer = F.col("stored").isNotNull() & (F.col("versao_modelo").isNull() | (F.col("stored") > F.col("versao_modelo")))
    upsert_into(facts, updates.join(stored, ["disease", "id"], "left").where(~newer).drop("stored").checkpoint(eager=True))
