"""Streams give the batch result whatever the micro-batch boundaries, and a
restart from the checkpoint neither loses nor repeats work."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_dir
from sentinela.operators import cursors as C
from sentinela.operators import fetching as FE
from sentinela.operators import merging as M
from sentinela.plans import ingestion as IN
from sentinela.plans import pipelines as PL
from sentinela.plans import streams
from sentinela.plans.context import RunContext
from sentinela.schemas import APPEND_SCHEMA, RESPONSE_SCHEMA
from sentinela.sources import landing as L
from sentinela.sources.stored_tables import StoredTable
from sentinela.streaming import jobs as SJ


def split_into_files(df, order_col, parts, folder, first=None):
    """Write ``df`` as ``parts`` files in ``order_col`` order; only the first
    ``first`` files when given."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for b in range(1, (first or parts) + 1):
        ranked.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def facts_rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_ingest_stream_batches_and_restart(spark):
    ctx = RunContext.of(spark, data_dir("odd"))
    expected = facts_rows(streams.ingest_stream(spark, data_dir("odd")))
    src = tempfile.mkdtemp(prefix="appends-src-")
    split_into_files(ctx.appends, "appended_at", 4, src, first=2)
    tables = SJ.StreamTables.create(spark, tempfile.mkdtemp(prefix="stream-tables-"), ctx.facts)
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")

    def run():
        stream = SJ.stream_files(spark, src, APPEND_SCHEMA, max_files=1)
        SJ.ingest_stream(stream, lambda: spark.read.schema(APPEND_SCHEMA).parquet(src), tables, ckpt)

    run()
    # the rest of the writes arrive after a stop; the stream resumes
    rest = ctx.appends.withColumn(
        "_b", F.ntile(4).over(Window.orderBy("appended_at"))
    ).filter(F.col("_b") > 2).drop("_b")
    rest.coalesce(1).write.mode("append").parquet(src)
    run()
    assert facts_rows(SJ.stream_facts_view(tables)) == expected


def test_ingest_stream_survives_a_stop_after_any_table_write(spark, tmp_path, monkeypatch):
    """Stops come at many points, those of the first start included."""
    ctx = RunContext.of(spark, data_dir("odd"))
    expected = facts_rows(streams.ingest_stream(spark, data_dir("odd")))
    src, root, ckpt = (str(tmp_path / x) for x in ("src", "tables", "ckpt"))
    split_into_files(ctx.appends, "appended_at", 1, src)
    writes = {"left": 0}
    for name in ("_write", "_note"):
        def stopping(table, *args, _real=getattr(StoredTable, name), **options):
            _real(table, *args, **options)
            writes["left"] -= 1
            if writes["left"] == 0:
                raise RuntimeError("stopped")
        monkeypatch.setattr(StoredTable, name, stopping)
    for attempt in range(1, 99):
        writes["left"] = 2 + attempt // 3
        try:
            tables = SJ.StreamTables.create(spark, root, ctx.facts)
            stream = SJ.stream_files(spark, src, APPEND_SCHEMA, max_files=1)
            SJ.ingest_stream(stream, lambda: spark.read.schema(APPEND_SCHEMA).parquet(src), tables, ckpt)
            break
        except Exception as error:
            assert "stopped" in str(error)
    assert attempt > 3 and facts_rows(SJ.stream_facts_view(tables)) == expected


def test_first_batch_writes_each_table_once(spark, monkeypatch):
    written = []
    real = StoredTable._write
    monkeypatch.setattr(StoredTable, "_write", lambda table, rows, path, **options: (written.append(path.rsplit("/", 1)[1]), real(table, rows, path, **options)))
    assert streams.ingest_stream(spark, data_dir("odd")).count() > 0
    assert sorted(written) == ["base", "facts", "lines"]


def test_cursor_stream_equals_batch(spark):
    ctx = RunContext.of(spark, data_dir("odd"))
    src = tempfile.mkdtemp(prefix="responses-src-")
    split_into_files(ctx.responses, "requested_at", 3, src)
    table = PL.cursor_table(spark, tempfile.mkdtemp(prefix="cursors-"))
    PL.ensure_cursor_table(table, ctx.cursors)
    ckpt = tempfile.mkdtemp(prefix="cursor-ckpt-")
    SJ.cursor_progress_stream(SJ.stream_files(spark, src, RESPONSE_SCHEMA, max_files=1), table, ckpt)
    got = sorted((r.cod_municipio, r.disease, r.ano_ultima_coleta, r.semana_ultima_coleta) for r in table.read().collect())
    batch = M.merge_cursors(C.latest_cursors(ctx.cursors), FE.reduce_progress(ctx.responses), ctx.now)
    want = sorted((r.cod_municipio, r.disease, r.ano_ultima_coleta, r.semana_ultima_coleta) for r in batch.collect())
    assert got == want


def test_landing_stream_lands_once(spark):
    ctx = RunContext.of(spark, data_dir("odd"))
    src = tempfile.mkdtemp(prefix="responses-src-")
    split_into_files(ctx.responses, "requested_at", 2, src)
    root = tempfile.mkdtemp(prefix="landed-")
    ckpt = tempfile.mkdtemp(prefix="land-ckpt-")
    for _ in range(2):
        SJ.land_response_stream(SJ.stream_files(spark, src, RESPONSE_SCHEMA, max_files=1), root, ckpt)
    got = spark.read.parquet(root).select(*L.LANDED_COLUMNS)
    assert got.count() == got.select("request_id", "line_no").distinct().count()
    want = L.response_lines(ctx.responses)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_batch_ingest_skips_diseases_without_rows(spark):
    """Diseases and years with nothing to load keep their files."""
    ctx = RunContext.of(spark, data_dir("sf0.01"))
    facts = IN.seeded_facts(ctx)
    before = set(facts.read().inputFiles())
    lines = IN.ready_lines(ctx, ctx.appends.filter(F.col("path").rlike("^zika/.*-2025.csv")), ctx.cursors)
    counts = IN.ingest_lines(lines, facts, None, ctx.diseases)
    after = set(facts.read().inputFiles())
    assert counts["dengue"] == 0 and counts["chikungunya"] == 0 and counts["zika"] > 0
    rewritten = {"/".join(f.split("/")[-3:-1]) for f in before ^ after}
    assert rewritten == {"part_name=p_zika/part_year=2025"}


def test_ingest_with_no_ready_files_changes_nothing(spark):
    """No ready file at all: nothing is read, written or quarantined."""
    ctx = RunContext.of(spark, data_dir("sf0.01"))
    facts = IN.seeded_facts(ctx)
    before = facts.read().inputFiles()
    no_cursor_ready = ctx.cursors.withColumn("ano_ultima_coleta", F.lit(2099))
    lines = IN.ready_lines(ctx, ctx.appends, no_cursor_ready)
    counts = IN.ingest_lines(lines, facts, None, ctx.diseases)
    assert counts == {"dengue": 0, "zika": 0, "chikungunya": 0}
    assert facts.read().inputFiles() == before
