"""Answers, lines and rows that are late, odd or stored differently still count."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import data_dir
from sentinela.functions.parsing import parse_fact_lines
from sentinela.operators import audits
from sentinela.operators import cursors as C
from sentinela.plans import pipelines as PL
from sentinela.plans import streams
from sentinela.schemas import FACT_COLUMNS, RESPONSE_SCHEMA
from sentinela.streaming import jobs as SJ

KEY = ("cod_municipio", "disease", C.YEAR, C.WEEK)


def answer(request, year, status, day, hour=1):
    """A made-up answer for one place."""
    sent = dt.datetime(2026, 11, day, hour)
    return (request, 3100104, "dengue", "csv", "1", "52", str(year), str(year), status, "h\n" if status == 200 else None, None, sent)


def as_responses(spark, rows):
    names = ["request_id", "geocode", "disease", "format", "ew_start", "ew_end", "ey_start", "ey_end", "status", "body", "error", "requested_at"]
    found = spark.createDataFrame([dict(zip(names, r)) for r in rows], "request_id long, geocode int, disease string, format string, ew_start string, ew_end string, ey_start string, ey_end string, status int, body string, error string, requested_at timestamp_ntz")
    return found.select(*[F.col(f.name).cast(f.dataType) for f in RESPONSE_SCHEMA.fields])


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    source = data_dir("odd")
    for name in os.listdir(source):
        if name.removesuffix(".parquet") in ("fetch_responses", "collect_cursors", "geo_report_lines", "raw_appends", "case_weeks"):
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{tmp_path}/{name}")
    for job in (streams.land_response_stream, streams.ingest_stream):
        assert job(spark, str(tmp_path)).count() == job(spark, source).count() > 0


def test_late_and_unordered_answers_move_cursors_as_in_one_batch(spark, tmp_path):
    table = PL.cursor_table(spark, str(tmp_path / "cursors"))
    PL.ensure_cursor_table(table)
    for i, rows in enumerate([[answer(3, 2025, 200, 17, 3)], [answer(9, 2023, 200, 2)], [answer(2, 2024, 500, 17, 2)]]):
        as_responses(spark, rows).write.mode("append").parquet(str(tmp_path / "src"))
        SJ.cursor_progress_stream(SJ.stream_files(spark, str(tmp_path / "src"), RESPONSE_SCHEMA), table, str(tmp_path / "ckpt"))
        found = [tuple(r) for r in table.read().select(*KEY).collect()]
        # the failed 2024 request was sent before the one for 2025, so only 2023 counts in the end
        assert found == [("3100104", "dengue", 2025 if i < 2 else 2023, 52)]


def test_a_stream_without_successes_lands_nothing(spark, tmp_path):
    as_responses(spark, [answer(1, 2025, 500, 17)]).write.parquet(f"{tmp_path}/fetch_responses.parquet")
    assert streams.land_response_stream(spark, str(tmp_path)).count() == 0


def test_fields_end_where_the_line_ends(spark):
    fields = ["2026-01-04", "202601", *["1"] * (len(FACT_COLUMNS) - 2)]
    fields[11] = "2026-01-04"
    lines = spark.createDataFrame([(",".join(fields),), (",".join(fields) + "\r",)], "line string")
    assert sorted((r.line.endswith("\r"), r.ok) for r in parse_fact_lines(lines).select("line", "ok").collect()) == [(False, True), (True, False)]


def test_impossible_weeks_are_reported_not_raised(spark):
    rows = spark.createDataFrame([("dengue/3100104-2026.csv", "dengue", 2147483647), ("dengue/3100104-2026.csv", "dengue", 202601)], "path string, disease string, SE int")
    found = {r.year: r.weeks_expected for r in audits.series_completeness(rows, (2026, 45)).collect()}
    assert found == {21474836: None, 2026: 45}


def test_a_cursor_without_week_is_not_ready_in_the_legacy_rule(spark):
    cursors = spark.createDataFrame([("3100104", "dengue", 2025, None), ("3100203", "dengue", 2025, 3)], f"cod_municipio string, disease string, {C.YEAR} int, {C.WEEK} int")
    assert [r.cod_municipio for r in C.ready_cursors_compat(cursors, 2026, 45).collect()] == ["3100203"]
