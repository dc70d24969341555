"""Indicators and the storage report against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from sentinela.operators.panel import weekly_panel
from sentinela.operators.audits import expired_files

PLACE = 3100104


def facts(spark, rows):
    rows = [("dengue", PLACE * 1_000_000 + week, cases, transmission) for week, cases, transmission in rows]
    return spark.createDataFrame(rows, "disease string, id long, casos_est float, transmissao int")


def test_only_old_files_without_a_reference_expire(spark):
    now = dt.datetime(2026, 11, 18)
    ago = lambda hours: now - dt.timedelta(hours=hours)
    log = [(1, ago(900), "add", "kept"), (2, ago(900), "add", "gone"), (3, ago(241), "remove", "gone"), (4, ago(900), "remove", "kept"), (5, ago(800), "add", "kept"), (6, ago(240), "remove", "recent")]
    log = spark.createDataFrame(log, "action_id long, committed_at timestamp_ntz, action string, file_path string")
    files = spark.createDataFrame([(f, 10, ago(900)) for f in ("kept", "gone", "recent", "never")], "file_path string, size_bytes long, modified_at timestamp_ntz")
    assert sorted(r.file_path for r in expired_files(log, files, now).collect()) == ["gone", "never"]


def test_panel_shows_gaps_and_composes_names(spark):
    rows = [("zika", PLACE * 1_000_000 + 202552, 1.0, 2.0, 3), ("dengue", 3500000 * 1_000_000 + 202601, None, 4.0, None)]
    facts = spark.createDataFrame(rows, "disease string, id long, casos_est float, Rt float, nivel int")
    names = spark.createDataFrame([(PLACE, " Abade\u0301 ", None), (7, "x", "y")], "cod_municipio int, municipio string, uf string")
    got = {(r.cod_municipio, r.SE): r for r in weekly_panel(facts, names, ("dengue", "zika")).collect()}
    assert set(got) == {(p, w) for p in (PLACE, 3500000, 7) for w in (202552, 202553, 202601)}
    assert tuple(got[PLACE, 202552]) == (PLACE, "Abad\u00e9", None, 202552, None, None, None, 1.0, 2.0, 3)
    assert got[3500000, 202601].dengue_Rt == 4.0 and got[3500000, 202601].municipio is None
    assert weekly_panel(facts.limit(0), names, ("dengue",)).count() == 0
