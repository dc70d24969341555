"""A whole collection run through the live-fetch path, with a fake service."""

from __future__ import annotations

import datetime as dt
import sys
import tempfile

from pyspark import cloudpickle

from sentinela.plans import pipelines as PL
from sentinela.plans.context import RunContext
from sentinela.schemas import CURSOR_SCHEMA

# The fake service below runs in Python workers, which cannot import tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = (
    "data_ini_SE,SE,casos_est,cases_est_min,cases_est_max,casos,p_rt1,p_inc100k,Localidade_id,nivel,id,"
    "versao_modelo,tweet,Rt,pop,tempmin,umidmax,receptivo,transmissao,nivel_inc,umidmed,umidmin,tempmed,"
    "tempmax,casprov,casprov_est,casprov_est_min,casprov_est_max,casconf,notif_accum_year"
)


class FakeService:
    """Made-up answers for the test: place 3100001's 2024 request fails with
    500; place 3100002 gets header-only bodies; everything else gets one data
    line per requested week."""

    def open(self):
        return None

    def close(self, session):
        pass

    def get(self, session, params):
        geocode, year = params["geocode"], int(params["ey_start"])
        if geocode == 3100001 and year == 2024:
            return 500, "<html>fail</html>", None
        if geocode == 3100002:
            return 200, HEADER + "\r\n", None
        rows = []
        for week in range(int(params["ew_start"]), int(params["ew_end"]) + 1):
            se = year * 100 + week
            fields = ["2020-01-05", str(se), "1.5", "0", "2", "3"] + [""] * 4 + [str(geocode * 1_000_000 + se)]
            fields += ["2026-11-15"] + [""] * 18
            rows.append(",".join(fields))
        return 200, HEADER + "\n" + "\n".join(rows), None


def lines_of(spark, rows):
    # Made-up report: six preamble lines, the header, then three places of state 31.
    head = ["pre"] * 6 + ["UF;Nome_UF;a;b;c;d;Município;Código Município Completo;Nome_Município"]
    text = head + [f"31;MG;x;x;x;x;0;{code};Lugar {code}" for code in rows]
    return spark.createDataFrame([("r.csv", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no int, line string")


def test_collection_run_lands_and_advances(spark, monkeypatch):
    ctx = RunContext(spark, "unused", dt.date(2026, 11, 18), dt.datetime(2026, 11, 18, 6))
    monkeypatch.setattr(RunContext, "report_lines", property(lambda self: lines_of(spark, [3100000, 3100001, 3100002])))
    spark.conf.set("sentinela.service.pace", "0")
    old = dt.datetime(2026, 1, 1)
    cursors = PL.cursor_table(spark, tempfile.mkdtemp(prefix="cursors-"))
    PL.ensure_cursor_table(
        cursors, spark.createDataFrame([("3100000", "dengue", 2026, 40, old)], CURSOR_SCHEMA)
    )
    landing, log = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="log-")
    result = PL.collect(ctx, cursors, landing, log, transport=FakeService())
    spark.conf.unset("sentinela.service.pace")

    got = {(r.cod_municipio, r.disease): (r.ano_ultima_coleta, r.semana_ultima_coleta, r.data_ultima_coleta)
           for r in cursors.read().collect()}
    now = dt.datetime(2026, 11, 18, 6)
    assert got[("3100000", "dengue")] == (2026, 45, now)      # resumed after week 40
    assert got[("3100000", "zika")] == (2026, 45, now)        # new key, whole window
    assert got[("3100001", "dengue")] == (2023, 52, now)      # stops before the failed year
    assert got[("3100002", "zika")] == (2026, 45, now)        # header-only answers still count
    assert len(got) == 9

    landed = result.landed
    weeks_3100000_dengue = sorted(r.line for r in landed.collect() if r.cod_municipio == 3100000 and r.disease == "dengue")
    assert len(weeks_3100000_dengue) == 5                     # weeks 41-45 of 2026
    assert landed.filter("cod_municipio = 3100002").count() == 0
    outcomes = {(r.outcome) for r in result.outcomes.collect()}
    assert outcomes == {"ok", "bad_status"}
    # a second run with nothing stale sends nothing and moves nothing
    again = PL.collect(ctx, cursors, landing, log, transport=FakeService())
    assert again.answers.filter("geocode = 3100000").count() == 0
