"""The fetch stage with a fake transport, and progress that never skips a hole."""

from __future__ import annotations

import datetime as dt
import sys

from pyspark import cloudpickle

from sentinela.operators import fetching as FE
from sentinela.plans.pipelines import progress_in_year_order

HEADER = "data_ini_SE,SE"

# The fake service below runs in Python workers, which cannot import tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeService:
    """Made-up service for the test: 500 for 1998, a raised error for 2000,
    a header-only body for 1999, data otherwise."""

    def open(self):
        return {"calls": 0}

    def close(self, session):
        pass

    def get(self, session, params):
        session["calls"] += 1
        year = params["ey_start"]
        if year == "1998":
            return 500, "<html>error</html>", None
        if year == "2000":
            return None, None, "TimeoutError: timed out"
        if year == "1999":
            return 200, HEADER + "\n", None
        return 200, f"{HEADER}\n{year}-01-04,{year}01\r\n{year}-01-11,{year}02", None


def params(spark, years):
    rows = [(3100000, "dengue", "csv", "1", "52", str(y), str(y)) for y in years]
    df = spark.createDataFrame(rows, "geocode int, disease string, format string, ew_start string, ew_end string, ey_start string, ey_end string")
    return FE.with_request_ids(df, "run-1")


def test_fetch_records_every_outcome(spark):
    answers = FE.fetch_requests(params(spark, [1997, 1998, 1999, 2000, 2001]), FakeService(), pace_seconds=0, parallelism=2)
    got = {r.ey_start: (r.status, r.error is not None) for r in answers.collect()}
    assert got == {"1997": (200, False), "1998": (500, False), "1999": (200, False), "2000": (None, True), "2001": (200, False)}
    outcomes = {r.year: r.outcome for r in FE.split_responses(answers).collect()}
    assert outcomes == {1997: "ok", 1998: "bad_status", 1999: "ok", 2000: "error", 2001: "ok"}
    lines = sorted((r.line_no, r.line) for r in FE.payload_rows(answers).collect() if r.line.startswith("1997"))
    assert lines == [(2, "1997-01-04,199701"), (3, "1997-01-11,199702")]


def test_progress_stops_before_the_first_failure(spark):
    answers = FE.fetch_requests(params(spark, [2001, 1998, 1997, 2000, 1999]), FakeService(), pace_seconds=0, parallelism=3)
    got = [(r.year, r.week) for r in progress_in_year_order(answers).collect()]
    assert got == [(1997, 52)]


def test_reduce_progress_by_runs(spark):
    t = dt.datetime(2026, 11, 4, 8)
    rows = [
        # day 1: success, failure, success -> proposes the first success
        (1, 1, "dengue", "2024", "52", 200, t),
        (2, 1, "dengue", "2025", "53", 500, t + dt.timedelta(minutes=1)),
        (3, 1, "dengue", "2026", "44", 200, t + dt.timedelta(minutes=2)),
        # day 2: a run that starts with a failure proposes nothing
        (4, 1, "dengue", "2026", "45", None, t + dt.timedelta(days=1)),
        (5, 1, "dengue", "2026", "45", 200, t + dt.timedelta(days=1, minutes=1)),
        # another key: last success wins in the legacy rule
        (6, 2, "zika", "2025", "53", 200, t),
        (7, 2, "zika", "2026", "44", 500, t + dt.timedelta(minutes=1)),
    ]
    df = spark.createDataFrame(
        [(i, g, d, "csv", "1", w, y, y, s, "", None, ts) for i, g, d, y, w, s, ts in rows],
        "request_id long, geocode int, disease string, format string, ew_start string, ew_end string, ey_start string, ey_end string, status int, body string, error string, requested_at timestamp_ntz",
    )
    fixed = {(r.geocode, r.disease): (r.year, r.week) for r in FE.reduce_progress(df).collect()}
    legacy = {(r.geocode, r.disease): (r.year, r.week) for r in FE.reduce_progress_compat(df).collect()}
    assert fixed == {(1, "dengue"): (2024, 52), (2, "zika"): (2025, 53)}
    assert legacy == {(1, "dengue"): (2026, 45), (2, "zika"): (2025, 53)}
