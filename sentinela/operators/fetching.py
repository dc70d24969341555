"""Fetching planned requests from the surveillance service, and reading the
answers: outcome per request, data lines per body, and cursor progress.

The live fetch is the only Python stage of the pipeline: requests are spread
over a fixed number of partitions and each partition sends its requests one
at a time on one reused HTTP session, pausing between them so that the whole
job keeps the service's overall rate. Everything after the fetch is built-in
DataFrame work over the recorded answers.
"""

from __future__ import annotations

import sys
import datetime as dt
import time
from collections.abc import Iterator
from urllib.parse import urlencode

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.schemas import RESPONSE_SCHEMA
from sentinela.sources.raw_zone import strip_trailing_cr

# Functions of this module run in Python workers; pickling them by value
# means executors need only PySpark, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARAM_COLUMNS = ("geocode", "disease", "format", "ew_start", "ew_end", "ey_start", "ey_end")


class HttpTransport:
    """GET ``url?params`` on one session per partition; never raises.

    Returns ``(status, body, error)``: an HTTP answer of any status gives
    its status and text; a request that raises gives ``(None, None, text)``.
    """

    def __init__(self, url: str, timeout: float = 60.0):
        self.url = url
        self.timeout = timeout

    def open(self):
        try:
            import requests

            return requests.Session()
        except ImportError:
            return None

    def get(self, session, params: dict) -> tuple[int | None, str | None, str | None]:
        try:
            if session is not None:
                r = session.get(self.url, params=params, timeout=self.timeout)
                return int(r.status_code), r.text, None
            import urllib.error
            import urllib.request

            try:
                with urllib.request.urlopen(f"{self.url}?{urlencode(params)}", timeout=self.timeout) as r:
                    return int(r.status), r.read().decode("utf-8", "replace"), None
            except urllib.error.HTTPError as e:
                return int(e.code), e.read().decode("utf-8", "replace"), None
        except Exception as e:  # the service's failures become data, not job failures
            return None, None, f"{type(e).__name__}: {e}"

    def close(self, session) -> None:
        if session is not None:
            session.close()


def _fetch_partition(transport, interval: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        session = transport.open()
        first = True
        try:
            for batch in batches:
                out = []
                for row in batch.itertuples(index=False):
                    if not first:
                        time.sleep(interval)
                    first = False
                    params = {c: getattr(row, c) for c in PARAM_COLUMNS}
                    params["geocode"] = int(params["geocode"])
                    sent = dt.datetime.now()
                    status, body, error = transport.get(session, params)
                    out.append((int(row.request_id), *[params[c] for c in PARAM_COLUMNS], status, body, error, sent))
                yield pd.DataFrame(out, columns=RESPONSE_SCHEMA.fieldNames()).astype(
                    {"status": "Int32", "geocode": "Int32"}
                )
        finally:
            transport.close(session)

    return run


def with_request_ids(params: DataFrame, run_id: str) -> DataFrame:
    """Give each request a stable id: a hash of the run and its parameters,
    so a retried task sends and records the same ids."""
    return params.withColumn(
        "request_id", F.xxhash64(F.lit(run_id), *[F.col(c) for c in PARAM_COLUMNS])
    )


def fetch_requests(params: DataFrame, transport, pace_seconds: float = 2.0, parallelism: int = 4) -> DataFrame:
    """Send every request once and record status, body and error.

    ``params`` holds ``request_id`` and the service parameters. Requests are
    spread over ``parallelism`` partitions by key, and a key's requests go out
    in year order; each partition pauses ``pace_seconds *
    parallelism`` between its requests, so the job as a whole sends one
    request per ``pace_seconds``. The result has side effects: write it once
    and derive everything else from the written copy.
    """
    key = ["geocode", "disease"]
    spread = params.repartition(parallelism, *key).sortWithinPartitions(F.col("ey_start").cast("int"), *key)
    return spread.mapInPandas(_fetch_partition(transport, pace_seconds * parallelism), RESPONSE_SCHEMA)


def recorded_answers(params: DataFrame, recorded: DataFrame, failure: str = "no recorded answer") -> DataFrame:
    """Answer requests from a table of recorded service answers.

    A request gets the recorded answer with the same geocode, disease and
    year (``ey_start``) sent last (ties: larger ``request_id``); without one
    it fails as a raised request. Used to replay an archive of answers, and
    as a stand-in service.
    """
    best = recorded.groupBy("geocode", "disease", "ey_start").agg(
        F.max(F.struct("requested_at", "request_id", "status", "body", "error")).alias("a")
    )
    j = params.join(best, ["geocode", "disease", "ey_start"], "left")
    answered = F.col("a").isNotNull()
    return j.select(
        "request_id",
        *PARAM_COLUMNS,
        F.col("a.status").alias("status"),
        F.col("a.body").alias("body"),
        F.when(answered, F.col("a.error")).otherwise(F.lit(failure)).alias("error"),
        F.col("a.requested_at").alias("requested_at"),
    )


def split_responses(responses: DataFrame) -> DataFrame:
    """Outcome per request: ``ok`` for 200, ``bad_status`` for any other
    status, ``error`` when the request raised (null status)."""
    outcome = (
        F.when(F.col("status").isNull(), F.lit("error"))
        .when(F.col("status") == 200, F.lit("ok"))
        .otherwise(F.lit("bad_status"))
    )
    return responses.select(
        "request_id",
        "geocode",
        "disease",
        F.col("ey_start").try_cast("int").alias("year"),
        "status",
        outcome.alias("outcome"),
    )


def body_lines(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of each successful body, with ``carry`` columns kept.

    Bodies split on LF; one trailing CR is dropped; line 1 is the header and
    empty lines are skipped. A body without a final newline loses nothing.
    """
    ok = responses.filter(F.col("status") == 200)
    lines = ok.select("request_id", *carry, F.posexplode(F.split("body", "\n", -1)).alias("pos", "line"))
    lines = lines.select(
        "request_id",
        *carry,
        (F.col("pos") + 1).cast("int").alias("line_no"),
        strip_trailing_cr(F.col("line")).alias("line"),
    )
    return lines.filter((F.col("line_no") > 1) & (F.length("line") > 0))


def payload_rows(responses: DataFrame) -> DataFrame:
    """Data lines of each successful body: ``request_id``, ``line_no``, ``line``."""
    return body_lines(responses)


def reduce_progress(responses: DataFrame) -> DataFrame:
    """One cursor proposal per key that never skips a failed request.

    Requests of a key on one calendar day form a run, in (requested_at,
    request_id) order. A run proposes (year, last week) of its last success
    before its first failure; a key takes the greatest proposal of its runs.
    Both steps are aggregations keyed by run or key, so map-side combining
    keeps a busy key's requests from meeting in one task.
    """
    r = responses.select(
        "geocode",
        "disease",
        F.to_date("requested_at").alias("day"),
        F.struct("requested_at", "request_id").alias("seq"),
        (F.col("status") == 200).alias("ok"),
        F.col("ey_start").try_cast("int").alias("year"),
        F.col("ew_end").try_cast("int").alias("week"),
    ).withColumn("ok", F.coalesce("ok", F.lit(False)))
    run = ["geocode", "disease", "day"]
    first_fail = r.filter(~F.col("ok")).groupBy(*run).agg(F.min("seq").alias("first_fail"))
    ok = r.filter("ok").join(first_fail, run, "left")
    ok = ok.filter(F.col("first_fail").isNull() | (F.col("seq") < F.col("first_fail")))
    per_run = ok.groupBy(*run).agg(F.max_by(F.struct("year", "week"), "seq").alias("p"))
    per_key = per_run.groupBy("geocode", "disease").agg(F.max("p").alias("p"))
    return per_key.select("geocode", "disease", F.col("p.year").alias("year"), F.col("p.week").alias("week"))


def reduce_progress_compat(responses: DataFrame) -> DataFrame:
    """Legacy progress: each key ends at its last successful request, even
    past a failed year (ties on time: larger request_id)."""
    ok = responses.filter(F.col("status") == 200)
    last = ok.groupBy("geocode", "disease").agg(
        F.max(F.struct("requested_at", "request_id", "ey_start", "ew_end")).alias("l")
    )
    return last.select(
        "geocode",
        "disease",
        F.col("l.ey_start").try_cast("int").alias("year"),
        F.col("l.ew_end").try_cast("int").alias("week"),
    )


def run_outcome_counts(responses: DataFrame) -> DataFrame:
    """Requests per disease and outcome (``collected``, ``bad_status``, ``error``)."""
    outcome = (
        F.when(F.col("status").isNull(), F.lit("error"))
        .when(F.col("status") == 200, F.lit("collected"))
        .otherwise(F.lit("bad_status"))
    )
    return responses.groupBy("disease", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))

