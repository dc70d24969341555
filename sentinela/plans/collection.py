"""Collection jobs: scope, cursor lookup, request plans and their answers.

Every function takes ``(spark, tables_dir)``: the folder holding the input
tables as ``<name>.parquet``. Run parameters come from the session (see
``sentinela.session``): the run date, the clock and the state in scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.operators import cursors as C
from sentinela.operators import dimension as D
from sentinela.operators import fetching as FE
from sentinela.operators import planning as P
from sentinela.plans.context import RunContext


def scope_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place codes of the state in scope, as the report lists them (repeats kept)."""
    ctx = RunContext.of(spark, tables_dir)
    return D.scope_places(ctx.report_lines, ctx.state)


def key_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct place in scope paired with every collected disease."""
    return RunContext.of(spark, tables_dir).scope_keys()


def cursor_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's cursor; a missing or incomplete one reads as week 0 of the
    first history year."""
    return RunContext.of(spark, tables_dir).lookup()


def stale_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose cursor is before the run's target week."""
    ctx = RunContext.of(spark, tables_dir)
    return C.stale_keys(ctx.lookup(), ctx.target)


def stale_keys_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the legacy freshness test would collect."""
    ctx = RunContext.of(spark, tables_dir)
    return C.stale_keys_compat(ctx.lookup(), *ctx.compat_target)


def plan(ctx: RunContext) -> DataFrame:
    return P.plan_requests(C.stale_keys(ctx.lookup(), ctx.target), ctx.target, ctx.first_year)


def plan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week ranges still to fetch: one request per stale key and year."""
    return plan(RunContext.of(spark, tables_dir))


def plan_requests_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy request plan, repeated years and week-53 endings included."""
    ctx = RunContext.of(spark, tables_dir)
    return P.plan_requests_compat(ctx.lookup(), *ctx.compat_target, ctx.first_year)


def request_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service query parameters of every planned request, as text."""
    return P.request_params(plan(RunContext.of(spark, tables_dir)))


def fetch_planned(ctx: RunContext, run_id: str) -> DataFrame:
    """Answers to every planned request of the run.

    With ``sentinela.service.url`` set, requests go to that service at the
    configured pace (``sentinela.service.pace`` seconds between requests,
    default 2, over ``sentinela.service.parallelism`` partitions). Without
    it, the recorded answers in the responses table stand in for the service.
    """
    params = FE.with_request_ids(P.request_params(plan(ctx)), run_id)
    url = ctx.spark.conf.get("sentinela.service.url", None)
    if url:
        pace = float(ctx.spark.conf.get("sentinela.service.pace", "2"))
        parallelism = int(ctx.spark.conf.get("sentinela.service.parallelism", "4"))
        return FE.fetch_requests(params, FE.HttpTransport(url), pace, parallelism)
    return FE.recorded_answers(params, ctx.responses)


def fetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send every planned request once; status, body and error per request.

    The answers are written once to the work folder and returned from there,
    so nothing downstream can send a request twice.
    """
    ctx = RunContext.of(spark, tables_dir)
    folder = ctx.workspace_folder("responses")
    fetch_planned(ctx, folder.rsplit("/", 1)[-1]).write.parquet(folder)
    return spark.read.parquet(folder)


def split_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every recorded answer: ok, bad_status or error."""
    return FE.split_responses(RunContext.of(spark, tables_dir).responses)


def payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of every successful answer, header dropped."""
    return FE.payload_rows(RunContext.of(spark, tables_dir).responses)


def reduce_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cursor proposal per key, never past a failed request."""
    return FE.reduce_progress(RunContext.of(spark, tables_dir).responses)


def reduce_progress_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy progress: the last successful request of each key."""
    return FE.reduce_progress_compat(RunContext.of(spark, tables_dir).responses)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per disease: keys already up to date, and requests collected, answered
    with a bad status, or raised. Zero counts included."""
    ctx = RunContext.of(spark, tables_dir)
    ty, tw = ctx.target
    lk = ctx.lookup()
    up = lk.filter(F.col("has_cursor") & ~C.before(F.col("cy"), F.col("cw"), ty, tw))
    up_counts = up.groupBy("disease").agg(F.count(F.lit(1)).alias("n")).withColumn("outcome", F.lit("up_to_date"))
    req_counts = FE.run_outcome_counts(ctx.responses)
    counts = up_counts.unionByName(req_counts)
    outcomes = ("up_to_date", "collected", "bad_status", "error")
    grid = spark.createDataFrame([(d, o) for d in ctx.diseases for o in outcomes], "disease string, outcome string")
    return grid.join(counts, ["disease", "outcome"], "left").select(
        "disease", "outcome", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
