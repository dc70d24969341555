"""Plan-level properties: no Python in data jobs, results independent of
partitioning."""

from __future__ import annotations

import pytest

from compare import data_dir
from sentinela.plans import audits, collection, ingestion
from sentinela.operators import merging as M
from sentinela.plans.context import RunContext

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        collection.plan_requests,
        collection.reduce_progress,
        ingestion.parse_case_csv,
        ingestion.gate_updates,
        ingestion.latest_per_key,
        ingestion.header_mismatch_files,
        audits.missing_weeks,
        audits.revised_weeks,
        audits.series_completeness,
    ],
)
def test_no_python_in_data_jobs(spark, capsys, job):
    job(spark, data_dir("sf0.01")).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan and not any(node in plan for node in PYTHON_NODES)


def test_newest_row_does_not_depend_on_partitioning(spark):
    ctx = RunContext.of(spark, data_dir("odd"))
    rows = ctx.raw_rows()
    base = sorted(map(tuple, M.latest_per_key(rows.filter("id IS NOT NULL")).collect()), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            shuffled = rows.repartition(int(n) * 3).filter("id IS NOT NULL")
            again = sorted(map(tuple, M.latest_per_key(shuffled).collect()), key=str)
            assert again == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
