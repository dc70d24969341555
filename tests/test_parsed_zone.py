"""Jobs over a stored parse of the raw zone equal jobs that parse it."""

from __future__ import annotations

from compare import data_dir
from sentinela.plans import audits, ingestion
from sentinela.plans.context import RunContext
from sentinela.sources.parsed_zone import write_parsed_zone


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_audits_over_the_parsed_zone(spark, tmp_path):
    folder = data_dir("odd")
    jobs = [ingestion.parse_case_csv, audits.duplicate_raw_rows, audits.revised_weeks, audits.missing_weeks,
            ingestion.gate_updates]
    direct = [rows(job(spark, folder)) for job in jobs]
    write_parsed_zone(RunContext.of(spark, folder).appends, str(tmp_path / "parsed"))
    spark.conf.set("sentinela.parsed_zone", str(tmp_path / "parsed"))
    try:
        stored = [rows(job(spark, folder)) for job in jobs]
    finally:
        spark.conf.unset("sentinela.parsed_zone")
    assert stored == direct
