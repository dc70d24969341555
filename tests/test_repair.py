"""Recovered records equal those of a plain reading, and never replace a newer version."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from compare import data_dir
from plain_parser import lines_of, record, records_in
from sentinela.operators.repair import recovered_records
from sentinela.plans import ingestion as IN
from sentinela.plans.context import RunContext
from sentinela.schemas import FACT_NAMES


def plain_repairs(files):
    """(path, line_no, record_no, values...) of every record that strict reading loses or misreads."""
    found = Counter()
    for path, text in files:
        records = [(n, k, fields, line) for n, line in lines_of(text) for k, fields in enumerate(records_in(line), 1)]
        headers = [fields for _, _, fields, _ in records if sorted(fields) == sorted(FACT_NAMES)]
        names = headers[0] if headers else FACT_NAMES
        for n, k, fields, line in records:
            if fields not in headers and len(fields) == len(names):
                bound = dict(zip(names, fields))
                values = record([bound[c] for c in FACT_NAMES], generous=True)
                if values and values != (record(line.split(",")) if n > 1 else None):
                    found[(path, n, k, *values, path.split("/")[0])] += 1
    return found


def test_raw_zone_equals_a_plain_reading(spark):
    writes = pd.read_parquet(f"{data_dir('odd')}/raw_appends.parquet").sort_values(["appended_at", "append_id"])
    files = [(path, "".join(own.chunk)) for path, own in writes.groupby("path")]
    found = Counter(tuple(r) for r in IN.repair_lost_records(spark, data_dir("odd")).collect())
    assert found == plain_repairs(files) and len(found) > 100


def test_odd_lines(spark):
    """Lines made up for this test: glued after empty last fields, headers in the middle, torn records."""
    row = lambda n, last="7": ",".join(["2026-01-04", str(n), *["1"] * 9, "2026-01-05", *["1"] * 17, last])
    swapped = ",".join([FACT_NAMES[0], *reversed(FACT_NAMES[1:])])
    files = {
        "zika/1-2026.csv": [row(1), row(2, "NA") + row(3) + row(4, "") + row(5, ""), row(6)[:40] + row(7), row(8, "2.0"), row(9, "2.5"), "", "x"],
        "zika/2-2026.csv": [",".join(FACT_NAMES), row(1) + swapped, row(2) + row(3, ""), row(4)],
        "zika/3-2026.csv": [row(1), swapped, ",".join(["2026-01-04", *["1"] * 17, "2026-01-05", *["1"] * 10, "202601"])],
        "zika/4-2026.csv": [row(1, "") + ",".join(FACT_NAMES) + row(2)],
    }
    lines = [(path, i, line) for path, found in files.items() for i, line in enumerate(found, 1) if line]
    frame = spark.createDataFrame(lines, "path string, line_no int, line string").withColumn("line_at", F.lit(None).cast("timestamp_ntz"))
    good, bad = recovered_records(frame)
    columns = ["path", "line_no", "record_no", *FACT_NAMES, "disease"]
    assert Counter(tuple(r) for r in good.select(columns).collect()) == plain_repairs([(p, "\n".join(x)) for p, x in files.items()])
    assert {(r.path[5], r.line_no, r.record_no) for r in bad.collect()} >= {("1", 3, 1), ("1", 5, 1), ("1", 7, 1)}


def test_records_are_read_once(spark):
    """Both frames come from stored records, not from reading the lines again."""
    frame = spark.createDataFrame([("zika/1-2026.csv", 2, "x", None)], "path string, line_no int, line string, line_at timestamp_ntz")
    for found in recovered_records(frame):
        assert "from_csv" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_newer_stored_versions_stay(spark):
    facts = IN.seeded_facts(RunContext.of(spark, data_dir("odd")))
    stored = facts.read().where("id is not null and versao_modelo is not null").dropDuplicates(["disease", "id"]).limit(4).collect()
    days = [-1, 0, 1, None]
    change = lambda r, day: r.asDict() | {"tweet": 55.0, "versao_modelo": None if day is None else r.versao_modelo + pd.Timedelta(days=day)}
    IN.upsert_newer(facts, spark.createDataFrame([change(r, d) for r, d in zip(stored, days)], facts.schema))
    now = {(r.disease, r.id) for r in facts.read().where("tweet = 55").collect()}
    newest = {(r.disease, r.id): r.v for r in facts.read().groupBy("disease", "id").agg(F.max("versao_modelo").alias("v")).collect()}
    assert (stored[2].disease, stored[2].id) in now
    assert not {(stored[0].disease, stored[0].id), (stored[3].disease, stored[3].id)} & now
    assert all(newest[(r.disease, r.id)] >= r.versao_modelo for r in stored)
