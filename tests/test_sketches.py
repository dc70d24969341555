"""Approximate monitoring jobs stay within their stated error of exact answers."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from compare import data_dir
from sentinela.plans import audits
from sentinela.plans.sql_statements import _expand


def duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_ids_within_five_percent(spark, scale):
    exact = dict(
        duck(data_dir(scale)).execute(
            _expand("WITH\n-- include: raw_rows\nSELECT disease, count(DISTINCT id) FROM raw_rows GROUP BY disease")
        ).fetchall()
    )
    got = {r.disease: r.approx_ids for r in audits.approx_distinct_keys_per_disease(spark, data_dir(scale)).collect()}
    assert set(got) == {"dengue", "zika", "chikungunya"}
    for disease, n in got.items():
        want = exact.get(disease, 0)
        assert abs(n - want) <= 0.05 * want, (disease, n, want)
