"""Newest row per key, upserts and cursor merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sentinela.operators import merging as M
from sentinela.schemas import CURSOR_SCHEMA, FACT_NAMES, FACTS_TABLE_SCHEMA


def fact(spark, rows):
    """rows: dicts with some fact columns; others are null."""
    full = [tuple(r.get(c) for c in (*FACT_NAMES, "disease")) for r in rows]
    return spark.createDataFrame(full, FACTS_TABLE_SCHEMA)


def raw(spark, rows):
    df = fact(spark, rows)
    extra = spark.createDataFrame(
        [(i, r.get("path", "p"), r.get("line_no", 1), r.get("line_at")) for i, r in enumerate(rows)],
        "i long, path string, line_no int, line_at timestamp_ntz",
    )
    return df.withColumn("i", F.monotonically_increasing_id()).join(
        extra.withColumn("i", F.monotonically_increasing_id()), "i"
    ).drop("i")


def test_latest_per_key_order(spark):
    t = dt.datetime(2025, 1, 1)
    d1, d2 = dt.date(2025, 1, 5), dt.date(2025, 1, 12)
    rows = [
        dict(id=1, disease="dengue", versao_modelo=None, casos=1, line_at=t + dt.timedelta(days=9), line_no=2),
        dict(id=1, disease="dengue", versao_modelo=d1, casos=2, line_at=t, line_no=2),
        dict(id=2, disease="dengue", versao_modelo=d2, casos=3, line_at=t, line_no=9),
        dict(id=2, disease="dengue", versao_modelo=d2, casos=4, line_at=t + dt.timedelta(hours=1), line_no=2),
        dict(id=3, disease="dengue", versao_modelo=d2, casos=5, line_at=t, line_no=3),
        dict(id=3, disease="dengue", versao_modelo=d2, casos=6, line_at=t, line_no=4),
        dict(id=3, disease="zika", versao_modelo=d1, casos=7, line_at=t, line_no=1),
    ]
    got = {(r.disease, r.id): r.casos for r in M.latest_per_key(raw(spark, rows)).collect()}
    assert got == {("dengue", 1): 2, ("dengue", 2): 4, ("dengue", 3): 6, ("zika", 3): 7}


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = fact(
        spark,
        [
            dict(id=1, disease="dengue", casos=1, pop=10.0),
            dict(id=1, disease="dengue", casos=1, pop=11.0),
            dict(id=2, disease="dengue", casos=2),
            dict(id=None, disease="dengue", casos=9),
            dict(id=1, disease="zika", casos=5),
        ],
    )
    updates = fact(spark, [dict(id=1, disease="dengue", casos=3, pop=None), dict(id=4, disease="dengue", casos=4)])
    once = M.upsert(target, updates)
    twice = M.upsert(once, updates)
    def key(r):
        return (r.disease, r.id if r.id is not None else -1, r.casos)

    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)
    got = sorted((r.disease, r.id, r.casos, r.pop) for r in once.collect() if r.id is not None)
    assert got == [("dengue", 1, 3, None), ("dengue", 2, 2, None), ("dengue", 4, 4, None), ("zika", 1, 5, None)]
    assert any(r.id is None for r in once.collect())


def test_merge_cursors_moves_only_forward(spark):
    old = dt.datetime(2026, 1, 1)
    now = dt.datetime(2026, 11, 18, 6)
    cursors = spark.createDataFrame(
        [
            ("1", "dengue", 2026, 10, old),  # proposal later: moves
            ("2", "dengue", 2026, 40, old),  # proposal earlier: stays
            ("3", "dengue", 2026, 30, old),  # equal: stays, stamp kept
            ("4", "dengue", None, 5, old),  # null year: moves
            ("5", "dengue", 2025, 5, old),  # no proposal: stays
        ],
        CURSOR_SCHEMA,
    )
    proposals = spark.createDataFrame(
        [(1, "dengue", 2026, 20), (2, "dengue", 2026, 30), (3, "dengue", 2026, 30), (4, "dengue", 2024, 1),
         (6, "dengue", 2022, 52)],
        "geocode int, disease string, year int, week int",
    )
    got = {r.cod_municipio: (r.ano_ultima_coleta, r.semana_ultima_coleta, r.data_ultima_coleta)
           for r in M.merge_cursors(cursors, proposals, now).collect()}
    assert got == {
        "1": (2026, 20, now),
        "2": (2026, 40, old),
        "3": (2026, 30, old),
        "4": (2024, 1, now),
        "5": (2025, 5, old),
        "6": (2022, 52, now),
    }
