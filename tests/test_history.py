"""The facts through time, against spells worked out by hand."""

from __future__ import annotations

import datetime as dt

from sentinela.operators.history import fact_history, facts_on
from sentinela.schemas import FACT_SCHEMA

OLD, NEW = dt.date(2026, 1, 5), dt.date(2026, 1, 12)


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 2, n)


def test_spells(spark):
    landed = [  # key, day, line, version, cases
        (1, 1, 2, None, 3),
        (1, 2, 2, OLD, 5), (1, 2, 3, OLD, 6),  # together: the greater line counts
        (1, 3, 2, OLD, 6),  # the same again
        (1, 4, 2, NEW, None), (1, 5, 2, OLD, 9),  # an older version, late
        (1, 6, 2, NEW, 7), (1, 7, 2, NEW, None),  # back to an earlier state
        (2, 4, 2, NEW, 1),
    ]
    fields = ", ".join(f"cast({'v' if f.name == 'versao_modelo' else 'c' if f.name == 'casos' else 'k' if f.name == 'id' else 'null'} as {f.dataType.simpleString()}) as `{f.name}`" for f in FACT_SCHEMA)
    rows = spark.createDataFrame([(k, day(d), n, v, c) for k, d, n, v, c in landed], "k long, line_at timestamp_ntz, line_no int, v date, c int")
    history = fact_history(rows.selectExpr("'zika' as disease", "'f' as path", "line_at", "line_no", *fields.split(", "))).cache()
    got = sorted((r.id, r.valid_from, r.valid_to, r.casos) for r in history.collect())
    assert got == [(1, day(1), day(2), 3), (1, day(2), day(4), 6), (1, day(4), day(6), None), (1, day(6), day(7), 7), (1, day(7), None, None), (2, day(4), None, 1)]
    known = lambda moment: sorted((r.id, r.casos) for r in facts_on(history, moment).collect())
    assert known(dt.datetime(2026, 1, 1)) == []
    assert known(day(3)) == [(1, 6)] and known(day(4)) == [(1, None), (2, 1)] and known(day(6)) == [(1, 7), (2, 1)]


def test_rows_are_shuffled_once(spark):
    fields = [f"cast(id as string) :: {f.dataType.simpleString()} as `{f.name}`" for f in FACT_SCHEMA]
    rows = spark.range(9).selectExpr(*fields, "cast(id as string) as disease", "'f' as path", "2 as line_no", "timestamp_ntz'2026-01-01' + make_interval(0, 0, 0, id::int) as line_at")
    assert fact_history(rows)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
