"""Successive runs from one store give what a plain simulation gives, and a repeated run changes nothing."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pandas as pd

from compare import data_dir
from plain_parser import lines_of, record
from sentinela.functions import weeks
from sentinela.plans.context import RunContext
from sentinela.plans.store import RECORDED_RUNS, Store, run_week, successive_weeks
from sentinela.schemas import DISEASES, FACT_NAMES

ID, SE, VERSION = (FACT_NAMES.index(c) for c in ("id", "SE", "versao_modelo"))


def plain_runs(places, history, days):
    """Run by run and request by request: (cursors, facts by key)."""
    cursors, landed, facts = {}, {}, {}
    answers = {key: own for key, own in history.groupby(["geocode", "disease", "ey_start"])}
    for run, day in enumerate(days):
        year, week = weeks.target_week(day)
        for key in [(p, d) for p in places for d in DISEASES]:
            at, failed = cursors.get(key, (2022, 0)), False
            for y in range(at[0], year + 1):
                first = at[1] + 1 if y == at[0] else 1
                last = week if y == year else weeks.weeks_in_year(y)
                if first > last:
                    continue
                given = answers.get((*key, str(y)), history[:0])
                given = given[given.requested_at.dt.date <= day].sort_values(["requested_at", "request_id"])
                if not len(given) or given.iloc[-1].status != 200:
                    failed = True
                    continue
                for n, line in lines_of(given.iloc[-1].body or ""):
                    fields = line.split(",")
                    se = int(fields[1]) if len(fields) > 1 and fields[1].isdigit() else None
                    if n > 1 and (se is None or y * 100 + first <= se <= y * 100 + last):
                        landed.setdefault((*key, y), []).append((run, n, record(fields)))
                if not failed:
                    cursors[key] = (y, last)
        best = {}
        for (place, disease, y), lines in landed.items():
            if (place, disease) in cursors and y <= cursors[place, disease][0]:
                for run_, n, values in lines:
                    if values and values[ID] is not None:
                        rank = (values[VERSION] or dt.date.min, run_, n, f"{place}-{y}")
                        best[disease, values[ID]] = max(best.get((disease, values[ID]), (rank, values)), (rank, values), key=lambda x: x[0])
        facts |= {key: values for key, (_, values) in best.items()}
    return cursors, facts


def test_three_weeks(spark, tmp_path):
    ctx = RunContext.of(spark, data_dir("odd"))
    store = Store.at(spark, str(tmp_path))
    found = [tuple(r) for r in successive_weeks(ctx, store, RECORDED_RUNS).collect()]
    places = {r.cod_municipio for r in store.places(31).collect()}
    history = pd.read_parquet(f"{data_dir('odd')}/service_history.parquet")
    cursors, facts = plain_runs(places, history, RECORDED_RUNS)
    stored = sorted(tuple(r) for r in store.cursors.read().collect())
    assert {((int(p), d), (y, w)) for p, d, y, w, _ in stored} == set(cursors.items())
    assert len(found) == len(facts) and {(r[-1], r[ID]): r[:-1] for r in found} == facts

    again = Store.at(spark, str(tmp_path))  # opened anew, as a later run would
    last = replace(ctx, as_of=RECORDED_RUNS[-1], now=dt.datetime(2026, 11, 18, 23))
    run_week(last, again, ctx.table("service_history"))
    assert sorted(tuple(r) for r in again.cursors.read().collect()) == stored
    assert sorted(map(str, (tuple(r) for r in again.facts.read().collect()))) == sorted(map(str, found))
