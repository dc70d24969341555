"""Request plans tile each key's gap exactly, with no overlap."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from sentinela.functions.weeks import weeks_in_year
from sentinela.operators import cursors as C
from sentinela.operators import planning as P

TARGET = (2026, 45)
FIRST = 2022


def expected_weeks(cy, cw):
    """Brute force: every (year, week) after the cursor, from the first
    history year up to the target week."""
    out = set()
    for y in range(FIRST, TARGET[0] + 1):
        for w in range(1, weeks_in_year(y) + 1):
            if (y, w) > (cy, cw) and (y, w) <= TARGET:
                out.add((y, w))
    return out


cursors = st.lists(
    st.tuples(st.integers(min_value=2018, max_value=2027), st.integers(min_value=0, max_value=53)),
    min_size=1,
    max_size=12,
)


@settings(max_examples=10, deadline=None)
@given(cursors)
def test_plan_tiles_the_gap(spark, cs):
    lookup = spark.createDataFrame(
        [(i, "dengue", cy, cw) for i, (cy, cw) in enumerate(cs)], "cod_municipio int, disease string, cy int, cw int"
    )
    plan = P.plan_requests(C.stale_keys(lookup, TARGET), TARGET, FIRST).collect()
    got = {}
    for r in plan:
        weeks = {(r.year, w) for w in range(r.ew_start, r.ew_end + 1)}
        assert not (got.get(r.geocode, set()) & weeks), "overlap"
        got.setdefault(r.geocode, set()).update(weeks)
    for i, (cy, cw) in enumerate(cs):
        assert got.get(i, set()) == expected_weeks(cy, cw), (cy, cw)


def test_legacy_plan_repeats_a_full_past_year(spark):
    lookup = spark.createDataFrame([(1, "zika", 2025, 53), (2, "zika", 2026, 46)], "cod_municipio int, disease string, cy int, cw int")
    plan = sorted((r.geocode, r.year, r.ew_start, r.ew_end) for r in P.plan_requests_compat(lookup, 2026, 46, FIRST).collect())
    assert plan == [(1, 2025, 1, 53), (1, 2026, 1, 46)]
