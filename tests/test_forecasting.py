"""Forecasts beat repeating the last value, and never look ahead."""

from __future__ import annotations

import numpy as np

from sentinela.functions.weeks import weeks_in_year
from sentinela.operators import forecasting as FC

WEEKS = [y * 100 + w for y in range(2021, 2027) for w in range(1, weeks_in_year(y) + 1) if (y, w) <= (2026, 45)]
LAST = FC.number_of_week(2026, 41)


def made_up_facts(spark, later=lambda x: x):
    rng = np.random.default_rng(1)
    rows = [("zika", (3100000 + p) * 1_000_000 + w, float(rng.poisson(5 + p % 7))) for p in range(40) for w in WEEKS if rng.random() > 0.2]
    rows = [r for r in rows if r[1] % 1_000_000 <= 202641 or later(True)]
    odd = [("zika", None, 4.0), ("zika", 3199999202630, None), ("dengue", 3100001202101, 3.0), ("dengue", 3100002202643, 9.0)]
    return spark.createDataFrame(rows + odd, "disease string, id long, casos_est float")


def test_better_than_repeating_and_blind_to_later_weeks(spark):
    facts = made_up_facts(spark)
    found = FC.forecast(facts, LAST)
    rows = sorted((r.disease, r.cod_municipio, r.SE, r.forecast) for r in found.collect())
    assert rows == sorted((r.disease, r.cod_municipio, r.SE, r.forecast) for r in FC.forecast(made_up_facts(spark, lambda _: False), LAST).collect())
    assert len(rows) == 41 * 4 and {r[2] for r in rows} == {202642, 202643, 202644, 202645}
    assert [r[3] for r in rows if r[0] == "dengue"] == [3.0] * 4  # its only value, years ago
    error = {r.disease: r for r in FC.forecast_error(found, facts).collect()}["zika"]
    assert error.weeks > 100 and error.error < 0.8 * error.error_of_repeating


def test_no_facts(spark):
    assert FC.forecast(made_up_facts(spark).where("id < 0"), LAST).count() == 0
