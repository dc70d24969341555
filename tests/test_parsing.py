"""Positional parsing of data lines: well-formed lines and each way to fail."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentinela.functions.parsing import fields_of, judge_fact_lines, parse_fact_lines, typed_facts
from sentinela.schemas import FACT_NAMES

# A made-up well-formed data line (30 fields).
GOOD = "2021-01-03,202101,0.5,0,1,7,0.3355,0,0,1,1100000202101,2025-06-01,1,1.11219,14591,24.614,85.713,3,1,0,67.713,44.641,29.385,35.542,0,0,0,0,0,0"


def parse(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    return parse_fact_lines(df).collect()[0]


def test_good_line(spark):
    r = parse(spark, GOOD)
    assert r.ok and r.reason is None
    assert r.id == 1100000202101 and r.casos == 7 and str(r.versao_modelo) == "2025-06-01"
    assert r.casos_est == pytest.approx(0.5)


def test_empty_fields_are_null(spark):
    fields = GOOD.split(",")
    fields[5] = ""
    fields[14] = ""
    r = parse(spark, ",".join(fields))
    assert r.ok and r.casos is None and r.pop is None


@pytest.mark.parametrize(
    "position,value",
    [(5, "NA"), (5, "2.0"), (10, "12x"), (0, "2021-02-30"), (0, "2021-1-3"), (2, "1,5".replace(",", ";")), (8, "99999999999")],
)
def test_bad_values(spark, position, value):
    fields = GOOD.split(",")
    fields[position] = value
    r = parse(spark, ",".join(fields))
    assert not r.ok and r.reason == "value"


def test_float_forms(spark):
    fields = GOOD.split(",")
    fields[2] = "-1.5e3"
    fields[6] = ".25"
    r = parse(spark, ",".join(fields))
    assert r.ok and r.casos_est == -1500.0 and r.p_rt1 == 0.25


@pytest.mark.parametrize("line", [GOOD + ",0", ",".join(GOOD.split(",")[:29]), GOOD + GOOD, ""])
def test_wrong_field_count(spark, line):
    r = parse(spark, line)
    assert not r.ok and r.reason == "fields"


def test_a_good_line_takes_one_pattern_test(spark, capsys):
    """Testing each of the 30 fields costs three times as much over a whole raw zone."""
    parse_fact_lines(spark.createDataFrame([(GOOD,)], "line string")).explain()
    plan = capsys.readouterr().out
    assert 1 <= plan.count("RLIKE") <= 4


def test_verdicts_without_typing_agree(spark):
    """Made-up lines at the edge of what their columns hold."""
    odd = {
        "id": ("", "+5", "9223372036854775807", "9223372036854775808", "0000000000000000000000012", "1.0", "NA"),
        "casos": ("2147483647", "2147483648", "0000000000012", "-"),
        "versao_modelo": ("", "2023-02-29", "2024-02-29", "2023-04-31", "2023-12-31", "2023-13-01", "2023-1-1"),
        "pop": ("1e999", "1.", ".5", "NaN", "1f"),
    }
    lines = [",".join(value if n == name else own for n, own in zip(FACT_NAMES, GOOD.split(","))) for name in odd for value in odd[name]]
    df = spark.createDataFrame([(line,) for line in (*lines, "a", "," * 29, "," * 30)], "line string")
    names = ("line", "ok", "reason", "id", "versao_modelo")
    typed = {r.line: tuple(r[n] for n in names[1:]) if r.ok else (r.ok, r.reason, None, None) for r in parse_fact_lines(df).collect()}
    judged = judge_fact_lines(df)
    assert {r.line: tuple(r)[1:] for r in judged.select(*names).collect()} == typed
    good = parse_fact_lines(df).where("ok").select(*FACT_NAMES)
    assert sorted(map(str, typed_facts(judged.where("ok").select("line")).collect())) == sorted(map(str, good.collect()))
    some = ("id", "pop", "casos")
    short = judged.where("ok").select(fields_of(F.col("line"), some).alias("line"))
    assert sorted(map(str, typed_facts(short, some).collect())) == sorted(map(str, good.select(*some).collect()))
