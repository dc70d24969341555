"""Recovering raw records that strict reading by position loses or misreads.

Writes that end without a line end glue the next record, or even a header, to
their last one; some files name their columns in another order; some begin
without a header; some integers are written ``NA`` or ``2.0``. Here lines are
first cut into records, then fields are bound by the names of the file's first
header, and integers are read more generously. Everything is a built-in
expression on one line at a time but for the headers, one row a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions.keys import path_disease
from sentinela.functions.parsing import N_FIELDS, judge_fact_lines, parse_fact_lines
from sentinela.schemas import FACT_COLUMNS, FACT_NAMES

CUT = "\u0001"
FIRST_FIELD = rf"(?:[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|{FACT_NAMES[0]})(?=,|\z)"
GLUED = rf"(?<=[^,{CUT}])(?={FIRST_FIELD})"
AFTER_EMPTY_FIELD = rf"(\G(?:[^,{CUT}]*,){{{N_FIELDS - 1}}}|{CUT}(?:[^,{CUT}]*,){{{N_FIELDS - 1}}})(?={FIRST_FIELD})"
FEW_HEADERS = 100_000  # no more odd headers than these go to every task
INTEGERS = tuple(i for i, (_, kind) in enumerate(FACT_COLUMNS) if isinstance(kind, (T.IntegerType, T.LongType)))


def records_of(line: Column) -> Column:
    """The records in a line. A new one starts at a first field (a date, or the
    first column's name) that another field runs into, or that follows a last
    field which is empty."""
    cut = F.regexp_replace(line, GLUED, CUT)
    return F.split(F.regexp_replace(cut, AFTER_EMPTY_FIELD, f"$1{CUT}"), CUT)


def is_header(fields: Column) -> Column:
    """Whether fields are the declared names, each once, in any order."""
    return F.array_sort(fields) == F.array(*(F.lit(n) for n in sorted(FACT_NAMES)))


def generous_integer(text: Column) -> Column:
    """``NA`` as an empty field, and digits with ``.0`` as the digits."""
    return F.when(text == "NA", "").otherwise(F.regexp_replace(text, r"^([+-]?[0-9]+)\.0\z", "$1"))


def recovered_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records that now parse and were lost or misread before, records that still fail).

    ``lines`` has ``path``, ``line_no``, ``line`` and ``line_at`` and is read more than once. The first frame
    has the typed columns; both have ``path``, ``line_no``, ``record_no`` (from
    1 in its line), ``line_at``, the record's text (``line``) and ``disease``.

    Only lines in doubt are cut and typed: those that strict reading rejects, and
    those of files whose header names the columns in another order. Their records
    are stored before they are parted into the two frames.
    """
    key = ["path", "line_no"]
    named = lines.where(F.col("line").contains(FACT_NAMES[0])).select(*key, F.posexplode(records_of(F.col("line"))).alias("at", "record"))
    named = named.withColumn("names", F.split("record", ",")).where(is_header(F.col("names")))
    headers = named.groupBy("path").agg(F.min_by("names", F.struct("line_no", "at")).alias("names"))
    headers = headers.where(F.array_join("names", ",") != ",".join(FACT_NAMES)).checkpoint(eager=True)
    if headers.count() <= FEW_HEADERS:
        headers = F.broadcast(headers)

    judged = judge_fact_lines(lines.select(*key, "line", "line_at")).select(*key, "line", "line_at", (F.col("ok") & (F.col("line_no") > 1)).alias("strict_ok"))
    doubtful = judged.join(headers, "path", "left").where(~F.col("strict_ok") | F.col("names").isNotNull())
    # most of them span writes and so lie close together: deal them out before the work on them
    strict = parse_fact_lines(doubtful.repartition(*key)).select(*key, "line", "line_at", "names", F.when(F.col("strict_ok"), F.struct(*FACT_NAMES)).alias("before"))

    records = strict.select(*key, "line_at", "before", "names", F.posexplode(records_of(F.col("line"))).alias("at", "record"))
    records = records.withColumn("fields", F.split("record", ",")).where(~is_header(F.col("fields")))
    place = lambda i: F.when(F.col("names").isNull(), F.lit(i + 1)).otherwise(F.array_position("names", FACT_NAMES[i]).cast("int"))
    bound = [F.try_element_at("fields", place(i)) for i in range(N_FIELDS)]
    bound = [generous_integer(f) if i in INTEGERS else f for i, f in enumerate(bound)]
    text = F.when(F.size("fields") == N_FIELDS, F.concat_ws(",", *bound)).otherwise(F.col("record"))
    parsed = parse_fact_lines(records.select(*key, (F.col("at") + 1).alias("record_no"), "line_at", F.col("before").alias("was"), F.col("record").alias("line"), text.alias("bound")), "bound")
    parsed = parsed.withColumn("disease", path_disease(F.col("path"))).drop("bound").checkpoint(eager=True)
    new = parsed.where(F.col("ok") & ~F.struct(*FACT_NAMES).eqNullSafe(F.col("was")))
    return new.drop("ok", "reason", "was"), parsed.where(~F.col("ok")).select(*key, "record_no", "line", "reason", "disease")
