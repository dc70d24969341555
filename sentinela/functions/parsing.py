"""Positional parsing of weekly-facts CSV lines into the declared schema.

Everything here is a built-in Column expression, so parsing stays inside
whole-stage code generation and never round-trips through Python.

Rules: a line splits on every comma; a line is well formed when it has
exactly 30 fields and each non-empty field parses as its column's type.
Empty fields are null. Integers are an optional sign and digits (so ``NA``
and ``2.0`` are rejected); floats are decimal numbers with an optional
exponent, rounded to the nearest 32-bit value; dates are ``yyyy-mm-dd``.

One pattern for the whole line tells almost every good line from a bad one;
Spark's CSV reader then types all fields in one pass. Only lines that fail the
pattern are taken apart field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.schemas import FACT_COLUMNS, FACT_NAMES

# Possessive quantifiers: a line that fails is never tried again another way.
INT_FIELD = r"[+-]?[0-9]++"
FLOAT_FIELD = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"
DATE_FIELD = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

N_FIELDS = len(FACT_COLUMNS)
UNREADABLE = "_unreadable"


def field_pattern(dtype: T.DataType) -> str:
    """Pattern of a non-empty field of a column of type ``dtype``."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return INT_FIELD
    return FLOAT_FIELD if isinstance(dtype, T.FloatType) else DATE_FIELD


LINE_PATTERN = "^" + ",".join(f"(?:{field_pattern(t)})?+" for _, t in FACT_COLUMNS) + r"\z"

# Fields of these forms always have a value: no integer is too large, no day is missing from its month.
SURE_DATE = r"[12][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"


def sure_pattern(dtype: T.DataType) -> str:
    """Pattern of fields that are certain to parse as ``dtype``."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return r"[+-]?[0-9]{1,18}+" if isinstance(dtype, T.LongType) else r"[+-]?[0-9]{1,9}+"
    return FLOAT_FIELD if isinstance(dtype, T.FloatType) else SURE_DATE


SURE_LINE = "^" + ",".join(f"(?:{sure_pattern(t)})?+" for _, t in FACT_COLUMNS) + r"\z"
CSV_SCHEMA = ", ".join(f"`{name}` {t.simpleString()}" for name, t in (*FACT_COLUMNS, (UNREADABLE, T.StringType())))


def readable_fields(line: Column) -> Column:
    """The declared fields of ``line``, those that have not their column's form left empty."""
    places: dict[str, list[int]] = {}
    for i, (_, dtype) in enumerate(FACT_COLUMNS):
        places.setdefault(field_pattern(dtype), []).append(i)

    def readable(field: Column, i: Column) -> Column:
        formed = F.lit(False)
        for pattern, columns in places.items():
            formed = F.when(i.isin(columns), field.rlike(rf"^{pattern}\z")).otherwise(formed)
        return F.when(formed, field).otherwise("")

    return F.array_join(F.transform(F.slice(F.split(line, ",", -1), 1, N_FIELDS), readable), ",")


def parse_fact_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``ok``, ``reason`` and the 30 typed columns parsed from ``line``.

    ``reason`` is null for a well-formed line, ``'fields'`` when it does not
    have exactly 30 fields, else ``'value'``. Typed columns hold each
    field's value when it parses (null otherwise); consumers keep ``ok``
    rows. Other columns of ``df`` are kept.

    A field of the right form may still be no value (a 13th month, a number too
    large for its type); the CSV reader tells. The parsed record leaves
    through a one-element generator: filters and joins on ``ok`` or ``id``
    then stay above the parse instead of being copied into it, so the parse
    runs once per line whatever the consumer does.
    """
    keep = list(df.columns)
    text = F.col(line)
    formed = df.select(*keep, text.alias("_text"), text.rlike(LINE_PATTERN).alias("_formed"))
    fields = F.when(F.col("_formed"), F.col("_text")).otherwise(readable_fields(F.col("_text")))
    typed = formed.select(
        *keep, "_text", "_formed", F.from_csv(fields, CSV_SCHEMA, {"columnNameOfCorruptRecord": UNREADABLE}).alias("_typed")
    )
    ok = F.col("_formed") & F.col(f"_typed.{UNREADABLE}").isNull()
    record = F.struct(
        ok.alias("ok"),
        F.when(~ok, F.when(F.size(F.split("_text", ",", -1)) == N_FIELDS, "value").otherwise("fields")).alias("reason"),
        *[F.col(f"_typed.{name}").alias(name) for name in FACT_NAMES],
    )
    return typed.select(*keep, F.inline(F.array(record)))


def judge_fact_lines(df: DataFrame) -> DataFrame:
    """Add ``ok`` and ``reason`` as ``parse_fact_lines`` finds them in ``line``, and
    the ``id`` and ``versao_modelo`` of good lines, without typing other columns.

    One pattern vouches for almost every good line; only other lines of the
    right form are read by the CSV reader to tell. The verdict leaves through a
    one-element generator for the same reason as there.
    """
    keep = list(df.columns)
    line = F.col("line")
    readable = F.from_csv(line, CSV_SCHEMA, {"columnNameOfCorruptRecord": UNREADABLE})[UNREADABLE].isNull()
    judged = df.select(*keep, F.when(line.rlike(SURE_LINE), True).when(line.rlike(LINE_PATTERN), readable).otherwise(False).alias("_ok"))

    def value(name: str) -> Column:
        text = F.substring_index(F.substring_index(line, ",", FACT_NAMES.index(name) + 1), ",", -1)
        return F.when(F.col("_ok") & (text != ""), text.try_cast(dict(FACT_COLUMNS)[name])).alias(name)

    reason = F.when(~F.col("_ok"), F.when(F.size(F.split(line, ",", -1)) == N_FIELDS, "value").otherwise("fields"))
    verdict = F.struct(F.col("_ok").alias("ok"), reason.alias("reason"), value("id"), value("versao_modelo"))
    return judged.select(*keep, F.inline(F.array(verdict)))


def typed_facts(df: DataFrame, columns: tuple[str, ...] = FACT_NAMES) -> DataFrame:
    """The typed columns of well-formed lines in ``line``, with the other columns of
    ``df``. The lines hold the fields of ``columns``, in this order."""
    keep = [c for c in df.columns if c != "line"]
    kinds = dict(FACT_COLUMNS)
    schema = ", ".join(f"`{name}` {kinds[name].simpleString()}" for name in columns)
    return df.select(*keep, F.inline(F.array(F.from_csv("line", schema))))


def fields_of(line: Column, columns: tuple[str, ...]) -> Column:
    """The fields of ``columns`` in a well-formed line, as a shorter line."""
    places = [FACT_NAMES.index(c) for c in columns]
    # as an element of an array, the fields are split once and not for each column
    return F.transform(F.array(F.split(line, ",", -1)), lambda fields: F.concat_ws(",", *[fields[i] for i in places]))[0]
