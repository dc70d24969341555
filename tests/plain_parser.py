"""A plain reading of raw lines, one value at a time, to compare jobs with."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np

from sentinela.schemas import FACT_COLUMNS, FACT_NAMES

DATE = r"\d{4}-\d\d-\d\d"
FLOAT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def value(text, kind, generous):
    """The typed value, None for an empty field; ValueError if it does not parse."""
    kind = kind.typeName()
    if generous and kind in ("integer", "long"):
        text = "" if text == "NA" else re.sub(r"^([+-]?\d+)\.0$", r"\1", text)
    if text == "":
        return None
    if not re.fullmatch({"float": FLOAT, "date": DATE}.get(kind, "[+-]?[0-9]+"), text):
        raise ValueError(text)
    if kind in ("integer", "long") and abs(int(text)) >= 2 ** (31 if kind == "integer" else 63):
        raise ValueError(text)
    return {"float": lambda x: float(np.float32(x)), "date": dt.date.fromisoformat}.get(kind, int)(text)


def record(fields, generous=False):
    """30 typed values, or None if the record does not parse."""
    if len(fields) != len(FACT_COLUMNS):
        return None
    try:
        return tuple(value(text, kind, generous) for text, (_, kind) in zip(fields, FACT_COLUMNS))
    except ValueError:
        return None


def records_in(line):
    """The fields of each record in a line that may hold several."""
    done, fields = [], []
    for text in line.split(","):
        found = re.fullmatch(rf"(.*?)({DATE}|{FACT_NAMES[0]})", text, re.S)
        if found and (found[1] or len(fields) == len(FACT_COLUMNS) - 1):
            done.append([*fields, found[1]])
            fields = [found[2]]
        else:
            fields.append(text)
    return [*done, fields]


def lines_of(text):
    """(number from 1, line) of each line that is not empty."""
    lines = ((i, line.removesuffix("\r")) for i, line in enumerate(text.split("\n"), 1))
    return [(i, line) for i, line in lines if line]
