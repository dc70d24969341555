"""Key and path expressions shared by the collector and the ingestor.

A fact row carries no place column of its own that the pipeline trusts: its
place is the first seven characters of the decimal ``id``. Raw files are
named ``{disease}/{place}-{year}.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored pattern of a raw file path: disease, place code, year.
RAW_PATH_PATTERN = r"^([^/]+)/([0-9]+)-([0-9]+)\.csv\z"


def id_prefix(id_col: Column, n: int = 7) -> Column:
    """First ``n`` characters of the decimal text of ``id`` (null stays null)."""
    return F.substring(id_col.cast("string"), 1, n)


def raw_path(disease: Column, place: Column, year: Column) -> Column:
    """Relative path of a raw file: ``{disease}/{place}-{year}.csv``."""
    return F.format_string("%s/%s-%s.csv", disease, place.cast("string"), year.cast("string"))


def path_disease(path: Column) -> Column:
    """Disease of a raw path: the text before its first '/'."""
    return F.substring_index(path, "/", 1)


def path_place_text(path: Column) -> Column:
    """Place code text of a well-formed raw path, else null."""
    return F.nullif(F.regexp_extract(path, RAW_PATH_PATTERN, 2), F.lit(""))


def path_place(path: Column) -> Column:
    """Integer place code of a well-formed raw path, else null."""
    return path_place_text(path).try_cast("int")


def path_year(path: Column) -> Column:
    """Integer year of a well-formed raw path, else null."""
    return F.nullif(F.regexp_extract(path, RAW_PATH_PATTERN, 3), F.lit("")).try_cast("int")


def path_parts(path: Column) -> tuple[Column, Column, Column]:
    """(disease, place, year) of a raw path; all null unless it is well formed."""
    ok = path.rlike(RAW_PATH_PATTERN) & path_place(path).isNotNull() & path_year(path).isNotNull()
    return (
        F.when(ok, F.regexp_extract(path, RAW_PATH_PATTERN, 1)),
        F.when(ok, path_place(path)),
        F.when(ok, path_year(path)),
    )


def int_text(col: Column) -> Column:
    """Integer value of text holding an optional sign and digits, else null."""
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("int"))
