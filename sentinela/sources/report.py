"""The territorial report: municipality codes exported as delimited text.

Each export file has 6 preamble lines, then a header line, then one
``;``-separated record per place. A field wrapped in double quotes may hold
``;`` and loses its quotes when read. Lines are handled as a table of
(``file_name``, ``line_no``, ``line``), so many exports load in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREAMBLE_LINES = 6
HEADER_LINE = PREAMBLE_LINES + 1

# Stands in for a ';' inside quotes while a line is split into fields.
_HIDDEN_SEP = "\u0001"


def report_lines_from_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read report exports from text files as (file_name, line_no, line).

    Report exports are a few thousand lines each, so a file is read whole and
    split into numbered lines.
    """
    files = spark.read.text(paths, wholetext=True)
    return files.select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.posexplode(F.split(F.regexp_replace("value", "\n\\z", ""), "\r?\n", -1)).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def unquote(field: Column) -> Column:
    """Remove one pair of wrapping double quotes."""
    return F.when(
        (F.length(field) >= 2) & field.startswith('"') & field.endswith('"'),
        F.substring(field, F.lit(2), F.length(field) - 2),
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of the ``;``-separated fields of a report line (quotes kept).

    Reading left to right, every double quote toggles "inside quotes"; a
    ``;`` inside quotes belongs to its field. The line is cut at quotes, the
    ``;`` of the inside pieces (odd positions) are hidden, the line is split
    at the remaining ``;`` and the hidden ones are restored.
    """
    pieces = F.split(line, '"', -1)
    hidden = F.transform(
        pieces, lambda x, i: F.when(i % 2 == 1, F.regexp_replace(x, ";", _HIDDEN_SEP)).otherwise(x)
    )
    fields = F.split(F.array_join(hidden, '"'), ";", -1)
    return F.transform(fields, lambda f: F.regexp_replace(f, _HIDDEN_SEP, ";"))


def report_records(lines: DataFrame) -> DataFrame:
    """Lines after each file's header, with their raw fields.

    Output: ``file_name``, ``line_no``, ``line``, ``fields`` (array, quotes
    kept).
    """
    return lines.filter(F.col("line_no") > HEADER_LINE).select(
        "file_name", "line_no", "line", split_fields(F.col("line")).alias("fields")
    )


def field(fields: Column, position: int) -> Column:
    """1-based field, or null when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))
