"""Municipality dimension: from report lines to typed places, and the
collector's scope of places.

Two views of a report record exist. The dimension load finds its columns by
header name, per export file. The collector's scope reads fixed positions
(field 1 is the state, field 8 the place code), as the exports always place
them there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.keys import int_text
from sentinela.schemas import DIMENSION_HEADERS, DISEASES
from sentinela.sources.report import HEADER_LINE, field, report_records, split_fields, unquote

STATE_FIELD = 1
PLACE_FIELD = 8
RECORD_FIELDS = 9


def _blank(line) -> F.Column:
    return F.trim(line) == ""


def _header_positions(lines: DataFrame) -> DataFrame:
    """Per file, the 1-based position of each wanted header name (0 if absent)."""
    header = lines.filter(F.col("line_no") == HEADER_LINE).select(
        "file_name",
        F.transform(split_fields(F.col("line")), lambda f: unquote(f)).alias("names"),
    )
    return header.select(
        "file_name",
        F.size("names").alias("n_names"),
        *[F.array_position("names", name).cast("int").alias(f"pos_{out}") for name, out in DIMENSION_HEADERS],
    )


def _with_dimension_fields(lines: DataFrame) -> DataFrame:
    """Records joined to their file's header positions, with typed fields."""
    records = report_records(lines).filter(~_blank(F.col("line")))
    # One header row per export file: the join is keyed by file name and the
    # header side is tiny, so AQE turns it into a broadcast at run time.
    rec = records.join(_header_positions(lines), "file_name", "left")

    def pick(out: str) -> F.Column:
        pos = F.col(f"pos_{out}")
        return F.when(pos > 0, unquote(F.try_element_at("fields", pos)))

    return rec.select(
        "file_name",
        "line_no",
        "line",
        F.size("fields").alias("n_fields"),
        F.coalesce(F.col("n_names"), F.lit(RECORD_FIELDS)).alias("n_names"),
        *[pick(out).alias(f"raw_{out}") for _, out in DIMENSION_HEADERS],
    )


def _loads(rec: DataFrame) -> F.Column:
    return (rec["n_fields"] >= rec["n_names"]) & int_text(rec["raw_cod_municipio"]).isNotNull()


def conform_dimension(lines: DataFrame) -> DataFrame:
    """Typed municipality rows from report lines (all export files at once).

    Columns are found by header name and renamed to ``cod_uf``, ``uf``,
    ``cod_municipio`` and ``municipio``. A record loads when it has all
    header fields and an integer place code; names are kept exactly as
    written, quotes removed. Repeated records give repeated rows.
    """
    return _dimension_records(lines).select("cod_uf", "uf", "cod_municipio", "municipio")


def _dimension_records(lines: DataFrame) -> DataFrame:
    rec = _with_dimension_fields(lines)
    return rec.filter(_loads(rec)).select(
        "file_name",
        "line_no",
        int_text(F.col("raw_cod_uf")).alias("cod_uf"),
        F.col("raw_uf").alias("uf"),
        int_text(F.col("raw_cod_municipio")).alias("cod_municipio"),
        F.col("raw_municipio").alias("municipio"),
    )


def place_names(lines: DataFrame) -> DataFrame:
    """``cod_municipio``, ``municipio`` and ``uf``, once for each place: the names of
    its first record, as they are written."""
    first = F.min(F.struct("file_name", "line_no", "municipio", "uf")).alias("r")
    return _dimension_records(lines).groupBy("cod_municipio").agg(first).select("cod_municipio", "r.municipio", "r.uf")


def report_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header that cannot become dimension rows.

    A line is rejected when it has fewer than 9 fields (quoted fields may
    hold ';') or its 8th field, quotes removed, is not an integer.
    """
    records = report_records(lines).filter(~_blank(F.col("line")))
    bad = (F.size("fields") < RECORD_FIELDS) | int_text(unquote(field(F.col("fields"), PLACE_FIELD))).isNull()
    return records.filter(bad).select("file_name", "line_no", "line")


def report_places(lines: DataFrame) -> DataFrame:
    """(state, place code) of every record with an integer place code."""
    records = report_records(lines)
    return records.select(
        int_text(unquote(field(F.col("fields"), STATE_FIELD))).alias("cod_uf"),
        int_text(unquote(field(F.col("fields"), PLACE_FIELD))).alias("cod_municipio"),
    ).filter(F.col("cod_municipio").isNotNull())


def scope_places(lines: DataFrame, state: int = 31) -> DataFrame:
    """Place codes of one state; repeated records repeat (no distinct)."""
    return report_places(lines).filter(F.col("cod_uf") == F.lit(state)).select("cod_municipio")


def key_grid(places: DataFrame, diseases: tuple[str, ...] = DISEASES) -> DataFrame:
    """Every distinct place paired with every disease.

    The disease list is a fixed literal, so pairing is an ``explode`` of a
    literal array: no join and a fixed fan-out.
    """
    return (
        places.select("cod_municipio")
        .distinct()
        .select("cod_municipio", F.explode(F.array(*[F.lit(d) for d in diseases])).alias("disease"))
    )
