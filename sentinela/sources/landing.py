"""Landing service answers in the raw zone, and reading landings back.

Each successful body lands as one record per data line, in new Parquet files
under ``disease=.../year=...`` partitions. A landing never appends to an
existing file, every record is a whole line, and each record keeps the run
that landed it and when, so readers can order landings. Landing the same
answers again adds nothing: lines already landed for a (request, line) are
skipped, and the check reads only the partitions being written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sentinela.functions.keys import raw_path
from sentinela.functions.weeks import wall_clock
from sentinela.operators.fetching import body_lines

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("cod_municipio", T.IntegerType(), True),
        T.StructField("request_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("disease", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
    ]
)

LANDED_COLUMNS = ("disease", "year", "cod_municipio", "request_id", "line_no", "line")


def response_lines(responses: DataFrame, within_requested_weeks: bool = False) -> DataFrame:
    """Data lines of successful answers with their landing keys.

    Output: ``disease``, ``year`` (integer of ``ey_start``),
    ``cod_municipio`` (the geocode), ``request_id``, ``line_no``, ``line``.
    With ``within_requested_weeks`` lines whose ``SE`` field lies outside the
    request's year and week range do not land, for replayed answers to wider
    requests. Lines without a readable week land, to be quarantined later.
    """
    meta = responses.select(
        "request_id",
        "disease",
        F.col("ey_start").try_cast("int").alias("year"),
        F.col("geocode").alias("cod_municipio"),
        F.col("ew_start").try_cast("int").alias("_w0"),
        F.col("ew_end").try_cast("int").alias("_w1"),
        "status",
        "body",
    )
    lines = body_lines(meta, ("disease", "year", "cod_municipio", "_w0", "_w1"))
    if within_requested_weeks:
        se = F.try_element_at(F.split("line", ","), F.lit(2))
        se = F.when(se.rlike(r"^[+-]?[0-9]+\z"), se.try_cast("int"))
        week = se % 100
        lines = lines.filter(
            se.isNull() | (F.floor(se / 100) == F.col("year")) & (week >= F.col("_w0")) & (week <= F.col("_w1"))
        )
    return lines.select(*LANDED_COLUMNS)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line; an empty frame when nothing has landed yet."""
    try:
        return spark.read.schema(LANDED_SCHEMA).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LANDED_SCHEMA)


def _one_of(column: str, values: list) -> F.Column:
    """``column`` in ``values``, nulls included when listed (prunes partitions)."""
    known = sorted({v for v in values if v is not None})
    cond = F.col(column).isin(known) if known else F.lit(False)
    return cond | F.col(column).isNull() if any(v is None for v in values) else cond


def land_lines(lines: DataFrame, root: str, run_id: str, landed_at: dt.datetime) -> DataFrame:
    """Write lines not landed before as new files; return what was written.

    ``lines`` has ``LANDED_COLUMNS``. The written rows are returned as a
    read of this run's files, so later steps never re-run the fetch.
    """
    spark = lines.sparkSession
    # Only the partitions being written can hold earlier copies: list them
    # (a few disease-year pairs) so the scan prunes every other partition,
    # then keep only rows of this batch's requests before comparing lines.
    pairs = lines.select("disease", "year").distinct().collect()
    existing = read_landed(spark, root).select("disease", "year", "request_id", "line_no")
    if pairs:
        existing = existing.filter(_one_of("disease", [p["disease"] for p in pairs])).filter(
            _one_of("year", [p["year"] for p in pairs])
        )
        in_pairs = F.lit(False)
        for p in pairs:
            same = F.col("disease").eqNullSafe(F.lit(p["disease"])) & F.col("year").eqNullSafe(F.lit(p["year"]))
            in_pairs = in_pairs | same
        existing = existing.filter(in_pairs)
    requests = (lines.select("request_id").distinct())
    existing = existing.join(requests, "request_id", "left_semi")
    fresh = lines.join(existing, ["disease", "year", "request_id", "line_no"], "left_anti")
    out = fresh.select(
        "cod_municipio",
        "request_id",
        "line_no",
        "line",
        F.lit(run_id).alias("run_id"),
        wall_clock(landed_at).alias("landed_at"),
        "disease",
        "year",
    )
    out.write.mode("append").partitionBy("disease", "year").parquet(root)
    return read_landed(spark, root).filter(F.col("run_id") == F.lit(run_id))


def landed_raw_lines(landed: DataFrame) -> DataFrame:
    """Landed lines in the raw-line shape the ingest reads.

    ``path`` is the file the line belongs to in the raw layout, ``line_at``
    its landing time. Every landed record is a whole, terminated line.
    """
    return landed.select(
        raw_path(F.col("disease"), F.col("cod_municipio"), F.col("year")).alias("path"),
        "line_no",
        "line",
        F.col("landed_at").alias("line_at"),
    )
