"""The raw zone parsed once and kept: every data line with its verdict and
typed columns, partitioned by disease.

Audits and ingests each rebuild and parse raw lines, which costs two
shuffles of the raw text per job. A deployment that runs many of them over
the same raw zone writes the parsed lines once and points the session
setting ``sentinela.parsed_zone`` at them; jobs then read typed rows
(only the columns and diseases they need) instead of re-parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sentinela.schemas import FACT_COLUMNS
from sentinela.sources.raw_zone import parsed_lines, raw_lines

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("line_at", T.TimestampNTZType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
    + [T.StructField(n, t) for n, t in FACT_COLUMNS]
    + [T.StructField("disease", T.StringType())]
)


def write_parsed_zone(appends: DataFrame, root: str) -> None:
    """Parse every raw file of an append log once and write the result."""
    parsed = parsed_lines(raw_lines(appends))
    parsed.select(*PARSED_SCHEMA.fieldNames()).write.mode("errorifexists").partitionBy("disease").parquet(root)


def read_parsed_zone(spark: SparkSession, root: str) -> DataFrame:
    """The parsed lines written by ``write_parsed_zone``."""
    return spark.read.schema(PARSED_SCHEMA).parquet(root).select(*PARSED_SCHEMA.fieldNames())
