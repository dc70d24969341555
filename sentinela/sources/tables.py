"""Reading the pipeline's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the pipeline's input tables.
REPORT_LINES = "geo_report_lines"
CURSORS = "collect_cursors"
RESPONSES = "fetch_responses"
SERVICE_HISTORY = "service_history"
APPENDS = "raw_appends"
FACTS = "case_weeks"
STORAGE_LOG = "storage_log"
STORAGE_FILES = "storage_files"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; column pruning and filters push down."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
