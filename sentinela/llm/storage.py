"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh shared folder and read back.

    Later passes read the file instead of repeating the work behind it, and a
    lost executor loses nothing of it.
    """
    spark: SparkSession = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of input tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def own_columns(docs: DataFrame) -> list[str]:
    """The columns' names, quoted, to select just them later."""
    return [f"`{c.replace('`', '``')}`" for c in docs.columns]


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name
