"""Shards of near-equal size that keep records in key order.

Keys are sampled in proportion to the size of their records, quantiles of the
sample split the key space into ranges, and ranges that turn out too full are
sampled again and split further. With the exact size of every range known, each
record's place in the whole order follows from its range alone, and equal
stretches of bytes become the shards: two shards differ by one record at most.

Ties between equal keys are broken by a row number, so a key that holds most of
the rows still splits. Null keys come first. An empty table gives an empty
result; with fewer records than shards some shards stay empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import documents, stored

SHARDS = 16
RANGE_ROWS = 500_000
SAMPLES = 40  # for each range


def _place(splitters: np.ndarray, key: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The range of each (key, row) among sorted splitter pairs."""
    keys, rows = splitters.T
    low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
    for k in np.unique(key[low < high]):  # only keys that are splitters themselves
        a, b = np.searchsorted(keys, [k, k + 1]) if k < np.iinfo(np.int64).max else (np.searchsorted(keys, k), len(keys))
        mine = key == k
        low[mine] = a + np.searchsorted(rows[a:b], row[mine], "right")
    return low


def range_of(splitters: np.ndarray) -> Column:
    def placed(key: pa.Array, row: pa.Array) -> pa.Array:
        return pa.array(_place(splitters, key.to_numpy(), row.to_numpy()).astype(np.int32))

    return F.arrow_udf(placed, "int")(F.col("key"), F.col("row"))


def sampled_splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Up to ``ranges`` - 1 splitters at equal steps of size-weighted samples."""
    wanted = ranges * SAMPLES
    drawn = rows.where(F.rand(23) * F.lit(float(total)) < F.col("size") * float(wanted)).select("key", "row", "size").toPandas()
    drawn = drawn.sort_values(["key", "row"])
    weight = np.maximum(drawn["size"].to_numpy(float), total / wanted).cumsum()
    if not len(weight):
        return np.zeros((0, 2), np.int64)
    at = np.searchsorted(weight, weight[-1] * np.arange(1, ranges) / ranges)
    return np.unique(drawn[["key", "row"]].to_numpy(np.int64)[at], axis=0)


def sharded(records: DataFrame, key: str, size: str, shards: int = SHARDS) -> DataFrame:
    """``records`` with their ``shard`` and gapless ``slot`` in it, in key order.

    ``key`` names a column of whole numbers, ``size`` one of positive sizes.
    """
    lowest = F.lit(-(1 << 63))
    rows = stored(records.select(F.struct("*").alias("record"), F.coalesce(F.col(key).cast("long"), lowest).alias("key"), F.col(size).cast("long").alias("size"), F.monotonically_increasing_id().alias("row")), "records")
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = 8 * shards + n // RANGE_ROWS
    splitters = sampled_splitters(rows, total, ranges)
    while True:
        found = rows.withColumn("range", range_of(splitters))
        sums = found.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas().sort_values("range")
        full = sums[((sums["size"] > 3 * total / ranges) | (sums["rows"] > 2 * max(RANGE_ROWS, n / ranges))) & (sums["rows"] > 1)]
        finer = [sampled_splitters(found.where(F.col("range").isin(full["range"].tolist())), int(full["size"].sum()), 4 * len(full))] if len(full) else []
        more = np.unique(np.concatenate([splitters, *finer]), axis=0)
        if len(more) == len(splitters):
            break
        splitters = more
    before = {int(r): (int(s), int(k)) for r, s, k in zip(sums["range"], sums["size"].cumsum() - sums["size"], sums["rows"].cumsum() - sums["rows"])}
    order = Window.partitionBy("range").orderBy("key", "row")
    starts = records.sparkSession.createDataFrame([(r, s, k) for r, (s, k) in before.items()], "range int, bytes_before long, rows_before long")
    ranked = (
        found.withColumn("start", F.sum("size").over(order) - F.col("size"))
        .withColumn("rank", F.row_number().over(order) - 1)
        .join(F.broadcast(starts), "range")  # one row for each range, which the driver has counted
        .select("record", (F.col("rows_before") + F.col("rank")).alias("rank"), F.floor((F.col("bytes_before") + F.col("start")).cast("decimal(38,0)") * shards / max(total, 1)).cast("int").alias("shard"))
    )
    first = F.broadcast(ranked.groupBy("shard").agg(F.min("rank").alias("first")))  # one row for each shard
    return ranked.join(first, "shard").select("record.*", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of the ``documents`` table, in order of their ids, by UTF-8 size."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    records = documents(spark, tables_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(records, "doc_id", "size").select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
