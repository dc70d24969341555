"""Importance resampling of raw text towards good text.

Words and word pairs are hashed into ``BUCKETS`` buckets. One distribution over
them is counted on texts known to be good, one on all documents. The log-ratio
of the two, summed over a text, is its importance weight; adding Gumbel noise
and taking the largest sums draws documents without replacement with
probabilities in proportion to their weights.

The good texts are a bounded sample (``TARGETS``); the counts of the raw text
cover every document. Null and empty texts have weight zero. Documents that tie
exactly at the cut all stay. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import documents, stored

BUCKETS = 10_000
TARGETS = 50_000
FEW = 50_000  # candidates around the cut that are sorted on the driver
_PAIR = 0x9E3779B1


def features(words: list[bytes]) -> np.ndarray:
    """The bucket of every word and of every pair of neighbours."""
    ids = np.fromiter(map(crc32, words), np.int64, len(words))
    return np.concatenate([ids, (ids[:-1] * _PAIR + ids[1:]) & 0x7FFFFFFFFFFFFFFF]) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Counts by bucket in all texts and in those marked ``good``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, good in zip(batch["text"].to_pylist(), batch["good"].to_pylist()):
                n = np.bincount(features((text or b"").split()), minlength=BUCKETS)
                sums[0] += n
                sums[1] += n if good else 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(sums[0]), pa.array(sums[1])], ["bucket", "raw", "good"])

    found = docs.mapInArrow(counted, "bucket long, raw long, good long").groupBy("bucket").agg(F.sum("raw"), F.sum("good")).collect()
    sums = np.zeros((2, BUCKETS))
    for bucket, raw, good in found:
        sums[:, bucket] = raw, good
    return sums


def log_ratios(sums: np.ndarray) -> np.ndarray:
    """Log of good over raw frequency by bucket, both smoothed by one count."""
    shares = (sums + 1) / (sums + 1).sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def cut_of_largest(rows: DataFrame, key: str, k: int) -> float:
    """The k-th largest ``key``, found by narrowing histograms of all rows."""
    low, high, n = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    above = 0
    if k >= n or not n:
        return float("-inf")
    while low < high and n > FEW:
        width = (high - low) / 1000
        bins = F.least(F.floor((F.col(key) - low) / width), F.lit(999)).alias("bin")
        found = rows.where(F.col(key).between(low, high)).groupBy(bins).agg(F.count("*"), F.min(key), F.max(key)).collect()
        for _, count, least, most in sorted(found, reverse=True):
            if above + count >= k:
                narrower = (least, most) != (low, high)
                low, high, n = least, most, count
                break
            above += count
        if not narrower:
            break
    if low == high:
        return low
    rest = sorted((r[0] for r in rows.where(F.col(key).between(low, high)).select(key).collect()), reverse=True)
    return rest[k - above - 1]


def resampled(docs: DataFrame, good: DataFrame, share: float, seed: int = 5) -> DataFrame:
    """The drawn documents with their weight and their sum with the noise.

    ``good`` names documents (doc_id) to resemble, ``share`` is the part of all
    documents to draw.
    """
    known = F.broadcast(good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TARGETS).withColumn("good", F.lit(True)))
    text = F.encode("text", "UTF-8").alias("text")
    ratios = log_ratios(bucket_counts(docs.select("doc_id", text).join(known, "doc_id", "left").select("text", "good")))

    def weighed(texts: pa.Array) -> pa.Array:
        return pa.array([float(ratios[features((t or b"").split())].sum()) for t in texts.to_pylist()], pa.float64())

    weight = F.arrow_udf(weighed, "double").asNondeterministic()(text)
    even = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = stored(docs.select("doc_id", weight.alias("log_weight"), (-F.log(-F.log(even))).alias("noise")).withColumn("key", F.col("log_weight") + F.col("noise")), "importance")
    cut = cut_of_largest(rows, "key", round(share * rows.count()))
    return rows.where(F.col("key") >= cut).select("doc_id", "log_weight", "key")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw from the ``documents`` table towards the texts labelled good, as
    many as their share among the labels suggests."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    share = labels.agg(F.avg("quality")).first()[0]
    return resampled(documents(spark, tables_dir), labels.where("quality = 1"), 1.0 if share is None else share)
