"""Shards are near-equal, ordered and gapless, however the keys are spread."""

from __future__ import annotations

import zlib

import pytest

from sentinela.llm import sharding


@pytest.mark.parametrize("keys", [lambda i: i, lambda i: i * i % 9973, lambda i: 5 if i % 3 else i, lambda i: None])
def test_shards_are_equal_and_ordered(spark, keys):
    rows = [(keys(i), 1 + (i * 37) % 100 + (20_000 if i == 40 else 0), i) for i in range(6000)]
    records = spark.createDataFrame(rows, "key long, size long, shard_ int").repartition(5)
    found = sharding.sharded(records, "key", "size", 7).toPandas()
    assert sorted(found["shard_"]) == list(range(6000))
    sizes = found.groupby("shard")["size"].sum()
    assert max(abs(sizes - sizes.mean())) <= 20_100
    previous = None
    for _, shard in found.sort_values(["shard", "slot"]).groupby("shard"):
        assert shard["slot"].tolist() == list(range(len(shard)))
        ordered = shard["key"].fillna(-1).tolist()
        assert ordered == sorted(ordered) and (previous is None or previous <= ordered[0])
        previous = ordered[-1]


def test_documents_and_empty_tables(make_docs, tmp_path):
    texts = [None, "", "é", "x" * 100_000, "same", "same"]
    make_docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in sharding.document_shards(make_docs([]).sparkSession, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i].text_crc32, rows[i].law) == (len(data) + 1, zlib.crc32(data), "bytes")
    empty = make_docs([]).withColumnRenamed("n_chars", "size")
    assert sharding.sharded(empty, "doc_id", "size").count() == 0
