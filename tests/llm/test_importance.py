"""Resampling draws texts that resemble the good ones, exactly as many as asked for."""

from __future__ import annotations

import numpy as np
import pytest

from sentinela.llm import importance


def test_texts_like_the_good_ones_are_drawn(make_docs, spark):
    rng = np.random.default_rng(3)
    good, bad = [f"g{i}" for i in range(300)], [f"b{i}" for i in range(300)]
    texts = [" ".join(rng.choice(bad if i % 4 == 0 else good, 80)) for i in range(800)] + [None, "", "word " * 50_000]
    known = spark.createDataFrame([(i,) for i in range(1, 200) if i % 4], "doc_id long")
    drawn = importance.resampled(make_docs(texts), known, 600 / 803)
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == 600 and sum(i % 4 == 0 for i in ids if i < 800) == 0
    assert importance.resampled(make_docs([]), known, 0.5).count() == 0


@pytest.mark.parametrize("few", [3, 50_000])
def test_cut_is_the_kth_largest(spark, monkeypatch, few):
    monkeypatch.setattr(importance, "FEW", few)
    values = [float(x) for x in np.random.default_rng(1).normal(0, 1, 400).round(2)] + [1e6, -1e6] + [0.5] * 90
    rows = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 7, 100, 300, 491):
        assert importance.cut_of_largest(rows, "key", k) == sorted(values, reverse=True)[k - 1]
    assert importance.cut_of_largest(rows, "key", 492) == float("-inf")
