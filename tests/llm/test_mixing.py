"""Raked rates meet their targets, and sampling follows them."""

from __future__ import annotations

import numpy as np
import pytest

from sentinela.llm import mixing


def test_raking_meets_all_marginals(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(500, 1500, (6, 4, 3)).astype(float)
    rows = [(*map(str, at), int(n)) for at, n in np.ndenumerate(tokens)]
    kept = np.zeros(tokens.shape)
    for r in mixing.rake(spark.createDataFrame(rows, "source string, lang string, topic string, tokens long"), budget=0.5).collect():
        at = int(r.source), int(r.lang), int(r.topic)
        kept[at] = r.rate * tokens[at]
    assert (kept <= tokens).all() and kept.sum() == pytest.approx(0.5 * tokens.sum())
    for axes in ((1, 2), (0, 2), (0, 1)):
        target = tokens.sum(axes) ** mixing.TEMPER
        assert kept.sum(axes) / kept.sum() == pytest.approx(target / target.sum(), abs=1e-6)


def test_each_of_many_sources_has_its_own_share(make_docs):
    docs = make_docs([(i, "word " * 20, "en", f"s{i % 300:03}", 1) for i in range(6000)])
    drawn = mixing.mix_report(docs, {"source": {"s000": 0.5, "s299": 0.5}}, budget=0.005).where("keep_rate > 0").select("source", "keep_rate").distinct().collect()
    assert {r.source: r.keep_rate for r in drawn} == pytest.approx({"s000": 0.75, "s299": 0.75})


def test_drawn_documents_follow_the_shares(make_docs):
    rows = [(i, "word " * 20 + ("license" if i % 5 == 0 else ""), ("en", "de", None)[i % 3], "hot" if i % 4 else f"s{i % 7}", 1) for i in range(6000)]
    docs = make_docs(rows).withColumnRenamed("n_chars", "about")
    targets = {"lang": {"en": 0.5, "de": 0.25, mixing.NONE: 0.25}}
    drawn = mixing.mixed_documents(docs, targets, budget=0.6)
    assert drawn.columns == docs.columns
    langs = [r.lang for r in drawn.collect()]
    assert len(langs) / 6000 == pytest.approx(0.6, abs=0.03)
    assert langs.count("en") / len(langs) == pytest.approx(0.5, abs=0.03)
    report = mixing.mix_report(docs, targets, budget=0.6)
    assert report.count() == 6000 and report.where("sampled").count() == len(langs)
    assert {r.topic for r in report.select("topic").distinct().collect()} == {"legal", "general"}


def test_odd_and_empty_tables(make_docs):
    assert mixing.mixed_documents(make_docs([])).count() == 0
    assert mixing.mixed_documents(make_docs([None, "", " "])).count() == 3
    tokens = {r.doc_id: r.tokens for r in mixing.mix_report(make_docs([None, "", " a  b\nc ", "x" * 100_000, "\n a"])).collect()}
    assert tokens == {0: 0, 1: 0, 2: 3, 3: 1, 4: 1}
