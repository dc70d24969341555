"""Edit distance shows in the fingerprints."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sentinela.llm import edit_prints


def texts_and_edits(rng: np.random.Generator) -> list[tuple[str, str, str]]:
    letters = list("abcdefghijklmnop  é")
    rows = []
    for n in (300, 3000, 3000, 9000, 40_000):
        text = "".join(rng.choice(letters, n))
        few = list(text)
        for _ in range(3):
            few.insert(int(rng.integers(len(few))), "x")
            del few[int(rng.integers(len(few)))]
        rows.append((text, "".join(few), text[: n // 2] + "".join(rng.choice(letters, n // 2))))
    return rows


def test_few_edits_change_few_bits():
    rng = np.random.default_rng(0)
    same = lambda a, b: 1 - np.bitwise_count(a ^ b).sum() / 128
    alike = []
    for text, few, half in [row for _ in range(6) for row in texts_and_edits(rng)]:
        own, near, changed, other = edit_prints.fingerprints([text, few, half, text[::-1]])
        alike.append((same(own, near), same(own, changed), same(own, other)))
    few, half, other = np.median(alike, axis=0)
    assert few > 0.85 and 0.35 < half < 0.75 and other < 0.25  # single walks may fail to meet again


def test_a_new_beginning_leaves_most_bits():
    rng = np.random.default_rng(2)
    alike = []
    for _ in range(60):
        text = "".join(rng.choice(list("abcdefghijklmnop  "), 40_960))
        own, longer = edit_prints.fingerprints([text, "".join(rng.choice(list("abcdefgh "), 40)) + text])
        alike.append(1 - np.bitwise_count(own ^ longer).sum() / 128)
    assert np.mean(alike) > 0.6


def test_a_text_has_one_fingerprint_whatever_surrounds_it():
    texts = [x for row in texts_and_edits(np.random.default_rng(1)) for x in row] + ["", "a", "z" * 150_000]
    together = edit_prints.fingerprints(texts)
    assert (np.concatenate([edit_prints.fingerprints([t]) for t in texts]) == together).all()
    assert (edit_prints.fingerprints(texts[::-1])[::-1] == together).all()
    assert (together[-3] == 0).all()


def test_search_finds_near_texts(make_docs):
    long = ["".join(np.random.default_rng(i).choice(list("abcdefg "), 9000)) for i in range(1, 6)]
    texts = [x for t in long for x in (t, t[:4000] + t[4001:])] + [None, ""]
    prints = make_docs(texts).select(F.col("doc_id").alias("id"), edit_prints.fingerprint_of(F.col("text")).alias("print"))
    found = {(r["query"], r["match"]) for r in edit_prints.near_texts(prints.where("id % 2 = 0"), prints, 0.7).collect()}
    own = [tuple(r.print) for r in prints.orderBy("id").collect()]
    assert found == {(i, own.index(own[j])) for i in range(0, 10, 2) for j in (i, i + 1)} | {(10, 10)}
