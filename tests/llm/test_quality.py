"""Quality measures against plain counting, and the verdicts on made-up text."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from sentinela.llm import quality


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if word.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated)


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("aeioulnrst"), rng.integers(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words, n)) + "."
    good = ["\n".join(prose(12) for _ in range(rng.integers(6, 30))) for _ in range(120)]
    loud = [t.upper().replace(" ", "!! ") for t in good[:8]]
    marked = [t.replace(" ", "### ") for t in good[8:16]]
    looped = ["\n".join([prose(9)] * 20) for _ in range(4)]
    return good + loud + marked + looped + [None, "", "too short", "x y é \x1c z", "a b c a b c\r\n\r\n a b", "w " * 100_000]


def test_measures_and_verdicts(make_docs):
    texts = made_up_texts()
    rows = {r.doc_id: r for r in quality.judge_quality(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        n, *_, repeated = want = plain_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
    assert all(rows[i].kept for i in range(120))
    assert not any(rows[i].kept for i in range(120, len(texts)))


def test_a_rule_that_is_often_wrong_does_not_reject_alone():
    rng = np.random.default_rng(3)
    good = np.where(rng.random((20_000, 6)) < 0.003, -1, 1)  # made-up votes
    good[:, 1] = np.where(rng.random(len(good)) < 0.1, -1, 1)
    bad = np.where(rng.random((2000, 6)) < 0.5, -1, 1)
    patterns, which = np.unique(np.vstack([good, bad]), axis=0, return_inverse=True)
    model = quality.fit_votes(patterns, np.bincount(which.ravel()), tuple("abcdef"))
    right_bad, right_good = map(np.array, model.right)
    odds = np.log(model.prior / (1 - model.prior)) + (good > 0) @ np.log(right_good / (1 - right_bad)) + (good < 0) @ np.log((1 - right_good) / right_bad)
    accused = good[:, 1] < 0
    assert right_good[1] < 0.95 and (odds[accused] >= 0).mean() > 0.95


def test_kept_documents_are_unchanged(make_docs):
    docs = make_docs(made_up_texts())
    clash = docs.withColumnRenamed("lang", "m").withColumnRenamed("source", "n words.")
    good = quality.keep_good(clash)
    assert good.columns == clash.columns
    assert {r.doc_id for r in good.collect()} == set(range(120))


def test_empty_table(make_docs):
    assert quality.judge_quality(make_docs([])).count() == 0
    assert quality.keep_good(make_docs([])).count() == 0
