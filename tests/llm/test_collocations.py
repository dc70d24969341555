"""Collocations equal those of a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sentinela.llm import collocations


def plain(rows, top):
    """Count all phrases of one to three words, score every cut and sort."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= 10]
        inside = {part for p in frequent if len(p) == 3 for part in (p[:2], p[1:]) if 100 * f[p] >= 50 * f[part]}
        cut = lambda p: min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
        best = sorted((-cut(p)[0], -f[p], " ".join(p).encode(), p) for p in frequent if p not in inside)
        for rank, (score, a, _, p) in enumerate(best[:top], 1):
            k = cut(p)[1]
            found.add((lang, rank, " ".join(p), -a, f[p[:k]], f[p[k:]], sum(n for q, n in f.items() if len(q) == 1), -score))
    return found


@pytest.mark.parametrize("top", [3, 40, 5000])  # few are settled in one round, many only at score zero
def test_equal_to_counting_everything(make_docs, top):
    rng = np.random.default_rng(2)
    words = np.array(["a", "B", "of", "the", "é", "New", "york", "x-y", "a\0", "日本", *(f"w{i}" for i in range(25))])
    chance = 1 / np.arange(1, len(words) + 1)
    texts = []
    for i in range(300):
        picked = rng.choice(words, rng.integers(0, 120), p=chance / chance.sum()).tolist()
        for _ in range(rng.integers(0, 4)):
            picked.insert(rng.integers(0, len(picked) + 1), str(rng.choice(["new york city", "San  Marino", "so so so so", "x. y"])))
        texts.append((i, "".join(w + str(rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n"])) for w in picked), [None, "en", "en", "fr"][i % 4], "s", 1))
    texts += [(300, None, "en", "s", None), (301, "", "fr", "s", 0), (302, "la la " * 50_000, "fr", "s", 1), *[texts[1]] * 12]
    found = {tuple(r) for r in collocations.collocations(make_docs(texts), top).collect()}
    assert found == plain([(t[1], t[2]) for t in texts], top)


def test_scores_of_huge_counts_are_exact(spark):
    n = 3_000_000_007
    row = spark.sql(f"select {n}L a, {n + 1}L l, {n + 2}L r").select(collocations._score("a", collocations._product("l", "r"))).first()
    assert row[0] == 10**6 * n * n // ((n + 1) * (n + 2))


def test_nothing_to_find(make_docs):
    assert collocations.collocations(make_docs([])).count() == 0
    assert collocations.collocations(make_docs([None, "one two", "."])).count() == 0
