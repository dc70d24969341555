"""Held-out accuracy on made-up insults, including forms never seen in training."""

from __future__ import annotations

from collections import Counter

import numpy as np

from sentinela.llm import toxicity


def test_held_out_texts_are_told_apart(make_docs, spark):
    rng = np.random.default_rng(6)
    word = lambda: "".join(rng.choice(["ta", "lo", "mi", "ren", "su", "ka"], rng.integers(1, 5)))
    insult = lambda: "grubbish" + rng.choice(["", "er", "est", word()])  # an invented insult in many forms
    texts, toxic = [], []
    for i in range(900):
        words = [word() for _ in range(rng.integers(5, 300))]
        if i % 3 == 0:
            words[rng.integers(len(words))] = insult().upper() + "!"
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    texts += [None, "", "so " * 100_000]
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    rows = [r for r in toxicity.toxicity(make_docs(texts), labels).collect()]
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    right = sum(r.predicted == toxic[r.doc_id] for r in held)
    assert len(rows) == len(texts) and len(held) > 120 and right / len(held) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert not any(r.predicted for r in rows if r.doc_id >= 900)


def plain_evidence(word, texts, labelled):
    """The same model from dictionaries, one ending at a time."""
    padded = lambda w: b"\0" * 8 + b" " + w + b" "
    endings = lambda w, size: [padded(w)[i - size : i] for i in range(10, len(padded(w)) + 1)]
    words = {w for t in texts for w in toxicity.words_of(t)}
    longest = {label: Counter(e for t, toxic in labelled if toxic == label for w in set(toxicity.words_of(t)) for e in endings(w, 8)) for label in (0, 1)}
    seen = {e for n in longest.values() for e in n}
    before = {k: Counter(e[1:] for e in {e for w in words for e in endings(w, k + 1)}) for k in range(1, 8)}

    def share(counts, ending, discount, shorter):
        same = {e: n for e, n in counts.items() if e[:-1] == ending[:-1]}
        if not same:
            return shorter
        return (max(same.get(ending, 0) - discount, 0) + sum(min(n, discount) for n in same.values()) * shorter) / sum(same.values())

    found = 0.0
    for ending in endings(word, 8):
        if ending in seen:
            shorter = 1 / 256
            for k in range(1, 8):
                shorter = share(before[k], ending[-k:], 0.75, shorter)
            found += np.log(share(longest[1], ending, 2.0, shorter)) - np.log(share(longest[0], ending, 2.0, shorter))
    return found


def test_equal_to_a_plain_model(make_docs, spark):
    rng = np.random.default_rng(9)
    word = lambda: "".join(rng.choice(list("abé"), rng.integers(1, 12)))
    texts = [" ".join(word() for _ in range(rng.integers(0, 9))) for _ in range(120)]
    labelled = [(t.encode(), i % 2) for i, t in enumerate(texts[:60])]
    model = toxicity.fit_spelling(make_docs(texts + [None]), spark.createDataFrame(labelled, "text binary, toxic int"))
    asked = [word().encode() for _ in range(40)] + [b"never", *toxicity.words_of(texts[3].encode())]
    plain = [plain_evidence(w, [t.encode() for t in texts], labelled) for w in asked]
    assert np.allclose(model.word_evidence(asked), plain, atol=1e-4)


def test_rare_words_of_labelled_texts_count(make_docs, spark):
    common = " ".join("a" + "".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(110_000))
    insults = ["zgrubbisha", "zgrubbishe", "zgrubbishi", "zgrubbisho"]  # invented, each in one text
    labelled = spark.createDataFrame([(t.encode(), int(t != common)) for t in (common, common, *insults)], "text binary, toxic int")
    assert toxicity.fit_spelling(make_docs([common, common, *insults]), labelled).word_evidence([b"zgrubbishu"])[0] > 1


def test_tables_without_rows(make_docs, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity(make_docs([]), none).count() == 0
    assert toxicity.toxicity(make_docs(["a", None]), none).count() == 2
