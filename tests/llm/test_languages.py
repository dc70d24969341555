"""Held-out accuracy on invented languages, and texts that say nothing."""

from __future__ import annotations

import zlib

import numpy as np

from sentinela.llm import languages

SYLLABLES = {"xa": ["ta", "lo", "mi", "ren", "é"], "xb": ["str", "ek", "um", "ren", "ö"], "xc": ["qi", "za", "wu", "lo", "hh"]}  # invented


def text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 5))) for _ in range(words))


def test_held_out_texts_are_recognised(make_docs):
    rng = np.random.default_rng(4)
    rows = [(i, text(rng, lang, rng.integers(3, 200)), lang, "s", 1) for i, lang in enumerate(rng.choice(["xa", "xa", "xa", "xb", "xc"], 900))]
    odd = [(900, None, "xa", None, None), (901, "", "xa", "s", 0), (902, " 12 .. !\n", "xb", "s", 1), (903, text(rng, "xb", 100_000).upper(), None, "s", 1), (904, "日本語", "xc", "s", 3)]
    docs = make_docs(rows + odd)
    found = {r.doc_id: r for r in languages.identified(docs, languages.train(docs), "doc_id").collect()}
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert len(found) == 905 and len(held) > 120
    assert np.mean([found[i].lang_pred == lang for i, _, lang, *_ in held]) > 0.97
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and not found[i].sure for i in (900, 901, 902))
    assert found[903].lang_pred == "xb" and found[904].lang_pred in SYLLABLES
    assert all(0 <= r.score <= 1 for r in found.values())


def test_a_letter_alone_is_less_sure_than_a_text(make_docs):
    rng = np.random.default_rng(5)
    rows = [(i, text(rng, lang, 80), lang, "s", 1) for i, lang in enumerate(["xa", "xb"] * 100)]
    docs = make_docs(rows + [(500, "t", None, "s", 1), (501, text(rng, "xa", 80), None, "s", 1)])
    found = {r.doc_id: r.score for r in languages.identified(docs, languages.train(docs), "doc_id").collect()}
    assert found[500] < 0.9 < found[501]


def test_no_labelled_texts(make_docs):
    assert languages.train(make_docs([])) is None
    docs = make_docs([(0, "some text", None, "s", 1), (1, None, "xa", "s", 1)])
    assert {r.lang_pred for r in languages.identified(docs, languages.train(docs), "doc_id").collect()} == {"und"}
