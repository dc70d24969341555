"""Removed strings against looking at every window in turn."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from sentinela.llm import repeats


def plain_report(texts: list[str | None]) -> dict[int, tuple]:
    seen, report = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        report[i] = len(data), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()
    return report


def texts_with_repeats() -> list[str | None]:
    rng = np.random.default_rng(11)
    prose = lambda n: "".join(rng.choice(list("abcdefgh éß\n"), n))
    shared, other = prose(260), prose(101)
    texts = [prose(int(n)) for n in rng.integers(0, 900, 40)]
    texts += [prose(int(rng.integers(0, 90))) + shared + prose(int(rng.integers(0, 90))) for _ in range(30)]
    texts += [texts[3], texts[3], shared[:99], shared[20:125], other + other[1:] + "x" + other[:100]]
    for _ in range(12):  # near copies
        base = list(texts[int(rng.integers(40))])
        for _ in range(3):
            base.insert(int(rng.integers(len(base) + 1)), "Z")
        texts.append("".join(base))
    return texts + [None, "", "ab" * 400, "ab" * 500, "\0" * 333, prose(130_000) + shared]


@pytest.mark.parametrize("crowd, piece", [(400, 1 << 19), (3, 700)])
def test_report_equals_looking_at_every_window(make_docs, monkeypatch, crowd, piece):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = texts_with_repeats()
    if piece < 1000:
        monkeypatch.setattr(repeats, "FREQUENT", 2)
    got = {r[0]: tuple(r[1:]) for r in repeats.repeat_report(make_docs(texts)).collect()}
    assert got == plain_report(texts)


def test_pieces_of_long_texts_lose_no_window(monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 700)
    text = bytes(np.random.default_rng(2).integers(97, 105, 5000, dtype=np.uint8))
    windows = []
    for data, starts, stops, _, offsets in repeats._pieces([0, 1], [text, text[:50]]):
        piece, first, count, *_ = repeats.runs_of(data, starts, stops)
        windows += [w for f, n, o in zip(first - starts[piece] + offsets[piece], count, piece) for w in range(f, f + n)]
    assert sorted(windows) == list(range(5000 - 99))


def test_cut_text_stays_readable(make_docs):
    texts = texts_with_repeats()
    docs = make_docs(texts)
    rows = {r.doc_id: r for r in repeats.cut_repeats(docs).collect()}
    assert repeats.cut_repeats(docs).columns == docs.columns
    assert rows[0].text == texts[0] and rows[70].text == "" and rows[87].text is None
    assert all(r.text is None or (r.n_chars == len(r.text) and "�" not in r.text) for r in rows.values())


def test_empty_table_and_rows_without_id(make_docs):
    assert repeats.repeat_report(make_docs([])).count() == 0
    text = "".join(np.random.default_rng(4).choice(list("abcd"), 300))
    rows = [(None, text, None, None, None), (1, text, None, None, None), (1, text, None, None, None), (5, text, None, None, None)]
    removed = sorted((r.doc_id or -1, r.n_removed) for r in repeats.repeat_report(make_docs(rows)).collect())
    assert removed == [(-1, 0), (1, 0), (1, 0), (5, 300)]
