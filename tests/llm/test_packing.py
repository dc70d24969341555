"""Packing: exact round trips, full coverage and close fits."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from sentinela.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(packing.tokenizer_file())


ODD_TEXTS = [
    None, "", " ", "a  b", " x\n\n y  ", "\n", "a \n b", "I'm  'll x's\r\n  ok", "a\x1c b \x85 c", "é\xa0 b", "<|endoftext|> a", "a <|endoftext|> b", " <|endoftext|>", "a\0b c",
    "tab\tand  \t spaces ", "日本語 テキスト", "word " * 9000, "x" * 5000,
]


def test_words_encode_like_whole_texts(tokenizer):
    encoder = packing.WordEncoder(packing.tokenizer_file())
    rng = np.random.default_rng(8)
    mixed = ["".join(rng.choice(list("ab '.,1é\n\t  s")) for _ in range(60)) for _ in range(400)]
    mixed += ["".join(rng.choice(["é", "\xa0", "\u2003", "\u3000", "\x85", " ", " ", "\n", "a", "¿", "“", "<|endoftext|>"]) for _ in range(40)) for _ in range(400)]
    for texts in (mixed, ODD_TEXTS, ODD_TEXTS[:1], [], mixed):
        ids, begins = encoder.encode(pa.array(["cut off", *texts], pa.string()).slice(1), 0)
        assert len(begins) == len(texts) + 1
        for text, a, b in zip(texts, begins, begins[1:]):
            assert ids[a:b].tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], text


def test_pieces_cover_all_tokens_without_gaps(make_docs, tokenizer):
    texts = ODD_TEXTS + ["some words to pack " * k for k in range(60)]
    places = packing.placed(packing.token_pieces(make_docs(texts), packing.tokenizer_file())).collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in places if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 2048 for r in own[1:])
        assert [r.ids_crc32 for r in own] == [zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own]
    filled: dict[int, int] = {}
    for r in sorted(places, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    rows = packing.packed_sequences(make_docs(texts), packing.tokenizer_file()).collect()
    assert sorted(len(r.input_ids) for r in rows) == sorted(filled.values())
    assert sorted(d for r in rows for d in r.doc_ids) == sorted(r.doc_id for r in places)


def test_two_pieces_replace_a_loose_one():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2  # 6 + 3 leaves a gap of 1; 6 + 2 + 2 leaves none
    places = packing.best_two_fit(counts)
    assert sorted((n, k, s) for n, _, k, s, _ in places) == [(2, 2, 0), (3, 1, 1), (6, 1, 0)]


def plain_two_fit(lengths, size):
    """The same packing, one piece and one sequence at a time."""
    left, filled = sorted(lengths, reverse=True), []
    while left:
        chosen = []
        for n in list(left):
            if n <= size - sum(chosen):
                chosen.append(n)
                left.remove(n)
        gap = size - sum(chosen) + chosen[-1]
        pairs = [(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1 :] if a + b <= gap]
        if pairs and sum(chosen) < size and max(pairs)[0] > chosen[-1]:
            _, a, b = max(pairs)
            left.remove(a)
            left.remove(b)
            left = sorted([*left, chosen.pop()], reverse=True)
            chosen += [a, b]
        filled.append(sum(chosen))
    return filled


def test_as_tight_as_packing_one_by_one():
    rng = np.random.default_rng(3)
    for _ in range(60):
        size = int(rng.integers(5, 60))
        lengths = rng.integers(1, size + 1, rng.integers(1, 80)).tolist()
        places = packing.best_two_fit(np.bincount(lengths, minlength=size + 1))
        plain = plain_two_fit(lengths, size)
        sequences = packing_sizes(places, np.bincount(lengths, minlength=size + 1))
        assert sum(sequences) == sum(lengths) and max(sequences) <= size
        assert len(sequences) <= len(plain) + 1


def packing_sizes(places, counts):
    """How full each sequence is, by looking up every piece."""
    filled: dict[int, int] = {}
    for n in np.flatnonzero(counts):
        own = sorted(p for p in places if p[0] == n)
        for rank in range(counts[n]):
            _, first, each, sequence, _ = [p for p in own if p[1] <= rank][-1]
            filled[sequence + (rank - first) // each] = filled.get(sequence + (rank - first) // each, 0) + n
    return list(filled.values())


def test_sequences_are_nearly_as_few_as_possible():
    counts = np.bincount(np.minimum(np.random.default_rng(0).lognormal(6, 1, 50_000).astype(int) + 1, 2048), minlength=2049)
    places = packing.best_two_fit(counts)
    sequences = {s + i for n, f, k, s, _ in places for i in range(1)}
    total = max(s for *_, s, _ in places) + 1
    assert len(sequences) <= total <= 1.01 * (counts * np.arange(2049)).sum() / 2048 + 50


def test_empty_table(make_docs):
    assert packing.placed(packing.token_pieces(make_docs([]), packing.tokenizer_file())).count() == 0
    assert packing.packed_sequences(make_docs([]), packing.tokenizer_file()).count() == 0
