"""SimHash groups against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from sentinela.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids: list[int], bits: list[int], most: int = 3) -> dict[int, int]:
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, bits):
            for j, b in zip(ids, bits):
                if (a ^ b).bit_count() <= most and group[j] > group[i]:
                    group[j], changed = group[i], True
    return group


def test_groups_equal_comparing_every_pair(make_docs):
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdeé"), 4))
    texts = [" ".join(word() for _ in range(n)) for n in (1, 2, 3, 5, 40, 400, 900, 3000)]
    for base in texts[5:8]:  # near copies, and copies of copies
        for _ in range(6):
            words = base.split()
            words[rng.integers(len(words))] = word()
            base = " ".join(words)
            texts.append(base)
    texts += [None, "", " \n\t", texts[4], texts[4].upper(), "A b c", "x" * 200_000]
    docs = make_docs(texts)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    bits = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(list(range(len(texts))), bits)
    assert got == {i: (bits[i], groups[i]) for i in range(len(texts))}
    assert len(set(groups.values())) < len(texts) - 10
    kept = {r.doc_id for r in simhash.keep_one_of_each(docs).collect()}
    assert kept == set(groups.values())


@pytest.mark.parametrize("n", [1_000, 10**8, 10**12])
def test_every_layout_finds_all_near_pairs(n):
    rng = np.random.default_rng(n % 97)
    base = rng.integers(0, 2**63, 150, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, rng.integers(1, 6), replace=False))) for b in np.repeat(base, 3)]
    values = np.unique(np.concatenate([base, np.array(near, np.uint64)]))
    found = simhash.Components(len(values))
    for depth, blocks in simhash.block_layout(n, 3):
        assert sum(w for _, w in blocks) == 64
        path, room = np.zeros(len(values), np.uint64), 64
        for start, width in blocks:
            room -= width
            path |= (values >> np.uint64(start) & np.uint64((1 << width) - 1)) << np.uint64(room)
        order = np.argsort(path)
        root = simhash.trie_self_join(path[order], depth, 3)
        found.link(order, order[root])
    expected = simhash.Components(len(values))
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3)
    expected.link(a, b)
    assert (found.root == expected.root).all()


def test_a_dense_group_is_joined_whole():
    values = np.unique(np.random.default_rng(3).integers(0, 2**14, 9000).astype(np.uint64))
    assert (simhash.trie_self_join(values, 16, 3) == 0).all()


def test_empty_table_and_missing_ids(make_docs):
    assert simhash.near_duplicate_groups(make_docs([])).count() == 0
    rows = [(None, "a b c", None, None, None), (4, "a b c", None, None, None), (4, "a b c", None, None, None), (9, None, None, None, None)]
    groups = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicate_groups(make_docs(rows)).collect())
    assert groups == [(-1, 4), (4, 4), (4, 4), (9, 9)]
    assert simhash.keep_one_of_each(make_docs(rows)).count() == 4
