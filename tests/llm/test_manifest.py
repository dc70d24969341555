"""Hash trees and proofs equal those of a plain tree, for trees of many sizes."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from sentinela.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climbed(nodes):
    """The top of a tree, and the neighbours on each node's way there."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for child in below[i]:
                ways[child].append(nodes[i + 1])
            for child in below[i + 1]:
                ways[child].append(nodes[i])
        below = [sum(below[i : i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 2, "en": 3}, {"é": 513, "": 256, None: 1, "zz": 30, "fr": 7}])
def test_equal_to_a_plain_tree(make_docs, sizes):
    rows = [(i * 7 % 1009, None if i % 5 == 0 else f"text {i} é", lang, None if i % 3 else "s", i) for i, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    docs = make_docs(rows).withColumn("found", F.when(F.col("doc_id") == 7, "x").otherwise(manifest.leaf_hash()))
    got = {r.doc_id: r for r in manifest.proofs(docs, "found").withColumn("folded", manifest.folded_root(F.col("found"))).withColumn("proof", manifest.proof_hash()).collect()}
    order = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    members = {x: sorted(r for r in rows if r[2] == x) for x in order}
    trees = {x: climbed([leaf(*r) for r in members[x]]) for x in order}
    root, above = climbed([trees[x][0] for x in order])
    assert len(got) == len(rows)
    for x, rest in zip(order, above):
        for r, way in zip(members[x], trees[x][1]):
            mine = got[r[0]]
            assert (mine.leaf, mine.subroot, mine.root, mine.proof) == (leaf(*r), trees[x][0], root, sha(*way, *rest))
            assert (mine.folded == root) == (r[0] != 7)


def test_repeated_and_missing_rows(make_docs):
    assert manifest.proofs(make_docs([])).count() == 0
    rows = manifest.proofs(make_docs([(1, "a", "en", "s", 1)] * 5 + [(None, None, None, None, None)])).withColumn("folded", manifest.folded_root(F.col("leaf"))).collect()
    assert len(rows) == 6 and all(r.folded == r.root for r in rows)
