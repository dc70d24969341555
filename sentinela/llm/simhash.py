"""Near-duplicate documents by SimHash and a self-join of binary tries.

A text's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits.

The join walks a binary trie of the distinct fingerprints against itself: it
follows pairs of nodes, adds up the bits in which their paths differ, and
leaves a pair as soon as the sum exceeds the budget. The tries are dealt out to
tasks by blocks of bits: with ``max_bits`` + 1 blocks, two fingerprints within
the budget agree on at least one block, so rotating each block in turn to the
front puts every such pair below one common node of some trie. On very large
collections more blocks with longer common parts keep each trie small; the
result is the same. A task returns links of its local components only, never
all pairs of a dense group.

Null and empty texts have fingerprint zero and are linked like any other.
Equal texts share a fingerprint. Documents without an id get a fingerprint but
cannot represent a component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import whole_groups
from .graph import star_components
from .storage import documents, own_columns, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
LANES = np.uint64(0x0001000100010001)
LEAF_PAIRS = 256  # node pairs with so few members are compared directly


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """XXH64 of every shingle of ``width`` words, repeats included."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= width:
        return np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """64 bits, each set if it is set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_535):  # sums of four bits share a 64-bit lane
        part = hashes[start : start + 65_535]
        for bit in range(16):
            lanes = int(((part >> np.uint64(bit)) & LANES).sum())
            for k in range(4):
                counts[bit + 16 * k] += (lanes >> (16 * k)) & 0xFFFF
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprint_of(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a long that holds its 64 bits."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([majority_bits(shingle_hashes(t or b"", width)) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return F.arrow_udf(fingerprints, "long").asNondeterministic()(F.encode(text, "UTF-8"))


class Components:
    """Components of the positions 0 to n - 1, by the smallest position of each."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root != (up := self.root[self.root])).any():
                self.root = up

    def joined(self, a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray) -> np.ndarray:
        """Whether all positions of both ranges are in one component already."""
        changes = np.cumsum(np.diff(self.root, prepend=-1) != 0)
        return (self.root[a0] == self.root[b0]) & (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1])


def trie_self_join(values: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Components of sorted distinct 64-bit ``values`` under links of at most
    ``max_bits`` differing bits, within each trie node at ``depth``."""
    found = Components(len(values))
    if not len(values):
        return found.root
    first = np.flatnonzero(np.concatenate(([True], (values[1:] ^ values[:-1]) >> np.uint64(64 - depth) != 0)))
    last = np.append(first[1:], len(values))
    near = np.flatnonzero(np.bitwise_count(values[1:] ^ values[:-1]) <= max_bits)
    near = near[~np.isin(near + 1, first)]
    found.link(near, near + 1)
    work = [(depth, np.stack([first, last, first, last, np.zeros_like(first)]))]
    while work:
        depth, pairs = work.pop()
        pairs = pairs[:, ~found.joined(*pairs[:4])]  # keeps dense groups from growing with their square
        if pairs.shape[1] > 500_000:  # bounds the memory of the frontier
            work += [(depth, pairs[:, ::2]), (depth, pairs[:, 1::2])]
            continue
        a0, a1, b0, b1, spent = pairs
        members = (a1 - a0) * (b1 - b0)
        small = (members <= LEAF_PAIRS) | (depth == 64)
        _compare(values, found, pairs[:, small], members[small], max_bits)
        a0, a1, b0, b1, spent = pairs[:, ~small]
        if not len(a0):
            continue
        bit, above = np.uint64(1 << (63 - depth)), ~np.uint64((1 << (64 - depth)) - 1)
        a = np.clip(np.searchsorted(values, (values[a0] & above) | bit), a0, a1)
        b = np.clip(np.searchsorted(values, (values[b0] & above) | bit), b0, b1)
        own = a0 == b0
        children = np.concatenate([
            [a0, a, b0, b, spent], [a, a1, b, b1, spent], [a0, a, b, b1, spent + 1],
            np.stack([a, a1, b0, b, spent + 1])[:, ~own],
        ], axis=1)
        alive = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= max_bits)
        if alive.any():
            work.append((depth + 1, children[:, alive]))
    return found.root


def _compare(values: np.ndarray, found: Components, pairs: np.ndarray, members: np.ndarray, max_bits: int) -> None:
    """Link the members of small node pairs that are within the budget."""
    for start in _cuts(members, 4_000_000):
        a0, _, b0, b1, _ = pairs[:, start]
        n = members[start]
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        wide = np.repeat(b1 - b0, n)
        a, b = np.repeat(a0, n) + k // wide, np.repeat(b0, n) + k % wide
        near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= max_bits)
        found.link(a[near], b[near])


def _cuts(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``most``."""
    piece = np.cumsum(sizes) // most
    edges = np.flatnonzero(np.diff(piece, prepend=-1, append=-1))
    for start, stop in zip(edges[:-1], edges[1:]):
        yield slice(start, stop)


def block_layout(n: int, max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Rotations that together put every pair within the budget below one node.

    Each entry has the depth of that node and the (start, width) bit blocks in
    the order in which they move to the front. Longer common parts are taken
    until a node holds about a thousand of ``n`` evenly spread values.
    """
    common = 1
    while common < 4 and 64 * common // (common + max_bits) < np.log2(max(n, 2) / 1000):
        common += 1
    edges = np.linspace(0, 64, common + max_bits + 1).astype(int).tolist()
    blocks = [(s, e - s) for s, e in zip(edges[:-1], edges[1:])]
    return [(sum(w for _, w in front), [*front, *(b for b in blocks if b not in front)]) for front in combinations(blocks, common)]


def rotated(bits: Column, blocks: list[tuple[int, int]]) -> Column:
    """The 64 bits with their blocks in the given order."""
    out, room = F.lit(0).cast("long"), 64
    for start, width in blocks:
        room -= width
        part = F.shiftrightunsigned(bits, start).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        out = out.bitwiseOR(F.shiftleft(part, room))
    return out


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that join all ``node``s whose distinct ``bits`` are within
    ``max_bits`` of each other, directly or through others."""
    layout = block_layout(prints.count(), max_bits)
    depths = [depth for depth, _ in layout]
    turns = F.array(*[F.struct(F.lit(i).alias("trie"), rotated(F.col("bits"), blocks).alias("path")) for i, (_, blocks) in enumerate(layout)])
    paths = prints.select("node", F.explode(turns).alias("t")).select("node", "t.*")
    below = F.element_at(F.array(*[F.lit(64 - d) for d in depths]), F.col("trie") + 1)
    head = F.expr("shiftrightunsigned(path, below)")
    dealt = paths.withColumn("below", below).withColumn("head", head).drop("below").repartition("trie", "head").sortWithinPartitions("trie", "head", "path")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, ["trie", "head"]):
            node, trie = part["node"].to_numpy(), part["trie"].to_numpy()
            path = part["path"].to_numpy().view(np.uint64)
            for i in np.unique(trie):
                at = np.flatnonzero(trie == i)
                at = at[np.argsort(path[at], kind="stable")]
                root = trie_self_join(path[at], depths[i], max_bits)
                tied = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(node[at[tied]]), pa.array(node[at[root[tied]]])], ["a", "b"])

    return dealt.mapInArrow(joined, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group."""
    prints = stored(docs.select("doc_id", fingerprint_of(F.col("text"), width).alias("bits")), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = star_components(near_links(distinct.where("node is not null"), max_bits))
    groups = distinct.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that a near duplicate with a smaller id
    replaces. Rows that share an id stay or go together; rows without one stay."""
    spare = near_duplicate_groups(docs.select("doc_id", "text")).where("doc_id > component_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(*own_columns(docs))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document of the ``documents`` table."""
    return near_duplicate_groups(documents(spark, tables_dir))
