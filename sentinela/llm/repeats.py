"""Removal of byte strings that repeat anywhere in a collection.

Every ``WINDOW``-byte string that also starts earlier (in a document with a
smaller id, or earlier in the same one) is removed, judged on the input.

1. *Anchors.* Each window is represented by its smallest hashed 16-byte gram,
   so equal windows have equal anchors at equal places. Consecutive windows
   with one anchor form a run: about one row for 43 bytes of text.
2. *Equal runs.* Runs that are equal as a whole are settled by order alone.
3. *Shared sides.* Equal windows also agree on the 42 bytes left or right of
   their anchor. Different runs go on only together with others that share
   such a side; prose that merely has a common word in it ends here.
4. *Column-wise suffix order.* Runs that share an anchor and a side of it are
   aligned at the anchor, and their Burrows-Wheeler order is built from the
   right, one column a round: each round puts one more symbol in front of every
   string, sorts by it stably and updates the common prefixes of neighbours.
   Strings whose common prefix reaches the window length repeat there. The
   aligned form needs one round for each of 184 columns, whatever the length of
   the documents, and only the columns and one round's order in memory.
5. *Crowded anchors.* A side shared by very many different runs, such as the
   edge of a passage that countless documents quote, would not fit one task.
   Its windows are settled over all tasks by hashes: first ``STEP`` neighbours
   at once, and one by one only where those have their common part, but not
   everything, in common with others.

Null and empty texts have no bytes and lose none. Rows that share an id count
as one document. Rows without an id are neither compared nor cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import whole_groups
from .storage import documents, free_name, own_columns, stored

WINDOW = 100
GRAM = 16
SPREAD = WINDOW - GRAM + 1  # grams in a window
HALF = SPREAD // 2  # a window reaches so far beyond its anchor on one side at least
COLUMNS = SPREAD - 1 + WINDOW
PIECE = 1 << 19  # bytes looked at together; positions must fit PLACE
PLACE = np.uint64((1 << 20) - 1)
STEP = 9
CROWD = 50_000  # strings that one task aligns together, in some 50 MB
SAMPLED_DOCS = 20_000
FREQUENT = 20  # an anchor in so many sampled documents is dealt out by whole runs

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_POWERS = np.cumprod(np.concatenate(([1], np.full(2 * PIECE, 0x2545F4914F6CDD1D))).astype(np.uint64))
_INVERSES = np.cumprod(np.concatenate(([1], np.full(2 * PIECE, pow(0x2545F4914F6CDD1D, -1, 1 << 64)))).astype(np.uint64))

RUN = "key long, whole long, doc_id long, first long, count int, lead int, cut boolean, sides long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on."""
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | (x[step:] << np.uint64(8 * step))
    return _mixed(_mixed(x[:-8] * _ODD) + x[8:])


def runs_of(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows in the texts ``data[starts:stops]``.

    Returns for each run: text number, first window, number of windows, place
    of the anchor after the first window, hash of the anchor, hash of the run,
    and 32-bit hashes of the anchor with the ``HALF`` bytes left of it (upper
    half) and right of it (lower half), 0 where no window of the run has both.
    """
    grams = gram_hashes(data)
    best = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32, SPREAD - 64):
        best = np.minimum(best[:-step], best[step:])
    at = (best & PLACE).astype(np.int64)
    long = np.flatnonzero(stops - starts >= WINDOW)
    edge = np.zeros(len(at) + 1, np.int8)
    edge[starts[long]] += 1
    edge[stops[long] - WINDOW + 1] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    new[starts[long]] = True
    new &= inside
    first = np.flatnonzero(new)
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    text = long[np.searchsorted(starts[long], first, "right") - 1]
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(grams * _POWERS[: len(grams)], out=sums[1:])
    whole = (sums[last + SPREAD] - sums[first]) * _INVERSES[first]
    shape = ((last - first) * 128 + at[first] - first).astype(np.uint64)
    anchor = at[first]
    before, after = np.maximum(anchor - HALF, 0), np.minimum(anchor + HALF + 1, len(grams))
    left = _mixed((sums[anchor + 1] - sums[before]) * _INVERSES[before]) >> np.uint64(32) | np.uint64(1)
    right = _mixed((sums[after] - sums[anchor]) * _INVERSES[anchor]) >> np.uint64(32) | np.uint64(1)
    sides = np.where(anchor - first >= HALF, left << np.uint64(32), np.uint64(0)) | np.where(anchor - last <= HALF, right, np.uint64(0))
    return text, first, last - first + 1, anchor - first, grams[anchor], _mixed(whole + shape * _ODD), sides


def _pieces(ids: list[int], texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts side by side, about ``PIECE`` bytes at a time: (data, starts, stops, id, offset in the text)."""
    held, size = [], 0
    for i, text in zip(ids, texts):
        for start in range(0, max(1, len(text) - WINDOW + 1), PIECE):
            part = text[start : start + PIECE + WINDOW - 1]
            if held and size + len(part) > PIECE:
                yield _side_by_side(held)
                held, size = [], 0
            held.append((i, start, part))
            size += len(part)
    if size >= WINDOW:
        yield _side_by_side(held)


def _side_by_side(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    stops = np.cumsum([len(x[2]) for x in held])
    data = np.frombuffer(b"".join(x[2] for x in held) + bytes(WINDOW), np.uint8)
    return data, np.concatenate(([0], stops[:-1])), stops, np.array([x[0] for x in held]), np.array([x[1] for x in held])


def _table(columns: list[np.ndarray], names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [x.split()[0] for x in names.split(", ")])


def _merged(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping spans; they come sorted by document and start."""
    if not len(doc):
        return doc, start, stop
    base = np.cumsum(np.concatenate(([0], doc[1:] != doc[:-1])).astype(np.int64)) * (int(stop.max()) + 1)
    reach = np.maximum.accumulate(stop + base)
    new = np.flatnonzero(np.concatenate(([True], (start + base)[1:] > reach[:-1])))
    new = np.union1d(new, np.flatnonzero(np.concatenate(([False], doc[1:] != doc[:-1]))))
    return doc[new], start[new], (reach - base)[np.append(new[1:], len(doc)) - 1]


def anchor_runs(texts: DataFrame) -> DataFrame:
    """All runs of ``texts`` (doc_id, text as bytes). Of runs that a batch holds
    twice only the earliest goes on; the others are marked ``cut`` at once."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()), key=lambda r: r[0])
            found = []
            for data, starts, stops, ids, offsets in _pieces([r[0] for r in rows], [r[1] for r in rows]):
                text, first, count, lead, key, whole, sides = runs_of(data, starts, stops)
                found.append((key, whole, ids[text], first - starts[text] + offsets[text], count, lead, sides))
            if not found:
                continue
            key, whole, doc, first, count, lead, sides = (np.concatenate(x) for x in zip(*found))
            earliest = np.unique(_mixed(key) + whole, return_index=True)[1]
            again = np.ones(len(key), bool)
            again[earliest] = False
            keep = ~again
            yield _table([key[keep].view(np.int64), whole[keep].view(np.int64), doc[keep], first[keep], count[keep].astype(np.int32), lead[keep].astype(np.int32), again[keep], sides[keep].view(np.int64)], RUN)
            d, a, b = _merged(doc[again], first[again], (first + count + WINDOW - 1)[again])
            yield _table([d * 0 + np.arange(len(d)), d * 0, d, a, (b - a).astype(np.int32), np.zeros(len(d), np.int32), np.ones(len(d), bool), d * 0], RUN)

    return texts.mapInArrow(scanned, RUN)


def side_shared(key: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Which runs have the bytes beside their anchor in common with another.

    Equal windows agree on ``HALF`` bytes left or right of their anchor, so
    runs that share neither side with another run share no window either.
    """
    shared = np.zeros(len(key), bool)
    for side in (sides.view(np.uint64) >> np.uint64(32), sides.view(np.uint64) & np.uint64(0xFFFFFFFF)):
        _, at, n = np.unique(_mixed(key.view(np.uint64) + side * _ODD), return_inverse=True, return_counts=True)
        shared |= (n[at] > 1) & (side > 0)
    return shared


def settle_equal_runs(runs: DataFrame, apart: Column) -> DataFrame:
    """Mark every run that an equal one precedes.

    ``apart`` tells which anchors are so frequent that their runs are dealt out
    by whole run. Returns the cuts, and as open runs (``cut`` false) the first
    of each set of equal runs where an anchor has, or may have, different ones.
    """
    deal = F.when(apart | F.col("cut"), F.xxhash64("key", "whole")).otherwise(F.col("key"))
    dealt = runs.withColumn("deal", deal).withColumn("apart", apart).repartition("deal").sortWithinPartitions("deal", "key", "whole", "doc_id", "first")

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, ["deal"]):
            key, whole, doc, first, count, lead, cut, sides, _, hot = (c.to_numpy() for c in part.columns)
            new_key = np.concatenate(([True], key[1:] != key[:-1]))
            new = new_key | np.concatenate(([True], whole[1:] != whole[:-1]))
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            later = (doc != doc[start]) | (first != first[start])
            open_run = new & ~cut
            open_run[open_run] = hot[open_run] | side_shared(key[open_run], sides[open_run])
            length = np.where(cut, count, count + WINDOW - 1).astype(np.int32)
            gone = cut | later
            keep = open_run | gone
            yield _table([np.where(gone, 0, key)[keep], np.where(gone, 0, whole)[keep], doc[keep], first[keep], np.where(gone, length, count)[keep].astype(np.int32), lead[keep], gone[keep], np.where(gone, 0, sides)[keep]], RUN)

    return dealt.mapInArrow(settled, RUN)


def aligned_repeats(group: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Where aligned strings repeat an earlier one of their group.

    ``symbols`` has a row for each column and a column for each string, with
    256 where the string has no byte. Strings come sorted by group, then by
    age. Entry (c, i) of the result: the window from column c on of string i
    also occurs in an earlier string.
    """
    n = len(group)
    group = group.astype(np.uint16)
    head = np.concatenate(([True], group[1:] != group[:-1]))
    order, common = np.arange(n), np.zeros(n, np.uint8)
    repeats = np.zeros((SPREAD, n), bool)
    for column in range(COLUMNS - 1, -1, -1):
        symbol = symbols[column][order]
        by = np.argsort(symbol, kind="stable")
        by = by[np.argsort(group[by], kind="stable")]
        symbol = symbol[by]
        same = np.flatnonzero(~head[1:] & (symbol[1:] == symbol[:-1]) & (symbol[1:] < 256)) + 1
        low, high = by[same - 1] + 1, by[same]
        order, shared = order[by], np.zeros(n, np.uint8)
        if len(same):
            level = np.log2(high - low + 1).astype(np.int64)
            least = [common]
            for k in range(int(level.max())):
                least.append(np.minimum(least[-1], np.append(least[-1][1 << k :], np.zeros(1 << k, np.uint8))))
            flat = np.concatenate(least)
            shared[same] = np.minimum(np.minimum(flat[level * n + low], flat[level * n + high - (1 << level) + 1]) + 1, WINDOW)
        common = shared
        if column < SPREAD:
            edges = np.flatnonzero(common < WINDOW)
            oldest = np.repeat(np.minimum.reduceat(order, edges), np.diff(np.append(edges, n)))
            repeats[column][order] = order != oldest
    return repeats


def align_open_runs(contexts: DataFrame) -> DataFrame:
    """Cuts within runs that share an anchor; ``contexts`` has their bytes."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_groups(batches, ["key"]):
            key = whole["key"].to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
            at = 0
            while at < len(edges) - 1:  # CROWD strings at a time, never part of a group
                stop = max(at + 1, int(np.searchsorted(edges, edges[at] + CROWD, "right")) - 1)
                part = whole.slice(edges[at], edges[stop] - edges[at])
                group = np.repeat(np.arange(stop - at), np.diff(edges[at : stop + 1]))
                at = stop
                doc, first, lead = (part[c].to_numpy() for c in ("doc_id", "first", "lead"))
                texts = part["bytes"].to_pylist()
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                row = np.repeat(np.arange(len(texts)), sizes)
                column = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + (SPREAD - 1 - lead)[row]
                symbols = np.full((COLUMNS, len(texts)), 256, np.uint16)
                symbols[column, row] = np.frombuffer(b"".join(texts), np.uint8)
                row, column = np.nonzero(aligned_repeats(group, symbols).T)
                start = first[row] + column - (SPREAD - 1 - lead[row])
                new = np.concatenate(([True], (row[1:] != row[:-1]) | (column[1:] > column[:-1] + 1)))[: len(row)]
                new = np.flatnonzero(new)
                last = np.append(new[1:], len(row))[: len(new)] - 1
                yield _table([doc[row[new]], start[new], start[last] + WINDOW], SPAN)

    dealt = contexts.repartition("key").sortWithinPartitions("key", "doc_id", "first")
    return dealt.mapInArrow(aligned, SPAN)


def shared_sides(runs: DataFrame) -> DataFrame:
    """Each run once for every side of its anchor that other runs share.

    ``key`` now stands for the anchor with that side; ``crowded`` tells whether
    more than ``CROWD`` runs have it.
    """
    left, right = F.shiftrightunsigned("sides", 32), -F.col("sides").bitwiseAND(0xFFFFFFFF)
    sides = runs.withColumn("side", F.explode(F.array(left, right))).where("side != 0")
    common = sides.groupBy("key", "side").agg(F.count("*").alias("runs")).where("runs > 1")
    found = sides.join(stored(common, "shared-sides"), ["key", "side"])
    return found.select(F.xxhash64("key", "side").alias("key"), "doc_id", "first", "count", "lead", (F.col("runs") > CROWD).alias("crowded"))


SPAN = "doc_id long, start long, stop long"
CONTEXT = "key long, doc_id long, first long, lead int, crowded boolean, bytes binary"


def open_contexts(texts: DataFrame, open_runs: DataFrame) -> DataFrame:
    """The bytes of each open run, fetched from its text."""
    wanted = open_runs.groupBy("doc_id").agg(F.collect_list(F.struct("key", "first", "count", "lead", "crowded")).alias("runs"))

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, runs = batch["text"].to_pylist(), batch["runs"]
            row = np.repeat(np.arange(len(text)), runs.value_lengths().to_numpy())
            key, first, count, lead, crowded = (x.to_numpy(zero_copy_only=False) for x in runs.flatten().flatten())
            doc = batch["doc_id"].to_numpy()[row]
            found = [text[i][a:b] for i, a, b in zip(row.tolist(), first.tolist(), (first + count + WINDOW - 1).tolist())]
            whole = np.fromiter(map(len, found), np.int64, len(found)) == count + WINDOW - 1  # false only for another text under the same id
            yield _table([key, doc, first, lead, crowded, pa.array(found, pa.binary())], CONTEXT).filter(pa.array(whole))

    return texts.join(wanted, "doc_id").select("doc_id", "text", "runs").mapInArrow(fetched, CONTEXT)


def crowded_steps(contexts: DataFrame) -> DataFrame:
    """The windows of runs at crowded anchors, up to ``STEP`` neighbours a row.

    Steps are counted from the anchor, so equal windows lie in equal steps.
    ``key`` hashes the bytes that all windows of a step have in common,
    ``whole`` all of their bytes; ``lead`` is the step's place in the run.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes = [], []
            for doc, first, lead, data in zip(*(batch[c].to_pylist() for c in ("doc_id", "first", "lead", "bytes"))):
                windows, at = len(data) - WINDOW + 1, 0
                while at < windows:
                    grid = (at - lead + SPREAD - 1) // STEP * STEP - SPREAD + 1 + lead
                    stop = min(grid + STEP, windows)
                    hashes.append(_hash(data[grid + STEP - 1 : grid + WINDOW]) + _hash(bytes([at - grid]) + data[at : stop + WINDOW - 1]))
                    rows.append((doc, first + at, stop - at, at))
                    at = stop
            if rows:
                yield _hashed_runs(hashes, *(np.array(c) for c in zip(*rows)))

    return contexts.mapInArrow(split, RUN)


def crowded_windows(contexts: DataFrame) -> DataFrame:
    """Each window of ``contexts`` as a run of its own."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(d, f + i, b[i : i + WINDOW]) for d, f, b in zip(*(batch[c].to_pylist() for c in ("doc_id", "first", "bytes"))) for i in range(len(b) - WINDOW + 1)]
            if found:
                doc, first, data = zip(*found)
                yield _hashed_runs([hashlib.blake2b(x, digest_size=16).digest() for x in data], np.array(doc), np.array(first), np.ones(len(doc)), np.zeros(len(doc)))

    return contexts.mapInArrow(split, RUN)


def _hash(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=8).digest()


def _hashed_runs(hashes: list[bytes], doc: np.ndarray, first: np.ndarray, count: np.ndarray, lead: np.ndarray) -> pa.RecordBatch:
    key, whole = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
    return _table([key.copy(), whole.copy(), doc, first, count.astype(np.int32), lead.astype(np.int32), np.zeros(len(doc), bool), np.zeros(len(doc), np.int64)], RUN)


def crowded_cuts(contexts: DataFrame) -> DataFrame:
    """Cuts within runs at crowded anchors, as runs marked ``cut``."""
    steps = stored(settle_equal_runs(crowded_steps(contexts), F.lit(True)), "crowded-steps")
    left = steps.where("not cut")
    common = left.groupBy("key").count().where("count > 1").select("key")
    unsettled = left.join(common, "key", "left_semi").select("doc_id", (F.col("first") - F.col("lead")).alias("first"), F.col("lead").alias("at"), "count")
    parts = contexts.join(unsettled, ["doc_id", "first"]).select("key", "doc_id", (F.col("first") + F.col("at")).alias("first"), "lead", "crowded", F.expr(f"substring(bytes, at + 1, count + {WINDOW - 1})").alias("bytes"))
    return steps.where("cut").union(settle_equal_runs(crowded_windows(parts), F.lit(True)).where("cut"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (doc_id, start, stop) of bytes to remove; they may overlap."""
    texts = docs.where("doc_id is not null").select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    rows = max(texts.count(), 1)
    some = anchor_runs(texts.where(F.rand(7) < SAMPLED_DOCS / rows).where(F.lit(rows > 0)))
    frequent = [r.key for r in some.where("not cut").groupBy("key").count().where(F.col("count") >= FREQUENT).orderBy(F.desc("count")).limit(10_000).collect()]
    apart = F.col("key").isin(frequent) if frequent else F.lit(False)
    settled = stored(settle_equal_runs(anchor_runs(texts), apart), "equal-runs")
    open_runs = stored(shared_sides(settled.where("not cut")), "shared-runs")
    contexts = stored(open_contexts(texts, open_runs), "open-runs")
    cuts = settled.where("cut").union(crowded_cuts(contexts.where("crowded")))
    spans = cuts.select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("count")).alias("stop"))
    return spans.union(align_open_runs(contexts.where("not crowded")))


def with_spans(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with their spans to remove as an array column ``name``."""
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias(name))
    return docs.join(stored(spans, "repeated-spans"), "doc_id", "left").select(*own_columns(docs), name)


def joined_spans(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """Maximal runs of covered bytes."""
    out: list[list[int]] = []
    for start, stop in sorted((s["start"], min(s["stop"], size)) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        elif start < stop:
            out.append([start, stop])
    return [tuple(x) for x in out]


def without(text: bytes, cuts: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for cut in cuts for x in cut), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeat_report(docs: DataFrame) -> DataFrame:
    """How much of each document goes, and the digest of what is left."""
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                cuts = joined_spans(spans, len(text))
                rows.append((len(text), sum(b - a for a, b in cuts), len(cuts), hashlib.sha256(without(text, cuts)).hexdigest()))
            size, removed, n, digest = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(n, pa.int64()), pa.array(digest, pa.string())], [x.split()[0] for x in schema.split(", ")])

    found = with_spans(docs.select("doc_id", "text"), "spans")
    return found.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"), "spans").mapInArrow(reported, schema)


def kept_text(text: Column, spans: Column) -> Column:
    """The text without its repeated bytes; a character goes only as a whole."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            inner = []
            for a, b in joined_spans(found, len(text or b"")):
                while a < b and text[a] & 0xC0 == 0x80:
                    a += 1
                while b < len(text) and b > a and text[b] & 0xC0 == 0x80:
                    b -= 1
                inner.append((a, b))
            out.append(None if text is None else without(text, inner).decode())
        return pa.array(out, pa.string())

    return F.arrow_udf(cut, "string").asNondeterministic()(F.encode(text, "UTF-8"), spans)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated strings removed from ``text`` and ``n_chars``
    counted anew. A document that only repeats others stays, with empty text."""
    name = free_name(docs, "spans")
    found = with_spans(docs, name).withColumn("text", kept_text(F.col("text"), F.col(name)))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*own_columns(docs))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the repeated strings of the whole ``documents`` table."""
    return repeat_report(documents(spark, tables_dir))
