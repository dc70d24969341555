"""Packing tokenized documents into training sequences by best-two-fit.

A document's token ids end with a separator id. Documents longer than a
sequence are cut into full pieces, with the shorter piece first; nothing else
is cut. Each sequence is filled greedily with the longest pieces that fit; then
its smallest piece gives way to two unpacked ones if together they fit the gap
more tightly.

Packing only needs to know how many pieces of each length there are. So the
counts (one for each length up to the sequence size) are packed on the driver,
equal fillings at once, and every piece then looks up its place by its length
and its rank among the pieces of that length. Ranks are counted in random parts
of each length, so that a very common length is spread over tasks.

Names of special tokens in a text are read as the tokenizer reads them by default.
Null and empty texts are one separator. Equal texts get places of their own.
An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import portions
from .storage import documents, stored
from .words import binary_array, text_bytes

SEQUENCE = 2048
SEPARATOR = 0
CACHED_WORDS = 500_000
SHORT = 64  # letters; only shorter parts of texts are kept encoded
PORTION = 4 << 20
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
WORD_BYTES = np.isin(np.arange(256), list(string.ascii_letters.encode() + string.digits.encode()))
MARKS = np.isin(np.arange(256), list(string.punctuation.replace("'", "").encode()))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The characters by which byte-level vocabularies write bytes: printable
    ones stand for themselves, the others are numbered from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def safe_cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens: before a space or
    around a line end that stands between two other characters (not where these
    may be white space beyond ASCII), and between a word and a mark other than
    an apostrophe."""
    space = (data == 32) | (data - np.uint8(9) < 5) | (data - np.uint8(28) < 4)
    wide = (data == 0xC2) | (data - np.uint8(0xE1) < 3)  # first byte of any other white space
    alone = (data == 32) | (data == 10)
    alone[1:] &= ~space[:-1]
    alone[2:] &= data[:-2] != 0xC2
    alone[3:] &= ~wide[:-3]
    alone[:-1] &= ~(space | wide)[1:]
    filled = ends[1:][ends[1:] > ends[:-1]]
    alone[filled - 1] = False
    alone[ends[:-1][ends[:-1] < len(data)]] = False
    cuts = alone.copy()
    cuts[1:] |= (alone & (data == 10))[:-1] | (WORD_BYTES[data[:-1]] & MARKS[data[1:]])
    return cuts


class WordEncoder:
    """Token ids of whole texts, each distinct part of which is encoded once."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.letters = byte_letters()

    def encode(self, texts: pa.Array, last: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``last``, and where each text's begin."""
        data, ends = text_bytes(texts)
        cuts = safe_cuts(data, ends)
        for name in self.names:  # may hold white space, and may stand anywhere
            for i in np.flatnonzero(pc.fill_null(pc.match_substring(texts, name), False).to_numpy(zero_copy_only=False)):
                cuts[ends[i] : ends[i + 1]] = False
        cuts[ends[:-1][ends[:-1] < len(data)]] = True
        starts = np.flatnonzero(cuts)
        parts = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        ids = [*self.looked_up(parts.dictionary.cast(pa.string()).to_pylist()), np.array([last], "<u4").tobytes()]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        code = np.insert(parts.indices.to_numpy(), np.searchsorted(starts, ends[1:]), len(ids) - 1)
        length = size[code]
        begin, stop = (np.cumsum(size) - size)[code], np.cumsum(length)
        flat = np.frombuffer(b"".join(ids), "<u4")[np.repeat(begin - stop + length, length) + np.arange(stop[-1] if len(stop) else 0)]
        return flat, np.concatenate(([0], stop[code == len(ids) - 1]))

    def looked_up(self, parts: list[str]) -> list[bytes]:
        """The ids of each part as little-endian 32-bit numbers."""
        new = [p for p in parts if p not in self.known]
        found = dict(self.encoded(new))
        ids = [found[p] if p in found else self.known[p] for p in parts]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {}
        self.known.update((p, i) for p, i in found.items() if len(p) <= SHORT)
        return ids

    def encoded(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Single Latin words go straight to the vocabulary's merges, all else through the whole tokenizer."""
        words = [p for p in parts if LATIN_WORD.fullmatch(p)]
        written = "\n".join(words).encode().decode("latin-1").translate({**self.letters, 10: "\n"}).split("\n") if words else []
        merged = self.tokenizer.model.tokenize
        for p, text in zip(words, written, strict=True):
            yield p, np.array([token.id for token in merged(text)], "<u4").tobytes()
        for p in set(parts).difference(words):
            yield p, np.array(self.ids(p), "<u4").tobytes()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, so that tasks share the words."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: place in it, length, checksum and, if asked for, token ids."""
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            at = 0
            for texts in portions(batch["text"], PORTION):
                ids, begins = encoder.encode(texts, SEPARATOR)
                total = np.diff(begins)
                pieces = -(-total // size)
                row = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (total - 1) % size + 1  # only the first piece may be shorter
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * size)
                length = np.where(piece == 0, first[row], size)
                ends = np.append(begins[row] + start, begins[-1])
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
                columns = [batch["doc_id"].slice(at, len(texts)).take(pa.array(row)).cast(pa.int64()), pa.array(piece, pa.int32()), pa.array(start), pa.array(length, pa.int32()), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view("<i4"))))
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in schema.split(", ")])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pair_for_gap(lengths: np.ndarray, left: np.ndarray, gap: int) -> tuple[int, int]:
    """The two lengths in stock with the largest sum up to ``gap``; (0, 0) if none fit."""
    partner = np.searchsorted(lengths, gap - lengths, "right") - 1
    alone = (partner >= 0) & (lengths[partner] == lengths) & (left[lengths] < 2)
    partner = np.where(alone, partner - 1, partner)
    total = np.where(partner >= 0, lengths + lengths[partner], 0)
    if not len(total) or not total.max():
        return 0, 0
    i = int(total.argmax())
    return int(lengths[i]), int(lengths[partner[i]])


def best_two_fit(counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1``.

    Returns (length, first rank, pieces in each sequence, first sequence,
    offset): from the first rank on, so many pieces at a time go into each
    sequence from the first sequence on.
    """
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    given, sequence, places = np.zeros(size + 1, np.int64), 0, []
    while left.any():
        use: dict[int, int] = {}
        gap, top = size, size
        while gap and top:
            fits = np.flatnonzero(left[1 : min(gap, top) + 1])
            if not len(fits):
                break
            top = int(fits[-1]) + 1
            use[top] = int(min(gap // top, left[top]))
            gap -= use[top] * top
            top -= 1
        smallest = min(use)
        if gap:
            for n, k in use.items():
                left[n] -= k
            a, b = pair_for_gap(np.flatnonzero(left[: gap + smallest + 1]), left, gap + smallest)
            for n, k in use.items():
                left[n] += k
            if a + b > smallest:
                use[smallest] -= 1
                use[a] = use.get(a, 0) + 1
                use[b] = use.get(b, 0) + 1
        use = {n: k for n, k in use.items() if k}
        times, offset = min(int(left[n]) // k for n, k in use.items()), 0
        for n, k in use.items():
            places.append((n, int(given[n]), k, sequence, offset))
            given[n] += k * times
            left[n] -= k * times
            offset += n * k
        sequence += times
    return places


def ranked(pieces: DataFrame, rows: int) -> DataFrame:
    """``pieces`` with their rank (from 0) among those of equal length."""
    parts = 64 + rows // 50_000
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start")
    return dealt.withColumn("own", F.row_number().over(own) - 1).join(offsets, ["length", "part"]).withColumn("rank", F.col("own") + F.col("before")).drop("part", "own", "before")


def placed(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with the sequence and the offset in it that each one gets."""
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = np.array(sorted(best_two_fit(counts)), np.int64).reshape(-1, 5)
    order = (places[:, 0] << 48) + places[:, 1]

    def look_up(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy().astype(np.int64), rank.to_numpy()
        _, first, each, sequence, offset = places[np.searchsorted(order, (length << 48) + rank, "right") - 1].T
        row = rank - first
        return pa.StructArray.from_arrays([pa.array(sequence + row // each), pa.array(offset + row % each * length)], ["sequence_id", "offset"])

    place = F.arrow_udf(look_up, "sequence_id long, offset long").asNondeterministic()(F.col("length"), F.col("rank"))
    return ranked(pieces, int(counts.sum())).withColumn("place", place).select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_sequences(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """The sequences themselves: token ids, and the documents in them in order."""
    pieces = stored(token_pieces(docs, tokenizer, size, with_ids=True).withColumn("number", F.monotonically_increasing_id()), "token-pieces")
    places = placed(pieces.drop("ids"), size).select("number", "sequence_id", "offset")
    parts = pieces.select("number", "doc_id", "ids").join(places, "number").select("sequence_id", F.struct("offset", "doc_id", "ids").alias("part"))
    rows = parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return rows.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("input_ids"))


def packed_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` table goes."""
    return placed(stored(token_pieces(documents(spark, tables_dir), tokenizer_file()), "token-pieces"))
