"""Fingerprints that bring edit distance down to differing bits.

Every text is copied letter by letter onto a longer string: at each step a
random bit, shared by all texts and chosen by step and letter, says whether to
move on to the next letter or to write the same one again. Two texts that differ
by a few insertions or deletions walk apart and, within some steps, together
again, so the strings differ in few places. Each text is walked in one go, so
all that follows an edit can meet again, however long the text.

The fingerprint samples ``BITS`` places of that string. Each bit has a random
sequence of places, of which it takes the last that lies within the string; so
texts of similar length are sampled at the same places, and long texts all over.
``near_texts`` finds similar texts: fingerprints that agree on one of ``BANDS``
groups of sampled bits are candidates, which the share of all equal bits then
verifies.

Null and empty texts have an all-zero fingerprint; equal texts have equal ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import portions
from .storage import stored

BITS = 256
BANDS = 16
LETTERS = 256  # classes that code points are hashed to
_END = LETTERS  # written after the last letter
_STEPS = 8192  # after which the random moves recur

_random = np.random.default_rng(20)
_MOVES = _random.random((LETTERS, _STEPS)) < 0.5


def _next_steps() -> list[list[int]]:
    """For each letter and step the step after the first move from there on, both
    counted anew every ``_STEPS``. Rows share their numbers, which keeps them small."""
    steps = np.arange(1, 2 * _STEPS + 1)
    after = np.minimum.accumulate(np.where(np.tile(_MOVES, 2), steps, 2 * _STEPS)[:, ::-1], axis=1)[:, ::-1]
    return np.arange(_STEPS).astype(object)[after[:, :_STEPS] % _STEPS].tolist()


_NEXT = _next_steps()
_BIT = _random.random((BITS, LETTERS + 1)) < 0.5


def _sampled_places() -> np.ndarray:
    """For each bit an increasing sequence of places, each uniform below the next."""
    places = [np.zeros(BITS)]
    while places[-1].min() < 2.0**40:
        places.append(np.floor(np.minimum(places[-1] + 1, 2.0**41) / (1 - _random.random(BITS))))
    return np.minimum(np.array(places), 2.0**42).astype(np.int64).T.copy()


_PLACES = _sampled_places()


def walk(letters: bytes) -> np.ndarray:
    """The step at which each letter is first written, and the one after the last."""
    at = 0
    steps = np.array([0, *[at := row[at] for row in map(_NEXT.__getitem__, letters)]])
    steps[1:] = np.cumsum(np.diff(steps) % _STEPS)
    return steps


def fingerprints(texts: list[str]) -> np.ndarray:
    """``BITS`` bits for each text, as rows of 64-bit numbers."""
    bits, each = np.zeros((len(texts), BITS), bool), np.arange(BITS)
    for i, text in enumerate(texts):
        if text:
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            letters = (points * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.uint8)
            place = _PLACES[each, (_PLACES < 2 * len(letters)).sum(1) - 1]
            letter = np.searchsorted(walk(letters.tobytes()), place, "right") - 1  # the last that starts by then
            written = np.where(letter < len(letters), letters[np.minimum(letter, len(letters) - 1)], _END)
            bits[i] = _BIT[each, written]
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of each text as an array of longs."""

    def printed(texts: pa.Array) -> pa.Array:
        parts = [fingerprints([t or "" for t in part.to_pylist()]) for part in portions(texts)]
        rows = np.concatenate([np.zeros((0, BITS // 64), np.uint64), *parts])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.view(np.int64).ravel()))

    return F.arrow_udf(printed, "array<long>").asNondeterministic()(text)


def as_text(print_: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(print_[i]), 16, "0") for i in range(BITS // 64)]))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, 0 where no more bits agree than by chance."""
    apart = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, BITS // 64)), F.bit_count(a[0].bitwiseXOR(b[0])))
    return F.greatest(F.lit(0.0), 1 - 2 * apart / float(BITS))


def bands(print_: Column) -> Column:
    """The groups of sampled bits, each with its number."""
    width = BITS // BANDS
    part = lambda i: F.shiftrightunsigned(print_[i * width // 64], i * width % 64).bitwiseAND(F.lit((1 << width) - 1))
    return F.array(*[F.struct(F.lit(i).alias("band"), part(i).alias("bits")) for i in range(BANDS)])


def near_texts(queries: DataFrame, texts: DataFrame, least: float = 0.8) -> DataFrame:
    """Texts whose fingerprint is like a query's: (query, match, likeness).

    Both tables have columns ``id`` and ``print``. Matches are between distinct
    fingerprints, each named by its smallest id, so copies are not paired up.
    """
    distinct = lambda df, name: df.groupBy("print").agg(F.min("id").alias(name)).select(name, F.col("print").alias(f"{name}_print"), F.explode(bands(F.col("print"))).alias("b")).select(name, f"{name}_print", "b.*")
    found = distinct(queries, "query").join(distinct(texts, "match"), ["band", "bits"])
    close = likeness(F.col("query_print"), F.col("match_print"))
    return found.select("query", "match", close.alias("likeness")).where(F.col("likeness") >= least).distinct()


def edit_report(rows: DataFrame) -> DataFrame:
    """Fingerprint each document (doc_id, next_id, text) and its ``edited`` text,
    and compare the document with that text and with the document ``next_id``."""
    prints = stored(rows.select(
        "doc_id", "next_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprint_of(F.col("text")).alias("print"), fingerprint_of(F.col("edited")).alias("edited_print"),
    ), "edit-prints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("print").alias("next_print"))
    own, edited = F.col("print"), F.col("edited_print")
    return prints.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"), as_text(edited).alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"), likeness(own, F.col("next_print")).alias("near_next"),
        F.arrays_overlap(bands(own), bands(edited)).alias("edited_is_candidate"),
    )
