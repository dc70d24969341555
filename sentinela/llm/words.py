"""Words of many texts at once, as numbers into a list of distinct spellings."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LETTER, SPACE, BREAK = range(3)


def byte_kinds(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte value does: belong to a word, part words, or also end a piece of text."""
    kinds = np.full(256, LETTER, np.uint8)
    kinds[list(spaces)], kinds[list(breaks)] = SPACE, BREAK
    return kinds


LOWER = np.frombuffer(bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()), np.uint8)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary or string array, and where each text starts and the last one ends."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, (ends - ends[0]).astype(np.int64)


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary array whose i-th value is ``data[ends[i]:ends[i + 1]]``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


@dataclass
class Words:
    """``code`` is each word's place in ``spellings``, ``row`` its text;
    ``follows`` tells whether the word before it is in the same piece."""

    code: np.ndarray
    row: np.ndarray
    follows: np.ndarray
    spellings: pa.Array


def split_words(texts: pa.Array, kinds: np.ndarray) -> Words:
    """The words of ``texts``, A to Z in lower case. Null texts have none."""
    data, ends = text_bytes(texts)
    kind = kinds[data]
    inside = kind == LETTER
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < len(data)]
    first[borders] = inside[borders]
    start = np.flatnonzero(first)
    row = np.searchsorted(ends, start, "right") - 1
    size = np.add.reduceat(inside, start, dtype=np.int64) if len(start) else np.zeros(0, np.int64)
    spelled = binary_array(LOWER[data[inside]], np.concatenate(([0], np.cumsum(size)))).dictionary_encode()
    broken = np.cumsum(kind == BREAK, dtype=np.int32)[start]
    follows = np.zeros(len(start), bool)
    follows[1:] = (row[1:] == row[:-1]) & (broken[1:] == broken[:-1])
    return Words(spelled.indices.to_numpy().astype(np.int64), row, follows, spelled.dictionary)
