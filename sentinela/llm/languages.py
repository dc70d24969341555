"""The language of texts, from averaged embeddings of hashed subwords.

Every word, with a space on either side, gives its strings of one to ``LONGEST``
bytes. A string is hashed to one of ``BUCKETS`` embeddings. A text is the average
of the embeddings of all its strings, and a linear softmax over that average
gives each language's probability. ``NEUTRAL`` strings that speak for no language
are averaged in, so very short texts are judged with less certainty. Embeddings and softmax are learnt together by
stochastic gradient descent, from about ``SAMPLE`` whole texts of each language.

A part of the labelled texts is kept from the learning to calibrate it: the
softmax is made as sure as it is right there, and texts whose score lies below
``sure_from``, the lowest score from which on ``PRECISION`` of those texts were
recognised, are marked as not ``sure``. Callers that want to can reject them.

To score all documents only the product of embeddings and softmax is needed: a
few numbers for each bucket, summed once for each distinct word of a portion of
texts. Every text is read whole.

Null texts, and texts without a letter, are ``und`` with score 0, and so is every
text if no labelled text exists. Equal texts get equal answers. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import portions
from .storage import documents, stored
from .toxicity import fold
from .words import Words, byte_kinds, split_words

SAMPLE = 600
BUCKETS = 1 << 16
SIZE = 16
LONGEST = 4
NEUTRAL = 20
EPOCHS = 5
RATE = 0.2
PRECISION = 0.99
UNKNOWN = "und"
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
KINDS = byte_kinds(NO_LETTERS)


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each string of each word: the word's number and the string's bucket."""
    spelled = words.to_pylist()
    size = np.fromiter(map(len, spelled), np.int64, len(spelled)) + 2
    flat = np.frombuffer(b"".join(b" %b " % w for w in spelled), np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(spelled)), size)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    code, found = np.zeros(len(flat), np.uint64), []
    for n in range(LONGEST):
        code = (code << np.uint64(8)) | flat if n == 0 else code | (np.roll(flat, n) << np.uint64(8 * n))
        whole = place >= n
        mixed = (code[whole] + np.uint64(n + 1 << 40)) * np.uint64(0x9E3779B97F4A7C15)
        found.append((word[whole], (mixed >> np.uint64(48)).astype(np.int64) % BUCKETS))
    return np.concatenate([w for w, _ in found]), np.concatenate([b for _, b in found])


def text_strings(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of each text with their share of its strings."""
    for part in portions(texts, 1 << 20):
        words = split_words(part, KINDS)
        word, bucket = subwords(words.spellings)
        order = np.argsort(word, kind="stable")
        bucket, ends = bucket[order], np.searchsorted(word[order], np.arange(len(words.spellings) + 1))
        rows = np.searchsorted(words.row, np.arange(len(part) + 1))
        for a, b in zip(rows, rows[1:]):
            code, times = np.unique(words.code[a:b], return_counts=True)
            counts = np.zeros(BUCKETS, np.float32)
            for c, n in zip(code, times):
                np.add.at(counts, bucket[ends[c] : ends[c + 1]], n)
            used = np.flatnonzero(counts)
            yield used, counts[used] / (counts.sum() + NEUTRAL)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # what each bucket adds to each language
    bias: np.ndarray
    sure_from: float = 1.0

    def evidence(self, words: Words, texts: int) -> np.ndarray:
        """Each text's evidence for each language: the average over its strings."""
        word, bucket = subwords(words.spellings)
        strings = np.bincount(word, minlength=len(words.spellings))
        total = np.bincount(words.row, strings[words.code], texts) + NEUTRAL
        each = [np.bincount(words.row, np.bincount(word, w[bucket], len(strings))[words.code], texts) / total for w in self.weights.T]
        return np.column_stack(each) + self.bias

    def predictions(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, by number, and its probability."""
        parts = [softmax(self.evidence(split_words(part, KINDS), len(part))) for part in portions(texts)]
        chances = np.concatenate([np.zeros((0, len(self.languages))), *parts])
        return chances.argmax(1), chances.max(1)


def softmax(evidence: np.ndarray) -> np.ndarray:
    grown = np.exp(evidence - evidence.max(-1, keepdims=True))
    return grown / grown.sum(-1, keepdims=True)


def learn(texts: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, languages: list[str]) -> Model:
    """Stochastic gradient descent, one text at a time, at a falling rate. A step
    moves the text's average as far whether it has few strings or many."""
    rng = np.random.default_rng(1)
    embeddings = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    outward, bias = np.zeros((SIZE, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(EPOCHS)])
    for done, i in enumerate(order):
        bucket, share = texts[i]
        rate = RATE * (1 - done / len(order))
        if not len(bucket):
            continue
        average = share @ embeddings[bucket]
        slope = softmax(average @ outward + bias)
        slope[label[i]] -= 1
        inward = outward @ slope
        outward -= rate * np.outer(average, slope)
        bias -= 0.1 * rate * slope
        embeddings[bucket] -= rate * np.outer(share / (share @ share), inward)
    return Model(languages, embeddings @ outward, bias)


def calibrate(model: Model, texts: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray) -> None:
    """Scale the evidence to be as sure as it is right on ``texts``, and set
    ``sure_from``. One label in a hundred is taken as wrong, so that few texts
    without a mistake don't make the model certain."""
    if not texts:
        return
    evidence = np.array([share @ model.weights[bucket] for bucket, share in texts]) + model.bias

    def loss(scale: float) -> float:
        log = np.log(softmax(scale * evidence) + 1e-12)
        return -(0.99 * log[np.arange(len(label)), label] + 0.01 * log.mean(1)).mean()

    scale = min(2.0 ** np.arange(-4, 6.5, 0.5), key=loss)
    model.weights, model.bias = model.weights * np.float32(scale), model.bias * np.float32(scale)
    chances = softmax(scale * evidence)
    order = np.argsort(-chances.max(1), kind="stable")
    right = np.cumsum(chances.argmax(1)[order] == label[order]) / np.arange(1, len(label) + 1)
    good = np.flatnonzero(right >= PRECISION)
    model.sure_from = float(chances.max(1)[order[good[-1]]]) if len(good) else 1.0


def train(docs: DataFrame, sample: int = SAMPLE) -> Model | None:
    """A model from about ``sample`` texts of each language outside fold 0; fold 1 calibrates it."""
    usable = docs.where(F.col("lang").isNotNull() & (fold(F.col("doc_id")) != 0))
    sizes = usable.groupBy("lang").count()
    chance = F.lit(sample * 1_000_000) / F.col("count")
    chosen = usable.where(F.col("text").rlike(r"\p{L}")).join(sizes, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chance)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bucket, share = zip(*text_strings(batch["text"]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], batch["fold"], pa.array(bucket, pa.list_(pa.int64())), pa.array(share, pa.list_(pa.float32()))], ["doc_id", "lang", "fold", "bucket", "share"])

    rows = chosen.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", fold(F.col("doc_id")).cast("int").alias("fold"), "text")
    found = stored(rows.mapInArrow(strings, "doc_id long, lang string, fold int, bucket array<long>, share array<float>"), "labelled-texts").orderBy("doc_id").toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    if not languages:
        return None
    label = np.array([languages.index(x) for x in found["lang"].to_pylist()])
    texts = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(found["bucket"], found["share"])]
    kept = found["fold"].to_numpy() == 1
    part = lambda which: ([texts[i] for i in np.flatnonzero(which)], label[which])
    model = learn(*part(~kept), languages)
    calibrate(model, *part(kept))
    return model


def identified(docs: DataFrame, model: Model | None, *keep: str) -> DataFrame:
    """The columns ``keep`` with each text's language, score, and whether that is ``sure``."""
    if model is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("sure"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(texts: pa.Array) -> pa.Array:
        number, score = shared.value.predictions(texts)
        return pa.StructArray.from_arrays([pa.array(shared.value.languages, pa.string()).take(pa.array(number)), pa.array(score)], ["lang_pred", "score"])

    found = docs.select(*keep, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable"), F.arrow_udf(predicted, "lang_pred string, score double").asNondeterministic()("text").alias("found"))
    answer = lambda name, other: F.when(F.col("readable"), F.col(f"found.{name}")).otherwise(F.lit(other)).alias(name)
    return found.select(*keep, answer("lang_pred", UNKNOWN), answer("score", 0.0)).withColumn("sure", F.col("score") >= model.sure_from)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of the ``documents`` table, learnt from its labelled part."""
    docs = documents(spark, tables_dir)
    found = identified(docs, train(docs), "doc_id")
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score", "sure")
