"""Toxicity scores from two class-conditional Kneser-Ney models.

The models spell words letter by letter: one as toxic texts do, one as ordinary
texts do. Each letter's probability comes from counts of the ``ORDER`` bytes up
to it, less a discount, and backs off to ever shorter endings. Only the longest
endings are counted by class, in labelled texts. All shorter ones are shared by
both models and taken from the words of every text; they count by how many
different bytes stand before them, not by how often they occur. So a rare spelling
gets nearly the same probability from both models and decides nothing alone,
while new forms of known toxic expressions are still recognised.

A word's evidence is its log-likelihood as toxic less that as ordinary. A text
is judged by the log of the mean likelihood ratio of its words, which does not
grow with its length, and by its worst stretch of ``STRETCH`` words. Logistic
regression, fitted to labelled texts that the counts have not seen, turns the
two into a probability.

Labelled rows are a bounded sample (``LABELLED`` of each class); all their words
count. A letter is evidence only where labelled texts have it after the same
bytes, so unknown words decide nothing. Only shorter endings that can follow
there are gathered, and one number for each longest ending is broadcast. Every
text is scored whole. Null and empty texts have no evidence and get the score that
the regression gives to none. Equal texts get equal scores; repeated rows of one
document count as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import portions
from .storage import documents, stored
from .words import byte_kinds, split_words

LABELLED = 8_000
ORDER = 8  # bytes, which fit one 64-bit number
DISCOUNT = 2.0  # of texts in which a longest ending occurs
SHARED_DISCOUNT = 0.75  # of bytes before a shorter one
STRETCH = 6
FOLDS = 5
CACHED_WORDS = 300_000
_MARKS = b"!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~0123456789"
_PLAIN = bytes.maketrans(_MARKS, b" " * len(_MARKS))
KINDS = byte_kinds(_MARKS + b" \t\n\r\x0b\x0c")


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words without punctuation and digits."""
    return text.lower().translate(_PLAIN).split()


def endings(words: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each letter (and the end) of each word: the word's number, and the
    last 1 to ``ORDER`` bytes up to it as numbers. A space precedes each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    flat = np.frombuffer(b"".join(w + b" " for w in words), np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    codes, code = [], np.zeros(len(flat), np.uint64)
    for back in range(ORDER):
        byte = np.where(place >= back, np.roll(flat, back), np.where(place == back - 1, 32, 0)).astype(np.uint64)
        code = code | (byte << np.uint64(8 * back))
        codes.append(code)
    return word, codes


def _find(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Where ``codes`` are in the sorted ``table``; its length for unknown ones."""
    at = np.searchsorted(table, codes)
    return np.where(table[np.minimum(at, len(table) - 1)] == codes, at, len(table)) if len(table) else at


@dataclass
class Counts:
    """Discounted probabilities of endings, and what their beginnings leave to shorter ones."""

    grams: np.ndarray
    share: np.ndarray
    begins: np.ndarray
    leave: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, weight: np.ndarray, discount: float) -> Counts:
        grams, which = np.unique(codes, return_inverse=True)
        begins, begin = np.unique(grams >> np.uint64(8), return_inverse=True)
        n = np.bincount(which, weight, len(grams))
        total = np.maximum(np.bincount(begin, n, len(begins)), 1e-9)
        left = np.bincount(begin, np.minimum(n, discount), len(begins))
        leave = np.where(total > 1e-9, left / total, 1.0)
        return cls(grams, np.append(np.maximum(n - discount, 0) / total[begin], 0).astype(np.float32), begins, np.append(leave, 1).astype(np.float32))

    def probability(self, codes: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        return self.share[_find(self.grams, codes)] + self.leave[_find(self.begins, codes >> np.uint64(8))] * shorter


@dataclass
class Model:
    """The longest endings of labelled texts, sorted, and for each the log of how
    much likelier its last letter is in toxic texts than in ordinary ones."""

    endings: np.ndarray
    ratio: np.ndarray
    known: dict[bytes, float] = field(default_factory=dict)

    @classmethod
    def of(cls, shared: list[Counts], ordinary: Counts, toxic: Counts) -> Model:
        shorter = np.full(len(toxic.grams), 1 / 256)
        for size, counts in enumerate(shared, 1):
            shorter = counts.probability(toxic.grams & np.uint64((1 << 8 * size) - 1), shorter)
        return cls(toxic.grams, np.log(toxic.probability(toxic.grams, shorter)) - np.log(ordinary.probability(toxic.grams, shorter)))

    def word_evidence(self, words: list[bytes]) -> np.ndarray:
        """The log-likelihood ratio of each word."""
        word, codes = endings(words)
        return np.bincount(word, np.append(self.ratio, 0)[_find(self.endings, codes[-1])], len(words))

    def ratios(self, words: pa.Array) -> np.ndarray:
        """``word_evidence`` of different words, of which known ones are looked up."""
        spelled = words.to_pylist()
        new = [w for w in spelled if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, spelled
        if new:
            self.known.update(zip(new, self.word_evidence(new).tolist()))
        return np.fromiter(map(self.known.__getitem__, spelled), float, len(spelled))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """For each text, the log of its words' mean ratio and its worst stretch."""
        words, found = split_words(texts, KINDS), np.zeros((len(texts), 2))
        ratio = self.ratios(words.spellings)[words.code]
        filled, first, n = np.unique(words.row, return_index=True, return_counts=True)
        if len(filled):
            found[filled, 0] = np.log(np.add.reduceat(np.exp(np.clip(ratio, -20, 20)), first) / n)
            sums, at = np.concatenate(([0.0], np.cumsum(ratio))), np.arange(len(ratio))
            end = np.minimum(at + STRETCH, np.repeat(first + n, n))
            whole = (end - at == STRETCH) | (at == np.repeat(first, n))  # a shorter text is one stretch
            found[filled, 1] = np.maximum.reduceat(np.where(whole, sums[end] - sums[at], -np.inf), first) / STRETCH
        return found


def word_use(labelled: DataFrame) -> DataFrame:
    """In how many ordinary and toxic texts each word occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [set(words_of(t)) for t in batch["text"].to_pylist()]
            toxic = np.repeat(batch["toxic"].to_numpy(), [len(t) for t in texts])
            yield pa.RecordBatch.from_arrays([pa.array([w for t in texts for w in t], pa.binary()), pa.array(toxic, pa.int32())], ["word", "toxic"])

    return labelled.select("text", "toxic").mapInArrow(counted, "word binary, toxic int").groupBy("word").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"))


def text_words(docs: DataFrame) -> DataFrame:
    """The different words of all texts."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: set[bytes] = set()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary())], ["word"])
        for texts in (part for batch in batches for part in portions(batch["text"])):
            words.update(split_words(texts, KINDS).spellings.to_pylist())
            if len(words) > CACHED_WORDS:
                yield rows()
                words.clear()
        yield rows()

    return docs.select(F.encode("text", "UTF-8").alias("text")).mapInArrow(found, "word binary").distinct()


def longest_endings(use: DataFrame) -> DataFrame:
    """How often ordinary and toxic texts use each ending of ``ORDER`` bytes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, codes = endings(batch["word"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(codes[-1].view(np.int64)), *[pa.array(batch[c].to_numpy()[word]) for c in ("ordinary", "toxic")]], ["ending", "ordinary", "toxic"])

    return use.mapInArrow(counted, "ending long, ordinary long, toxic long").groupBy("ending").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def shorter_endings(words: DataFrame, begins: np.ndarray) -> DataFrame:
    """How many different bytes stand before each shorter ending, of those that
    can follow one of ``begins``, the sorted beginnings of longest endings."""
    known = words.sparkSession.sparkContext.broadcast([np.unique(begins & np.uint64((1 << 8 * k) - 1)) for k in range(ORDER - 1)])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (part for batch in batches for part in portions(batch["word"], 1 << 19)):
            _, codes = endings(some.to_pylist())
            for size, (longer, begin) in enumerate(zip(codes[1:], known.value), 1):
                longer = np.unique(longer)
                ending = longer & np.uint64((1 << 8 * size) - 1)
                follows = _find(begin, ending >> np.uint64(8)) < len(begin)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(follows.sum(), size, np.int32)), pa.array(ending[follows].view(np.int64)), pa.array((longer >> np.uint64(8 * size))[follows].astype(np.int32))], ["size", "ending", "before"])

    return words.mapInArrow(found, "size int, ending long, before int").distinct().groupBy("size", "ending").agg(F.count("*").alias("n"))


def fit_spelling(docs: DataFrame, labelled: DataFrame) -> Model:
    """The models from the words of labelled texts and of all documents."""
    column = lambda table, name: table[name].to_numpy()
    use = longest_endings(word_use(labelled)).toArrow()
    codes = column(use, "ending").view(np.uint64)
    ordinary, toxic = (Counts.of(codes, column(use, c), DISCOUNT) for c in ("ordinary", "toxic"))
    shared = shorter_endings(text_words(docs), toxic.begins).toArrow()
    size, ending, n = column(shared, "size"), column(shared, "ending").view(np.uint64), column(shared, "n")
    return Model.of([Counts.of(ending[size == k], n[size == k], SHARED_DISCOUNT) for k in range(1, ORDER)], ordinary, toxic)


def regression(evidence: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps, with a light pull towards zero."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(x.shape[1])
    for _ in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def measured(docs: DataFrame, model: Broadcast[Model], *keep: str) -> DataFrame:
    """The columns ``keep`` with the evidence of each text: ``ratio`` and ``worst``."""

    def evidence(texts: pa.Array) -> pa.Array:
        parts = [model.value.evidence(part) for part in portions(texts)]
        found = np.concatenate([np.zeros((0, 2)), *parts])
        return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["ratio", "worst"])

    measure = F.arrow_udf(evidence, "ratio double, worst double").asNondeterministic()
    return docs.select(*keep, measure(F.encode("text", "UTF-8")).alias("found")).select(*keep, "found.*")


def fold(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % FOLDS


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> tuple[Broadcast[Model], np.ndarray]:
    """Fit the models and the regression's weights to a bounded sample of the labelled documents.

    Fold 0 is left out. Fold 1 fits the regression, the others the counts.
    """
    usable = labels.where((fold(F.col("doc_id")) != 0) & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    rows = F.broadcast(chosen[0].union(chosen[1]))  # at most 2 * most rows
    texts = stored(docs.join(rows, "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic"), "labelled-texts")
    counted = texts.where(fold(F.col("doc_id")) != 1).withColumn("text", F.encode("text", "UTF-8"))
    model = docs.sparkSession.sparkContext.broadcast(fit_spelling(docs, counted))
    seen = measured(texts.where(fold(F.col("doc_id")) == 1), model, "toxic").toPandas()
    return model, regression(seen[["ratio", "worst"]].to_numpy(float), seen["toxic"].to_numpy(float))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and prediction for every document."""
    model, (constant, ratio, worst) = train(docs, labels)
    evidence = constant + F.col("ratio") * ratio + F.col("worst") * worst
    found = measured(docs, model, "doc_id").withColumn("score", 1 / (1 + F.exp(-F.greatest(F.least(evidence, F.lit(30.0)), F.lit(-30.0)))))
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole ``documents`` table by what ``labels`` teaches."""
    return toxicity(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
