"""Collocations: phrases whose words occur together far more often than apart.

A candidate is a phrase of two or three words that occurs at least ``LEAST``
times in a language. Cut in two after its first k words, it scores
10^6 * a^2 / (l * r), where a, l and r count the phrase and its two parts; the
lowest-scoring cut counts. A candidate inside a longer one that makes up half of
its occurrences is left out.

The best phrases are grown best first. Pairs of frequent words are counted
first. No phrase that begins with the pair (v, w) can score more than
10^6 * f(v w) / f(v), and only three-word phrases that hold a pair can rule it
out. So each round counts just the three-word phrases that could still enter the
list or rule out a pair in it, above a score that each language sets for itself.
Once as many phrases survive above that score as are wanted, no other phrase can
change the list; languages short of that lower their score for another round, in
the end to zero.

Which phrases a round counts is told to the tasks as marks in a bitmap of fixed
size. Two phrases may share a mark; then more is counted, never less, and what is
counted is exact.

Null texts are empty, and a null language is ``und``. Repeated rows count as
often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import portions
from .storage import documents, stored
from .words import Words, byte_kinds, split_words

LEAST = 10
TOP = 2000
SHARE = 50  # per cent of a phrase's occurrences in a longer one that leave it out
BITS = 1 << 26
KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
PORTION = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


class Marks:
    """A set of phrases as bits; it may hold some phrases that were never added."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    @staticmethod
    def word_hashes(lang: str, words: pa.Array) -> np.ndarray:
        seed = xxhash.xxh64_intdigest(lang)
        return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))

    @staticmethod
    def places(*words: np.ndarray) -> np.ndarray:
        """The bit of each phrase, from the hashes of its words in order."""
        mixed = np.zeros(len(words[0]), np.uint64)
        for w in words:
            mixed = (mixed ^ w) * MIX
            mixed ^= mixed >> np.uint64(29)
        return mixed % np.uint64(BITS)

    def holds(self, *words: np.ndarray) -> np.ndarray:
        at = self.places(*words)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    @classmethod
    def of(cls, phrases: DataFrame) -> Marks:
        """Mark every (lang, phrase). At most ``BITS / 64`` numbers reach the driver."""

        def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.zeros(BITS // 64, np.uint64)
            for batch in batches:
                for lang in batch["lang"].unique().to_pylist():
                    some = batch["phrase"].filter(pc.equal(batch["lang"], lang))
                    parts = pc.split_pattern(some, " ")
                    size = pc.list_value_length(parts).to_numpy()
                    hashes = cls.word_hashes(lang, parts.flatten())
                    first = np.cumsum(size) - size
                    for n in np.unique(size):
                        at = cls.places(*(hashes[first[size == n] + k] for k in range(n)))
                        np.bitwise_or.at(bits, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
            set_ = np.flatnonzero(bits)
            yield pa.RecordBatch.from_arrays([pa.array(set_), pa.array(bits[set_].view(np.int64))], ["at", "bits"])

        found = phrases.select("lang", "phrase").mapInArrow(marked, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
        bits = np.zeros(BITS // 64, np.uint64)
        bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return cls(bits)


def _distinct(codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct tuple of codes first stands, and how often it occurs."""
    keys = codes[0]
    for code in codes[1:]:
        keys = np.unique(keys, return_inverse=True)[1] * (int(code.max(initial=0)) + 1) + code
    return np.unique(keys, return_index=True, return_counts=True)[1:]


def phrase_counts(docs: DataFrame, size: int, choose=None) -> DataFrame:
    """(lang, phrase, n) of the phrases of ``size`` words. ``choose`` takes the
    language, the words of a portion of texts and the places where a phrase
    starts, and tells which of them to count."""

    def in_portion(lang: str, words: Words) -> pa.RecordBatch:
        at = np.arange(len(words.code) - size + 1)
        for k in range(1, size):
            at = at[words.follows[at + k]]
        if choose:
            at = at[choose(lang, words, at)]
        codes = [words.code[at + k] for k in range(size)]
        first, n = _distinct(codes)
        spelled = [words.spellings.take(pa.array(code[first])) for code in codes]
        phrase = pc.binary_join_element_wise(*spelled, b" ") if size > 1 else spelled[0]
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrase.cast(pa.string()), pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for texts in portions(batch["text"].filter(pc.equal(batch["lang"], lang)), PORTION):
                    words = split_words(texts, KINDS)
                    if len(words.code) >= size:
                        yield in_portion(lang, words)
                pa.default_memory_pool().release_unused()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(counted, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _score(a: str, parts: str) -> Column:
    """floor(10^6 a^2 / parts) in whole numbers of up to 38 digits."""
    return F.expr(f"cast(1000000 as decimal(7,0)) * cast({a} as decimal(15,0)) * cast({a} as decimal(15,0)) div ({parts})")


def _product(x: str, y: str) -> str:
    return f"cast({x} as decimal(18,0)) * cast({y} as decimal(18,0))"


def word_pairs(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The frequent pairs with their parts' counts and score, and the highest
    score (``reach``) that a phrase beginning with the pair can have."""
    marks = docs.sparkSession.sparkContext.broadcast(Marks.of(words).bits)

    def both_frequent(lang: str, found: Words, at: np.ndarray) -> np.ndarray:
        frequent = Marks(marks.value).holds(Marks.word_hashes(lang, found.spellings))[found.code]
        return frequent[at] & frequent[at + 1]

    pairs = phrase_counts(docs, 2, both_frequent).where(F.col("n") >= LEAST).withColumnRenamed("n", "a")
    part = lambda name, count: words.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    split = pairs.withColumn("first", F.substring_index("phrase", " ", 1)).withColumn("last", F.substring_index("phrase", " ", -1))
    whole = split.join(part("first", "l"), ["lang", "first"]).join(part("last", "r"), ["lang", "last"])
    return whole.select("lang", "phrase", "a", "l", "r", _score("a", _product("l", "r")).alias("score"), F.expr("1000000 * a div l").alias("reach"))


def frontier(pairs: DataFrame, wanted: int) -> DataFrame:
    """For each language a score that ``wanted`` pairs reach; 0 if it has fewer.

    Scores are rounded down to six binary digits, so few rows meet in a task."""
    step = F.expr("cast(pow(2, greatest(length(bin(score)) - 6, 0)) as long)")
    steps = pairs.groupBy("lang", (F.col("score") - F.col("score") % step).alias("score")).count()
    reached = steps.withColumn("above", F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score"))))
    return reached.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("above") >= wanted, F.col("score"))), F.lit(0)).alias("least"))


def grown_phrases(docs: DataFrame, pairs: DataFrame, least: DataFrame) -> DataFrame:
    """The frequent three-word phrases that can score ``least``, or that hold a pair which does."""
    ranked = pairs.join(least, "lang")
    spark = docs.sparkSession
    begins, ends = (spark.sparkContext.broadcast(Marks.of(ranked.where(c)).bits) for c in ("reach >= least", "score >= least"))

    def worth_counting(lang: str, found: Words, at: np.ndarray) -> np.ndarray:
        hashes = Marks.word_hashes(lang, found.spellings)[found.code]
        one, two, three = (hashes[at + k] for k in range(3))
        return Marks(begins.value).holds(one, two) | Marks(ends.value).holds(two, three)

    phrases = phrase_counts(docs, 3, worth_counting).where(F.col("n") >= LEAST).withColumnRenamed("n", "a")
    side = lambda name, count, *more: pairs.select("lang", F.col("phrase").alias(name), F.col("a").alias(count), *more)
    split = phrases.withColumn("head", F.substring_index("phrase", " ", 2)).withColumn("tail", F.substring_index("phrase", " ", -2))
    parts = split.join(side("head", "f12", F.col("l").alias("f1")), ["lang", "head"]).join(side("tail", "f23", F.col("r").alias("f3")), ["lang", "tail"])
    cuts = parts.withColumn("s1", _score("a", _product("f1", "f23"))).withColumn("s2", _score("a", _product("f12", "f3")))
    pick = lambda one, two: F.when(F.col("s1") <= F.col("s2"), F.col(one)).otherwise(F.col(two))
    return cuts.select("lang", "phrase", "head", "tail", "a", pick("f1", "f12").alias("l"), pick("f23", "f3").alias("r"), F.least("s1", "s2").alias("score"))


def surviving(pairs: DataFrame, longer: DataFrame, least: DataFrame) -> DataFrame:
    """The phrases that score ``least`` and are not mostly part of a longer one."""
    inside = longer.select("lang", F.explode(F.array("head", "tail")).alias("phrase"), F.col("a").alias("n")).groupBy("lang", "phrase").agg(F.max("n").alias("n"))
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    good = lambda phrases: phrases.join(least, "lang").where("score >= least")
    kept = good(pairs).join(inside, ["lang", "phrase"], "left").where(f"n is null or 100 * n < {SHARE} * a")
    return kept.select(columns).union(good(longer).select(columns))


def first_of_each(phrases: DataFrame, top: int) -> DataFrame:
    """Number each language's best phrases; parts of a language are cut to ``top`` first."""
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = phrases.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top).drop("part")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases, with their counts and the language's words ``n``."""
    vocabulary = stored(phrase_counts(docs, 1), "words")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    pairs = stored(word_pairs(docs, vocabulary.where(F.col("n") >= LEAST)), "word-pairs")
    wanted = 2 * top
    while True:
        least = stored(frontier(pairs, wanted), "frontier")
        longer = stored(grown_phrases(docs, pairs, least), "phrases")
        best = stored(surviving(pairs, longer, least), "collocations")
        short = least.join(best.groupBy("lang").count(), "lang", "left").where((F.col("least") > 0) & (F.coalesce("count", F.lit(0)) < top))
        if short.isEmpty():
            return first_of_each(best, top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        wanted *= 8


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of every language of the ``documents`` table."""
    return collocations(documents(spark, tables_dir))
