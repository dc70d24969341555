"""Quality filtering by weak supervision.

Each rule looks at a few measures of a text and votes good, votes bad or
abstains. No rule decides alone: expectation-maximisation over the vote
patterns of all documents estimates how often each rule is right on good and
on bad text, and a document is kept when its posterior probability of being
good reaches one half. Only the counts of distinct vote patterns (at most
3 ** number of rules) reach the driver.

Empty and null texts have no words: they fail the base test and go. Documents
with equal texts get equal verdicts. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import documents, free_name, own_columns, stored

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
TRUST = 500  # texts' worth of belief, before any are seen, that a rule rarely accuses good text; many texts outweigh it
FALSE_ALARMS = 0.001  # the share of good texts that a rule accuses by that belief
NOT_COUNTED = SPACES + bytes(range(0x80, 0xC0))  # white space and UTF-8 continuation bytes

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, n_exclaims long"


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a 3-word window that the text holds twice or more."""
    n = len(words)
    if n < 4:
        return 0
    codes = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(codes.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * len(codes) + ids[1:]
    if len(codes) > 2_000_000:  # the product of three codes would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(codes) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(n, bool)
    for start in (order[1:][same], order[:-1][same]):
        for k in range(3):
            covered[start + k] = True
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The measures of one whole text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (
        len(words),
        len(text.translate(None, NOT_COUNTED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, CAPITALS)),
        text.count(b"!"),
    )


def measures_of(text: Column) -> Column:
    """A struct of ``MEASURES`` for each text; null counts as empty."""

    def measured(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t or b"") for t in texts.to_pylist()], np.int64).reshape(len(texts), -1)
        names = [x.split()[0] for x in MEASURES.split(", ")]
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(names))], names)

    return F.arrow_udf(measured, MEASURES).asNondeterministic()(F.encode(text, "UTF-8"))


def base_failed(m: Column) -> Column:
    """Too short, or more than half of it repeated: no rule votes on such a text."""
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes(m: Column) -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains."""
    word_length = m.word_chars / F.greatest(m.n_words, F.lit(1))
    per_word = lambda count: count / F.greatest(m.n_words, F.lit(1))
    return {
        "word_length": vote((word_length < 3) | (word_length > 12), (word_length >= 3.5) & (word_length <= 10)),
        "symbols": vote(per_word(m.n_symbols) > 0.1, per_word(m.n_symbols) < 0.02),
        "capitals": vote(m.n_capitals > 0.4 * m.word_chars, m.n_capitals < 0.15 * m.word_chars),
        "exclaims": vote(per_word(m.n_exclaims) > 0.2, per_word(m.n_exclaims) < 0.02),
        "repeats": vote(per_word(m.n_repeat_words) > 0.3, per_word(m.n_repeat_words) < 0.1),
        "lines": vote(m.n_dup_lines > 0.3 * m.n_lines, m.n_dup_lines == 0),
    }


@dataclass(frozen=True)
class VoteModel:
    """What expectation-maximisation learnt: ``prior`` is the share of good
    text; ``right[c][r]`` is how often rule ``r`` votes right on class ``c``
    (0 bad, 1 good) when it votes."""

    rules: tuple[str, ...]
    prior: float
    right: tuple[tuple[float, ...], tuple[float, ...]]

    def posterior(self, votes: dict[str, Column]) -> Column:
        """Probability that a text with these votes is good."""
        odds = F.lit(float(np.log(self.prior / (1 - self.prior))))
        for r, name in enumerate(self.rules):
            bad, good = self.right[0][r], self.right[1][r]
            odds = odds + F.when(votes[name] > 0, float(np.log(good / (1 - bad)))).when(votes[name] < 0, float(np.log((1 - good) / bad))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rules: tuple[str, ...], rounds: int = 200) -> VoteModel:
    """Estimate the rules' accuracies from distinct vote patterns and their counts.

    Starts from the patterns without a bad vote as good. Some documents' weight
    stands behind each accuracy from the start, so none becomes 0 or 1. On good
    text it is ``TRUST``: in a small collection a rare kind of junk that one rule
    accuses stays junk, in a large one the votes show how often the rule is wrong.
    """
    if not len(patterns):
        return VoteModel(rules, 0.5, (tuple([0.5] * len(rules)),) * 2)
    up, down = patterns > 0, patterns < 0
    good = np.where(down.any(1), 0.05, 0.99)
    for _ in range(rounds):
        prior = ((good * counts).sum() + 1) / (counts.sum() + 2)
        weight = (good * counts)[:, None], ((1 - good) * counts)[:, None]
        right_good = ((weight[0] * up).sum(0) + TRUST * (1 - FALSE_ALARMS)) / ((weight[0] * (up | down)).sum(0) + TRUST)
        right_bad = ((weight[1] * down).sum(0) + 0.5) / ((weight[1] * (up | down)).sum(0) + 1)
        odds = np.log(prior / (1 - prior)) + up @ np.log(right_good / (1 - right_bad)) + down @ np.log((1 - right_good) / right_bad)
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return VoteModel(rules, float(prior), (tuple(map(float, right_bad)), tuple(map(float, right_good))))


def learn_votes(measured: DataFrame, m: Column) -> VoteModel:
    """Fit the vote model to every document that passes the base test."""
    votes = rule_votes(m)
    rows = measured.where(~base_failed(m)).groupBy(*[v.alias(k) for k, v in votes.items()]).count().collect()
    table = np.array([list(r) for r in rows], np.int64).reshape(len(rows), len(votes) + 1)
    return fit_votes(table[:, :-1], table[:, -1], tuple(votes))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures, posterior quality and verdict of every document."""
    measured = stored(docs.select("doc_id", measures_of(F.col("text")).alias("m")), "text-measures")
    m = F.col("m")
    model = learn_votes(measured, m)
    failed = base_failed(m)
    posterior = model.posterior(rule_votes(m))
    return measured.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        failed.alias("base_failed"), (~failed & (posterior >= 0.5)).alias("kept"), posterior.alias("quality"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with.

    The measures are taken again in the second pass, which is cheaper than
    moving every text to meet its verdict.
    """
    m = measures_of(F.col("text"))
    slim = stored(docs.select(m.alias("m")), "text-measures")
    model = learn_votes(slim, F.col("m"))
    name = free_name(docs, "measures")
    marked = docs.withColumn(name, m)
    return marked.where(~base_failed(F.col(name)) & (model.posterior(rule_votes(F.col(name))) >= 0.5)).select(*own_columns(docs))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    return judge_quality(documents(spark, tables_dir))
