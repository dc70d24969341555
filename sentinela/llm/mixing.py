"""Sampling documents so that their tokens match target shares of source,
language and topic at once.

Tokens are summed for each combination of the three. Iterative proportional
fitting then scales the sums to one set of shares after another until all of
them hold; no combination may grow beyond the tokens it has. What a combination
keeps of its tokens is the probability with which each of its documents is
drawn. The draw depends only on a document's id and text, so a repeated run
draws the same ones.

Every value of the three has a weight of its own. The combinations stay in a
table with a row for each source, whose own scaling needs no other row; the
driver holds one number for each language and topic and round, from which every
pass repeats the scaling so far. Null values count as a value of their own. A table whose documents have
no words is kept whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import documents, free_name, own_columns, stored

TEMPER = 0.7  # targets are token shares raised to this power: small values gain, large ones give way
BUDGET = 0.8  # share of all tokens to keep
NONE = "\0none"

TOPIC_WORDS = {
    "legal": "license|licensed|copyright|warranty|rights|liability",
    "contact": "mail|email|phone|call|address|contact",
    "credentials": "token|key|password|secret|api",
}
AXES = ("source", "lang", "topic")


def token_count(text: Column) -> Column:
    """Tokens of a text, taken as its words."""
    words = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r"))
    return F.when(words == "", 0).otherwise(F.size(F.split(words, r"[\x20\x09-\x0D]+"))).cast("long")


def topic_of(text: Column, topics: dict[str, str] = TOPIC_WORDS) -> Column:
    """The first topic one of whose words a text holds, else ``general``."""
    out = None
    for name, words in topics.items():
        found = F.coalesce(text, F.lit("")).rlike(rf"(?i)\b({words})\b")
        out = F.when(found, name) if out is None else out.when(found, name)
    return out.otherwise("general")


def shares(sums: DataFrame, axis: str, given: dict[str, float] | None = None) -> DataFrame:
    """The target share of each value of an axis: as given, else between the present and equal ones."""
    totals = sums.groupBy(axis).agg(F.sum("tokens").cast("double").alias("total"))
    if given is None:
        weighed = totals.withColumn("weight", F.when(F.col("total") > 0, F.pow("total", F.lit(TEMPER))).otherwise(0.0))
    else:
        rows = sums.sparkSession.createDataFrame([(k, float(v)) for k, v in given.items()], f"`{axis}` string, weight double")
        weighed = totals.join(rows, axis, "left").fillna(0.0, "weight")
    whole = weighed.agg(F.sum("weight")).first()[0] or 1.0
    return weighed.select(axis, (F.col("weight") / whole).alias("target"))


def scaled(batch: pa.RecordBatch, names: list[list[str]], factors: list[list[np.ndarray]], start: float, budget: float) -> tuple[np.ndarray, ...]:
    """Of a batch of sources: the source, language and topic (as numbers), tokens
    and kept tokens of each combination, after the scaling that ``factors`` records."""
    cells = batch["cells"]
    source = pc.list_parent_indices(cells).to_numpy()
    flat = cells.flatten()
    codes = [pc.index_in(flat.field(i), pa.array(n, pa.string())).to_numpy() for i, n in enumerate(names)]
    tokens = flat.field(2).to_numpy().astype(float)
    target = batch["target"].to_numpy() * budget
    kept = tokens * start
    for done in factors:
        total = np.bincount(source, kept, len(target))
        kept = np.minimum(kept * (target / np.where(total > 0, total, 1))[source], tokens)
        for code, factor in zip(codes, done):
            kept = np.minimum(kept * factor[code], tokens)
    return source, *codes, tokens, kept


def rake(sums: DataFrame, targets: dict[str, dict[str, float]] | None = None, budget: float = BUDGET, rounds: int = 500) -> DataFrame:
    """Scale token sums (source, lang, topic, tokens) to the target shares of each
    axis; gives the share to keep (source, lang, topic, rate).

    ``budget`` is the share of all tokens to keep. It is met as far as the sums
    allow: no combination exceeds what it has, so a share that is too large for
    its combinations is met in part. ``targets`` may give shares of an axis by
    value; others are tempered.
    """
    given = targets or {}
    cells = sums.groupBy("source").agg(F.collect_list(F.struct("lang", "topic", "tokens")).alias("cells"))
    table = stored(cells.join(shares(sums, "source", given.get("source")), "source"), "source-sums")
    whole = float(sums.agg(F.sum("tokens")).first()[0] or 0)
    small = [shares(sums, axis, given.get(axis)).orderBy(axis).collect() for axis in AXES[1:]]
    names, wanted = [[r[0] for r in rows] for rows in small], [np.array([r.target for r in rows]) * budget * whole for rows in small]
    start = min(1.0, budget)

    def kept_by(axis: int, factors: list[list[np.ndarray]]) -> np.ndarray:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(len(names[axis]))
            for batch in batches:
                found = scaled(batch, names, factors, start, budget * whole)
                out += np.bincount(found[1 + axis], found[-1], len(out))
            yield pa.RecordBatch.from_arrays([pa.array([out.tolist()], pa.list_(pa.float64()))], ["kept"])

        return np.sum([r.kept for r in table.mapInArrow(summed, "kept array<double>").collect()], axis=0)

    factors: list[list[np.ndarray]] = []
    for _ in range(rounds if whole else 0):
        factors.append([])
        for axis in range(2):
            kept = kept_by(axis, factors)
            factors[-1].append(wanted[axis] / np.where(kept > 0, kept, 1))
        if len(factors) > 1 and all(np.allclose(new, old, 1e-7, 0) for new, old in zip(factors[-1], factors[-2])):
            break

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, lang, topic, tokens, kept = scaled(batch, names, factors, start, budget * whole)
            rate = np.where(tokens > 0, kept / np.where(tokens > 0, tokens, 1), 1.0)
            values = [batch["source"].take(pa.array(source)), *[pa.array(n, pa.string()).take(pa.array(c)) for n, c in zip(names, (lang, topic))]]
            yield pa.RecordBatch.from_arrays([*values, pa.array(np.round(rate, 12))], [*AXES, "rate"])

    return stored(table.mapInArrow(rated, "source string, lang string, topic string, rate double"), "keep-rates")


def described(docs: DataFrame) -> Column:
    """A struct of a document's source, language, topic and tokens."""
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(NONE)).alias(c)
    return F.struct(named("source"), named("lang"), topic_of(F.col("text")).alias("topic"), token_count(F.col("text")).alias("tokens"))


def with_rate(docs: DataFrame, about: str, rate: str, targets: dict[str, dict[str, float]] | None, budget: float) -> DataFrame:
    """``docs`` with the probability with which each, described in ``about``, is drawn."""
    sums = stored(docs.select(f"{about}.*").groupBy(*AXES).agg(F.sum("tokens").alias("tokens")), "token-sums")
    key = free_name(docs, "combination")
    rates = rake(sums, targets, budget).select(F.struct(*AXES).alias(key), F.col("rate").alias(rate))
    return docs.withColumn(key, F.struct(*[F.col(about)[a].alias(a) for a in AXES])).join(rates, key)


def draw(docs: DataFrame, seed: int = 17) -> Column:
    """A number in [0, 1) that a document's id and text decide."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)


def mixed_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, budget: float = BUDGET) -> DataFrame:
    """The drawn documents, with the columns they came with."""
    about = free_name(docs, "about")
    marked = docs.withColumn(about, described(docs))
    rate = free_name(marked, "rate")
    return with_rate(marked, about, rate, targets, budget).where(draw(docs) < F.col(rate)).select(*own_columns(docs))


def mix_report(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, budget: float = BUDGET) -> DataFrame:
    """Every document with what decides about it, its probability and the outcome."""
    slim = stored(docs.select("doc_id", draw(docs).alias("draw"), described(docs).alias("about")), "token-counts")
    rated, rate = with_rate(slim, "about", "rate", targets, budget), F.col("rate")
    clear = lambda c: F.nullif(F.col(f"about.{c}"), F.lit(NONE)).alias(c)
    return rated.select("doc_id", clear("source"), clear("lang"), "about.topic", "about.tokens", rate.alias("keep_rate"), (F.col("draw") < rate).alias("sampled"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table."""
    return mix_report(documents(spark, tables_dir))
