"""Surge alerts: estimated cases that more than doubled, as answers arrive.

The stream keeps one row of state for each (disease, id): the newest row that has
arrived for it. There is no watermark, so an answer counts however late it comes.
Every micro-batch writes the keys whose row changed, beside the mean of the four
weeks before in the stored history, so a repeated batch writes the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions.keys import id_prefix
from sentinela.functions.parsing import parse_fact_lines
from sentinela.operators.fetching import body_lines
from sentinela.plans.ingestion import fact_parts, upsert_into
from sentinela.sources.stored_tables import StoredTable

ALERT_SCHEMA = T.StructType().add("disease", "string").add("id", T.LongType()).add("casos_est", "float").add("baseline", "double").add("surge", "boolean")
NEAREST, FARTHEST = 7, 28  # days before a week's first day


def alerts_table(spark, path: str) -> StoredTable:
    """The alerts, by disease and year like the facts."""
    return StoredTable(spark, path, ALERT_SCHEMA, fact_parts())


def usable(rows: DataFrame) -> DataFrame:
    return rows.where("id is not null and data_ini_SE is not null and casos_est is not null")


def stored_weeks(facts: DataFrame) -> DataFrame:
    """One history row per (disease, id): newest version, then most cases, then latest start."""
    best = F.max(F.struct("versao_modelo", "casos_est", "data_ini_SE")).alias("b")
    return usable(facts).groupBy("disease", "id").agg(best).select("disease", "id", "b.casos_est", F.col("b.data_ini_SE").alias("start"))


def _span(day: Column) -> Column:
    """A number shared by the days of one week."""
    return F.floor(F.unix_date(day) / 7)


def with_baseline(arrived: DataFrame, history: DataFrame) -> DataFrame:
    """``arrived`` (disease, id, start, casos_est) with the mean of the same place's
    weeks that start 7 to 28 days before, and whether the cases more than doubled.

    The weeks are found by the spans that they can lie in, an equality join."""
    place = id_prefix(F.col("id")).alias("place")
    spans = F.sequence(_span(F.date_sub("start", FARTHEST)), _span(F.date_sub("start", NEAREST)))
    asked = arrived.select("disease", "id", "start", place, F.explode(spans).alias("span"))
    weeks = history.select("disease", place, _span(F.col("start")).alias("span"), F.col("start").alias("before"), F.col("casos_est").cast("double").alias("cases"))
    near = asked.join(weeks, ["disease", "place", "span"]).where(F.date_diff("start", "before").between(NEAREST, FARTHEST))
    means = near.groupBy("disease", "id").agg(F.avg("cases").alias("baseline"))
    surge = F.col("casos_est").cast("double") > 2 * F.col("baseline")
    return arrived.join(means, ["disease", "id"], "left").select("disease", "id", "casos_est", "baseline", surge.alias("surge"))


def surge_alert_stream(responses: DataFrame, history: DataFrame, alerts: StoredTable, checkpoint: str) -> None:
    """Keep ``alerts`` current with a stream of answers until its input is consumed."""
    lines = parse_fact_lines(body_lines(responses, ("disease", "requested_at")))
    newest = F.max(F.struct("versao_modelo", "requested_at", "request_id", "line_no", "casos_est", "data_ini_SE")).alias("n")
    state = usable(lines.where("ok")).groupBy("disease", "id").agg(newest)

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("disease", "id", "n.casos_est", F.col("n.data_ini_SE").alias("start")).checkpoint(eager=True)
        if not arrived.isEmpty():
            upsert_into(alerts, with_baseline(arrived, history).checkpoint(eager=True))

    query = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()
