"""Streaming versions of landing, cursor progress and ingestion.

* Landing streams service answers into the raw zone through the file sink,
  whose commit log makes every micro-batch land exactly once, even after a
  restart from the checkpoint.
* Cursor progress keeps the outcome of every request and reduces all of them
  with each micro-batch, by the rule of the batch job.
* Ingestion re-reads the raw files a micro-batch touched, keeps their
  lines (replacing those of earlier batches) and recomputes only the
  keys whose rows changed, from those lines and the facts the stream started
  from. It rewrites only the diseases and years that these belong to. The winner of a key therefore never depends on batch boundaries or
  arrival order, and a line completed by a later write replaces the partial
  line an earlier batch saw.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions.keys import path_disease, path_year
from sentinela.functions.parsing import typed_facts
from sentinela.operators import cursors as C
from sentinela.operators import merging as M
from sentinela.operators.fetching import body_lines, reduce_progress
from sentinela.operators.merging import FACT_KEY, FACT_OUTPUT
from sentinela.plans.ingestion import facts_table, rejected
from sentinela.sources.landing import LANDED_COLUMNS
from sentinela.sources.raw_zone import judged_lines, raw_lines
from sentinela.sources.stored_tables import StoredTable


def stream_files(
    spark: SparkSession, folder: str, schema: T.StructType, name_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """A file stream over Parquet files of ``folder`` (optionally only the
    files whose name matches ``name_glob``)."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# landing -------------------------------------------------------------------------


def land_response_stream(responses: DataFrame, landing_root: str, checkpoint: str) -> None:
    """Land successful answers of a response stream as new raw files under
    ``disease=``/``year=`` partitions, exactly once; runs until the stream's
    available input is consumed."""
    meta = responses.select(
        "request_id",
        "disease",
        F.col("ey_start").try_cast("int").alias("year"),
        F.col("geocode").alias("cod_municipio"),
        "status",
        "body",
    )
    lines = body_lines(meta, ("disease", "year", "cod_municipio")).select(
        *LANDED_COLUMNS,
        F.lit("stream").alias("run_id"),
        F.current_timestamp().cast("timestamp_ntz").alias("landed_at"),
    )
    query = (
        lines.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("disease", "year")
        .trigger(availableNow=True)
        .start(landing_root)
    )
    _run(query)


# cursor progress -------------------------------------------------------------------

OUTCOME_COLUMNS = ["request_id", "geocode", "disease", "ey_start", "ew_end", "status", "requested_at"]


def cursor_progress_stream(responses: DataFrame, cursors: StoredTable, checkpoint: str) -> None:
    """Apply each micro-batch of answers to the cursor table.

    The outcomes of all requests are kept beside the checkpoint, each batch in
    a folder of its own that a repeated batch replaces. Progress is always
    reduced from all of them and merged into the cursors as they were at the
    start, so neither late answers nor the cut of the batches changes a cursor.
    A cursor keeps its stamp unless its week changed.
    """
    spark = cursors.spark
    start, outcomes = f"{checkpoint}-start", f"{checkpoint}-outcomes"
    first = StoredTable(spark, start, cursors.schema)
    if not first.exists():
        first.overwrite(C.latest_cursors(cursors.read()))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.select(*OUTCOME_COLUMNS).write.mode("overwrite").parquet(f"{outcomes}/batch={batch_id}")
        seen = spark.read.schema(batch.select(*OUTCOME_COLUMNS).schema).parquet(f"{outcomes}/batch=*")
        merged = M.merge_cursors(first.read(), reduce_progress(seen), dt.datetime.now().replace(microsecond=0))
        key = ["cod_municipio", "disease"]
        now = C.latest_cursors(cursors.read()).select(*key, *[F.col(c).alias(f"_{c}") for c in (C.YEAR, C.WEEK, C.STAMP)])
        same = F.col(f"_{C.YEAR}").eqNullSafe(F.col(C.YEAR)) & F.col(f"_{C.WEEK}").eqNullSafe(F.col(C.WEEK))
        stamp = F.when(same & F.col(f"_{C.STAMP}").isNotNull(), F.col(f"_{C.STAMP}")).otherwise(F.col(C.STAMP))
        cursors.overwrite(merged.join(now, key, "left").select(*key, C.YEAR, C.WEEK, stamp.alias(C.STAMP)))

    query = (
        responses.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


# ingestion --------------------------------------------------------------------------

LINE_SCHEMA = T.StructType().add("path", "string").add("line_no", "integer").add("line", "string").add("line_at", T.TimestampNTZType())
LINES_SCHEMA = (
    T.StructType([*LINE_SCHEMA]).add("ok", "boolean").add("reason", "string")
    .add("id", "long").add("versao_modelo", "date").add("disease", "string")
)
FEW_FILES = 10_000  # a batch that touches no more reads only their writes; their names go to every task


@dataclass
class StreamTables:
    """What a streaming ingest maintains, all under one folder.

    ``base`` holds the facts as they were when the stream started, ``lines``
    the lines of every raw file seen so far with their verdicts, good and rejected
    ones (a file's lines are replaced whenever the file changes), and ``facts`` the
    current facts, from the first batch on. All are stored by disease and year.
    """

    base: StoredTable
    lines: StoredTable
    facts: StoredTable

    @classmethod
    def create(cls, spark: SparkSession, root: str, facts: DataFrame) -> "StreamTables":
        """Open the tables under ``root``; ``base`` takes ``facts`` if a first or a
        stopped start has not made it yet."""
        file_parts = (F.col("disease"), path_year(F.col("path")))
        t = cls(facts_table(spark, f"{root}/base"), StoredTable(spark, f"{root}/lines", LINES_SCHEMA, file_parts), facts_table(spark, f"{root}/facts"))
        if not t.base.exists():
            t.base.overwrite(facts)
        return t

    def quarantine(self) -> DataFrame:
        """Rejected lines of every file seen."""
        return rejected(self.lines.read())


def winning_lines(rows: DataFrame, base: DataFrame) -> DataFrame:
    """``disease``, ``id`` and text of the newest line of each key in ``rows`` (by
    version, then landing, then line, then path), unless a starting row of the key
    has a newer version; a version tie goes to the raw line."""
    started = base.groupBy(*FACT_KEY).agg(F.max("versao_modelo").alias("_started"))
    older = F.col("_started").isNotNull() & (F.col("versao_modelo").isNull() | (F.col("versao_modelo") < F.col("_started")))
    return M.newest_lines(rows).join(started, list(FACT_KEY), "left").where(~older).select(*FACT_KEY, "line")


def ingest_stream(appends: DataFrame, read_all_appends, tables: StreamTables, checkpoint: str) -> None:
    """Ingest an append-log stream into the facts table.

    ``read_all_appends()`` returns the append log as a batch frame. Each
    micro-batch re-reads the files it touched, so a line spanning writes of
    different batches comes out whole; it replaces those files' lines and
    recomputes only the keys whose rows changed. When a starting row wins, all
    starting rows of its key stay as they were. The facts then
    depend on the raw files seen, never on batch boundaries or arrival order.
    """
    key = list(FACT_KEY)
    good = F.col("ok") & F.col("id").isNotNull()

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("path").distinct().checkpoint(eager=True)
        writes = read_all_appends()
        if touched.count() <= FEW_FILES:
            writes = writes.join(F.broadcast(touched), "path", "left_semi")
        fresh = judged_lines(raw_lines(writes, paths=touched)).select(*LINES_SCHEMA.fieldNames())
        # a line never leaves its file, so these partitions hold all earlier lines of the files
        file_parts = tables.lines.parts_of(touched.select("path", path_disease(F.col("path")).alias("disease")))
        if tables.lines.exists():
            stored = tables.lines.read(file_parts)
            staged = tables.lines.stage(stored.join(touched, "path", "left_anti").unionByName(fresh))
            fresh = staged.join(touched, "path", "left_semi").where(good)
            old_keys = stored.join(touched, "path", "left_semi").where(good).select(*key)
            affected = old_keys.unionByName(fresh.select(*key)).distinct().checkpoint(eager=True)
            others = tables.lines.read().where(good).join(touched, "path", "left_anti").join(affected, key, "left_semi")
            rows = others.unionByName(fresh)
        else:
            rows = tables.lines.stage(fresh).where(good)
            affected = rows.select(*key).distinct()

        # facts first: a batch that is repeated after a stop must still find
        # the keys that its files held before
        if tables.facts.exists():
            parts = tables.facts.parts_of(affected)
            base = tables.base.read(parts)
            won = winning_lines(rows, base).checkpoint(eager=True)
            kept = tables.facts.read(parts).join(affected, key, "left_anti")
            kept = kept.unionByName(base.join(affected, key, "left_semi").join(won, key, "left_anti"))
            tables.facts.replace(kept.unionByName(typed_facts(won.drop("id"))), parts)
        else:
            base = tables.base.read()
            won = winning_lines(rows, base).checkpoint(eager=True)
            tables.facts.overwrite(base.join(won, key, "left_anti").unionByName(typed_facts(won.drop("id"))))
        tables.lines.publish(file_parts)

    query = (
        appends.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def stream_facts_view(tables: StreamTables) -> DataFrame:
    """The current facts of a streaming ingest; until its first batch, those it started from."""
    return (tables.facts if tables.facts.exists() else tables.base).read().select(*FACT_OUTPUT)

