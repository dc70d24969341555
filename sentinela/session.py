"""Session settings, run parameters and the shared work folder.

Run parameters (the run date ``as_of`` and the clock ``now``) come from the
session conf ``sentinela.as_of`` / ``sentinela.now``, then from the
environment variables ``SENTINELA_AS_OF`` / ``SENTINELA_NOW``, then from
the calendar and the clock.

Tables that jobs write (cursors, facts, landed raw files, quarantine) live
under a work folder: ``sentinela.workspace`` when set, else a ``sentinela``
folder inside the cluster's ``spark.checkpoint.dir``. Both must be shared
storage on a cluster. Only a local-mode session without either setting gets
a fresh temporary folder.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "sentinela", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def _setting(spark: SparkSession, key: str, env: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return os.environ.get(env) or None


def run_date(spark: SparkSession) -> dt.date:
    """The run's ``as_of`` date."""
    value = _setting(spark, "sentinela.as_of", "SENTINELA_AS_OF")
    return dt.date.fromisoformat(value) if value else dt.date.today()


def run_clock(spark: SparkSession) -> dt.datetime:
    """The run's ``now``: the time stamped on cursors and landings."""
    value = _setting(spark, "sentinela.now", "SENTINELA_NOW")
    if value:
        return dt.datetime.fromisoformat(value)
    return dt.datetime.now().replace(microsecond=0)


def state_scope(spark: SparkSession, default: int = 31) -> int:
    """State code whose places the collector works on."""
    value = spark.conf.get("sentinela.state", None)
    return int(value) if value else default


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints; set only in local mode when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sentinela-ckpt-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables jobs write."""
    ws = spark.conf.get("sentinela.workspace", None)
    if ws:
        return ws.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/sentinela"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, never reused."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"
