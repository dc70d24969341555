"""Shared fixtures: one local Spark session with the run parameters the
bundled tables were recorded for."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

RUN_DATE = "2026-11-18"
RUN_CLOCK = "2026-11-18T06:00:00"


@pytest.fixture(scope="session")
def spark():
    from sentinela.session import build_session

    os.environ["SENTINELA_AS_OF"] = RUN_DATE
    os.environ["SENTINELA_NOW"] = RUN_CLOCK
    session = build_session(master="local[4]", app="sentinela-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sentinela-tests-"))
    yield session
    session.stop()
