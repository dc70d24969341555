"""The command-line runner finds jobs and writes their results."""

from __future__ import annotations

import pytest

from sentinela.__main__ import find_job
from sentinela.plans import collection


def test_find_job():
    assert find_job("plan_requests") is collection.plan_requests
    with pytest.raises(SystemExit):
        find_job("no_such_job")
