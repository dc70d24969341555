"""Test tables' folders, and order-insensitive comparison of result rows from
Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pandas as pd


def data_dir(scale: str) -> str:
    """Folder of one bundled scale (``sf0.01``, ``odd`` ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return float(np.float32(v)) if abs(v) < 3.4e38 else float(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def rows_of(records: list[tuple]) -> Counter:
    return Counter(tuple(_canon(v) for v in r) for r in records)


def assert_same_rows(spark_df, duck_rel, columns=None) -> None:
    """Spark DataFrame rows equal DuckDB result rows as multisets."""
    cols = columns or spark_df.columns
    got = rows_of([tuple(r[c] for c in cols) for r in spark_df.collect()])
    duck_cols = [d[0] for d in duck_rel.description]
    assert sorted(duck_cols) == sorted(cols), (duck_cols, cols)
    idx = [duck_cols.index(c) for c in cols]
    want = rows_of([tuple(r[i] for i in idx) for r in duck_rel.fetchall()])
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
