"""Arrow batches by complete groups of rows, and texts in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches that come sorted by ``keys`` so that no group is cut.

    Each table holds one or more complete groups; only a group that spans
    batches is held back.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        new = np.flatnonzero(np.logical_or.reduce([v[1:] != v[:-1] for v in values]))
        if held and any(held[-1][k][-1] != batch[k][0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        if len(new):
            yield pa.Table.from_batches([*held, batch.slice(0, int(new[-1]) + 1)])
            held, batch = [], batch.slice(int(new[-1]) + 1)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def portions(texts: pa.Array, most: int = 2 << 20) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about ``most`` bytes each, for work
    that needs several times the memory of its texts. A longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(start, stop - start)
        start = stop
