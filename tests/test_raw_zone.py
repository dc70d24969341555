"""Raw files rebuilt from their writes equal plain concatenation and split."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from sentinela.schemas import APPEND_SCHEMA
from sentinela.sources.raw_zone import chunk_offsets, file_headers, raw_lines


def brute_lines(appends):
    """Concatenate each file's writes in order, split on LF, drop one trailing
    CR, skip empty lines; a line's time is that of the write holding its
    last character."""
    out = {}
    by_path = {}
    for a in appends:
        by_path.setdefault(a[1], []).append(a)
    for path, writes in by_path.items():
        writes.sort(key=lambda w: (w[2], w[0]))
        text, owner = "", []
        for w in writes:
            text += w[3]
            owner += [w[2]] * len(w[3])
        pos = 0
        for i, piece in enumerate(text.split("\n")):
            line = piece[:-1] if piece.endswith("\r") else piece
            if line:
                out[(path, i + 1)] = (line, owner[pos + len(piece) - 1])
            pos += len(piece) + 1
    return out


def spark_lines(spark, appends, segment_minutes=60):
    df = spark.createDataFrame(appends, APPEND_SCHEMA)
    return {(r.path, r.line_no): (r.line, r.line_at) for r in raw_lines(df, segment_minutes=segment_minutes).collect()}


def test_hand_made_writes(spark):
    t = dt.datetime(2025, 6, 1, 8, 0, 0)
    h = dt.timedelta(hours=1)
    # Made-up writes: a glued record, a line spanning three writes across
    # hour segments, CRLF endings, an empty write and a header-only file.
    appends = [
        (1, "dengue/3100000-2025.csv", t, "head\nrow1\nrow2"),
        (2, "dengue/3100000-2025.csv", t + h, "row3\r\nro"),
        (3, "dengue/3100000-2025.csv", t + 2 * h, "w4 middle"),
        (4, "dengue/3100000-2025.csv", t + 3 * h, ""),
        (5, "dengue/3100000-2025.csv", t + 5 * h, " end\nrow5\n"),
        (6, "zika/3100000-2025.csv", t, "head only\n"),
        (7, "zika/3100001-2025.csv", t, "\nstarts with LF\n"),
    ]
    got = spark_lines(spark, appends)
    assert got == brute_lines(appends)
    assert got[("dengue/3100000-2025.csv", 3)] == ("row2row3", t + h)
    assert got[("dengue/3100000-2025.csv", 4)] == ("row4 middle end", t + 5 * h)
    headers = {r.path: r.header for r in file_headers(spark.createDataFrame(appends, APPEND_SCHEMA)).collect()}
    assert headers == {
        "dengue/3100000-2025.csv": "head",
        "zika/3100000-2025.csv": "head only",
        "zika/3100001-2025.csv": "",
    }


def test_only_writes_after_an_open_end_continue_a_line(spark):
    """The others' lines are whole and need no regrouping, within an hour and across hours."""
    t, path = dt.datetime(2025, 6, 1, 8), "dengue/3100000-2025.csv"
    texts = ["head\nrow1\n", "row2\nro", "w3\n", "row4\n", "row5", "\nrow6\n"]
    appends = [(i, path, t + dt.timedelta(minutes=25 * i), text) for i, text in enumerate(texts)]
    writes = chunk_offsets(spark.createDataFrame(appends, APPEND_SCHEMA)).orderBy("append_id").collect()
    assert [w.continues for w in writes] == [False, False, True, False, False, True]
    assert [w.lf_before for w in writes] == [0, 2, 3, 4, 5, 5]


def test_lines_of_chosen_files(spark):
    t = dt.datetime(2025, 6, 1, 8)
    appends = [(i, f"zika/{i % 3}-2025.csv", t + dt.timedelta(minutes=25 * i), f"a{i}\nb{i}") for i in range(12)]
    log = spark.createDataFrame(appends, APPEND_SCHEMA)
    chosen = spark.createDataFrame([("zika/1-2025.csv",), ("zika/2-2025.csv",), ("zika/9-2025.csv",)], "path string")
    want = raw_lines(log).where("path <> 'zika/0-2025.csv'").collect()
    assert sorted(raw_lines(log, paths=chosen).collect()) == sorted(want) and len(want) == 10


def test_one_hot_file_with_many_segments(spark):
    """One file written 600 times over 300 hours, many writes unterminated."""
    rng = random.Random(7)
    t = dt.datetime(2024, 1, 1)
    appends = []
    for i in range(600):
        text = "".join(rng.choice(["a", "b", "\n", "\r\n", ","]) for _ in range(rng.randint(0, 12)))
        appends.append((i, "dengue/3199999-2024.csv", t + dt.timedelta(minutes=30 * i), text))
    appends.append((1000, "zika/3199999-2024.csv", t, "x\ny"))
    want = brute_lines(appends)
    assert spark_lines(spark, appends) == want
    assert spark_lines(spark, appends, segment_minutes=7) == want


writes = st.lists(
    st.tuples(
        st.sampled_from(["dengue/1-2020.csv", "zika/2-2021.csv"]),
        st.integers(min_value=0, max_value=72),
        st.text(alphabet="ab,\r\n", max_size=8),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=12, deadline=None)
@given(writes)
def test_random_writes(spark, ws):
    t = dt.datetime(2023, 3, 1)
    appends = [(i, p, t + dt.timedelta(hours=hr), txt) for i, (p, hr, txt) in enumerate(ws)]
    assert spark_lines(spark, appends) == brute_lines(appends)
