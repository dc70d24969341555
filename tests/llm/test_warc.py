"""Archives give back what was written, and damage is noticed."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from sentinela.llm import warc


def test_pages_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 200
    html = [big, big, "small", "small", None, "", "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, "\0\r\n\r\nWARC/1.1", os.urandom(9_000_000).hex()]
    rows = [(i, f"http://h/ü\r\n{i}" if i else None, h) for i, h in enumerate(html)] + [(None, None, big)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), str(tmp_path / "a"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    last = {h: i for i, h in enumerate(html) if h and len(h.encode()) >= 1000}
    for page, _, h in rows:
        data, original = (h or "").encode(), last.get(h)
        revisit = original is not None and page != original
        assert tuple(got[page]) == (page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", original if revisit else None)
    members = b"".join(p.read_bytes() for p in (tmp_path / "a").glob("part-*"))
    assert gzip.decompress(members).count(b"WARC-Record-ID") == len(rows)


def test_sequential_reader_notices_damage():
    good = warc.page_record(1, "u", b"payload", None, False)
    for step in (1, 7, 10_000):
        twice = good + b"\0" + good
        assert [r.payload for r in warc.read_records(twice[i : i + step] for i in range(0, len(twice), step))] == [b"payload"] * 2
    plain = gzip.decompress(good)
    for bad in (plain.replace(b"payload", b"paYload"), plain[:-1], plain.replace(b"payload", b"payloa")):
        with pytest.raises(ValueError):
            list(warc.read_records([gzip.compress(bad)]))
    with pytest.raises(ValueError):
        list(warc.read_records([good[:-9]]))


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert warc.read_archives(spark, str(tmp_path / "a")).count() == 0
