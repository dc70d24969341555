"""Stored tables: only named partitions change, and a stopped write is finished or leaves no trace."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.sources.stored_tables import StoredTable

SCHEMA = T.StructType().add("k", "string").add("y", "integer").add("v", "integer")


def table_at(spark, path):
    return StoredTable(spark, str(path), SCHEMA, (F.col("k"), F.col("y")))


def rows(table, parts=None):
    return sorted(tuple(r) for r in table.read(parts).collect())


def test_only_named_partitions_change(spark, tmp_path):
    table = table_at(spark, tmp_path / "t")
    make = lambda *r: spark.createDataFrame(list(r), SCHEMA)
    assert not table.exists() and rows(table) == []
    table.overwrite(make(("a", 2020, 1), ("a", 2021, 2), ("b/=", 2020, 3), ("", None, 4), ("a", 99999, 5)))
    assert len(rows(table)) == 5
    parts = table.parts_of(make(("a", 2020, 0), ("b/=", 2020, 0)))
    assert rows(table, parts) == [("a", 2020, 1), ("b/=", 2020, 3)]
    table.replace(make(("a", 2020, 7), ("a", 2020, 8)), parts)  # the second one becomes empty
    assert rows(table) == [("", None, 4), ("a", 2020, 7), ("a", 2020, 8), ("a", 2021, 2), ("a", 99999, 5)]
    table.replace(make(), [])
    table.overwrite(table.read().where("v > 4"))
    assert rows(table) == rows(table_at(spark, tmp_path / "t")) == [("a", 2020, 7), ("a", 2020, 8), ("a", 99999, 5)]


@pytest.mark.parametrize("last_write", range(1, 6))
def test_stopped_replacement(spark, tmp_path, monkeypatch, last_write):
    make = lambda *r: spark.createDataFrame(list(r), SCHEMA)
    table = table_at(spark, tmp_path / "t")
    old, new = [("a", 2020, 1), ("a", 2021, 2)], [("a", 2020, 9)]
    table.overwrite(make(*old))
    done = []
    for name in ("_write", "_note"):
        def stopping(self, *args, _real=getattr(StoredTable, name), **options):
            if len(done) + 1 == last_write:
                raise RuntimeError("stopped")
            _real(self, *args, **options)
            done.append(name)
        monkeypatch.setattr(StoredTable, name, stopping)
    if last_write < 5:
        with pytest.raises(RuntimeError):
            table.replace(make(*new), table.parts_of(make(*new)))
    else:
        table.replace(make(*new), table.parts_of(make(*new)))
    monkeypatch.undo()
    again = table_at(spark, tmp_path / "t")
    assert rows(again) == (old if last_write < 3 else [("a", 2020, 9), ("a", 2021, 2)])
