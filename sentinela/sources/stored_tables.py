"""Tables that jobs keep between runs: plain Parquet folders.

A table may be partitioned, for instance by disease and year. ``replace`` then
rewrites only the partitions that it is given, with Spark's dynamic partition
overwrite. Spark cannot overwrite files that it is reading, and a stop while it
swaps partitions could lose one. So the new rows are first written whole to
``<path>-next``, then the partitions to be swapped are noted in
``<path>-pending``. Whoever opens the table next finishes a swap found there; a
stop before that leaves the table as it was. The note also tells a finished table
from one that was stopped while it was created.

One writer at a time is assumed. A frame read from a table is valid until the
table is next written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

Part = tuple[str, int]
WHOLE: Part = ("", 0)  # noted when the whole table is swapped
PART_COLUMNS = ("part_name", "part_year")
NO_YEAR = -1


def part_name(name: Column) -> Column:
    """A partition's name: letters, digits and ``_``, whatever the data hold."""
    return F.concat(F.lit("p_"), F.regexp_replace(F.coalesce(name, F.lit("")), "[^A-Za-z0-9]", "_"))


def part_year(year: Column) -> Column:
    """A partition's year; unlikely and missing years share one partition."""
    return F.when(year.between(1900, 2199), year.cast("int")).otherwise(F.lit(NO_YEAR))


class StoredTable:
    """A table at ``path``; ``parts`` gives the columns (name, year) that tell a row's partition."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, parts: tuple[Column, Column] | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.parts = (part_name(parts[0]), part_year(parts[1])) if parts else None
        self._opened = False

    def exists(self) -> bool:
        """Whether the table was ever written whole. Finishes a swap that was stopped."""
        if not self._opened:
            try:
                pending = [tuple(r) for r in self.spark.read.schema("name string, year int").parquet(f"{self.path}-pending").collect()]
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return False
            if pending:
                self._swap(pending)
            self._opened = True
        return True

    def read(self, parts: list[Part] | None = None) -> DataFrame:
        """All rows, or those of some partitions; none if the table does not exist."""
        names = self.schema.fieldNames()
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self._file_schema()).parquet(self.path)
        if parts is not None:
            chosen = F.lit(False)
            for name in sorted({n for n, _ in parts}):
                chosen |= (F.col(PART_COLUMNS[0]) == name) & F.col(PART_COLUMNS[1]).isin([y for n, y in parts if n == name])
            rows = rows.where(chosen)
        return rows.select(*names)

    def parts_of(self, rows: DataFrame) -> list[Part]:
        """The partitions that ``rows`` belong to: one for each name and year at most."""
        return sorted(tuple(r) for r in rows.select(*self.parts).distinct().collect())

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self.stage(rows)
        self.publish([WHOLE])

    def replace(self, rows: DataFrame, parts: list[Part]) -> None:
        """Replace the partitions ``parts`` by ``rows``, which belong to them; the others stay."""
        if parts or not self.exists():
            self.stage(rows)
            self.publish(parts)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` without changing the table, and return them as written;
        ``publish`` puts them in. Jobs that need the rows before read them from here."""
        path = f"{self.path}-next" if self.exists() else self.path
        self._write(rows, path)
        return self.spark.read.schema(self._file_schema()).parquet(path).select(*self.schema.fieldNames())

    def publish(self, parts: list[Part]) -> None:
        """Replace the partitions ``parts`` by the staged rows; a new table takes them as they are."""
        if not self.exists():
            self._note([])
            self._opened = True
        elif parts:
            self._note(parts)
            self._swap(parts)

    def _swap(self, parts: list[Part]) -> None:
        new = self.spark.read.schema(self._file_schema()).parquet(f"{self.path}-next")
        if parts == [WHOLE]:
            self._write(new, self.path)
        else:
            self._write(new, self.path, partitionOverwriteMode="dynamic")
            for name, year in set(parts) - {tuple(r) for r in new.select(*PART_COLUMNS).distinct().collect()}:
                empty = self.spark.createDataFrame([], self.schema)
                empty.write.mode("overwrite").parquet(f"{self.path}/{PART_COLUMNS[0]}={name}/{PART_COLUMNS[1]}={year}")
        self._note([])

    def _write(self, rows: DataFrame, path: str, **options: str) -> None:
        rows = rows.select(*self.schema.fieldNames())
        writer = rows.write if not self.parts else rows.select("*", *(c.alias(n) for c, n in zip(self.parts, PART_COLUMNS))).write.partitionBy(*PART_COLUMNS)
        writer.mode("overwrite").options(**options).parquet(path)

    def _note(self, pending: list[Part]) -> None:
        self.spark.createDataFrame(pending, "name string, year int").coalesce(1).write.mode("overwrite").parquet(f"{self.path}-pending")

    def _file_schema(self) -> T.StructType:
        more = [T.StructField(PART_COLUMNS[0], T.StringType()), T.StructField(PART_COLUMNS[1], T.IntegerType())]
        return T.StructType([*self.schema.fields, *(more if self.parts else [])])
