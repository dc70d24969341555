"""What every job needs: its input tables and its run parameters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sentinela import session as S
from sentinela.functions import weeks
from sentinela.operators import cursors as C
from sentinela.operators import dimension as D
from sentinela.schemas import DISEASES
from sentinela.sources import tables as TB
from sentinela.sources.parsed_zone import read_parsed_zone
from sentinela.sources.raw_zone import judged_lines, parsed_lines, raw_lines


@dataclass
class RunContext:
    """Inputs and parameters of one run over a folder of input tables.

    ``as_of`` is the run date, ``now`` the clock stamped on changed cursors.
    The target week is the last complete epidemiological week before
    ``as_of``; the legacy target pairs the calendar year with ISO week - 1.
    """

    spark: SparkSession
    root: str
    as_of: dt.date
    now: dt.datetime
    state: int = 31
    diseases: tuple[str, ...] = DISEASES
    history: int = 5

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "RunContext":
        return cls(spark, root, S.run_date(spark), S.run_clock(spark), S.state_scope(spark))

    # parameters ---------------------------------------------------------------

    @property
    def target(self) -> tuple[int, int]:
        return weeks.target_week(self.as_of)

    @property
    def compat_target(self) -> tuple[int, int]:
        return weeks.target_week_compat(self.as_of)

    @property
    def first_year(self) -> int:
        return weeks.history_years(self.as_of, self.history)[0]

    # input tables -------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        return TB.read_table(self.spark, self.root, name)

    @property
    def report_lines(self) -> DataFrame:
        return self.table(TB.REPORT_LINES)

    @property
    def cursors(self) -> DataFrame:
        return self.table(TB.CURSORS)

    @property
    def responses(self) -> DataFrame:
        return self.table(TB.RESPONSES)

    @property
    def appends(self) -> DataFrame:
        return self.table(TB.APPENDS)

    @property
    def facts(self) -> DataFrame:
        return self.table(TB.FACTS)

    # derived frames shared by many jobs ------------------------------------------

    def latest_cursors(self) -> DataFrame:
        return C.latest_cursors(self.cursors)

    def scope_keys(self) -> DataFrame:
        """Distinct places of the state in scope, times the diseases."""
        return D.key_grid(D.scope_places(self.report_lines, self.state), self.diseases)

    def lookup(self) -> DataFrame:
        return C.cursor_lookup(self.scope_keys(), self.latest_cursors(), self.first_year)

    def _stored_parse(self) -> DataFrame | None:
        stored = self.spark.conf.get("sentinela.parsed_zone", None)
        return read_parsed_zone(self.spark, stored) if stored else None

    @cached_property
    def parsed(self) -> DataFrame:
        """Every raw data line, parsed (well-formed or not).

        Read from the parsed zone named by ``sentinela.parsed_zone`` when set
        (see ``sentinela.sources.parsed_zone``), else parsed from the raw zone.
        """
        return self._stored_parse() or parsed_lines(raw_lines(self.appends))

    @cached_property
    def judged(self) -> DataFrame:
        """Every raw data line with its verdict and key, its other columns not yet typed."""
        return self._stored_parse() or judged_lines(raw_lines(self.appends))

    def raw_rows(self) -> DataFrame:
        from sentinela.schemas import FACT_NAMES

        return self.parsed.filter("ok").select("path", "line_no", "line_at", *FACT_NAMES, "disease")

    def workspace_folder(self, name: str) -> str:
        return S.run_folder(self.spark, name)
