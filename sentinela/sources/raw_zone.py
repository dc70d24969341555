"""The raw zone: append-only CSV files, read back as numbered lines.

A raw file is the concatenation of its writes ("chunks") in
(``appended_at``, ``append_id``) order. Its lines are the pieces between LF
characters, numbered from 1; a trailing CR is dropped and empty pieces are
skipped. Writes do not always end with a newline, so one line may span
several writes.

Nothing here concatenates a file in one task: a single hot file may hold a
large share of all writes. Line numbers come from a prefix sum of LF counts,
computed in two levels (within hourly segments of a file, then across the
segments), so no task ever holds more than one segment of one file. Lines that
lie whole in one write are then done; only the fragments of the others are
shuffled again and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.keys import path_disease
from sentinela.functions.parsing import judge_fact_lines, parse_fact_lines
from sentinela.schemas import FACT_NAMES

APPEND_COLUMNS = ("append_id", "path", "appended_at", "chunk")


def strip_trailing_cr(text: Column) -> Column:
    """Drop one trailing CR from ``text`` (``\\z`` anchors at the very end)."""
    return F.regexp_replace(text, "\r\\z", "")


def _segment(ts: Column, minutes: int = 60) -> Column:
    """Bucket of ``minutes`` minutes of a wall-clock timestamp, from its date
    and clock fields, so buckets follow the timestamp's order in any zone."""
    minute_of_epoch = (
        F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) * 1440 + F.hour(ts) * 60 + F.minute(ts)
    )
    return F.floor(minute_of_epoch / F.lit(minutes))


def lf_offsets(writes: DataFrame, segment_minutes: int = 60, paths: DataFrame | None = None) -> DataFrame:
    """Add ``lf_before``: LF characters in earlier writes of the same path, and
    ``continues``: whether the write before this one did not end its line.

    ``writes`` has ``path``, ``appended_at``, ``append_id``, ``n_lf`` and
    ``open`` (it does not end with LF); other columns ride along. The prefix sum runs per (path, segment of
    ``segment_minutes``), then segment totals are summed per path; the
    per-path table holds one row per segment only, so a hot file spreads
    over many tasks. A file written in bursts takes a shorter segment.

    Only writes to ``paths`` are returned, when given. They are picked by their
    segments' totals, so text never moves just to look up its file.
    """
    a = writes.withColumn("seg", _segment(F.col("appended_at"), segment_minutes))
    in_order = Window.partitionBy("path", "seg").orderBy("appended_at", "append_id")
    in_seg = in_order.rowsBetween(Window.unboundedPreceding, -1)
    seg_totals = a.groupBy("path", "seg").agg(
        F.sum("n_lf").alias("seg_lf"), F.max(F.struct("appended_at", "append_id", "open"))["open"].alias("seg_open")
    )
    a = a.withColumns({"lf_in_seg": F.coalesce(F.sum("n_lf").over(in_seg), F.lit(0)), "open_in_seg": F.lag("open").over(in_order)})
    by_seg = Window.partitionBy("path").orderBy("seg")
    across = by_seg.rowsBetween(Window.unboundedPreceding, -1)
    seg_offsets = seg_totals.select(
        "path",
        "seg",
        F.coalesce(F.sum("seg_lf").over(across), F.lit(0)).alias("seg_offset"),
        F.lag("seg_open", 1, False).over(by_seg).alias("open_before_seg"),
    )
    if paths is not None:
        seg_offsets = seg_offsets.join(paths, "path", "left_semi")
    return (
        a.join(seg_offsets, ["path", "seg"])
        .withColumn("lf_before", F.col("seg_offset") + F.col("lf_in_seg"))
        .withColumn("continues", F.coalesce("open_in_seg", "open_before_seg"))
        .drop("seg", "seg_offset", "lf_in_seg", "open_in_seg", "open_before_seg", "open")
    )


def _lf_count(chunk: Column) -> Column:
    # Splitting on one plain character takes Java's fast path; a regex
    # replace would cost several times more over the whole raw zone.
    return (F.size(F.split(chunk, "\n", -1)) - 1).cast("long")


def _is_open(chunk: Column) -> Column:
    return ~F.endswith(chunk, F.lit("\n"))


def chunk_offsets(appends: DataFrame, segment_minutes: int = 60, paths: DataFrame | None = None) -> DataFrame:
    """Each write with ``n_lf``, ``lf_before`` and ``continues`` (see ``lf_offsets``)."""
    with_counts = appends.select(*APPEND_COLUMNS, _lf_count(F.col("chunk")).alias("n_lf"), _is_open(F.col("chunk")).alias("open"))
    return lf_offsets(with_counts, segment_minutes, paths)


def raw_lines(
    appends: DataFrame, keep_empty: bool = False, segment_minutes: int = 60, paths: DataFrame | None = None
) -> DataFrame:
    """Numbered lines of every raw file in an append log, or of the files in ``paths``.

    Input columns: ``append_id``, ``path``, ``appended_at``, ``chunk``.
    Output: ``path``, ``line_no`` (1-based piece position), ``line`` (trailing
    CR dropped) and ``line_at`` (``appended_at`` of the write holding the
    line's last character). Empty lines are skipped unless ``keep_empty``.
    """
    a = chunk_offsets(appends, segment_minutes, paths)
    pieces = a.select(
        "path",
        "appended_at",
        "append_id",
        "n_lf",
        "lf_before",
        "continues",
        F.posexplode(F.split("chunk", "\n", -1)).alias("k", "frag"),
    )
    pieces = pieces.withColumn("line_no", (F.col("lf_before") + F.col("k") + 1).cast("int"))

    # A line may span writes, and its fragments regroup by (path, line_no). A
    # piece is a whole line if its own write both begins and ends it. Both
    # branches read the same shuffled text; it is not written twice.
    pieces = pieces.filter(F.length("frag") > 0)
    whole = (F.col("k") < F.col("n_lf")) & ((F.col("k") > 0) | ~F.col("continues"))
    joined = pieces.filter(~whole).groupBy("path", "line_no").agg(
        F.sort_array(F.collect_list(F.struct("appended_at", "append_id", "frag"))).alias("parts")
    )
    joined = joined.select(
        "path",
        "line_no",
        F.array_join(F.col("parts.frag"), "").alias("line"),
        F.element_at("parts", -1)["appended_at"].alias("line_at"),
    )
    lines = pieces.filter(whole).select("path", "line_no", F.col("frag").alias("line"), F.col("appended_at").alias("line_at")).unionByName(joined)
    lines = lines.withColumn("line", strip_trailing_cr(F.col("line")))
    if not keep_empty:
        lines = lines.filter(F.length("line") > 0)
    return lines


def file_headers(appends: DataFrame) -> DataFrame:
    """``path`` and ``header``: the text before a file's first LF, trailing
    CR dropped (empty when the file starts with LF).

    Only writes with no LF before them hold header text. Their ids come from
    the offset pass over write metadata alone; then only their text is read
    back, through a size-checked broadcast semi-join, so the raw text is
    never shuffled to find one line per file.
    """
    meta = appends.select("append_id", "path", "appended_at", _lf_count(F.col("chunk")).alias("n_lf"), _is_open(F.col("chunk")).alias("open"))
    head_ids = lf_offsets(meta).filter(F.col("lf_before") == 0).select("append_id")
    heads = appends.join((head_ids), "append_id", "left_semi").withColumn(
        "n_lf", _lf_count(F.col("chunk"))
    )
    text = F.when(F.col("n_lf") > 0, F.substring_index("chunk", "\n", 1)).otherwise(F.col("chunk"))
    parts = heads.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("appended_at", "append_id", text.alias("text")))).alias("parts")
    )
    header = F.array_join(F.col("parts.text"), "")
    return parts.select("path", strip_trailing_cr(header).alias("header"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines (``line_no > 1``) of raw files against the schema.

    Input: ``path``, ``line_no``, ``line``, ``line_at``. Output adds the
    parse struct's fields: ``ok``, ``reason`` and the 30 typed columns, plus
    ``disease`` taken from the path.
    """
    data = lines.filter(F.col("line_no") > 1).select("path", "line_no", "line", "line_at")
    p = parse_fact_lines(data)
    return p.select(
        "path",
        "line_no",
        "line",
        "line_at",
        "ok",
        "reason",
        *FACT_NAMES,
        path_disease(F.col("path")).alias("disease"),
    )


def judged_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``ok``, ``reason``, ``id``, ``versao_modelo`` and
    ``disease`` as in ``parsed_lines``; the other columns stay in ``line``."""
    data = lines.filter(F.col("line_no") > 1).select("path", "line_no", "line", "line_at")
    return judge_fact_lines(data).withColumn("disease", path_disease(F.col("path")))


def raw_rows(appends: DataFrame) -> DataFrame:
    """Well-formed typed rows of every raw file.

    Columns: ``path``, ``line_no``, ``line_at``, the 30 typed columns and
    ``disease``. Rows with a null ``id`` are kept.
    """
    p = parsed_lines(raw_lines(appends))
    return p.filter("ok").select("path", "line_no", "line_at", *FACT_NAMES, "disease")
