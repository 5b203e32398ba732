"""The whole run from raw JSON: load, build the star, audit and report, in one resumable call.

A star row that would have a null in a required column is set aside with a
reason instead of failing the run.  Every step writes under the run's name and
is then recorded with its number of rejected rows, so a repeated call skips
what is finished and ends in the same tables and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.checks import unchecked
from tunestar.functions.timeparts import DEFAULT_WEEKDAY_DAYS
from tunestar.operators.identity import assign_dense_ids
from tunestar.operators.star import artist_rows, song_rows, songplay_rows, time_rows, user_rows
from tunestar.plans import pipeline
from tunestar.plans.runlog import RunLog
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import ARTISTS, EVENTS_STAGING, SONGPLAYS, SONGS, SONGS_STAGING, TIME, USERS, TableSpec
from tunestar.session import checkpointed, write_partition


def set_aside_path(wh: Warehouse, spec: TableSpec) -> str:
    """Folder of the rows of ``spec`` that runs could not store, with a ``reason`` and the run as ``batch``."""
    return f"{wh.root}/{spec.name}_set_aside"


def _append_complete(wh: Warehouse, spec: TableSpec, rows: DataFrame, run: str, strict: bool) -> int:
    """Append the rows without a missing value and set the others aside; returns how many those are."""
    missing = F.coalesce(F.lit(None).cast("string"), *[
        F.when(F.col(c).isNull(), F.lit(f"{c}: null in a required column")) for c in spec.required if c in rows.columns])
    rows = checkpointed(rows.withColumn("reason", missing), spec.name)
    bad = rows.where("reason is not null")
    rejected = bad.count()
    if strict and rejected:
        raise pipeline.BadInputError(f"{spec.name}: {rejected} rows lack a required value; the table is unchanged")
    write_partition(bad, set_aside_path(wh, spec), run)
    good = rows.where("reason is null").drop("reason")
    if spec is not SONGPLAYS:
        wh.append(spec, good, run)
        return rejected
    numbered = assign_dense_ids(good, "songplay_id", pipeline.next_songplay_id(wh, run), pipeline.SONGPLAY_ORDER)
    try:
        wh.append(spec, numbered.rows, run)
    finally:
        numbered.release()
    return rejected


def run_from_raw(wh: Warehouse, lines: DataFrame, files: DataFrame, run: str, strict: bool = False,
                 weekday_days=DEFAULT_WEEKDAY_DAYS, **report_args) -> pipeline.RunResult:
    """Load log lines and song files, build the star and return the audit and both reports.

    ``lines`` has ``path``, ``line_no`` and ``text``; ``files`` has ``path`` and ``body``.  The audit has one row per
    table: ``table_name``, ``row_count`` and ``rejected``, the documents or rows that this run set aside.  With
    ``strict`` the first bad document or missing value fails the run before its table changes.
    """
    wh.create_all()
    log = RunLog(wh)
    done = log.steps(run)
    steps = (
        (EVENTS_STAGING, lambda: pipeline.load_events(wh, lines, strict, run=run).rows_rejected),
        (SONGS_STAGING, lambda: pipeline.load_songs(wh, files, strict, run=run).rows_rejected),
        (SONGPLAYS, lambda: songplay_rows(wh.read(EVENTS_STAGING), wh.read(SONGS_STAGING), check=unchecked)),
        (USERS, lambda: user_rows(wh.read(EVENTS_STAGING), check=unchecked)),
        (SONGS, lambda: song_rows(wh.read(SONGS_STAGING))),
        (ARTISTS, lambda: artist_rows(wh.read(SONGS_STAGING), check=unchecked)),
        (TIME, lambda: time_rows(wh.read(SONGPLAYS), weekday_days)),
    )
    for spec, step in steps:
        if spec.name not in done:
            out = step()
            done[spec.name] = out if isinstance(out, int) else _append_complete(wh, spec, out, run, strict)
            log.mark(run, spec.name, done[spec.name])
    rejected = wh.spark.createDataFrame([(spec.name, done[spec.name]) for spec, _ in steps],
                                        "table_name string, rejected bigint")
    audit = wh.counts().join(rejected, "table_name")
    return pipeline.RunResult(audit, *pipeline.stored_reports(wh, **report_args))
