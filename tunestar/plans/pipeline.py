"""The load-transform-audit-report run and its steps.

Steps, in order: reset the schema (optional), load the two staging tables,
append the five star tables, audit the row counts of all seven tables and run
the two reports.  Every step appends; nothing is deduplicated across runs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.timeparts import DEFAULT_WEEKDAY_DAYS
from tunestar.operators.identity import assign_dense_ids
from tunestar.operators.joins import DEFAULT_BROADCAST_BYTES
from tunestar.operators.star import artist_rows, conform, counted_documents, song_rows, songplay_rows, time_rows, user_rows
from tunestar.plans import reports
from tunestar.plans.runlog import RunLog, record_log_files
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import (ARTISTS, EVENTS_STAGING, SONGPLAYS, SONGS, SONGS_STAGING, TIME, USERS)
from tunestar.session import read_partitions, write_partition
from tunestar.sources.json_loader import parse_documents
from tunestar.sources.raw import read_log_files

# Folders under the warehouse root that keep rejected lines and files with a reason.
EVENTS_QUARANTINE = "events_quarantine"
SONGS_QUARANTINE = "songs_quarantine"
# Order in which one build numbers its songplays rows, so ids are repeatable.
SONGPLAY_ORDER = ["start_time", "user_id", "song_id", "artist_id", "session_id", "level", "location", "user_agent"]


class BadInputError(ValueError):
    """Raised by a strict load when any input document cannot be loaded."""


@dataclass
class LoadOutcome:
    table_name: str
    rows_loaded: int
    rows_rejected: int
    loaded: DataFrame  # good rows with their provenance columns
    rejected: DataFrame  # provenance columns and a reason


def reset_schema(wh: Warehouse) -> None:
    """Drop all seven tables with their data and create them empty."""
    wh.reset_all()


def _append_parsed(wh: Warehouse, parsed: DataFrame, spec, keys: list[str], quarantine: str,
                   strict: bool, run: str | None) -> LoadOutcome:
    """Store the parsed documents once with their provenance; the table and the quarantine are filled from that copy."""
    run = run or uuid.uuid4().hex
    store = f"{wh.root}/{spec.name}_parsed"
    write_partition(parsed.where(~F.col("blank")), store, run)
    parsed = read_partitions(wh.spark, store, parsed.schema).where(F.col("batch") == run)
    tally = parsed.agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("good"), F.count("reason").alias("bad")).first()
    good, bad = int(tally["good"]), int(tally["bad"])
    if strict and bad:
        raise BadInputError(f"{spec.name}: {bad} input documents cannot be loaded; the table is unchanged")
    loaded = parsed.where(F.col("reason").isNull()).select(*keys, *spec.names)
    rejected = parsed.where(F.col("reason").isNotNull()).select(*keys, "reason")
    wh.append(spec, loaded, run)
    write_partition(rejected, f"{wh.root}/{quarantine}", run)
    return LoadOutcome(spec.name, good, bad, loaded, rejected)


def load_events(wh: Warehouse, lines: DataFrame, strict: bool = False,
                jsonpaths: list[str] | None = None, run: str | None = None) -> LoadOutcome:
    """Append good log lines (path, line_no, text) to events_staging; quarantine bad ones.

    Keys map to columns by name, or through ``jsonpaths`` (the i-th path
    fills the i-th column) when given.  With ``run`` a repeated load adds nothing.
    """
    parsed = parse_documents(lines, "text", EVENTS_STAGING, ["path", "line_no"], jsonpaths)
    return _append_parsed(wh, parsed, EVENTS_STAGING, ["path", "line_no"], EVENTS_QUARANTINE, strict, run)


def load_songs(wh: Warehouse, files: DataFrame, strict: bool = False, run: str | None = None) -> LoadOutcome:
    """Append good song files (path, body) to songs_staging; quarantine bad ones."""
    parsed = parse_documents(files, "body", SONGS_STAGING, ["path"])
    return _append_parsed(wh, parsed, SONGS_STAGING, ["path"], SONGS_QUARANTINE, strict, run)


def load_log_archive(wh: Warehouse, path: str, strict: bool = False, run: str | None = None) -> DataFrame:
    """Load one large text file of log lines into events_staging; many tasks read it, a block each.

    Returns the good rows with their ``line_no`` in the file; bad lines go to the quarantine with theirs.
    """
    lines = read_log_files(wh.spark, path)
    return load_events(wh, lines, strict, run=run).loaded.drop("path")


def load_staging(wh: Warehouse, lines: DataFrame, files: DataFrame, strict: bool = False) -> DataFrame:
    """Load log lines, then song files; one (table_name, rows_loaded, rows_rejected) row each."""
    outcomes = [load_events(wh, lines, strict), load_songs(wh, files, strict)]
    return wh.spark.createDataFrame(
        [(o.table_name, o.rows_loaded, o.rows_rejected) for o in outcomes],
        "table_name string, rows_loaded bigint, rows_rejected bigint",
    )


def stage_parsed(wh: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Append already-parsed events and song documents to staging, types enforced."""
    stage_run(wh, events, songs)


def next_songplay_id(wh: Warehouse, excluding_batch: str | None = None) -> int:
    """One more than the largest stored songplay id (0 for an empty table)."""
    fact = wh.read(SONGPLAYS) if excluding_batch is None else wh.read_other_batches(SONGPLAYS, excluding_batch)
    top = fact.agg(F.max("songplay_id").alias("m")).first()["m"]
    return 0 if top is None else int(top) + 1


def build_songplays(wh: Warehouse, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                    events: DataFrame | None = None, batch: str | None = None,
                    start: int | None = None) -> int:
    """Append the title-matched fact with ids continuing after the stored maximum.

    ``events`` defaults to all of events_staging.  With ``batch`` the rows
    take the place of those that an earlier attempt stored under that name (the batch's own
    rows are left out when finding the next id, so a repeat numbers the same way);
    ``start`` fixes the first id.
    """
    events = wh.read(EVENTS_STAGING) if events is None else events
    rows = songplay_rows(events, counted_documents(wh.read(SONGS_STAGING)), max_broadcast_bytes)
    first = next_songplay_id(wh, batch) if start is None else start
    numbered = assign_dense_ids(rows, "songplay_id", first, SONGPLAY_ORDER, copies="copies")
    try:
        wh.append(SONGPLAYS, numbered.rows, batch)
    finally:
        numbered.release()
    return numbered.count


def _append_counted(wh: Warehouse, spec, df: DataFrame, batch: str | None = None) -> int:
    return wh.read_batch(spec, wh.append(spec, df, batch)).count()


STAR_STEPS = ("songplays", "users", "songs", "artists", "time")


def build_star(wh: Warehouse, weekday_days=DEFAULT_WEEKDAY_DAYS,
               max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, run: str | None = None) -> DataFrame:
    """Append songplays, users, songs, artists and time, in that order.

    time is built from the stored songplays.  A failing build raises; tables
    built before it keep their rows and later ones are not built.  With
    ``run`` every step is recorded in the run log and a repeated call skips
    finished steps and redoes the others in place.
    Returns one (table_name, rows_added) row per star table.
    """
    log = RunLog(wh) if run is not None else None
    done = log.steps(run) if log else {}
    events = wh.read(EVENTS_STAGING)
    songs = wh.read(SONGS_STAGING)
    added = []
    for step in STAR_STEPS:
        if step in done:
            added.append((step, done[step]))
            continue
        if step == "songplays":
            start = done.get("songplays_start")
            if log is not None and start is None:
                start = next_songplay_id(wh, run)
                log.mark(run, "songplays_start", start)
            n = build_songplays(wh, max_broadcast_bytes, batch=run, start=start)
        elif step == "users":
            n = _append_counted(wh, USERS, user_rows(events), run)
        elif step == "songs":
            n = _append_counted(wh, SONGS, song_rows(songs), run)
        elif step == "artists":
            n = _append_counted(wh, ARTISTS, artist_rows(songs), run)
        else:
            n = _append_counted(wh, TIME, time_rows(wh.read(SONGPLAYS), weekday_days), run)
        if log is not None:
            log.mark(run, step, n)
        added.append((step, n))
    return wh.spark.createDataFrame(added, "table_name string, rows_added bigint")


def row_count_audit(wh: Warehouse) -> DataFrame:
    """(table_name, row_count) for the seven tables."""
    return wh.counts()


@dataclass
class RunResult:
    audit: DataFrame
    top_artists: DataFrame
    top_songs: DataFrame


def stage_run(wh: Warehouse, events: DataFrame, songs: DataFrame, run: str | None = None) -> None:
    """Append parsed events, then song documents, to staging; with ``run``
    each table's step is logged and skipped when repeated."""
    log = RunLog(wh) if run is not None else None
    done = log.steps(run) if log else {}
    record_log_files(wh, events, run or uuid.uuid4().hex)
    for spec, df in ((EVENTS_STAGING, events), (SONGS_STAGING, songs)):
        if spec.name in done:
            continue
        wh.append(spec, conform(df, spec), run)
        if log is not None:
            log.mark(run, spec.name)


def run_etl(wh: Warehouse, events: DataFrame, songs: DataFrame, reset: bool = False,
            gender: str = "F", artists_k: int = 3, location: str | None = None, songs_k: int = 1,
            weekday_days=DEFAULT_WEEKDAY_DAYS, run: str | None = None) -> RunResult:
    """Whole run over parsed inputs: optional reset, staging, star, audit, reports.

    With a ``run`` name the run is resumable: calling it again with the same
    name after a stop finishes the remaining steps and leaves the tables as
    one clean run would.  Without ``location`` the song report uses the
    location with the most songplays rows (ties to the smallest name).
    """
    wh.create_all()
    if reset and (run is None or not RunLog(wh).steps(run)):   # a resumed run has reset its tables already
        reset_schema(wh)
        if run is not None:
            RunLog(wh).mark(run, "reset")
    stage_run(wh, events, songs, run)
    build_star(wh, weekday_days, run=run)
    if run is not None:
        RunLog(wh).mark(run, "complete")
    return RunResult(row_count_audit(wh), *stored_reports(wh, gender, artists_k, location, songs_k))


def stored_reports(wh: Warehouse, gender: str = "F", artists_k: int = 3, location: str | None = None,
                   songs_k: int = 1) -> tuple[DataFrame, DataFrame]:
    """Top artists of one listener gender and top songs of one location, over the stored tables."""
    fact = wh.read(SONGPLAYS)
    if location is None:
        location = reports.busiest_location(fact)
    top_artists = reports.top_artists_by_gender(fact, wh.read(ARTISTS), wh.read(TIME), wh.read(USERS),
                                                gender, artists_k)
    top_songs = reports.top_songs_by_location(fact, wh.read(SONGS), location, songs_k)
    return top_artists, top_songs


def restart_after_stop(wh: Warehouse, events: DataFrame, songs: DataFrame, run: str, **run_args) -> RunResult:
    """Finish a stopped run so the tables equal one clean run.

    Steps recorded in the run log are kept; every other step is redone and takes
    the place of whatever a stopped attempt stored.  Restarting a finished run
    changes nothing.
    """
    return run_etl(wh, events, songs, run=run, **run_args)
