"""Merge newly landed log files into an existing warehouse.

A batch of log events (for example the rows of some newly arrived daily log
files) is appended to events_staging; its songplays continue the dense ids;
users and time receive only tuples and seconds they do not already hold.
songs and artists do not change, because the song catalog does not.  Each
step writes under the batch's name and is recorded in the run log, so a batch
applied twice, or resumed after a stop, changes nothing further.  The log files
of every batch are recorded too: rows of a file that another batch brought in
are skipped, whatever the new batch is called.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tunestar.functions.timeparts import DEFAULT_WEEKDAY_DAYS
from tunestar.operators.star import conform, time_rows, user_rows
from tunestar.plans import pipeline
from tunestar.plans.runlog import RunLog, record_log_files, without_applied_files
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import EVENTS_STAGING, SONGPLAYS, TIME, USERS
from tunestar.session import checkpointed


def _new_only(rows: DataFrame, existing: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``rows`` with no equal row in ``existing`` (nulls equal)."""
    cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(existing[c]) for c in cols])
    return rows.join(existing, cond, "left_anti")


def apply_log_batch(wh: Warehouse, events: DataFrame, batch: str,
                    weekday_days=DEFAULT_WEEKDAY_DAYS) -> dict[str, int | None]:
    """Apply one batch of parsed log events exactly once; returns the run-log steps."""
    log = RunLog(wh)
    done = log.steps(batch)
    if "complete" in done:
        return done
    if EVENTS_STAGING.name not in done:
        events = without_applied_files(wh, events, batch)
        wh.append(EVENTS_STAGING, conform(events, EVENTS_STAGING), batch)
        record_log_files(wh, events, batch)
        log.mark(batch, EVENTS_STAGING.name)
    staged = wh.read_batch(EVENTS_STAGING, batch)
    if "songplays" not in done:
        start = done.get("songplays_start")
        if start is None:
            start = pipeline.next_songplay_id(wh, batch)
            log.mark(batch, "songplays_start", start)
        n = pipeline.build_songplays(wh, events=staged, batch=batch, start=start)
        log.mark(batch, "songplays", n)
    if "users" not in done:
        users = _new_only(user_rows(staged), wh.read_other_batches(USERS, batch), USERS.names)
        wh.append(USERS, checkpointed(users, "users"), batch)
        log.mark(batch, "users")
    if "time" not in done:
        seconds = wh.read_batch(SONGPLAYS, batch).select("start_time").distinct()
        fresh = seconds.join(wh.read_other_batches(TIME, batch).select("start_time"), "start_time", "left_anti")
        wh.append(TIME, checkpointed(time_rows(fresh, weekday_days), "time"), batch)
        log.mark(batch, "time")
    log.mark(batch, "complete")
    return log.steps(batch)
