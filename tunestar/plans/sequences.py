"""Jobs that follow each listener's events in order: gap sessions, level
history, level changes and song-to-song transitions.

All of them use the range-partitioned scan in ``operators.sequence``, so a
listener or session with a large share of all events is split over many
tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.timeparts import ms_timestamp
from tunestar.operators.joins import matching
from tunestar.operators.partitions import distinct_rows, partitions_for, spread
from tunestar.operators.sequence import carry_forward, with_previous
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import LEVEL_HISTORY, LEVEL_POINTS, PLAY_PAGE
from tunestar.session import checkpointed, scratch_path
from tunestar.sources import raw

DEFAULT_GAP_MS = 30 * 60 * 1000


def _known(events: DataFrame) -> DataFrame:
    return events.where((F.col("userId") != "") & F.col("ts").isNotNull())


def sessionize_by_gap(events: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Sessions split where a listener is inactive for more than ``gap_ms``."""
    e = _known(events).select("userId", "ts", "page")
    prev = with_previous(e, ["userId"], ["ts"], ["ts"])
    starts = F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > gap_ms)
    tagged = carry_forward(prev, ["userId"], ["ts"], starts, F.col("ts"), "session_ms")
    return tagged.groupBy(F.col("userId").alias("user_id"), "session_ms").agg(
        ms_timestamp(F.min("ts")).alias("session_start"),
        ms_timestamp(F.max("ts")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == PLAY_PAGE, 1)).alias("plays"),
    ).drop("session_ms")


def level_points(events: DataFrame) -> DataFrame:
    """(userId, level, ts, events): how often each listener logged a level at each moment."""
    e = events.where((F.col("userId") != "") & F.col("level").isNotNull() & F.col("ts").isNotNull())
    return spread(e.select("userId", "level", "ts")).groupBy("userId", "level", "ts").agg(F.count(F.lit(1)).alias("events"))


def level_periods(points: DataFrame) -> DataFrame:
    """(userId, level, from_ms, events): maximal runs of one subscription level."""
    prev = with_previous(points, ["userId"], ["ts", "level"], ["level"])
    starts = F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))
    tagged = carry_forward(prev, ["userId"], ["ts", "level"], starts, F.struct("ts", "level"), "period")
    return tagged.groupBy("userId", F.col("period.ts").alias("from_ms"), F.col("period.level").alias("level")).agg(
        F.sum("events").alias("events")
    )


def user_level_history(points: DataFrame) -> DataFrame:
    """One row per period of constant level over :func:`level_points`, closed by the next period's start."""
    periods = level_periods(points)
    nxt = with_previous(periods, ["userId"], ["from_ms", "level"], ["from_ms"], descending=True, prefix="next_")
    return nxt.select(
        F.col("userId").alias("user_id"), "level",
        ms_timestamp("from_ms").alias("valid_from"),
        ms_timestamp("next_from_ms").alias("valid_to"),
        "events",
    )


def update_level_history(wh: Warehouse, events: DataFrame, batch: str) -> None:
    """Bring the stored level history up to date with a batch of events; a repeated batch changes nothing.

    The table of level points keeps what was logged, so that late events correct earlier periods.  Only the periods of
    listeners in the batch are computed again.  Batches may come in any order.
    """
    wh.append(LEVEL_POINTS, level_points(events), batch)
    touched = checkpointed(wh.read_batch(LEVEL_POINTS, batch).select("userId").distinct(), "touched")
    stored = wh.read(LEVEL_POINTS)
    # Dealt out by all keys: after a join by listener, one with many events would stay in a single task.
    dealt = matching(stored, touched, "userId").repartition(partitions_for(stored.count()), "userId", "level", "ts")
    points = dealt.groupBy("userId", "level", "ts").agg(F.sum("events").alias("events"))
    others = wh.read(LEVEL_HISTORY).join(touched.withColumnRenamed("userId", "user_id"), "user_id", "left_anti")
    wh.replace(LEVEL_HISTORY, others.unionByName(user_level_history(points)))


def level_changes(events: DataFrame) -> DataFrame:
    """Each event whose level differs from the listener's previous event."""
    e = events.where((F.col("userId") != "") & F.col("level").isNotNull() & F.col("ts").isNotNull()).select(
        "userId", "level", "ts"
    )
    prev = with_previous(e, ["userId"], ["ts", "level"], ["level"])
    return prev.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level"))).select(
        F.col("userId").alias("user_id"), ms_timestamp("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"), F.col("level").alias("to_level"),
    )


def known_plays(events: DataFrame, value: str) -> DataFrame:
    """Play rows of known listeners with a non-null ``value`` column."""
    return events.where((F.col("page") == PLAY_PAGE) & (F.col("userId") != "") & F.col(value).isNotNull())


def session_plays(events: DataFrame, value: str) -> DataFrame:
    """Distinct play rows of known listeners with a non-null ``value`` column."""
    return distinct_rows(known_plays(events, value), ["userId", "sessionId", "itemInSession", "ts", value])


def transitions(events: DataFrame, value: str) -> DataFrame:
    """Consecutive (from, to) values of ``value`` within each (listener, session)."""
    p = session_plays(events, value)
    prev = with_previous(p, ["userId", "sessionId"], ["itemInSession", "ts", value], [value])
    return prev.where(F.col(f"prev_{value}").isNotNull()).select(
        F.col(f"prev_{value}").alias("from_value"), F.col(value).alias("to_value")
    )


def song_transitions(events: DataFrame) -> DataFrame:
    return (
        transitions(events, "song")
        .groupBy(F.col("from_value").alias("from_song"), F.col("to_value").alias("to_song"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def sessionize_by_gap_job(spark, data_dir):
    """Sessions split by 30 minutes of inactivity, ignoring logged session ids."""
    return sessionize_by_gap(raw.log_events(spark, data_dir))


def user_level_history_job(spark, data_dir):
    """Periods of constant subscription level per listener, read from the stored history."""
    wh = Warehouse(spark, scratch_path(spark, "levels"))
    update_level_history(wh, raw.log_events(spark, data_dir), "first")
    return wh.read(LEVEL_HISTORY)


def song_transitions_job(spark, data_dir):
    """Counts of which logged title follows which within listening sessions."""
    return song_transitions(raw.log_events(spark, data_dir))


def level_changes_job(spark, data_dir):
    """Events whose subscription level differs from the listener's previous event."""
    return level_changes(raw.log_events(spark, data_dir))
