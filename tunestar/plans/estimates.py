"""Approximate listener counts, heavy-hitter titles, session-length quantiles
and reproducible samples of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.sketches import approx_distinct, bernoulli_sample, heavy_hitters, quantiles
from tunestar.schemas import PLAY_PAGE
from tunestar.sources import raw

DEFAULT_LEVELS = [0.5, 0.9, 0.99]


def _plays(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == PLAY_PAGE)


def approx_distinct_listeners_per_artist(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    p = _plays(events).where(F.col("artist").isNotNull() & (F.col("userId") != ""))
    return approx_distinct(p, ["artist"], "userId", rsd, "listeners_estimate")


def approx_top_titles(events: DataFrame, share: float = 0.001) -> DataFrame:
    p = _plays(events).where(F.col("song").isNotNull()).select("song")
    return heavy_hitters(p, "song", share, "plays_estimate")


def session_durations(events: DataFrame) -> DataFrame:
    e = events.where((F.col("userId") != "") & F.col("ts").isNotNull())
    return e.groupBy("userId", "sessionId").agg(
        ((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("seconds")
    )


def session_length_quantiles(events: DataFrame, levels=DEFAULT_LEVELS) -> DataFrame:
    return quantiles(session_durations(events), "seconds", list(levels))


def sample_plays(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return bernoulli_sample(_plays(events), fraction, seed)


def approx_distinct_listeners_per_artist_job(spark, data_dir):
    """Estimated distinct listeners per logged artist (HyperLogLog++, 1% error)."""
    return approx_distinct_listeners_per_artist(raw.log_events(spark, data_dir))


def approx_top_titles_job(spark, data_dir):
    """Titles holding at least 0.1% of all plays, with their play counts."""
    return approx_top_titles(raw.log_events(spark, data_dir))


def session_length_quantiles_job(spark, data_dir):
    """Approximate 0.5, 0.9 and 0.99 quantiles of session duration in seconds."""
    return session_length_quantiles(raw.log_events(spark, data_dir))


def sample_plays_job(spark, data_dir):
    """A reproducible 1% Bernoulli sample of play events."""
    return sample_plays(raw.log_events(spark, data_dir))
