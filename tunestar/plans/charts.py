"""Reports about music for listeners and editors: charts, song feedback, songs that go together, years in review.

Log rows that were delivered more than once count once in all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.timeparts import iso_week_monday, utc_date
from tunestar.operators.partitions import distinct_rows
from tunestar.operators.sequence import latest_in_group
from tunestar.operators.topk import top_k_per_group
from tunestar.schemas import PLAY_PAGE
from tunestar.session import checkpointed
from tunestar.sources import raw

REACTIONS = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def weekly_song_chart(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played songs of every week, with last week's position, the best one so far and weeks on the chart.

    A song is a pair of artist and title.  Weeks start on Monday (UTC); equal plays are ordered by artist, then title.
    """
    plays = distinct_rows(events.where((F.col("page") == PLAY_PAGE) & F.col("artist").isNotNull() & F.col("song").isNotNull()
                                       & F.col("ts").isNotNull()), ["ts", "artist", "song"])
    counts = plays.groupBy(iso_week_monday(utc_date("ts")).alias("week"), "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    chart = top_k_per_group(counts, ["week"], [F.desc("plays"), F.asc("artist"), F.asc("song")], k, "position")
    history = Window.partitionBy("artist", "song").orderBy("week")   # one row per week at most
    last = F.lag(F.struct("week", "position")).over(history)
    return chart.withColumn("_last", last).select(
        "week", F.col("position").cast("int").alias("position"), "artist", "song", "plays",
        F.when(F.col("_last.week") == F.date_sub("week", 7), F.col("_last.position")).cast("int").alias("previous_position"),
        F.min("position").over(history).cast("int").alias("peak_position"),
        F.count(F.lit(1)).over(history).cast("int").alias("weeks_on_chart"))


def song_feedback(events: DataFrame) -> DataFrame:
    """Plays, thumbs and playlist additions per song (artist and title, null being a value).

    The log names no song in a reaction, so it goes to the latest play before it in the listener's session.
    Sessions are read in order across many tasks, so one of any length is no bottleneck.
    """
    rows = distinct_rows(events.where((F.col("userId") != "") & F.col("ts").isNotNull() & F.col("page").isin(PLAY_PAGE, *REACTIONS)),
                         ["userId", "sessionId", "ts", "page", "itemInSession", "song", "artist"])
    is_play = F.col("page") == PLAY_PAGE
    rows = rows.select("userId", "sessionId", "ts", (~is_play).cast("int").alias("reaction"), "page",
                       *[F.when(is_play, F.col(c)).alias(c) for c in ("itemInSession", "song", "artist")])
    heard = latest_in_group(rows, ["userId", "sessionId"], ["ts", "reaction", "itemInSession", "song", "artist"],
                            F.col("reaction") == 0, F.struct("artist", "song"), "heard")
    return heard.where(F.col("heard").isNotNull()).groupBy(F.col("heard.artist").alias("artist"), F.col("heard.song").alias("song")).agg(
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        *[F.count_if(F.col("page") == page).alias(name) for page, name in REACTIONS.items()])


def songs_played_together(events: DataFrame, one_in: int = 500) -> DataFrame:
    """Pairs of titles that at least one in ``one_in`` listening sessions holds both of, in both directions.

    ``confidence`` is the share of the first title's sessions with the other one, ``lift`` how much more that is
    than the other one's share of all sessions.  Only titles that are frequent themselves are paired.
    """
    plays = events.where((F.col("page") == PLAY_PAGE) & (F.col("userId") != "") & F.col("song").isNotNull())
    heard = checkpointed(plays.select("userId", "sessionId", "song").distinct(), "heard")
    total = heard.select("userId", "sessionId").distinct().count()
    titles = checkpointed(heard.groupBy("song").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * one_in >= total), "titles")
    frequent = heard.join(titles.select("song"), "song", "left_semi")
    other = frequent.select(F.col("userId").alias("_user"), F.col("sessionId").alias("_session"), F.col("song").alias("other_song"))
    pairs = frequent.join(other, (F.col("userId") == F.col("_user")) & F.col("sessionId").eqNullSafe(F.col("_session"))
                          & (F.col("song") < F.col("other_song")))
    pairs = checkpointed(pairs.groupBy("song", "other_song").agg(F.count(F.lit(1)).alias("sessions")).where(
        F.col("sessions") * one_in >= total), "pairs")
    both = pairs.union(pairs.select("other_song", "song", "sessions"))
    return both.join(titles, "song").join(titles.select(F.col("song").alias("other_song"), F.col("n").alias("other_n")), "other_song").select(
        "song", "other_song", "sessions", (F.col("sessions") / F.col("n")).alias("confidence"),
        (F.col("sessions").cast("double") * total / (F.col("n").cast("double") * F.col("other_n"))).alias("lift"))


def listener_year_review(events: DataFrame) -> DataFrame:
    """Per listener and UTC year: plays, seconds heard, artists and songs, the favourite ones, and the longest run of days."""
    plays = events.where((F.col("page") == PLAY_PAGE) & (F.col("userId") != "") & F.col("ts").isNotNull()).distinct().select(
        F.col("userId").alias("user_id"), utc_date("ts").alias("day"), "length", "artist", "song")
    plays = checkpointed(plays.withColumn("year", F.year("day")), "plays")
    keys = ["user_id", "year"]
    heard = F.when(~F.isnan("length"), F.col("length"))
    review = plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum(heard), F.lit(0.0)).alias("listen_seconds"))
    for name in ("artist", "song"):
        counts = plays.where(F.col(name).isNotNull()).groupBy(*keys, name).agg(F.count(F.lit(1)).alias("n"))
        # The greatest count, and of equal ones the smallest name.
        best = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{name}s"), F.min(F.struct(-F.col("n"), F.col(name).alias("top"))).alias("best"))
        review = review.join(best.select(*keys, f"{name}s", F.col("best.top").alias(f"top_{name}")), keys, "left")
    days = plays.select(*keys, "day").distinct()   # at most one row per day of the year
    runs = days.withColumn("run", F.date_sub("day", F.row_number().over(Window.partitionBy(*keys).orderBy("day"))))
    longest = runs.groupBy(*keys, "run").count().groupBy(*keys).agg(F.max("count").cast("int").alias("longest_streak"))
    return review.join(longest, keys).select(
        *keys, "plays", "listen_seconds", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("artists", "songs")],
        "top_artist", "top_song", "longest_streak")


def weekly_song_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most played songs of every week, with their history on the chart."""
    return weekly_song_chart(raw.log_events(spark, data_dir))


def song_feedback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, thumbs up, thumbs down and playlist additions per song."""
    return song_feedback(raw.log_events(spark, data_dir))


def songs_played_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of titles that often occur in the same listening session."""
    return songs_played_together(raw.log_events(spark, data_dir))


def listener_year_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's year: plays, time, favourites and longest run of days."""
    return listener_year_review(raw.log_events(spark, data_dir))
