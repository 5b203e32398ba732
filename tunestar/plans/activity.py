"""Listener activity analytics over the parsed log events.

All jobs are grouped aggregations with built-in functions: partial
aggregation runs map-side before the shuffle, so a listener with a large
share of all events costs one combined row per task, not one task.  Days and
hours are UTC and derived arithmetically from the epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.timeparts import MS_PER_DAY, iso_dow, iso_week_monday, ms_timestamp, utc_date, utc_hour
from tunestar.operators.joins import join_per_key
from tunestar.operators.partitions import distinct_rows, partitions_for, spread
from tunestar.operators.topk import top_k, top_k_per_group
from tunestar.schemas import PLAY_PAGE
from tunestar.session import checkpointed, scratch_path
from tunestar.sources import raw

ADVERT_PAGE = "Roll Advert"
UPGRADE_PAGE = "Submit Upgrade"
CANCELLED_PAGE = "Cancellation Confirmation"



def _is_play():
    return F.col("page") == PLAY_PAGE


def _known_user():
    return F.col("userId") != ""


def _count_if(cond) -> "F.Column":
    return F.count(F.when(cond, F.lit(1)))


def plays(events: DataFrame) -> DataFrame:
    return events.where(_is_play())


def plays_per_day(events: DataFrame) -> DataFrame:
    """Plays, distinct listeners and distinct (listener, session) pairs per UTC day."""
    p = plays(events).where(F.col("ts").isNotNull())
    return p.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(_known_user(), F.col("userId"))).alias("listeners"),
        F.countDistinct(F.when(_known_user(), F.col("userId")), F.col("sessionId")).alias("sessions"),
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct listeners active per UTC day and subscription level."""
    e = events.where(_known_user() & F.col("level").isNotNull() & F.col("ts").isNotNull())
    return e.groupBy(utc_date("ts").alias("day"), "level").agg(F.countDistinct("userId").alias("active_users"))


def plays_by_hour_weekday(events: DataFrame) -> DataFrame:
    """Plays per ISO day of week (Monday = 1) and UTC hour."""
    p = plays(events).where(F.col("ts").isNotNull())
    return p.groupBy(iso_dow(utc_date("ts")).cast("int").alias("iso_dow"), utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays")
    )


def artist_plays_by_hour(events: DataFrame) -> DataFrame:
    """Plays per logged artist and UTC hour of day, all dates together."""
    p = plays(events).where(F.col("artist").isNotNull())
    return p.groupBy("artist", utc_hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """The most songs playing at one millisecond of each UTC day, and the first such millisecond.

    A play runs from its event for the length of its song.  Its start and end become changes of the number of songs
    playing, summed per millisecond; a day starts with those still playing at midnight.  Running sums go over the
    minutes of a day and then within each minute, so no task gets more than a minute's 60,000 milliseconds.
    """
    p = distinct_rows(plays(events), ["ts", "length"]).select("ts", F.col("length").try_cast("decimal(38,5)").alias("length")).where(
        (F.col("length") > 0) & (F.col("length") <= F.lit("9999.99999").cast("decimal(9,5)")))
    spans = p.select("ts", (F.col("ts") + F.ceil(F.col("length") * 1000)).cast("bigint").alias("end"))
    midnight = ((F.floor(F.col("ts") / F.lit(MS_PER_DAY)) + 1) * MS_PER_DAY).cast("bigint")
    today = F.array(F.struct(F.col("ts").alias("ms"), F.lit(1).alias("change")),
                    F.struct(F.col("end").alias("ms"), F.lit(-1).alias("change")))
    both_days = F.array(F.struct(F.col("ts").alias("ms"), F.lit(1).alias("change")),
                        F.struct(midnight.alias("ms"), F.lit(1).alias("change")),
                        F.struct(F.col("end").alias("ms"), F.lit(-1).alias("change")))
    changes = spans.select(F.explode(
        F.when(F.col("end") == midnight, F.slice(today, 1, 1)).when(F.col("end") > midnight, both_days).otherwise(today)
    ).alias("c")).select("c.*")
    minute = F.floor(F.col("ms") / F.lit(60_000))
    # A play makes two changes, and a third one if it goes on at midnight.
    net = checkpointed(changes.repartition(partitions_for(2 * plays(events).count()), "ms").groupBy("ms").agg(F.sum("change").alias("change")).withColumn("minute", minute), "changes")
    day = F.floor(F.col("minute") / F.lit(1440))
    earlier = Window.partitionBy(day).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    at_start = net.groupBy("minute").agg(F.sum("change").alias("change")).select(
        "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    running = net.repartition(partitions_for(net.count()), "minute").join(at_start, "minute").select("ms", (F.col("before") + F.sum("change").over(
        Window.partitionBy("minute").orderBy("ms"))).alias("playing"))
    best = running.groupBy(utc_date("ms").alias("day")).agg(F.max(F.struct("playing", (-F.col("ms")).alias("ms"))).alias("b"))
    return best.select("day", F.col("b.playing").alias("peak_plays"), ms_timestamp(-F.col("b.ms")).alias("peak_at"))


def top_artists_by_gender_events(events: DataFrame, gender: str = "F", k: int = 3) -> DataFrame:
    """Top ``k`` (logged artist, UTC year) pairs by plays of one listener gender."""
    p = plays(events).where(F.col("artist").isNotNull() & (F.col("gender") == gender))
    counts = p.groupBy("artist", F.year(utc_date("ts")).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    return top_k(counts, [F.desc("plays"), F.asc("artist"), F.col("year").asc_nulls_first()], k)


def listening_time_per_user_day(events: DataFrame) -> DataFrame:
    """Plays, seconds listened and distinct songs per listener and UTC day."""
    p = plays(events).where(_known_user() & F.col("ts").isNotNull())
    return p.groupBy(F.col("userId").alias("user_id"), utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("length").alias("listen_seconds"),
        F.countDistinct("song").alias("distinct_songs"),
    )


def top_listeners(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listeners with most events and their share of all events."""
    total = events.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    per_user = events.where(_known_user()).groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("events")
    )
    order = [F.desc("events"), F.asc("user_id")]
    best = top_k(per_user, order, k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "events",
        (F.col("events") / F.lit(float(total or 1))).alias("share"),
    )


def first_seen(events: DataFrame) -> DataFrame:
    """(userId, first_ts) per known listener with a timestamp."""
    return events.where(_known_user() & F.col("ts").isNotNull()).groupBy("userId").agg(F.min("ts").alias("first_ts"))


def new_users_per_day(events: DataFrame) -> DataFrame:
    """Listeners first seen on each UTC day."""
    return first_seen(events).groupBy(utc_date("first_ts").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Per cohort week (Monday of a listener's first week) and later week offset,
    the cohort size and how many of its listeners were active."""
    cohorts = first_seen(events).select("userId", iso_week_monday(utc_date("first_ts")).alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = (
        events.where(_known_user() & F.col("ts").isNotNull())
        .select("userId", iso_week_monday(utc_date("ts")).alias("week"))
        .distinct()
    )
    active = (
        weeks.join(cohorts, "userId")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "userId")
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active_users")


def paid_share_by_location(events: DataFrame) -> DataFrame:
    """Plays and the share played at the paid level per listener location."""
    p = plays(events).where(F.col("location").isNotNull())
    return p.groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"), _count_if(F.col("level") == "paid").alias("paid_plays")
    ).withColumn("paid_share", F.col("paid_plays") / F.col("plays"))


def ads_per_free_listener_day(events: DataFrame) -> DataFrame:
    """Adverts shown and songs played per listener and UTC day at the free level."""
    e = events.where(_known_user() & F.col("ts").isNotNull() & (F.col("level") == "free"))
    return (
        e.groupBy(F.col("userId").alias("user_id"), utc_date("ts").alias("day"))
        .agg(_count_if(F.col("page") == ADVERT_PAGE).alias("adverts"), _count_if(_is_play()).alias("plays"))
        .where((F.col("adverts") + F.col("plays")) > 0)
    )


def upgrade_conversions(events: DataFrame) -> DataFrame:
    """Listeners who submitted an upgrade: first time, plays before it, days to it."""
    e = events.where(_known_user() & F.col("ts").isNotNull())
    upgraders = checkpointed(
        e.groupBy("userId")
        .agg(_count_if(_is_play()).alias("key_rows"), F.min("ts").alias("first_seen_ms"),
             F.min(F.when(F.col("page") == UPGRADE_PAGE, F.col("ts"))).alias("first_upgrade_ms"))
        .where(F.col("first_upgrade_ms").isNotNull()), "upgraders")
    before = (
        join_per_key(plays(e).select("userId", "ts"), upgraders.select("userId", "first_upgrade_ms", "key_rows"), "userId")
        .where(F.col("ts") < F.col("first_upgrade_ms"))
        .groupBy("userId").agg(F.count(F.lit(1)).alias("plays_before"))
    )
    return upgraders.join(before, "userId", "left").select(
        F.col("userId").alias("user_id"),
        ms_timestamp("first_seen_ms").alias("first_seen"),
        ms_timestamp("first_upgrade_ms").alias("first_upgrade"),
        F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
        F.floor((F.col("first_upgrade_ms") - F.col("first_seen_ms")) / F.lit(86_400_000)).cast("int")
        .alias("days_to_upgrade"),
    )


def churned_users(events: DataFrame) -> DataFrame:
    """Listeners who confirmed a cancellation: when, at which level, how active."""
    e = events.where(_known_user() & F.col("ts").isNotNull())
    cancelled = F.col("page") == CANCELLED_PAGE
    churners = checkpointed(
        e.groupBy("userId")
        .agg(F.count(F.lit(1)).alias("key_rows"), F.min(F.when(cancelled, F.col("ts"))).alias("cancelled_ms"),
             F.min_by(F.when(cancelled, F.col("level")), F.when(cancelled, F.col("ts"))).alias("level"))
        .where(F.col("cancelled_ms").isNotNull()), "churners")
    activity = (
        join_per_key(e.select("userId", "ts", "page"), churners.select("userId", "cancelled_ms", "key_rows"), "userId")
        .groupBy("userId")
        .agg(
            _count_if(_is_play()).alias("plays"),
            F.countDistinct(utc_date("ts")).alias("active_days"),
            _count_if(F.col("ts") > F.col("cancelled_ms")).alias("events_after"),
        )
    )
    return churners.join(activity, "userId").select(
        F.col("userId").alias("user_id"), ms_timestamp("cancelled_ms").alias("cancelled_at"), "level", "plays",
        "active_days", "events_after",
    )


def page_status_counts(events: DataFrame) -> DataFrame:
    """Events and distinct known listeners per (page, auth, method, status)."""
    return events.groupBy("page", "auth", "method", "status").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct(F.when(_known_user(), F.col("userId"))).alias("users")
    )


def state_codes(location) -> "F.Column":
    """Distinct state codes of a metro-area location: the text after its last
    comma, split on '-', each piece trimmed, empty pieces dropped."""
    loc = F.col(location) if isinstance(location, str) else location
    tail = F.when(loc.contains(","), F.substring_index(loc, ",", -1))
    pieces = F.transform(F.split(tail, "-"), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def plays_by_state(events: DataFrame) -> DataFrame:
    """Plays and listeners per state code of the listener location."""
    p = plays(events).where(F.col("location").isNotNull())
    exploded = p.select(F.explode(state_codes("location")).alias("state"), "userId")
    return exploded.groupBy("state").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(F.when(_known_user(), F.col("userId"))).alias("listeners")
    )


def user_top_songs(events: DataFrame, k: int = 5) -> DataFrame:
    """Each listener's ``k`` most played titles."""
    p = plays(events).where(_known_user() & F.col("song").isNotNull())
    counts = p.groupBy(F.col("userId").alias("user_id"), "song").agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_k_per_group(counts, ["user_id"], [F.desc("plays"), F.asc("song")], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "song", "plays")


def user_sessions(events: DataFrame) -> DataFrame:
    """Start, end, events, plays, seconds listened and songs per logged session."""
    e = events.where(_known_user() & F.col("ts").isNotNull())
    return e.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").cast("int").alias("session_id")).agg(
        ms_timestamp(F.min("ts")).alias("start_ts"),
        ms_timestamp(F.max("ts")).alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        _count_if(_is_play()).alias("plays"),
        F.coalesce(F.sum(F.when(_is_play(), F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.countDistinct(F.when(_is_play(), F.col("song"))).alias("songs"),
    )


def file_day(log_file) -> "F.Column":
    """The YYYY-MM-DD date in a log file's name, null when there is none."""
    text = F.regexp_extract(F.col(log_file), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def late_events(events: DataFrame) -> DataFrame:
    """Per log file, rows whose UTC event day is before (late) or after (early) the file's day."""
    e = events.select("log_file", file_day("log_file").alias("file_day"), utc_date("ts").alias("event_day"))
    late = F.col("event_day") < F.col("file_day")
    return e.groupBy("log_file", "file_day").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("file_day", "event_day"))).cast("int").alias("max_days_late"),
        _count_if(F.col("event_day") > F.col("file_day")).alias("early_rows"),
    )


def dedupe_log_events(events: DataFrame) -> DataFrame:
    """One row per distinct log row (all columns, nulls equal) with its number of copies."""
    return spread(events).groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))


# Jobs over the input folder.

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.log_events(spark, data_dir)


def plays_per_day_job(spark, data_dir):
    return plays_per_day(_events(spark, data_dir))


def daily_active_users_job(spark, data_dir):
    return daily_active_users(_events(spark, data_dir))


def plays_by_hour_weekday_job(spark, data_dir):
    return plays_by_hour_weekday(_events(spark, data_dir))


def top_artists_by_gender_events_job(spark, data_dir):
    return top_artists_by_gender_events(_events(spark, data_dir))


def listening_time_per_user_day_job(spark, data_dir):
    return listening_time_per_user_day(_events(spark, data_dir))


def top_listeners_job(spark, data_dir):
    return top_listeners(_events(spark, data_dir))


def new_users_per_day_job(spark, data_dir):
    return new_users_per_day(_events(spark, data_dir))


def weekly_retention_cohorts_job(spark, data_dir):
    return weekly_retention_cohorts(_events(spark, data_dir))


def paid_share_by_location_job(spark, data_dir):
    return paid_share_by_location(_events(spark, data_dir))


def ads_per_free_listener_day_job(spark, data_dir):
    return ads_per_free_listener_day(_events(spark, data_dir))


def upgrade_conversions_job(spark, data_dir):
    return upgrade_conversions(_events(spark, data_dir))


def churned_users_job(spark, data_dir):
    return churned_users(_events(spark, data_dir))


def page_status_counts_job(spark, data_dir):
    return page_status_counts(_events(spark, data_dir))


def plays_by_state_job(spark, data_dir):
    return plays_by_state(_events(spark, data_dir))


def user_top_songs_job(spark, data_dir):
    return user_top_songs(_events(spark, data_dir))


def user_sessions_job(spark, data_dir):
    return user_sessions(_events(spark, data_dir))


def late_events_job(spark, data_dir):
    return late_events(_events(spark, data_dir))


def dedupe_log_events_job(spark, data_dir):
    """Write the deduplicated events to the shared folder and read them back."""
    out = scratch_path(spark, "deduped-events")
    dedupe_log_events(_events(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


FUNNEL_STEPS = (("reached_play", [PLAY_PAGE]), ("reached_thumbs_up", ["Thumbs Up"]),
                ("reached_upgrade", ["Upgrade", "Submit Upgrade"]))


def session_funnel(events: DataFrame) -> DataFrame:
    """How many logged sessions (known listener, session id) reach a play, a
    thumbs up and an upgrade page, and how many reach all three."""
    e = events.where(_known_user() & F.col("ts").isNotNull())
    per_session = e.groupBy("userId", "sessionId").agg(
        *[F.max(F.col("page").isin(*pages).cast("int")).alias(name) for name, pages in FUNNEL_STEPS])
    all_three = F.col("reached_play") * F.col("reached_thumbs_up") * F.col("reached_upgrade")
    return per_session.agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(name).cast("bigint").alias(name.replace("reached_", "with_")) for name, _ in FUNNEL_STEPS],
        F.sum(all_three).cast("bigint").alias("with_all"),
    )


def session_funnel_job(spark, data_dir):
    """Sessions reaching a play, a thumbs up, an upgrade page, and all three."""
    return session_funnel(_events(spark, data_dir))


def artist_plays_by_hour_job(spark, data_dir):
    """Plays per logged artist and UTC hour of day."""
    return artist_plays_by_hour(raw.log_events(spark, data_dir))


def peak_concurrent_plays_job(spark, data_dir):
    """The most songs playing at the same moment on each UTC day, and when."""
    return peak_concurrent_plays(raw.log_events(spark, data_dir))
