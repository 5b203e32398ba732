"""Table specifications: columns, declared types and widths, required columns
and physical layout keys for the staging and star tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    width: int | None = None  # character limit of a text column
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    dist_key: str | None = None  # rows with equal keys are stored together
    sort_key: str | None = None  # rows are stored ordered by this column
    replicated: bool = False  # small dimension that joins may broadcast
    partition_cols: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


S = T.StringType()
SMALL = T.ShortType()
BIG = T.LongType()
TS = T.TimestampType()
DURATION = T.DecimalType(9, 5)
COORD = T.DecimalType(9, 6)
REGISTRATION = T.DecimalType(14, 1)

EVENTS_STAGING = TableSpec(
    "events_staging",
    (
        Column("artist", S, 200),
        Column("auth", S, 50),
        Column("firstName", S, 20),
        Column("gender", S, 10),
        Column("itemInSession", SMALL),
        Column("lastName", S, 20),
        Column("length", DURATION),
        Column("level", S, 20),
        Column("location", S, 100),
        Column("method", S, 10),
        Column("page", S, 50),
        Column("registration", REGISTRATION),
        Column("sessionId", SMALL),
        Column("song", S, 200),
        Column("status", SMALL),
        Column("ts", BIG),
        Column("userAgent", S, 300),
        Column("userId", S, 10),
    ),
    dist_key="userId",
    sort_key="artist",
)

SONGS_STAGING = TableSpec(
    "songs_staging",
    (
        Column("artist_id", S, 50),
        Column("artist_latitude", COORD),
        Column("artist_location", S, 200),
        Column("artist_longitude", COORD),
        Column("artist_name", S, 200),
        Column("duration", DURATION),
        Column("num_songs", SMALL),
        Column("song_id", S, 50),
        Column("title", S, 200),
        Column("year", SMALL),
    ),
    dist_key="artist_id",
    sort_key="artist_name",
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        Column("songplay_id", BIG),
        Column("start_time", TS, required=True),
        Column("user_id", S, 10, required=True),
        Column("level", S, 20),
        Column("song_id", S, 50, required=True),
        Column("artist_id", S, 50, required=True),
        Column("session_id", SMALL, required=True),
        Column("location", S, 100),
        Column("user_agent", S, 300),
    ),
)

USERS = TableSpec(
    "users",
    (
        Column("user_id", S, 10, required=True),
        Column("first_name", S, 20, required=True),
        Column("last_name", S, 20),
        Column("gender", S, 10),
        Column("level", S, 20),
    ),
    replicated=True,
)

SONGS = TableSpec(
    "songs",
    (
        Column("song_id", S, 50),
        Column("title", S, 200),
        Column("artist_id", S, 50),
        Column("year", SMALL),
        Column("duration", DURATION),
    ),
    sort_key="song_id",
    replicated=True,
)

ARTISTS = TableSpec(
    "artists",
    (
        Column("artist_id", S, 50, required=True),
        Column("name", S, 200),
        Column("location", S, 200),
        Column("latitude", COORD),
        Column("longitude", COORD),
    ),
    sort_key="artist_id",
    replicated=True,
)

TIME = TableSpec(
    "time",
    (
        Column("start_time", TS),
        Column("hour", SMALL),
        Column("day", SMALL),
        Column("week", SMALL),
        Column("month", SMALL),
        Column("year", SMALL),
        Column("weekday", T.BooleanType()),
    ),
    replicated=True,
)

STAGING_TABLES = (EVENTS_STAGING, SONGS_STAGING)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
TABLES = {t.name: t for t in ALL_TABLES}

# Raw inputs as delivered: parsed log events, parsed song documents and the
# unparsed log lines and song files.
LOG_EVENTS = T.StructType(
    [
        T.StructField("artist", S),
        T.StructField("auth", S),
        T.StructField("firstName", S),
        T.StructField("gender", S),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", S),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", S),
        T.StructField("location", S),
        T.StructField("method", S),
        T.StructField("page", S),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.IntegerType()),
        T.StructField("song", S),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", BIG),
        T.StructField("userAgent", S),
        T.StructField("userId", S),
        T.StructField("log_file", S),
    ]
)

SONG_DOCS = T.StructType(
    [
        T.StructField("artist_id", S),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_location", S),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_name", S),
        T.StructField("duration", T.DoubleType()),
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("song_id", S),
        T.StructField("title", S),
        T.StructField("year", T.IntegerType()),
        T.StructField("doc_path", S),
    ]
)

LOG_LINES = T.StructType(
    [T.StructField("path", S), T.StructField("line_no", BIG), T.StructField("text", S)]
)

SONG_FILES = T.StructType([T.StructField("path", S), T.StructField("body", S)])

# The app page that records a song being played.
PLAY_PAGE = "NextSong"

# What the jobs record beside the seven tables: completed steps of runs, and log files by the batch that brought them in.
RUN_LOG = TableSpec("run_log", (Column("run", S), Column("step", S), Column("value", BIG)))
APPLIED_FILES = TableSpec("applied_log_files", (Column("log_file", S),))

# The stored history of subscription levels, kept beside the seven tables.
LEVEL_POINTS = TableSpec("level_points", (Column("userId", S), Column("level", S), Column("ts", BIG), Column("events", BIG)))
LEVEL_HISTORY = TableSpec("level_history", (
    Column("user_id", S), Column("level", S), Column("valid_from", TS), Column("valid_to", TS), Column("events", BIG)))
