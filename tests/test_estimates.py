import math

import pytest

from tunestar.plans import estimates as E
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_listener_estimates_within_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, exact = duckdb_rows(d, "SELECT artist, count(DISTINCT userId) FROM log_events "
                              "WHERE page = 'NextSong' AND artist IS NOT NULL AND userId <> '' GROUP BY 1")
    exact = dict(exact)
    got = {r["artist"]: r["listeners_estimate"] for r in E.approx_distinct_listeners_per_artist_job(spark, d).collect()}
    assert set(got) == set(exact)
    within = sum(1 for a, n in exact.items() if abs(got[a] - n) <= 0.05 * n)
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitter_titles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, counts = duckdb_rows(d, "SELECT song, count(*) FROM log_events WHERE page = 'NextSong' "
                               "AND song IS NOT NULL GROUP BY 1")
    n = sum(c for _, c in counts)
    share = 0.001
    got = {r["song"]: r["plays_estimate"] for r in E.approx_top_titles(
        spark.read.parquet(f"{d}/log_events.parquet"), share).collect()}
    exact = dict(counts)
    assert {s for s, c in counts if c >= share * n} <= set(got)
    assert all(exact[s] >= share * n / 2 for s in got)
    assert all(abs(got[s] - exact[s]) <= share * n / 10 for s in got)


def test_session_length_quantiles_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    _, durations = duckdb_rows(d, "SELECT (max(ts) - min(ts)) / 1000.0 FROM log_events "
                                  "WHERE userId <> '' AND ts IS NOT NULL GROUP BY userId, sessionId")
    values = sorted(v for (v,) in durations)
    n = len(values)
    for r in E.session_length_quantiles_job(spark, d).collect():
        lo = sum(1 for v in values if v < r["seconds"])
        hi = sum(1 for v in values if v <= r["seconds"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r, lo, hi, target)


def test_sample_is_reproducible_and_sized(spark, data_root):
    d = f"{data_root}/sf0.1"
    a = E.sample_plays_job(spark, d)
    rows = a.collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, E.sample_plays_job(spark, d).collect()), key=repr)
    plays = spark.read.parquet(f"{d}/log_events.parquet").where("page = 'NextSong'").count()
    f = 0.01
    assert abs(len(rows) - f * plays) <= 4 * math.sqrt(plays * f * (1 - f))
    assert all(r["page"] == "NextSong" for r in rows)
    assert a.columns == spark.read.parquet(f"{d}/log_events.parquet").columns


def test_sample_does_not_depend_on_file_splits(spark, data_root):
    d = f"{data_root}/sf0.01"
    whole = sorted(map(repr, E.sample_plays_job(spark, d).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert sorted(map(repr, E.sample_plays_job(spark, d).collect())) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
