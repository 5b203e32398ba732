"""Tasks keep their size: the number of partitions follows the number of rows, and no listener or second fills one alone."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tunestar.operators import graph, joins, partitions, sequence
from tunestar.operators.sequence import latest_in_group
from tunestar.operators.sketches import approx_distinct
from tunestar.plans import activity, charts, dimensions, sequences
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import EVENTS_STAGING, LEVEL_HISTORY, LOG_EVENTS


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 20)
    monkeypatch.setattr(sequence, "ROWS_PER_PARTITION", 20)


def _events(spark, n):
    """``n`` plays of a single listener, made up for the test, each delivered twice."""
    made = spark.range(n).select(
        F.lit("1").alias("userId"), F.lit("free").alias("level"), F.col("id").alias("ts"), F.lit("NextSong").alias("page"),
        F.concat(F.lit("Song "), "id").alias("song"), F.lit("Artist").alias("artist"), F.lit(1.5).alias("length"),
        F.lit(1).alias("sessionId"), F.col("id").alias("itemInSession"))
    rows = made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in LOG_EVENTS])
    return rows.union(rows)


def _largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("grouped", [
    activity.dedupe_log_events, sequences.level_points, lambda e: sequences.session_plays(e, "song")])
def test_more_rows_make_more_tasks(spark, small_tasks, grouped):
    rows = grouped(_events(spark, 2000))
    assert rows.count() == 2000
    assert _largest_task(rows) <= 60   # 250 with the session's 8 partitions


def test_level_history_of_one_listener(spark, scratch, small_tasks):
    wh = Warehouse(spark, f"{scratch}/levels")
    events = _events(spark, 300).withColumn("level", F.when(F.col("ts") < 100, "free").otherwise("paid"))
    sequences.update_level_history(wh, events.where("ts % 2 = 0"), "even")
    sequences.update_level_history(wh, events.where("ts % 2 = 1"), "odd")
    assert sorted((r["level"], r["events"]) for r in wh.read(LEVEL_HISTORY).collect()) == [("free", 200), ("paid", 400)]


def test_a_hot_bucket_is_written_by_many_tasks(spark, scratch, small_tasks):
    wh = Warehouse(spark, f"{scratch}/layout", layout=True, buckets=4)
    same_song = _events(spark, 1000).withColumn("song", F.lit("Song"))
    laid_out = wh._laid_out(same_song.select(*EVENTS_STAGING.names), EVENTS_STAGING)
    assert laid_out.count() == 2000
    assert _largest_task(laid_out) <= 120


def test_a_busy_month_is_written_by_many_tasks(spark, scratch, small_tasks):
    start = dt.datetime(2024, 11, 3)
    fact = spark.range(1000).select(F.col("id").alias("songplay_id"), F.lit(start).alias("start_time"))
    got = dimensions.write_songplays_partitioned(fact.coalesce(1), f"{scratch}/months").collect()
    assert [tuple(r) for r in got] == [(2024, 11, 1000)]
    assert len(spark.read.parquet(f"{scratch}/months").inputFiles()) > 20


def test_latest_flagged_row_of_the_same_group(spark, small_tasks):
    """Groups of any length over many partitions, and groups that begin without a flagged row."""
    rows = [(g, t, t % 50 == 7) for g in ("a", "b", "c") for t in range(0 if g != "b" else 8, 130)]
    df = spark.createDataFrame(rows, "g string, t int, flag boolean")
    got = latest_in_group(df, ["g"], ["t"], F.col("flag"), F.col("t"), "at").collect()
    assert len(got) == len(rows)
    for r in got:
        first = 57 if r["g"] == "b" else 7
        assert r["at"] == (None if r["t"] < first else (r["t"] - 7) // 50 * 50 + 7)


def test_many_small_groups_need_no_full_sketch_each(spark):
    counts = approx_distinct(spark.range(3000).select((F.col("id") % 1000).alias("g"), "id"), ["g"], "id")
    assert "ObjectHashAggregate" in counts._jdf.queryExecution().executedPlan().toString()
    assert {r["estimate"] for r in counts.collect()} == {3.0}


def _shuffle_sizes(df):
    return [int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\)", df._jdf.queryExecution().toString())]


def test_weekly_plays_are_told_apart_in_many_tasks(spark, small_tasks):
    assert max(_shuffle_sizes(charts.weekly_song_chart(_events(spark, 1000)))) > 50


def test_songs_playing_at_once_are_summed_in_many_tasks(spark, small_tasks):
    assert max(_shuffle_sizes(activity.peak_concurrent_plays(_events(spark, 1000)))) > 50


def test_ranks_are_computed_in_many_tasks(spark, small_tasks):
    edges = spark.range(1000).select(F.col("id").alias("src"), ((F.col("id") + 1) % 1000).alias("dst"), F.lit(1.0).alias("weight"))
    ranks = graph.pagerank(edges.select(F.col("src").alias("node")), edges, tol=10)
    assert max(_shuffle_sizes(ranks)) > 50
    assert {round(r["rank"], 9) for r in ranks.collect()} == {0.001}


def test_rows_are_not_shuffled_to_look_up_a_small_list(spark):
    rows = spark.range(100).select((F.col("id") % 10).cast("string").alias("k"), "id")
    listed = spark.createDataFrame([("3",), ("4",)], "k string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for wanted, n in ((True, 20), (False, 80)):
            found = joins.matching(rows, listed, "k", wanted)
            assert found.count() == n
            assert not _shuffle_sizes(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
