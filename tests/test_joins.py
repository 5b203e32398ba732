from collections import Counter

import pytest
from pyspark.sql import functions as F

from tunestar.operators.joins import hot_keys, join_per_key, skew_split_join, with_possible_partner
from tunestar.operators.star import counted_documents, songplay_rows, title_matches
from tunestar.schemas import EVENTS_STAGING, SONGS_STAGING
from tunestar.operators.star import conform


def test_skew_split_join_equals_plain_join(spark):
    # Made-up rows: key "hot" holds most of the big side and has two partners.
    big = spark.createDataFrame([("hot", i) for i in range(3000)] + [(f"k{i % 40}", i) for i in range(400)]
                                + [(None, -1)], "k string, v int")
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), ("k2", "d"), (None, "e")],
                                  "key string, w string")
    assert hot_keys(big, "k", 0.05) == ["hot"]
    got = Counter(tuple(r) for r in skew_split_join(big, small, "k", "key", share=0.05, salts=8)
                  .select("k", "v", "key", "w").collect())
    want = Counter(tuple(r) for r in big.join(small, big["k"] == small["key"]).select("k", "v", "key", "w").collect())
    assert got == want


def test_fact_is_the_same_with_and_without_broadcast(spark, odd_dir):
    events = spark.read.parquet(f"{odd_dir}/log_events.parquet")
    songs = conform(spark.read.parquet(f"{odd_dir}/song_docs.parquet"), SONGS_STAGING)
    broadcast = Counter(tuple(r) for r in songplay_rows(events, songs).collect())
    shuffled = Counter(tuple(r) for r in songplay_rows(events, songs, max_broadcast_bytes=0).collect())
    assert broadcast == shuffled
    assert shuffled


def test_join_per_key_equals_plain_join(spark):
    # Made-up rows: one listener has most of them.
    rows = spark.createDataFrame([("17", i) for i in range(2000)] + [(f"u{i % 30}", i) for i in range(300)]
                                 + [(None, -1)], "userId string, v int")
    per_key = rows.where("userId <> 'u3'").groupBy("userId").agg(F.count("*").alias("key_rows"), F.max("v").alias("top"))
    got = Counter(tuple(r) for r in join_per_key(rows, per_key, "userId", share=0.05).select("userId", "v", "top").collect())
    want = Counter(tuple(r) for r in rows.join(per_key, "userId").select("userId", "v", "top").collect())
    assert got == want


def test_filter_keeps_every_row_with_a_partner_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, F.concat(F.lit("t"), "id")).alias("song"), "id")
    partners = spark.range(0, 20_000, 40).select(F.concat(F.lit("t"), F.col("id") + 3).alias("title")).union(
        spark.createDataFrame([(None,)], "title string"))
    for bits, most in ((1 << 26, 510), (1 << 14, 1500), (64, 18_000)):
        kept = with_possible_partner(rows, "song", partners, "title", bits)
        assert kept.columns == ["song", "id"]
        found = {r["song"] for r in kept.collect()}
        assert {r["title"] for r in partners.collect()} - {None} <= found and None not in found and len(found) <= most
    assert with_possible_partner(rows, "song", partners.where("false"), "title").count() == 0


def test_events_without_a_catalog_title_are_dropped_before_the_shuffle(spark):
    events = spark.range(2000).select(*[F.col("id").cast("string").alias(c) for c in (
        "ts", "userId", "level", "sessionId", "location", "userAgent", "song")])
    songs = spark.createDataFrame([("7", "S7", "A7"), ("7", "S8", "A7"), ("x", "S9", "A9")], "title string, song_id string, artist_id string")
    joined = title_matches(events, songs, max_broadcast_bytes=0)
    assert sorted(r["song_id"] for r in joined.collect()) == ["S7", "S8"]
    assert "LeftSemi" in joined._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_a_catalog_loaded_twice_is_matched_once(spark, max_bytes):
    events = conform(spark.createDataFrame([("Harbor", 1000, "1", 5)], "song string, ts long, userId string, sessionId int"), EVENTS_STAGING)
    songs = conform(spark.createDataFrame([("Harbor", "S1", "A1"), ("Harbor", "S2", "A1"), (None, "S3", "A1")],
                                          "title string, song_id string, artist_id string"), SONGS_STAGING)
    matched = songplay_rows(events, counted_documents(songs.union(songs)), max_bytes)
    assert sorted((r["song_id"], r["copies"]) for r in matched.collect()) == [("S1", 2), ("S2", 2)]
    assert songplay_rows(events, songs.union(songs), max_bytes).count() == 4
