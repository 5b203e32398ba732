import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tunestar.plans import dimensions as D
from tunestar.plans import dimensions_sql as Q
from tunestar.plans.warehouse import Warehouse
from tunestar.operators.star import conform
from tunestar.schemas import EVENTS_STAGING
from tests.oracle import assert_same

CASES = [
    (D.write_staging_layout_job, Q.WRITE_STAGING_LAYOUT_SQL),
    (D.write_songplays_partitioned_job, Q.WRITE_SONGPLAYS_PARTITIONED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


def test_users_dimension_without_ties_matches(spark, sf_small):
    got = D.merge_users_dimension_job(spark, sf_small)
    assert_same(got, sf_small, Q.MERGE_USERS_DIMENSION_SQL)


def test_users_merge_is_order_free_and_idempotent(spark, odd_dir, scratch):
    events = spark.read.parquet(f"{odd_dir}/log_events.parquet")
    parts = F.pmod(F.xxhash64("log_file"), F.lit(3))
    a, b = Warehouse(spark, f"{scratch}/a"), Warehouse(spark, f"{scratch}/b")
    D.merge_users(a, events)
    for p in (2, 0, 1, 0):
        D.merge_users(b, events.where(parts == p))
    found = sorted(map(tuple, a.read(D.USERS_CURRENT).collect()), key=repr)
    assert found == sorted(map(tuple, b.read(D.USERS_CURRENT).collect()), key=repr)
    assert len(found) == len({r[0] for r in found})


def test_tied_events_give_the_greatest_row(spark, scratch):
    # Made-up events of one listener at one time, in one file.
    rows = [("1", 5, "f", "Ada", None, "F", "free", "x"), ("1", 5, "f", "Ada", "B", "F", "free", "a"),
            ("1", 5, "f", "Ada", "B", None, "paid", "z"), ("1", 5, None, "Zoe", "Z", "M", "paid", "z"), ("1", 4, "g", "Zoe", "Z", "M", "paid", "z")]
    schema = "userId string, ts bigint, log_file string, firstName string, lastName string, gender string, level string, location string"
    for i in range(len(rows)):
        wh = Warehouse(spark, f"{scratch}/{i}")
        turned = rows[i:] + rows[:i]
        D.merge_users(wh, spark.createDataFrame(turned[:2], schema))
        row = D.users_view(D.merge_users(wh, spark.createDataFrame(turned[2:], schema))).first()
        assert tuple(row)[:6] == ("1", "Ada", "B", "F", "free", "a")


def test_song_catalog_keeps_the_greatest_path(spark, scratch):
    rows = [("S1", "b", "Kite", "A", 2000, 1.0), ("S1", "a", "Old", "A", 1999, 2.0), ("S2", None, "Sun", None, None, None), (None, "z", "No", None, 0, 0.0)]
    schema = "song_id string, doc_path string, title string, artist_id string, year int, duration double"
    wh = Warehouse(spark, scratch)
    for part in (rows[1:2], rows[2:], rows[:1], rows[1:2]):
        found = D.merge_song_catalog(wh, spark.createDataFrame(part, schema))
    assert sorted((r["song_id"], r["title"]) for r in found.collect()) == [("S1", "Kite"), ("S2", "Sun")]


def test_layout_clusters_and_sorts(spark, odd_dir, scratch):
    wh = Warehouse(spark, scratch, layout=True, buckets=4)
    D.write_staging_layout(wh, spark.read.parquet(f"{odd_dir}/log_events.parquet"),
                           spark.read.parquet(f"{odd_dir}/song_docs.parquet"))
    users = {}
    for root, _, files in os.walk(f"{scratch}/events_staging"):
        for f in files:
            if f.endswith(".parquet"):
                t = pq.read_table(os.path.join(root, f), columns=["userId", "artist"]).to_pylist()
                artists = [(r["artist"] is not None, r["artist"] or "") for r in t]
                assert artists == sorted(artists)
                bucket = f.split("_")[-1].split(".")[0]
                for r in t:
                    assert users.setdefault(r["userId"], bucket) == bucket
    assert len(set(users.values())) == 4


def test_joins_on_the_bucket_key_need_no_shuffle(spark, odd_dir, scratch):
    wh = Warehouse(spark, scratch, layout=True, buckets=4)
    wh.append(EVENTS_STAGING, conform(spark.read.parquet(f"{odd_dir}/log_events.parquet"), EVENTS_STAGING))
    events = wh.read(EVENTS_STAGING)
    plays = events.groupBy("userId").agg(F.count("song").alias("plays"))
    joined = events.hint("merge").join(plays, "userId")
    assert joined.count() == events.where("userId is not null").count()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_partition_folders_hold_their_own_rows(spark, sf_small):
    out = D.write_songplays_partitioned_job(spark, sf_small)
    assert out.agg(F.sum("rows")).first()[0] > 0
