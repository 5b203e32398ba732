import json
import os
from collections import Counter

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tunestar.plans import raw_run, star_jobs, storage
from tunestar.schemas import ALL_TABLES, EVENTS_STAGING, SONGPLAYS, TIME, USERS
from tunestar.sources import raw


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reset_frees_the_storage(spark, sf_small):
    wh = star_jobs.built_warehouse(spark, sf_small, "reset-test")
    before = {r["table_name"]: r["row_count"] for r in wh.counts().collect()}
    later = star_jobs.Warehouse(spark.newSession(), wh.root)
    rows = storage.reset_schema(later).collect()
    assert {r["table_name"]: r["rows_dropped"] for r in rows} == before
    assert all(r["rows_left"] == r["files_left"] == 0 for r in rows)


def test_erased_listeners_leave_no_trace(spark, sf_small):
    wh = star_jobs.built_warehouse(spark, sf_small, "erase-test")
    fact = wh.read(SONGPLAYS).collect()
    ids = {r[0] for r in storage.cancelled_listeners(raw.log_events(spark, sf_small)).collect()}
    assert ids
    later = star_jobs.Warehouse(spark.newSession(), wh.root)
    removed = {r["table_name"]: r["rows_removed"] for r in storage.erase_listeners(later).collect()}
    assert removed["songplays"] and removed["events_staging"] and removed["songs"] == 0
    assert _rows(wh.read(SONGPLAYS)) == sorted((tuple(r) for r in fact if r["user_id"] not in ids), key=repr)
    for column, spec in (("user_id", SONGPLAYS), ("user_id", USERS), ("userId", EVENTS_STAGING)):
        stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.root}/{spec.name}*")
        assert stored.where(F.col(column).isin(list(ids))).count() == 0
    clean = star_jobs.fresh_warehouse(spark, "erase-clean")
    events = raw.log_events(spark, sf_small).where(~F.col("userId").isin(list(ids)))
    star_jobs.pipeline.run_etl(clean, events, raw.song_docs(spark, sf_small))
    for spec in (TIME, USERS, EVENTS_STAGING):
        assert _rows(wh.read(spec)) == _rows(clean.read(spec))
    again = storage.erase_listeners(wh, spark.createDataFrame([(i,) for i in ids], "user_id string"))
    assert all(r["rows_removed"] == 0 for r in again.collect())


def test_a_table_is_rewritten_without_sorting_its_rows(spark, scratch, monkeypatch):
    wh = star_jobs.Warehouse(spark, scratch)
    for batch in ("a", "b"):
        wh.append(USERS, spark.createDataFrame([(batch, "Ada", None, None, None)], USERS.struct), batch)
    plans, insert = [], DataFrameWriter.insertInto

    def explained(writer, name):
        plans.append(spark.sql(f"EXPLAIN INSERT INTO {name} SELECT * FROM {{rows}}", rows=writer._df).first()[0])
        insert(writer, name)

    monkeypatch.setattr(DataFrameWriter, "insertInto", explained)
    wh.replace(USERS, wh.with_batches(USERS))
    assert "Insert" in plans[0] and "Sort" not in plans[0]
    assert sorted((r["user_id"], r["batch"]) for r in wh.with_batches(USERS).collect()) == [("a", "a"), ("b", "b")]


def test_profile_reads_each_column_alone(spark, scratch):
    wh = star_jobs.Warehouse(spark, scratch)
    wh.append(USERS, spark.createDataFrame([("1", "Ada", None, None, None)] * 2, USERS.struct))
    profile = storage.profile_tables(wh)
    found = {r["column_name"]: (r["row_count"], r["null_count"], r["distinct_values"]) for r in profile.collect() if r["table_name"] == "users"}
    assert found["user_id"] == (2, 0, 1) and found["gender"] == (2, 2, 0)
    assert "Generate" not in profile._jdf.queryExecution().optimizedPlan().toString()   # no row for each value


def test_profile_counts_every_stored_column(spark, odd_dir):
    wh = star_jobs.built_warehouse(spark, odd_dir, "profile-test")
    wh.reset(USERS)
    found = {(r["table_name"], r["column_name"]): r for r in storage.profile_tables(wh).collect()}
    assert len(found) == 59
    for spec in ALL_TABLES:
        rows = wh.read(spec).collect()
        for i, name in enumerate(spec.names):
            values = [r[i] for r in rows]
            r = found[spec.name, name]
            assert (r["position"], r["row_count"], r["null_count"], r["distinct_values"]) == (
                i + 1, len(rows), values.count(None), len(set(values) - {None})), (spec.name, name)
    assert found["events_staging", "artist"]["data_type"] == "varchar(200)" and found["songs", "duration"]["data_type"] == "decimal(9,5)"


def test_export_holds_what_erasure_removes(spark, sf_small, scratch):
    wh = star_jobs.built_warehouse(spark, sf_small, "export-test")
    records = storage.export_listeners(wh, f"{scratch}/export").collect()
    stored = {s.name: [r for r in wh.read(s).collect()] for s in (EVENTS_STAGING, SONGPLAYS, USERS)}
    for folder in (f for f in os.listdir(f"{scratch}/export") if f.startswith("user_id=")):
        held = spark.read.parquet(f"{scratch}/export/{folder}").select("record").collect()
        assert {json.loads(r[0]).get("userId", json.loads(r[0]).get("user_id")) for r in held} == {folder[8:]}
    for r in records:
        row = json.loads(r["record"])
        assert list(row) == list(stored[r["table_name"]][0].asDict())
    removed = {r["table_name"]: r["rows_removed"] for r in storage.erase_listeners(wh).collect()}
    assert Counter(r["table_name"] for r in records) == {name: removed[name] for name in stored}


def test_raw_run_resumes_to_the_same_tables(spark, scratch):
    # Made-up log lines and song files: a bad line, plays without a listener or a time, a song without an artist.
    lines = spark.createDataFrame([
        ("a", 1, '{"userId": "1", "firstName": "Ada", "ts": 1700000000000, "sessionId": 1, "song": "Kite", "gender": "F"}'),
        ("a", 2, '{"firstName": "Bo", "ts": 1700000001000, "sessionId": 1, "song": "Kite"}'),
        ("a", 3, '{"userId": 1.50, "sessionId": 1, "song": "Kite"}'), ("a", 4, "{"), ("a", 5, ""),
    ], "path string, line_no bigint, text string")
    files = spark.createDataFrame([
        ("s", '{"song_id": "S1", "title": "Kite", "artist_id": "A1", "artist_name": "Ana", "year": 2001}'),
        ("t", '{"song_id": "S2", "title": "Kite"}'), ("u", "[]")], "path string, body string")
    wh = star_jobs.Warehouse(spark, scratch)
    wh.create_all()
    raw_run.pipeline.load_events(wh, lines, run="r")   # a first attempt that stopped before recording this step
    expected = {"events_staging": (3, 1), "songs_staging": (2, 1), "songplays": (1, 5), "users": (1, 1), "songs": (2, 0),
                "artists": (1, 1), "time": (1, 0)}
    for _ in range(2):
        result = raw_run.run_from_raw(wh, lines, files, "r", location="Nowhere")
        assert {r["table_name"]: (r["row_count"], r["rejected"]) for r in result.audit.collect()} == expected
    assert "1.50" in [r["userId"] for r in wh.read(EVENTS_STAGING).collect()]
    assert result.top_artists.count() == 1
