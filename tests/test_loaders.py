import os

import pytest
from pyspark.sql import types as T

from tunestar.plans import pipeline, quality, star_jobs
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import EVENTS_STAGING, SONGS_STAGING
from tunestar.sources import raw
from tests.json_rules import classify


def _expected(rows, key_cols, text_col, spec):
    good, bad, blank = {}, set(), set()
    for r in rows:
        key = tuple(r[k] for k in key_cols)
        out = classify(r[text_col], spec)
        if out == "blank":
            blank.add(key)
        elif out == "bad":
            bad.add(key)
        else:
            good[key] = out
    return good, bad, blank


def _compare_good(df, key_cols, spec, good):
    got = {tuple(r[k] for k in key_cols): r for r in df.collect()}
    assert set(got) == set(good)
    for key, exp in good.items():
        row = got[key]
        for c in spec.columns:
            want = exp[c.name]
            if want is None and isinstance(c.dtype, T.StringType):
                continue
            assert row[c.name] == want, (key, c.name, row[c.name], want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_event_lines_load_like_the_plain_python_reading(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lines = raw.log_lines(spark, d).collect()
    good, bad, blank = _expected(lines, ["path", "line_no"], "text", EVENTS_STAGING)
    assert bad, "the raw lines should hold some bad lines"
    _compare_good(star_jobs.load_events_staging_job(spark, d), ["path", "line_no"], EVENTS_STAGING, good)
    per_path = {r["path"]: r for r in quality.bad_line_counts_job(spark, d).collect()}
    for path, r in per_path.items():
        assert r["bad_lines"] == sum(1 for k in bad if k[0] == path)
        assert r["empty_lines"] == sum(1 for k in blank if k[0] == path)
        assert r["good_lines"] == sum(1 for k in good if k[0] == path)
        assert r["lines"] == sum(1 for x in lines if x["path"] == path)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_song_files_load_like_the_plain_python_reading(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    files = raw.song_files(spark, d).collect()
    good, bad, _ = _expected(files, ["path"], "body", SONGS_STAGING)
    _compare_good(star_jobs.load_songs_staging_job(spark, d), ["path"], SONGS_STAGING, good)
    counts = {r["table_name"]: r for r in star_jobs.load_staging_job(spark, d).collect()}
    assert counts["songs_staging"]["rows_loaded"] == len(good)
    assert counts["songs_staging"]["rows_rejected"] == len(bad)


def test_load_appends_and_quarantines(spark, sf_small, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_all()
    lines, files = raw.log_lines(spark, sf_small), raw.song_files(spark, sf_small)
    first = pipeline.load_staging(wh, lines, files).collect()
    pipeline.load_staging(wh, lines, files)
    loaded = {r["table_name"]: r["rows_loaded"] for r in first}
    assert wh.count(EVENTS_STAGING) == 2 * loaded["events_staging"]
    assert wh.count(SONGS_STAGING) == 2 * loaded["songs_staging"]
    rejected = spark.read.parquet(f"{scratch}/{pipeline.EVENTS_QUARANTINE}")
    assert rejected.where("reason is null").count() == 0
    assert rejected.count() == 2 * {r["table_name"]: r["rows_rejected"] for r in first}["events_staging"]


def test_strict_load_fails_and_writes_nothing(spark, scratch):
    # Made-up log lines for the test: one good, one with a text status.
    lines = spark.createDataFrame(
        [("a.json", 1, '{"userId": "1", "ts": 5, "sessionId": 3}'),
         ("a.json", 2, '{"userId": "2", "status": "ok"}')],
        "path string, line_no bigint, text string",
    )
    wh = Warehouse(spark, scratch)
    wh.create_all()
    with pytest.raises(pipeline.BadInputError):
        pipeline.load_events(wh, lines, strict=True)
    assert wh.count(EVENTS_STAGING) == 0
    outcome = pipeline.load_events(wh, lines, strict=False)
    assert (outcome.rows_loaded, outcome.rows_rejected) == (1, 1)


def test_edge_values(spark, scratch):
    # Made-up documents covering the limits of the declared types.
    texts = [
        '{"sessionId": 32767, "firstName": "' + "a" * 20 + '", "length": 9999.99999}',
        '{"sessionId": 32768}',
        '{"firstName": "' + "a" * 21 + '"}',
        '{"length": 10000}',
        '{"length": 1.234565}',
        '{"userId": 17, "itemInSession": 3.0}',
        '{"itemInSession": 3.5}',
        '{"a": 1}{"b": 2}',
        '{"a": 1}, {"b": 2}',
        '[{"a": 1}]',
        '{"userId": "1"',
        '   ',
        '{"UserId": "9"}',
        '{"ts": "1700000000000"}',
    ]
    lines = spark.createDataFrame([("x", i, t) for i, t in enumerate(texts)],
                                  "path string, line_no bigint, text string")
    wh = Warehouse(spark, scratch)
    wh.create_all()
    outcome = pipeline.load_events(wh, lines)
    good = {r["line_no"]: r for r in outcome.loaded.collect()}
    assert sorted(good) == [0, 4, 5, 12]
    assert str(good[4]["length"]) == "1.23457"
    assert good[5]["userId"] == "17" and good[5]["itemInSession"] == 3
    assert good[12]["userId"] is None
    assert outcome.rows_rejected == 9


def test_song_files_read_from_nested_folders(spark, scratch):
    # Made-up song files written into a nested folder tree.
    docs = {
        "A/B/C/TRABC1.json": '{"song_id": "SO1", "title": "Harbor", "artist_id": "AR1", "year": 2001, '
                             '"duration": 200.5, "num_songs": 1, "artist_name": "Ana"}',
        "A/B/D/TRABD1.json": '{\n  "song_id": "SO2",\n  "title": "Kite",\n  "artist_id": "AR1",\n'
                             '  "year": 2004, "extra": "ignored"\n}\n',
        "B/C/E/TRBCE1.json": '[{"song_id": "SO3"}]',
    }
    for rel, body in docs.items():
        path = os.path.join(scratch, "songs", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(body)
    files = raw.read_song_files(spark, os.path.join(scratch, "songs"))
    assert files.count() == 3
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.create_all()
    outcome = pipeline.load_songs(wh, files)
    assert (outcome.rows_loaded, outcome.rows_rejected) == (2, 1)
    assert sorted(r["song_id"] for r in wh.read(SONGS_STAGING).collect()) == ["SO1", "SO2"]


def test_log_files_read_as_numbered_lines(spark, scratch):
    # Made-up log file with a blank line and a trailing line break.
    path = os.path.join(scratch, "logs", "2024", "11", "2024-11-15-events.json")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as fh:
        fh.write('{"userId": "1"}\n\n{"userId": "2"}\n')
    rows = raw.read_log_files(spark, os.path.join(scratch, "logs")).orderBy("line_no").collect()
    assert [(r["line_no"], r["text"]) for r in rows] == [(1, '{"userId": "1"}'), (2, ""), (3, '{"userId": "2"}')]


def test_rejection_reasons_add_up(spark, sf_small):
    reasons = quality.load_rejection_reasons_job(spark, sf_small).collect()
    counts = {r["table_name"]: r["rows_rejected"] for r in star_jobs.load_staging_job(spark, sf_small).collect()}
    per_input = {}
    for r in reasons:
        per_input[r["input"]] = per_input.get(r["input"], 0) + r["rejected"]
    assert per_input.get("log_lines", 0) == counts["events_staging"]
    assert per_input.get("song_files", 0) == counts["songs_staging"]


def test_rejection_reasons_parse_each_document_once(spark):
    lines = spark.createDataFrame([("a", "{}"), ("a", "[1]"), ("a", " "), ("b", "{")], "path string, text string")
    reasons = quality.load_rejection_reasons(lines, lines.where("path = 'a'").withColumnRenamed("text", "body"))
    assert {(r["input"], r["rejected"]) for r in reasons.collect()} == {("log_lines", 2), ("song_files", 1)}
    assert reasons._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson(") == 2   # one for each input


def test_jsonpaths_mapping_fills_columns_in_order(spark, sf_small, scratch):
    from tunestar.sources.json_loader import read_jsonpaths

    names = [c.name for c in EVENTS_STAGING.columns]
    mapping = read_jsonpaths('{"jsonpaths": [' + ", ".join(f"\"$['{n}']\"" for n in names) + "]}")
    lines = raw.log_lines(spark, sf_small)
    wh = Warehouse(spark, scratch)
    wh.create_all()
    by_path = pipeline.load_events(wh, lines, jsonpaths=mapping)
    by_name = star_jobs.load_events_staging_job(spark, sf_small)
    assert sorted(map(tuple, by_path.loaded.collect()), key=repr) == sorted(map(tuple, by_name.collect()), key=repr)
    # Made-up mapping that reads the id from a renamed key.
    renamed = mapping[:-1] + ["$['UserId']"]
    texts = spark.createDataFrame([("x", 1, '{"UserId": "7", "userId": "8"}')], "path string, line_no bigint, text string")
    row = pipeline.load_events(Warehouse(spark, scratch + "/b"), texts, jsonpaths=renamed).loaded.first()
    assert row["userId"] == "7"


def test_one_large_log_file_is_read_by_many_tasks(spark, scratch):
    lines = [f'{{"n": {i}}}' + ("\r" if i % 7 == 0 else "") for i in range(5000)] + ["", "last"]
    os.makedirs(f"{scratch}/logs/2024")
    for name, part in (("2024/large.json", lines), ("small.json", lines[:3]), ("none.json", [])):
        with open(f"{scratch}/logs/{name}", "w", newline="") as f:
            f.write("".join(line + "\n" for line in part))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = raw.read_log_files(spark, f"{scratch}/logs").collect()
        assert spark.read.text(f"{scratch}/logs/2024").rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, part in (("large.json", lines), ("small.json", lines[:3]), ("none.json", [])):
        rows = sorted((r["line_no"], r["text"]) for r in found if r["path"].endswith(name))
        assert rows == [(i, line.rstrip("\r")) for i, line in enumerate(part, 1)]


def test_lines_of_a_file_are_numbered_without_a_shuffle(spark, scratch):
    # Made-up log lines.
    os.makedirs(f"{scratch}/logs")
    with open(f"{scratch}/logs/a.json", "w") as f:
        f.write("{}\n" * 100)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = raw.read_log_files(spark, f"{scratch}/logs")
        assert sorted(r["line_no"] for r in lines.collect()) == list(range(1, 101))
        assert "hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
