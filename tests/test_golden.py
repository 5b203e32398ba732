"""A small hand-checked run from raw JSON files to the reports.

All events and songs below are made up for the test.  Expected values were
worked out by hand from the loading and star-building rules.
"""

import datetime
import os

import pytest

from tunestar.plans import pipeline
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import EVENTS_STAGING, SONGPLAYS, SONGS, TIME
from tunestar.sources import raw

EVENTS = [
    '{"artist":"Ana Vale","auth":"Logged In","firstName":"Ida","gender":"F","itemInSession":0,"lastName":"Berg",'
    '"length":200.5,"level":"free","location":"Northport","method":"PUT","page":"Play",'
    '"registration":1.540919166796E12,"sessionId":1,"song":"Harbor","status":200,"ts":1541412000999,'
    '"userAgent":"ua/1","userId":"1"}',
    '{"artist":"Ana Vale","firstName":"Ida","gender":"F","lastName":"Berg","level":"paid","location":"Northport",'
    '"sessionId":2,"song":"Kite","ts":1541894399500,"userId":"1"}',
    '{"artist":"Ana Vale","firstName":"Tom","gender":"M","level":"free","location":"Northport","sessionId":3,'
    '"song":"Kite","ts":1541894399001,"userId":"2"}',
    '{"artist":"Cold Atlas","firstName":"Zoë","gender":"F","level":"free","location":"Southbay","sessionId":4,'
    '"song":"Moss","ts":1541894400000,"userId":"3"}',
    '{"artist":"Ana Vale","firstName":"Zoë","gender":"F","level":"free","location":"Southbay","sessionId":5,'
    '"song":"Kite","ts":1546257600000,"userId":3}',
    '{"artist":"Ana Vale","firstName":"Tom","gender":"M","level":"free","location":"Northport","sessionId":6,'
    '"song":"harbor","ts":1541498400000,"userId":"2"}',
    '{"firstName":"Max","gender":"M","level":"free","location":"Southbay","page":"Home","sessionId":7,"song":null,'
    '"ts":1541498401000,"userId":"4"}',
    '{"auth":"Logged Out","firstName":null,"level":"free","page":"Home","sessionId":8,"ts":1541498402000,"userId":""}',
]

SONGS_DOCS = {
    "A/B/C/TRABC01.json": '{"song_id":"SO1","title":"Harbor","artist_id":"AR1","artist_name":"Ana Vale",'
                          '"artist_location":"Oslo","artist_latitude":59.9139,"artist_longitude":10.7522,'
                          '"year":2001,"duration":200.5,"num_songs":1}',
    "A/B/C/TRABC02.json": '{"song_id":"SO2","title":"Harbor","artist_id":"AR2","artist_name":"Brick Choir",'
                          '"artist_location":null,"year":0,"duration":180.25,"num_songs":1}',
    "A/B/D/TRABD01.json": '{\n "song_id": "SO3", "title": "Kite", "artist_id": "AR1", "artist_name": "Ana Vale",\n'
                          ' "artist_location": "Bergen", "artist_latitude": 60.39, "artist_longitude": 5.32,\n'
                          ' "year": 2004, "duration": 95.12345, "num_songs": 1\n}',
    "B/C/E/TRBCE01.json": '{"song_id":"SO4","title":"Moss","artist_id":"AR3","artist_name":"Cold Atlas",'
                          '"artist_location":"","year":1999,"duration":310,"num_songs":1}',
    "B/C/E/TRBCE02.json": '{"song_id":"SO4","title":"Moss","artist_id":"AR3","artist_name":"Cold Atlas",'
                          '"artist_location":"","year":1999,"duration":310,"num_songs":1}',
    "C/D/F/TRCDF01.json": '{"song_id":"SO5","title":"Unplayed","artist_id":"AR3","artist_name":"Cold Atlas",'
                          '"artist_location":"","year":2010,"duration":120,"num_songs":1,"extra":"ignored"}',
}


def _write_inputs(root, events=EVENTS, songs=SONGS_DOCS):
    log = os.path.join(root, "log_json", "2018", "11", "2018-11-05-events.json")
    os.makedirs(os.path.dirname(log))
    with open(log, "w", encoding="utf-8") as fh:
        fh.write("\n".join(events) + "\n")
    for rel, body in songs.items():
        path = os.path.join(root, "song_json", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)


def _run(spark, root, wh):
    pipeline.load_staging(wh, raw.read_log_files(spark, f"{root}/log_json"),
                          raw.read_song_files(spark, f"{root}/song_json"), strict=True)
    pipeline.build_star(wh)


@pytest.fixture()
def golden(spark, scratch):
    _write_inputs(scratch)
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create_all()
    _run(spark, scratch, wh)
    return scratch, wh


def test_row_counts(golden):
    _, wh = golden
    counts = {r["table_name"]: r["row_count"] for r in pipeline.row_count_audit(wh).collect()}
    assert counts == {"events_staging": 8, "songs_staging": 6, "songplays": 7, "songs": 5, "users": 5,
                      "artists": 4, "time": 4}


def test_time_dimension(golden):
    _, wh = golden
    rows = sorted(tuple(r) for r in wh.read(TIME).collect())
    d = datetime.datetime
    assert rows == [
        (d(2018, 11, 5, 10, 0, 0), 10, 5, 45, 11, 2018, False),
        (d(2018, 11, 10, 23, 59, 59), 23, 10, 45, 11, 2018, True),
        (d(2018, 11, 11, 0, 0, 0), 0, 11, 45, 11, 2018, False),
        (d(2018, 12, 31, 12, 0, 0), 12, 31, 1, 12, 2018, False),
    ]


def test_ids_and_staged_values(golden):
    _, wh = golden
    ids = sorted(r[0] for r in wh.read(SONGPLAYS).select("songplay_id").collect())
    assert ids == list(range(7))
    staged = {r["sessionId"]: r for r in wh.read(EVENTS_STAGING).collect()}
    assert staged[5]["userId"] == "3"
    assert str(staged[1]["registration"]) == "1540919166796.0"
    assert wh.read(SONGS).where("song_id = 'SO3'").first()["duration"].as_tuple().exponent == -5


def test_rerun_without_reset_appends(golden, spark):
    root, wh = golden
    _run(spark, root, wh)
    counts = {r["table_name"]: r["row_count"] for r in pipeline.row_count_audit(wh).collect()}
    assert counts["events_staging"] == 16 and counts["songplays"] == 35
    assert counts["users"] == 10 and counts["time"] == 8


@pytest.mark.parametrize("change,fails", [
    (('"sessionId":1,', '"sessionId":32767,'), False),
    (('"sessionId":1,', '"sessionId":32768,'), True),
    (('"firstName":"Ida","gender":"F","itemInSession"', '"firstName":"' + "a" * 21 + '","gender":"F","itemInSession"'),
     True),
    (('"status":200', '"status":"ok"'), True),
])
def test_load_limits(spark, scratch, change, fails):
    events = [EVENTS[0].replace(*change)] + EVENTS[1:]
    _write_inputs(scratch, events)
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create_all()
    if fails:
        with pytest.raises(pipeline.BadInputError):
            _run(spark, scratch, wh)
        assert wh.count(EVENTS_STAGING) == 0
    else:
        _run(spark, scratch, wh)
        assert wh.count(EVENTS_STAGING) == 8


def test_build_fails_on_null_required_value(spark, scratch):
    events = EVENTS[:1] + [EVENTS[1].replace('"sessionId":2,', '')] + EVENTS[2:]
    _write_inputs(scratch, events)
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create_all()
    with pytest.raises(Exception, match="session_id"):
        _run(spark, scratch, wh)
    assert wh.count(SONGPLAYS) == 0


def test_duration_rounds_half_up_and_limits(spark, scratch):
    songs = dict(SONGS_DOCS)
    songs["C/D/F/TRCDF01.json"] = songs["C/D/F/TRCDF01.json"].replace('"duration":120', '"duration":1.234565')
    _write_inputs(scratch, songs=songs)
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create_all()
    _run(spark, scratch, wh)
    assert str(wh.read(SONGS).where("song_id = 'SO5'").first()["duration"]) == "1.23457"
