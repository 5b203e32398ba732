import datetime
import os

import pytest

from pyspark.sql import functions as F

from tunestar.functions import timeparts as tp
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import EVENTS_STAGING, USERS


def test_time_parts_are_utc_and_iso(spark):
    # Made-up epoch values around day, year and epoch boundaries.
    values = [0, -1, 86_399_999, 1_735_603_200_000, 1_546_214_400_000]
    df = spark.createDataFrame([(v,) for v in values], "ts long")
    rows = df.select(
        "ts", tp.utc_date("ts").alias("d"), tp.utc_hour("ts").alias("h"), tp.epoch_seconds("ts").alias("s"),
        tp.iso_dow(tp.utc_date("ts")).alias("dow"), tp.iso_week_monday(tp.utc_date("ts")).alias("monday"),
    ).collect()
    got = {r["ts"]: r for r in rows}
    assert got[0]["d"] == datetime.date(1970, 1, 1) and got[0]["h"] == 0 and got[0]["dow"] == 4
    assert got[-1]["d"] == datetime.date(1969, 12, 31) and got[-1]["h"] == 23 and got[-1]["s"] == -1
    assert got[86_399_999]["h"] == 23
    # 2024-12-31 is a Tuesday in ISO week 1 of 2025; its Monday is 2024-12-30.
    assert got[1_735_603_200_000]["dow"] == 2
    assert got[1_735_603_200_000]["monday"] == datetime.date(2024, 12, 30)
    # 2018-12-31 (a Monday) is ISO week 1 while its calendar year stays 2018.
    cal = df.where(F.col("ts") == 1_546_214_400_000).select(
        *tp.calendar_columns(tp.start_time(F.col("ts")))).first()
    assert (cal["week"], cal["year"], cal["weekday"]) == (1, 2018, False)


def test_tables_are_in_the_catalog_and_a_drop_frees_them(spark, scratch):
    wh = Warehouse(spark, scratch, database="catalog_test")
    wh.create_all()
    rows = spark.createDataFrame([("1", "Ada", None, "F", "free")], USERS.struct)
    wh.append(USERS, rows)
    assert [r["first_name"] for r in spark.newSession().table("catalog_test.users").collect()] == ["Ada"]
    assert wh.data_files(USERS) == 1
    other = Warehouse(spark.newSession(), scratch, database="catalog_test")
    other.drop(USERS)
    other.drop(USERS)
    assert not os.path.exists(f"{scratch}/users") and wh.data_files(USERS) == 0
    assert wh.count(USERS) == 0


def test_repeated_batch_replaces_a_partial_one(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([(str(i), "Ada", None, "F", "free") for i in range(20)], USERS.struct).repartition(4)
    wh.append(USERS, rows, "b1")
    # What a stop during the commit leaves: some of the files, and no marker.
    folder = f"{scratch}/users/batch=b1"
    parts = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    assert len(parts) > 1
    os.remove(f"{folder}/{parts[0]}")
    wh.append(USERS, rows, "b1")
    assert sorted(map(tuple, wh.read(USERS).collect())) == sorted(map(tuple, rows.collect()))
    wh.append(USERS, rows.where("false"), "b1")
    assert wh.count(USERS) == 0


def test_stopped_replacement_leaves_old_or_new_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([("1", "Ada", None, "F", "free"), ("2", "Bo", "X", "M", "paid")], USERS.struct)
    wh.append(USERS, rows)
    wh.replace(USERS, wh.with_batches(USERS).where("user_id = '2'"))
    assert [r["user_id"] for r in wh.read(USERS).collect()] == ["2"]
    # A stop before the old table goes, and one after it.
    half = wh.name(USERS).replace("users", "users_rewritten")
    spark.sql(f"CREATE TABLE {half} LIKE {wh.name(USERS)}")
    assert wh.count(USERS) == 1
    wh.replace(USERS, rows)
    assert wh.count(USERS) == 2
    spark.sql(f"ALTER TABLE {wh.name(USERS)} RENAME TO {half}")
    assert Warehouse(spark, scratch).count(USERS) == 2


def test_spark_refuses_too_long_values(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        wh.append(USERS, spark.createDataFrame([("1" * 11, "Ada", None, "F", "free")], USERS.struct))
    assert wh.count(USERS) == 0


def test_named_batches_are_written_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_all()
    rows = spark.createDataFrame([("1", "Ada", None, "F", "free"), ("2", "Bo", "X", "M", "paid")], USERS.struct)
    wh.append(USERS, rows, batch="b1")
    wh.append(USERS, rows, batch="b1")
    assert wh.count(USERS) == 2
    wh.append(USERS, rows, batch="b2")
    assert wh.count(USERS) == 4


def test_append_takes_columns_by_name(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_all()
    shuffled = spark.createDataFrame([("free", "F", "x", "Ada", "1")],
                                     "level string, gender string, last_name string, first_name string, "
                                     "user_id string")
    wh.append(USERS, shuffled)
    row = wh.read(USERS).first()
    assert (row["user_id"], row["first_name"], row["level"]) == ("1", "Ada", "free")
    assert wh.count(EVENTS_STAGING) == 0
