import pytest
from pyspark.sql import functions as F

from tunestar.operators import sequence
from tunestar.operators.sequence import carry_forward, with_previous
from tunestar.plans import sequences as S
from tunestar.plans import sequences_sql as Q
from tests.oracle import assert_same

CASES = [
    (S.sessionize_by_gap_job, Q.SESSIONIZE_BY_GAP_SQL),
    (S.user_level_history_job, Q.USER_LEVEL_HISTORY_SQL),
    (S.level_changes_job, Q.LEVEL_CHANGES_SQL),
    (S.song_transitions_job, Q.SONG_TRANSITIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_one_hot_group_spread_over_many_partitions(spark):
    # Made-up rows: one group holds most rows, so it spans many range partitions.
    rows = [("hot", i * 10) for i in range(5000)] + [("cold", i) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, t long")
    prev = with_previous(df, ["g"], ["t"], ["t"], partitions=16)
    assert prev.select("_pid").distinct().count() > 4
    got = {(r["g"], r["t"]): r["prev_t"] for r in prev.collect()}
    for g, t in rows:
        step = 10 if g == "hot" else 1
        assert got[(g, t)] == (None if t == 0 else t - step)
    starts = F.col("prev_t").isNull() | ((F.col("t") % 1000) == 0)
    seg = carry_forward(prev, ["g"], ["t"], starts, F.col("t"), "seg").collect()
    for r in seg:
        expected = (r["t"] // 1000) * 1000 if r["g"] == "hot" else 0
        assert r["seg"] == expected


def test_partitions_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_PER_PARTITION", 10)
    prev = with_previous(spark.range(300).select(F.lit("a").alias("g"), "id"), ["g"], ["id"], ["id"])
    assert prev.select("_pid").distinct().count() > 20
    assert prev.where("prev_id = id - 1").count() == 299


def test_plays_are_copies_only_if_all_columns_agree(spark):
    rows = [("NextSong", "1", 1, 1, 5, "x", a, b) for a, b in (("u", None), (None, "u"), ("u", None), ("u", "u"))]
    plays = spark.createDataFrame(rows, "page string, userId string, sessionId int, itemInSession int, ts long, song string, a string, b string")
    assert S.session_plays(plays, "song").count() == 3
    assert "a#" not in S.session_plays(plays, "song")._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
