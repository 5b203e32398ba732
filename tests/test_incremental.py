from collections import Counter

from pyspark.sql import functions as F

from tunestar.plans import incremental, pipeline, star_jobs
from tunestar.schemas import EVENTS_STAGING, SONGPLAYS, TIME, USERS
from tunestar.sources import raw


def _rows(df, drop=()):
    return Counter(tuple(r) for r in df.drop(*drop).collect())


def test_batches_equal_a_one_shot_build(spark, odd_dir):
    events, docs = raw.log_events(spark, odd_dir), raw.song_docs(spark, odd_dir)
    files = F.pmod(F.xxhash64("log_file"), F.lit(3))
    wh = star_jobs.fresh_warehouse(spark, "incr-test")
    pipeline.run_etl(wh, events.where(files == 0), docs)
    incremental.apply_log_batch(wh, events.where(files == 1), "one")
    incremental.apply_log_batch(wh, events.where(files == 2), "two")
    incremental.apply_log_batch(wh, events.where(files == 1), "one")
    whole = star_jobs.built_warehouse(spark, odd_dir, "incr-whole")
    for spec in (EVENTS_STAGING, USERS, TIME):
        assert _rows(wh.read(spec)) == _rows(whole.read(spec))
    fact = wh.read(SONGPLAYS)
    assert _rows(fact, ["songplay_id"]) == _rows(whole.read(SONGPLAYS), ["songplay_id"])
    ids = sorted(r[0] for r in fact.select("songplay_id").collect())
    assert ids == list(range(len(ids)))
