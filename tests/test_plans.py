"""Plan-shape checks: the physical plans stay distributed and pruned."""

from tunestar.plans import activity, sequences
from tunestar.sources import raw


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_activity_scans_only_needed_columns(spark, sf_small):
    plan = _plan(activity.plays_per_day(raw.log_events(spark, sf_small)))
    assert "ReadSchema: struct<page:string,sessionId:int,ts:bigint,userId:string>" in plan
    assert "EqualTo(page,NextSong)" in plan


def test_listener_ordering_never_windows_by_listener_alone(spark, sf_small):
    df = sequences.sessionize_by_gap(raw.log_events(spark, sf_small))
    plan = _plan(df)
    assert "windowspecdefinition(userId" not in plan
