import pytest

from tunestar.plans import activity as A
from tunestar.plans import activity_sql as Q
from tests.oracle import assert_same

CASES = [
    (A.plays_per_day_job, Q.PLAYS_PER_DAY_SQL),
    (A.daily_active_users_job, Q.DAILY_ACTIVE_USERS_SQL),
    (A.plays_by_hour_weekday_job, Q.PLAYS_BY_HOUR_WEEKDAY_SQL),
    (A.top_artists_by_gender_events_job, Q.TOP_ARTISTS_BY_GENDER_EVENTS_SQL),
    (A.listening_time_per_user_day_job, Q.LISTENING_TIME_PER_USER_DAY_SQL),
    (A.top_listeners_job, Q.TOP_LISTENERS_SQL),
    (A.new_users_per_day_job, Q.NEW_USERS_PER_DAY_SQL),
    (A.weekly_retention_cohorts_job, Q.WEEKLY_RETENTION_COHORTS_SQL),
    (A.paid_share_by_location_job, Q.PAID_SHARE_BY_LOCATION_SQL),
    (A.ads_per_free_listener_day_job, Q.ADS_PER_FREE_LISTENER_DAY_SQL),
    (A.upgrade_conversions_job, Q.UPGRADE_CONVERSIONS_SQL),
    (A.churned_users_job, Q.CHURNED_USERS_SQL),
    (A.page_status_counts_job, Q.PAGE_STATUS_COUNTS_SQL),
    (A.plays_by_state_job, Q.PLAYS_BY_STATE_SQL),
    (A.user_top_songs_job, Q.USER_TOP_SONGS_SQL),
    (A.user_sessions_job, Q.USER_SESSIONS_SQL),
    (A.late_events_job, Q.LATE_EVENTS_SQL),
    (A.dedupe_log_events_job, Q.DEDUPE_LOG_EVENTS_SQL),
    (A.artist_plays_by_hour_job, Q.ARTIST_PLAYS_BY_HOUR_SQL),
    (A.peak_concurrent_plays_job, Q.PEAK_CONCURRENT_PLAYS_SQL),
    (A.session_funnel_job, Q.SESSION_FUNNEL_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_activity_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_activity_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
