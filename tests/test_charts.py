import pytest

from tests.oracle import assert_same
from tunestar.plans import charts as C
from tunestar.plans import charts_sql as Q

CASES = [
    (C.weekly_song_chart_job, Q.WEEKLY_SONG_CHART_SQL),
    (C.song_feedback_job, Q.SONG_FEEDBACK_SQL),
    (C.songs_played_together_job, Q.SONGS_PLAYED_TOGETHER_SQL),
    (C.listener_year_review_job, Q.LISTENER_YEAR_REVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)
