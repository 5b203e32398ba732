import pytest

from tunestar.plans import star_jobs, star_sql
from tests.oracle import assert_same

CASES = [
    (star_jobs.build_songplays_job, star_sql.SONGPLAYS_SQL),
    (star_jobs.build_users_job, star_sql.USERS_SQL),
    (star_jobs.build_songs_job, star_sql.SONGS_SQL),
    (star_jobs.build_artists_job, star_sql.ARTISTS_SQL),
    (star_jobs.build_time_job, star_sql.TIME_SQL),
    (star_jobs.build_star_job, star_sql.STAR_ROWS_ADDED_SQL),
    (star_jobs.row_count_audit_job, star_sql.ROW_COUNTS_SQL),
    (star_jobs.top_artists_by_gender_job, star_sql.TOP_ARTISTS_BY_GENDER_SQL),
    (star_jobs.top_songs_by_location_job, star_sql.TOP_SONGS_BY_LOCATION_SQL),
    (star_jobs.top_songs_per_location_job, star_sql.TOP_SONGS_PER_LOCATION_SQL),
    (star_jobs.top_artists_per_gender_year_job, star_sql.TOP_ARTISTS_PER_GENDER_YEAR_SQL),
    (star_jobs.plays_by_release_decade_job, star_sql.PLAYS_BY_RELEASE_DECADE_SQL),
    (star_jobs.artist_geo_grid_plays_job, star_sql.ARTIST_GEO_GRID_PLAYS_SQL),
    (star_jobs.run_etl_job, star_sql.ROW_COUNTS_SQL),
    (star_jobs.rerun_without_reset_job, star_sql.RERUN_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_jobs_match_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_star_jobs_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
