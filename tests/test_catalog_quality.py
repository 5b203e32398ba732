import pytest

from tunestar.plans import catalog as C
from tunestar.plans import catalog_sql as CQ
from tunestar.plans import quality as Q
from tunestar.plans import quality_sql as QQ
from tests.oracle import assert_same

CASES = [
    (C.artist_catalog_stats_job, CQ.ARTIST_CATALOG_STATS_SQL),
    (C.songs_never_played_job, CQ.SONGS_NEVER_PLAYED_SQL),
    (C.unmatched_plays_job, CQ.UNMATCHED_PLAYS_SQL),
    (C.ambiguous_titles_job, CQ.AMBIGUOUS_TITLES_SQL),
    (C.artist_variants_job, CQ.ARTIST_VARIANTS_SQL),
    (C.song_id_conflicts_job, CQ.SONG_ID_CONFLICTS_SQL),
    (C.duplicate_song_docs_job, CQ.DUPLICATE_SONG_DOCS_SQL),
    (C.monthly_song_statement_job, CQ.MONTHLY_SONG_STATEMENT_SQL),
    (C.title_match_conflicts_job, CQ.TITLE_MATCH_CONFLICTS_SQL),
    (Q.validate_staging_types_job, QQ.VALIDATE_STAGING_TYPES_SQL),
    (Q.required_column_violations_job, QQ.REQUIRED_COLUMN_VIOLATIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_normalized_title_matches_brute_force(spark, odd_dir):
    events = spark.read.parquet(f"{odd_dir}/log_events.parquet").collect()
    docs = spark.read.parquet(f"{odd_dir}/song_docs.parquet").collect()
    titles = {d["title"] for d in docs if d["title"] is not None}
    plays = {}
    for e in events:
        if e["page"] == "NextSong" and e["song"] is not None and e["song"] not in titles:
            plays[e["song"]] = plays.get(e["song"], 0) + 1
    expected = sorted(
        (s, t, n) for s, n in plays.items() for t in titles if s.strip().casefold() == t.strip().casefold()
    )
    got = sorted(tuple(r) for r in C.normalized_title_matches_job(spark, odd_dir).collect())
    assert got == expected
    assert expected, "the odd rows should hold titles that differ only in case or blanks"
