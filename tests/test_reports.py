import pytest

from starmart import queries
from starmart.plans import reports
from tests.sql_compare import assert_same_rows

CASES = [
    (queries.top_songs_daily, reports.TOP_SONGS_DAILY_SQL),
    (queries.plays_by_hour_weekday, reports.PLAYS_BY_HOUR_WEEKDAY_SQL),
    (queries.daily_active_users_by_level, reports.DAILY_ACTIVE_USERS_BY_LEVEL_SQL),
    (queries.session_summary, reports.SESSION_SUMMARY_SQL),
    (queries.user_level_history, reports.USER_LEVEL_HISTORY_SQL),
    (queries.listening_time_per_user, reports.LISTENING_TIME_PER_USER_SQL),
    (queries.catalog_match_rate_daily, reports.CATALOG_MATCH_RATE_DAILY_SQL),
    (queries.unmatched_songs_top, reports.UNMATCHED_SONGS_TOP_SQL),
    (queries.plays_by_listener_state, reports.PLAYS_BY_LISTENER_STATE_SQL),
    (queries.repeat_listens, reports.REPEAT_LISTENS_SQL),
    (queries.weekly_retention, reports.WEEKLY_RETENTION_SQL),
    (queries.plays_by_release_year, reports.PLAYS_BY_RELEASE_YEAR_SQL),
    (queries.artist_plays_weekly, reports.ARTIST_PLAYS_WEEKLY_SQL),
    (queries.catalog_match_repair, reports.CATALOG_MATCH_REPAIR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, query, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(query(spark, data_dir), data_dir, sql)
