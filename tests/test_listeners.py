import datetime as dt

import pytest

from starmart import queries
from starmart.plans import listeners, recommend
from tests.sql_compare import assert_same_rows

EVENT = ("userId string, ts long, sessionId long, itemInSession long, page string, firstName string, lastName string, "
         "gender string, level string, song string, artist string")


def _ms(text: str) -> int:
    return int(dt.datetime.fromisoformat(text + "+00:00").timestamp() * 1000)


def _play(user, ts, level="free", song="A", first="Ann", session=1, item=0):
    return (user, ts, session, item, "NextSong", first, "Lee", "F", level, song, "Band")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_listener_reports_match_sql(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(queries.listener_churn(spark, data_dir), data_dir, listeners.LISTENER_CHURN_SQL)
    assert_same_rows(queries.dim_users_history(spark, data_dir), data_dir, listeners.USERS_HISTORY_SQL)


def test_churn_counts_four_whole_weeks(spark):
    # Made-up plays: 1 returns in the fourth week after the first, 2 in the fifth, 3 keeps the calendar going.
    first, fourth, fifth = "2025-09-01T00:00", "2025-10-05T23:59", "2025-10-06T00:00"
    log = spark.createDataFrame([_play("1", _ms(first)), _play("1", _ms(first), "paid"), _play("1", _ms(fourth)),
                                 _play("2", _ms(first)), _play("2", _ms(fifth)), _play("", _ms("2026-01-05T00:00"))], EVENT)
    archive = spark.createDataFrame([(3, dt.datetime(2025, 10, 6, 12), "free")], "user_id long, played_at timestamp, level string")
    rows = {tuple(r) for r in listeners.listener_churn(log, archive).collect()}
    monday = dt.date(2025, 9, 1)
    assert rows == {(monday, "paid", 1, 0, 0.0), (monday, "free", 1, 1, 1.0)}


def test_history_starts_a_version_at_every_change(spark):
    # Made-up listener whose level and name change, one change back to an earlier value.
    rows = [_play("7", 10), _play("7", 10), _play("7", 20, "paid"), _play("7", 90_000, "paid", item=1),
            _play("7", 200_000), _play("7", 300_000, first=None), _play("", 5)]
    got = listeners.users_history(spark.createDataFrame(rows, EVENT)).orderBy("version").collect()
    assert [(r.version, r.first_name, r.level) for r in got] == [
        (1, "Ann", "free"), (2, "Ann", "paid"), (3, "Ann", "free"), (4, None, "free")]
    assert [r.valid_to for r in got] == [*[r.valid_from for r in got[1:]], None]


def test_recommendations_fill_the_gaps_in_popularity(spark):
    heard = [(u, s, "Band") for u, songs in {"1": "ABC", "2": "AB", "3": "A", "4": "D"}.items() for s in songs]
    frame = spark.createDataFrame(heard, "user_id string, song string, artist string")
    got = {}
    for r in recommend.recommend(frame, k=2).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.rank, r.song))
    assert got == {"1": [(1, "D")], "2": [(1, "C"), (2, "D")], "3": [(1, "B"), (2, "C")], "4": [(1, "A"), (2, "B")]}


def test_recommendations_beat_random_songs(spark, small_dir):
    result = queries.song_recommendation_skill(spark, small_dir).first()
    assert result.listeners > 0 and result.hit_rate > 2 * result.random_rate
