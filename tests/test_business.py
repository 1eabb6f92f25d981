"""Payouts and open sessions against SQL."""

import pytest
from pyspark.sql import functions as F

from starmart import queries
from starmart.plans import business
from tests.sql_compare import assert_same_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_figures_match_sql(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(queries.artist_payout_monthly(spark, data_dir), data_dir, business.ARTIST_PAYOUT_MONTHLY_SQL)
    assert_same_rows(queries.peak_concurrent_sessions(spark, data_dir), data_dir, business.PEAK_CONCURRENT_SESSIONS_SQL)


def test_sessions_at_the_edge_of_an_hour(spark):
    hour = business.HOUR_MS
    # Made-up sessions: one ends with the first hour, one begins with the second and stays open over the third.
    rows = [(1, 5), (1, hour - 1), (2, hour), (2, 3 * hour), (3, hour + 7), (4, hour + 7), (4, hour + 9)]
    got = business.peak_concurrent_sessions(spark.createDataFrame(rows, "sessionId long, ts long")).select(
        (F.unix_millis("hour_start") / hour).cast("int"), "sessions", "peak", F.unix_millis("peak_at")).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 5), (1, 3, 3, hour + 7), (2, 1, 1, 2 * hour), (3, 1, 1, 3 * hour)]
