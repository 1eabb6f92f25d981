import pytest

from starmart import queries
from starmart.plans import audits, checks
from starmart.schemas import LOG_EVENTS_TABLE
from starmart.sources import staging
from tests.sql_compare import assert_same_rows

NAMES = queries.CHECKED_TABLES
CASES = [
    (queries.file_arrival_audit, audits.FILE_ARRIVAL_AUDIT_SQL),
    (queries.late_event_report, audits.LATE_EVENT_REPORT_SQL),
    (queries.repeated_event_report, audits.repeated_event_report_sql(LOG_EVENTS_TABLE.fieldNames())),
    (queries.count_by_file, audits.COUNT_BY_FILE_SQL),
    (queries.count_duplicates, audits.COUNT_DUPLICATES_SQL),
    (queries.check_nonempty, checks.nonempty_sql(NAMES)),
    (queries.check_null_counts, checks.null_counts_sql(NAMES)),
    (queries.check_primary_keys, checks.primary_keys_sql()),
    (queries.check_foreign_keys, checks.foreign_keys_sql()),
    (queries.check_domains, checks.domains_sql()),
    (queries.check_max_lengths, checks.max_lengths_sql()),
    (queries.enforce_not_null, checks.ENFORCE_NOT_NULL_SQL),
    (queries.quality_gate_suite, checks.quality_gate_sql()),
    (queries.stage_log_events, staging.STAGE_LOG_EVENTS_SQL),
    (queries.stage_events_lowercase, staging.STAGE_EVENTS_LOWERCASE_SQL),
    (queries.stage_song_catalog, staging.STAGE_SONG_CATALOG_SQL),
    (queries.parse_csv_log, staging.parse_csv_log_sql()),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, query, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_preview_is_sub_multiset(spark, odd_dir):
    from collections import Counter

    preview = queries.preview_rows(spark, odd_dir, 7).collect()
    assert len(preview) == 7
    whole = Counter(tuple(r) for r in spark.read.parquet(f"{odd_dir}/log_events.parquet").collect())
    for row, n in Counter(tuple(r) for r in preview).items():
        assert whole[row] >= n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rejection_reports(spark, small_dir, odd_dir, which):
    from starmart.plans import star

    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(queries.dim_songs_rejected(spark, data_dir), data_dir, star.SONG_REJECTIONS_SQL)
    assert_same_rows(queries.parse_csv_log_rejects(spark, data_dir), data_dir, staging.csv_rejections_sql())
