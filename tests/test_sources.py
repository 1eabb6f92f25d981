from starmart import queries
from starmart.jobs import relational
from starmart.schemas import CSV_LOG_COLUMNS
from tests.sql_compare import assert_same_rows

CSV_SQL = "SELECT file_path, " + ", ".join(f"NULLIF({c}, '') AS {c}" for c in CSV_LOG_COLUMNS) + " FROM csv_log_rows"


def test_relational_append_load(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same_rows(queries.relational_append_load(spark, d), d, relational.RELATIONAL_APPEND_LOAD_SQL)


def test_export_users_jdbc(spark, odd_dir):
    from starmart.plans.star import DIM_USERS_CURRENT_SQL

    assert_same_rows(queries.export_users_jdbc(spark, odd_dir), odd_dir, DIM_USERS_CURRENT_SQL)


def test_sql_over_views_binds_parameters(spark, small_dir):
    rows = queries.sql_over_views(spark, small_dir, "SELECT count(*) AS n FROM log_events WHERE page = :p",
                                  {"p": "NextSong"}).collect()
    import duckdb

    expected = duckdb.sql(f"SELECT count(*) FROM '{small_dir}/log_events.parquet' WHERE page = 'NextSong'").fetchall()[0][0]
    assert rows[0]["n"] == expected
    assert queries.sql_over_views(spark, small_dir).count() > 0
