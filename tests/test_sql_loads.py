import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from starmart import queries
from starmart.jobs import archive, relational
from starmart.jobs.sql_loads import STAR_CHECKS, SqlCheck, TableLoad, load_tables, run_checks
from starmart.operators.quality import QualityCheckFailed
from starmart.operators.tables import ensure_namespace
from starmart.sources.inputs import Inputs
from tests.sql_compare import assert_same_rows


def test_loads_fill_columns_by_position_and_empty_only_their_table(spark, tmp_path):
    ensure_namespace(spark, "sql_loads_test", str(tmp_path / "db"))
    loads = [TableLoad("a", "id INT, name STRING", "SELECT '1' AS x, 2 AS x"),
             TableLoad("b", "id INT", "SELECT id FROM a", empty_first=True)]
    for run in (1, 2):
        load_tables(spark, loads, "sql_loads_test")
        assert [tuple(r) for r in spark.table("sql_loads_test.a").collect()] == [(1, "2")] * run
        assert spark.table("sql_loads_test.b").count() == run
    assert spark.catalog.currentDatabase() == "default"


def test_checks_report_all_and_gate_names_the_first_failure(spark, tmp_path):
    ensure_namespace(spark, "sql_checks_test", str(tmp_path / "db"))
    load_tables(spark, [TableLoad("a", "id INT", "SELECT 3")], "sql_checks_test")
    checks = [SqlCheck("a", "none", "SELECT count(*) FROM a WHERE id IS NULL"), SqlCheck("a", "sum", "SELECT sum(id) FROM a"),
              SqlCheck("a", "no_row", "SELECT id FROM a WHERE id = 0"), SqlCheck("a", "fraction", "SELECT 0.5")]
    rows = run_checks(spark, checks, "sql_checks_test").orderBy("check_order").collect()
    assert [(r.check_name, r.observed, r.passed) for r in rows] == [
        ("none", 0, True), ("sum", 3, False), ("no_row", None, False), ("fraction", 0, False)]
    with pytest.raises(QualityCheckFailed, match="'sum' failed on table 'a'"):
        run_checks(spark, checks, "sql_checks_test", gate=True)


def test_default_loads_and_checks(spark, small_dir):
    rows = {r.table_name: tuple(r)[1:] for r in queries.load_tables_from_sql(spark, small_dir).collect()}
    n = rows["songplays"][0]
    assert rows["songplays"] == (n, 2 * n) and rows["time"] == (n, 3 * n)
    assert all(second == 2 * first for name, (first, second) in rows.items() if name != "time")
    assert queries.custom_quality_checks(spark, small_dir).count() == len(STAR_CHECKS)


def test_strict_append_writes_all_or_nothing(spark, small_dir, tmp_path):
    i = Inputs(spark, small_dir)
    stored = {"songplays": i.prior_songplays, "users": i.prior_users, "artists": i.prior_artists}
    required = ["userId", "level", "location", "userAgent", "firstName", "lastName", "gender"]
    whole = i.log_events.dropna(subset=required)
    relational.append_load(spark, whole, i.song_catalog, stored, "strict_whole", str(tmp_path / "a"), strict=True)
    plays = whole.where("page = 'NextSong'").count()
    assert spark.table("strict_whole.songplays").count() == stored["songplays"].count() + plays
    broken = whole.withColumn("gender", F.lit(None).cast("string"))
    with pytest.raises(relational.LoadRejected, match="gender"):
        relational.append_load(spark, broken, i.song_catalog, stored, "strict_broken", str(tmp_path / "b"), strict=True)
    assert not spark.catalog.databaseExists("strict_broken")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reports_of_loads_match_sql(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(queries.event_archive_backfill(spark, data_dir), data_dir, archive.EVENT_ARCHIVE_SQL)
    assert_same_rows(queries.relational_star_load_quarantine(spark, data_dir), data_dir, relational.QUARANTINE_REPORT_SQL)


def test_backfill_leaves_other_days_and_can_be_repeated(spark, small_dir, tmp_path):
    i = Inputs(spark, small_dir)
    cutoff = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    on_time, late = archive.split_by_arrival(i.log_events, i.log_files, cutoff)
    root = str(tmp_path / "archive")
    archive.archive_events(on_time, root, archive.FIRST_LOAD)
    files = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/*/*/*.parquet")}
    for _ in range(2):
        archive.archive_events(late, root, archive.BACKFILL)
        assert archive.read_archive(spark, root).count() == i.log_events.count()
    assert all(os.path.getmtime(p) == at for p, at in files.items())
