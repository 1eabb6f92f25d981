"""Stored tables after small files are merged and after listeners are erased."""

import os

import pytest

from starmart import queries
from starmart.jobs import compaction, erasure
from starmart.operators.tables import ensure_namespace, publish_version
from tests.sql_compare import assert_same_rows


def test_changed_rows_have_another_fingerprint(spark):
    mark = lambda rows: compaction.fingerprint(spark.createDataFrame(rows, "a int, b int"))
    one = mark([(1, None), (2, 2), (2, 2)])
    assert one == mark([(2, 2), (1, None), (2, 2)])
    assert len({one, mark([(None, 1), (2, 2), (2, 2)]), mark([(1, None), (1, None), (2, 2)]), mark([(1, None), (2, 2)]), mark([])}) == 5


@pytest.mark.parametrize("which", ["small", "odd"])
def test_receipt_matches_sql(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(queries.erase_listeners(spark, data_dir), data_dir, erasure.ERASED_LISTENERS_SQL)


def test_no_version_keeps_an_erased_listener(spark, tmp_path):
    ensure_namespace(spark, "erasure_test", str(tmp_path / "db"))
    root = str(tmp_path / "tables")
    # Made-up rows: text that is no whole number belongs to no listener.
    logs = spark.createDataFrame([("1", "x"), ("01", "x"), ("1", "x"), ("2", "y"), ("2", "y"), ("", "z"), (None, "z"), ("1a", "z")], "userId string, page string")
    users = spark.createDataFrame([(2, "two"), (3, "three"), (None, "none")], "user_id long, name string")
    tables = {"log_rows": "erasure_test.logs", "user_rows": "erasure_test.users"}
    for _ in range(2):
        publish_version(spark, logs, tables["log_rows"], root)
    publish_version(spark, users, tables["user_rows"], root)
    ids = spark.createDataFrame([(1,), (1,), (5,), (None,)], "user_id long")
    erase = lambda: sorted(map(tuple, erasure.erase_listeners(spark, tables, root, ids).collect()))
    assert erase() == [(1, 3, 0), (5, 0, 0)]
    assert sorted(map(str, spark.table("erasure_test.logs").collect())) == sorted(map(str, logs.where("page <> 'x'").collect()))
    assert len(os.listdir(f"{root}/erasure_test_logs")) == 1
    assert spark.read.parquet(f"{root}/erasure_test_logs").where("page = 'x'").isEmpty()
    assert erase() == [(1, 0, 0), (5, 0, 0)]
    os.mkdir(f"{root}/erasure_test_users/version=of-another-run")
    with pytest.raises(ValueError, match="of-another-run"):
        erase()
    assert os.path.isdir(f"{root}/erasure_test_users/version=of-another-run")
