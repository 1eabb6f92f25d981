"""Checks catch planted violations (made-up rows)."""

import pytest
from pyspark.sql import functions as F

from starmart.operators import quality


def test_each_check_catches_its_violation(spark):
    empty = spark.createDataFrame([], "k long")
    rows = spark.createDataFrame([(1, "free", "M", "ok", None), (1, "gold", None, "x" * 51, 7), (None, None, "F", "a", 9)],
                                 "k long, level string, gender string, name string, parent long")
    parents = spark.createDataFrame([(9,)], "id long")
    assert [r.passed for r in quality.nonempty({"e": empty, "r": rows}).collect()] == [False, True]
    nulls = {r.column_name: r.observed for r in quality.null_counts(rows, "r").collect()}
    assert nulls == {"k": 1, "level": 1, "gender": 1, "name": 0, "parent": 1}
    pk = quality.primary_key(rows, "r", ["k"]).first()
    assert (pk.duplicate_keys, pk.null_keys, pk.passed) == (1, 1, False)
    fk = quality.foreign_key(rows, "r", "parent", parents, "p", "id").first()
    assert (fk.orphans, fk.passed) == (1, False)
    dom = {r.column_name: r.observed for r in quality.domains(rows, "r", {"level": ["free", "paid"],
                                                                           "gender": ["M", "F"]}).collect()}
    assert dom == {"level": 1, "gender": 0}
    lengths = quality.max_lengths(rows, "r", {"name": 50}).first()
    assert (lengths.max_length, lengths.observed, lengths.passed) == (50, 1, False)
    nn = {r.check_name: r.observed for r in quality.not_null(rows, "r", {"k": F.col("k")}).collect()}
    assert nn == {"not_null:k": 1}


def test_gate_raises_on_first_failure_in_order(spark):
    report = spark.createDataFrame([(2, "t2", "null:id", 3, False), (1, "t1", "nonempty", 5, True),
                                    (3, "t3", "nonempty", 0, False)],
                                   "check_order int, table_name string, check_name string, observed long, passed boolean")
    with pytest.raises(quality.QualityCheckFailed) as err:
        quality.raise_on_failure(report, "check_order")
    assert err.value.check_name == "null:id" and err.value.table_name == "t2"


def test_characters_not_bytes(spark):
    df = spark.createDataFrame([("é" * 50,)], "name string")
    assert quality.max_lengths(df, "t", {"name": 50}).first().passed


def test_resets_refuse_namespaces_they_did_not_create(spark, tmp_path):
    from starmart.operators.tables import reset_namespace

    spark.sql(f"CREATE DATABASE IF NOT EXISTS someone_elses LOCATION '{tmp_path}/db'")
    with pytest.raises(ValueError):
        reset_namespace(spark, "someone_elses", str(tmp_path / "again"))
    reset_namespace(spark, "made_here", str(tmp_path / "mine"))
    reset_namespace(spark, "made_here", str(tmp_path / "mine2"))
    spark.catalog.setCurrentDatabase("default")


def test_not_null_gate_raises_when_enforced(spark, small_dir):
    from starmart import queries

    report = queries.enforce_not_null(spark, small_dir)
    if all(r.passed for r in report.collect()):
        queries.enforce_not_null(spark, small_dir, enforce=True)
    else:
        with pytest.raises(quality.QualityCheckFailed):
            queries.enforce_not_null(spark, small_dir, enforce=True)


@pytest.mark.parametrize("ids", [[1, 2, 3, 4], [5, 5, 6], [7, None, 8, None], [1, 10**12], [None], [], [-3, -2, 2**40, -3]])
def test_serial_keys_are_checked_like_any_key(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    assert quality.serial_key(df, "t", "id").collect() == quality.primary_key(df, "t", ["id"]).collect()
