"""Erase listeners from stored tables, with a receipt.

Every table that holds rows of the listeners gets a new version without them.  The new version is checked, and then all
older versions are deleted, as they still hold the rows; readers of an older version have to start again.  All other
rows stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.casts import digits_to_int
from starmart.operators.tables import delete_old_versions, old_versions, publish_version
from starmart.session import materialize


def listener_id(rows: DataFrame) -> Column:
    """The whole number that identifies a row's listener, kept as ``userId`` text or as ``user_id``; NULL for no listener."""
    return digits_to_int(rows["userId"], "bigint") if "userId" in rows.columns else rows["user_id"].cast("bigint")


def cancelled_listeners(*logs: DataFrame) -> DataFrame:
    """Listeners with an event logged after they cancelled their account."""
    return reduce(DataFrame.union, [log.where("auth = 'Cancelled'").select(listener_id(log).alias("user_id")) for log in logs])


def erase_listeners(spark: SparkSession, tables: Mapping[str, str], root: str, listeners: DataFrame) -> DataFrame:
    """Remove all rows of ``listeners`` (user_id) from stored tables; returns the rows removed per listener.

    ``tables`` names the receipt's column for each table, whose versions lie below ``root``.  The receipt has a row for
    every listener, with 0 where a table has none of its rows.  Versions that another run wrote are never deleted: if a
    table has any besides the current one, an error names them before anything is changed.  A call that was cut off can
    be repeated.
    """
    for table in tables.values():
        old_versions(spark, table, root)
    ids = materialize(listeners.select(F.col("user_id").cast("bigint").alias("erased")).dropna().distinct(), "erased-listeners")
    counts = []
    for column, table in tables.items():
        rows = spark.table(table)
        found = rows.select(listener_id(rows).alias("user_id")).join(ids, F.col("user_id") == F.col("erased"), "left_semi")
        counts.append(found.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select("user_id", F.lit(column).alias("column"), "n"))
    removed = materialize(reduce(DataFrame.union, counts), "erased-rows")
    totals = {row["column"]: row["n"] for row in removed.groupBy("column").agg(F.sum("n").alias("n")).collect()}  # one row per table
    for column, table in tables.items():
        if column in totals:
            _rewrite(spark, table, root, ids, totals[column])
        delete_old_versions(spark, table, root)
    wide = removed.groupBy("user_id").pivot("column", list(tables)).agg(F.sum("n"))
    return ids.join(wide, F.col("erased") == F.col("user_id"), "left").select(
        F.col("erased").alias("user_id"), *[F.coalesce(column, F.lit(0)).alias(column) for column in tables])


def _rewrite(spark: SparkSession, table: str, root: str, ids: DataFrame, expected: int) -> None:
    rows = spark.table(table)
    before = rows.count()
    publish_version(spark, rows.join(ids, listener_id(rows) == F.col("erased"), "left_anti"), table, root)
    kept = spark.table(table)
    left = kept.join(ids, listener_id(kept) == F.col("erased"), "left_semi").count()
    if left or kept.count() != before - expected:
        raise RuntimeError(f"{table}: {left} rows of erased listeners are left, {kept.count()} of {before} rows in all; older versions were kept")


RECEIPT = {"log_rows": "log_events", "csv_rows": "csv_log_rows", "user_rows": "prior_users", "songplay_rows": "prior_songplays",
           "archive_rows": "play_archive"}

ERASED_LISTENERS_SQL = """
WITH l AS (SELECT TRY_CAST(userId AS BIGINT) AS user_id, auth FROM log_events),
c AS (SELECT TRY_CAST(userId AS BIGINT) AS user_id, auth FROM csv_log_rows),
ids AS (SELECT user_id FROM l WHERE auth = 'Cancelled' AND user_id IS NOT NULL
        UNION SELECT user_id FROM c WHERE auth = 'Cancelled' AND user_id IS NOT NULL)
SELECT user_id, (SELECT count(*) FROM l WHERE l.user_id = ids.user_id) AS log_rows,
       (SELECT count(*) FROM c WHERE c.user_id = ids.user_id) AS csv_rows,
       (SELECT count(*) FROM prior_users p WHERE p.user_id = ids.user_id) AS user_rows,
       (SELECT count(*) FROM prior_songplays p WHERE p.user_id = ids.user_id) AS songplay_rows,
       (SELECT count(*) FROM play_archive p WHERE p.user_id = ids.user_id) AS archive_rows
FROM ids
"""
