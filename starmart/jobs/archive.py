"""Log archive by event day, with backfills of files that arrive late.

Rows lie in one folder per event day and load.  A load replaces only its own folders, so days it has no rows
for stay as they are, and a load that is repeated, or was cut off, ends with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from starmart.functions.time import utc_date
from starmart.schemas import LOG_EVENTS_TABLE

FIRST_LOAD, BACKFILL = "first", "backfill"


def split_by_arrival(events: DataFrame, log_files: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Events of files that first arrived before ``cutoff`` or are not listed, and those of later files."""
    late = log_files.groupBy("file_path").agg(F.min("arrived_at").alias("first")).where(F.col("first") >= F.lit(cutoff))
    return events.join(late, "file_path", "left_anti"), events.join(late, "file_path", "left_semi")


def archive_events(events: DataFrame, root: str, load: str) -> None:
    """Store the events by the UTC day of their time as the rows of one named load."""
    dated = events.withColumns({"event_day": utc_date("ts"), "load": F.lit(load)})
    (dated.hint("rebalance", "event_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_day", "load").parquet(root))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    layout = [StructField("event_day", DateType()), StructField("load", StringType())]
    return spark.read.schema(StructType([*LOG_EVENTS_TABLE.fields, *layout])).parquet(root)


def load_report(archive: DataFrame) -> DataFrame:
    """Rows that each load brought per event day."""
    return archive.groupBy("event_day").agg(
        F.count_if(F.col("load") == FIRST_LOAD).alias("first_load_rows"),
        F.count_if(F.col("load") == BACKFILL).alias("backfill_rows")).select(
        "*", ((F.col("first_load_rows") > 0) & (F.col("backfill_rows") > 0)).alias("rewritten"))


EVENT_ARCHIVE_SQL = """
WITH late AS (SELECT file_path FROM log_files GROUP BY file_path
              HAVING min(arrived_at) >= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
e AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_day, file_path IN (SELECT file_path FROM late) AS late
      FROM log_events)
SELECT event_day, count(*) FILTER (WHERE NOT late) AS first_load_rows, count(*) FILTER (WHERE late) AS backfill_rows,
       bool_or(late) AND bool_or(NOT late) AS rewritten
FROM e GROUP BY event_day
"""
