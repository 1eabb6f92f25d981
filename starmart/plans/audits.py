"""Load audits: file delivery, late and repeated log lines, rows per file, duplicate summaries, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.time import utc_date
from starmart.operators.counts import duplicate_summary, repeated_rows, rows_per_file

FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def file_date(path: str = "file_path"):
    """The YYYY-MM-DD date written in a log file's name."""
    return F.to_date(F.regexp_extract(F.col(path), FILE_DATE_PATTERN, 1))


def file_arrival_audit(log_files: DataFrame, log_events: DataFrame, csv_log_rows: DataFrame) -> DataFrame:
    """Per listed file: deliveries, first and last arrival, hours late after its day ended, rows it holds."""
    listed = log_files.groupBy("file_path").agg(
        F.min("kind").alias("kind"), F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival"))
    json_rows = log_events.groupBy("file_path").agg(F.count(F.lit(1)).alias("json_rows"))
    csv_rows = csv_log_rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("csv_rows"))
    day_end_us = (F.unix_date(file_date()) + 1).cast("long") * F.lit(86_400_000_000)
    joined = listed.join(json_rows, "file_path", "left").join(csv_rows, "file_path", "left")
    n_rows = (F.when(F.col("kind") == "log_json", F.coalesce("json_rows", F.lit(0)))
              .when(F.col("kind") == "log_csv", F.coalesce("csv_rows", F.lit(0))).otherwise(F.lit(0)))
    return joined.select("file_path", "kind", "deliveries", "first_arrival", "last_arrival",
                         ((F.unix_micros("first_arrival") - day_end_us) / F.lit(3_600_000_000.0)).alias("delay_hours"),
                         n_rows.cast("long").alias("n_rows"))


_SQL_FILE_DATE = r"CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)"

FILE_ARRIVAL_AUDIT_SQL = f"""
WITH f AS (SELECT file_path, min(kind) AS kind, count(*) AS deliveries, min(arrived_at) AS first_arrival,
                  max(arrived_at) AS last_arrival, min({_SQL_FILE_DATE}) AS file_date
           FROM log_files GROUP BY file_path),
j AS (SELECT file_path, count(*) AS n FROM log_events GROUP BY file_path),
c AS (SELECT file_path, count(*) AS n FROM csv_log_rows GROUP BY file_path)
SELECT f.file_path, f.kind, f.deliveries, CAST(f.first_arrival AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_arrival,
       CAST(f.last_arrival AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_arrival,
       (epoch_ms(f.first_arrival) - epoch_ms(CAST(f.file_date + 1 AS TIMESTAMP))) / 3600000.0 AS delay_hours,
       CAST(CASE f.kind WHEN 'log_json' THEN coalesce(j.n, 0) WHEN 'log_csv' THEN coalesce(c.n, 0) ELSE 0 END
            AS BIGINT) AS n_rows
FROM f LEFT JOIN j ON j.file_path = f.file_path LEFT JOIN c ON c.file_path = f.file_path
"""


def late_event_report(log_events: DataFrame) -> DataFrame:
    """Per log file: rows, rows whose UTC day is before the file's day (late) and after it (early)."""
    day = utc_date("ts")
    return log_events.groupBy("file_path", file_date().alias("file_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(day < file_date()).alias("n_late"), F.count_if(day > file_date()).alias("n_early"))


LATE_EVENT_REPORT_SQL = f"""
SELECT file_path, file_date, count(*) AS n_rows, count(*) FILTER (WHERE d < file_date) AS n_late,
       count(*) FILTER (WHERE d > file_date) AS n_early
FROM (SELECT file_path, {_SQL_FILE_DATE} AS file_date,
             DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS d FROM log_events)
GROUP BY file_path, file_date
"""


def repeated_event_report(log_events: DataFrame) -> DataFrame:
    """Log lines that occur more than once (equal in every column), with their number of copies."""
    return repeated_rows(log_events).select("file_path", "sessionId", "itemInSession", "ts", "page", "copies")


def _all_columns(table_columns: list[str]) -> str:
    return ", ".join(table_columns)


def repeated_event_report_sql(columns: list[str]) -> str:
    return f"""
SELECT file_path, sessionId, itemInSession, ts, page, count(*) AS copies
FROM log_events GROUP BY {_all_columns(columns)} HAVING count(*) >= 2
"""


def count_by_file(log_events: DataFrame, log_files: DataFrame) -> DataFrame:
    """Rows per JSON log file, listed empty files included with 0, plus a NULL-path total row."""
    listed = log_files.where(F.col("kind") == "log_json").select("file_path")
    return rows_per_file(log_events.select("file_path"), listed)


COUNT_BY_FILE_SQL = """
WITH paths AS (SELECT file_path FROM log_events UNION SELECT file_path FROM log_files WHERE kind = 'log_json'),
n AS (SELECT file_path, count(*) AS n FROM log_events GROUP BY file_path)
SELECT p.file_path, coalesce(n.n, 0) AS n_rows FROM paths p LEFT JOIN n ON n.file_path = p.file_path
UNION ALL SELECT NULL, count(*) FROM log_events
"""


def count_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw input: total rows, distinct rows and exact repeats."""
    return duplicate_summary(tables)


COUNT_DUPLICATES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"""
    for t in ("log_events", "csv_log_rows", "song_catalog"))


def preview_rows(log_events: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows of the log, unchanged, to preview or to write as a small test subset."""
    return log_events.limit(n)
