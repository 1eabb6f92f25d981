"""Loads and checks whose tables and queries are the caller's own SQL text.

The texts name tables of the database they run in.  The defaults describe the staged star: the hashed play
fact first, then its dimensions, and the checks that guard them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.quality import raise_on_failure
from starmart.operators.tables import create_table, load_table
from starmart.session import materialize


class TableLoad(NamedTuple):
    """One table to load: its columns as SQL (``"id INT, name STRING"``) and the query that fills them in order."""

    table: str
    columns: str
    query: str
    empty_first: bool = False


class SqlCheck(NamedTuple):
    """A named query that returns one number; the check passes if that is 0 or less."""

    table: str
    name: str
    query: str


STAR_LOADS = [
    TableLoad("songplays", "playid STRING, start_time TIMESTAMP, userid INT, level STRING, songid STRING, "
                           "artistid STRING, sessionid INT, location STRING, user_agent STRING", """
        WITH records AS (SELECT title AS song, artist_name AS artist, duration AS length, song_id, artist_id FROM staging_songs),
        plays AS (SELECT *, timestamp_seconds(floor(ts / 1000)) AS second FROM staging_events WHERE page = 'NextSong')
        SELECT md5(sessionid || date_format(second, 'yyyy-MM-dd HH:mm:ss')), second, userid, level, song_id, artist_id,
               sessionid, location, useragent
        FROM plays LEFT JOIN records USING (song, artist, length)"""),
    TableLoad("users", "userid INT, first_name STRING, last_name STRING, gender STRING, level STRING", """
        SELECT DISTINCT userid, firstname, lastname, gender, level FROM staging_events
        WHERE page = 'NextSong' AND userid IS NOT NULL"""),
    TableLoad("songs", "songid STRING, title STRING, artistid STRING, year INT, duration DECIMAL(18,0)",
              "SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs"),
    TableLoad("artists", "artistid STRING, name STRING, location STRING, latitude DECIMAL(18,0), "
                         "longitude DECIMAL(18,0)", """
        SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
        FROM staging_songs"""),
    TableLoad("time", "start_time TIMESTAMP, hour INT, day INT, week INT, month STRING, year INT, weekday STRING", """
        SELECT start_time, hour(start_time), day(start_time), weekofyear(start_time), month(start_time),
               year(start_time), dayofweek(start_time) - 1 FROM songplays"""),
]


def _nulls(table: str, column: str, name: str) -> SqlCheck:
    return SqlCheck(table, name, f"SELECT count(*) FROM {table} WHERE {column} IS NULL")


STAR_CHECKS = [
    _nulls("songplays", "playid", "playid_check"),
    _nulls("artists", "artistid", "artistid_check"),
    _nulls("artists", "name", "name_check"),
    _nulls("songs", "songid", "songid_check"),
    _nulls("time", "start_time", "start_time_check"),
    _nulls("songs", "title", "title_check"),
    SqlCheck("users", "level_check", """
        SELECT count(*) FROM (SELECT userid FROM users WHERE userid IS NOT NULL AND level IN ('free', 'paid')
                              GROUP BY userid HAVING count(DISTINCT level) = 2) AS both_levels"""),
]


@contextmanager
def current_database(spark: SparkSession, database: str) -> Iterator[None]:
    """Resolve unqualified table names in ``database`` for the duration of a block."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)


def load_tables(spark: SparkSession, loads: Sequence[TableLoad], database: str) -> None:
    """Run the loads in order: create each table if absent, empty it if asked to, append the query's rows."""
    with current_database(spark, database):
        for load in loads:
            schema = StructType.fromDDL(load.columns)
            create_table(spark, load.table, schema)
            load_table(spark, spark.sql(load.query), load.table, schema, replace=load.empty_first)


def run_checks(spark: SparkSession, checks: Sequence[SqlCheck], database: str, gate: bool = False) -> DataFrame:
    """Every check in order with the number observed; NULL or no row fails.

    With ``gate`` the first failing check raises an error that names it and its table.
    """
    with current_database(spark, database):
        one_row = [spark.range(1).select(
            F.lit(order).alias("check_order"), F.lit(check.table).alias("table_name"),
            F.lit(check.name).alias("check_name"), spark.sql(check.query).scalar().alias("number"))
            for order, check in enumerate(checks, start=1)]
    report = reduce(DataFrame.unionByName, one_row).select(
        "check_order", "table_name", "check_name", F.col("number").cast("bigint").alias("observed"),
        F.coalesce(F.col("number") <= 0, F.lit(False)).alias("passed"))
    report = materialize(report, "sql-checks")
    if gate:
        raise_on_failure(report, "check_order")
    return report
