"""Warehouse load: stage both inputs into typed tables, then append distinct dimensions and a day-grain
fact of events matched to the catalog at whole-second durations.

The fact and the artists table are stored bucketed alike on artist_id (the fact sorted by start_time),
so joining them needs no shuffle.  Every table is appended; a rerun appends again and play ids continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import calendar_parts
from starmart.operators.filters import plays
from starmart.operators.sinks import write_colocated
from starmart.operators.tables import ensure_namespace
from starmart.plans import star
from starmart.sources.staging import stage_table


def dimensions(staged_events: DataFrame, staged_songs: DataFrame) -> dict[str, DataFrame]:
    songs = staged_songs.select("song_id", "title", "artist_id", "year", "duration").distinct()
    artists = staged_songs.select("artist_id", F.col("artist_name").alias("name"),
                                  F.col("artist_location").alias("location"),
                                  F.col("artist_latitude").alias("latitude"),
                                  F.col("artist_longitude").alias("longitude")).distinct()
    users = plays(staged_events).where(F.col("user_id").isNotNull()).select(
        "user_id", "first_name", "last_name", "gender", "level").distinct()
    days = staged_events.select(F.date_trunc("day", "ts").alias("start_time")).distinct()
    time = days.select("start_time", *calendar_parts(F.col("start_time"), "sunday0", hour=F.lit(0)))
    return {"songs": songs, "artists": artists, "users": users, "time": time}


def run(spark: SparkSession, events: DataFrame, catalog: DataFrame, database: str, location: str,
        buckets: int | None = None) -> DataFrame:
    """Stage, then append every table; returns the songplays table."""
    ensure_namespace(spark, database, location)
    staged_events = stage_table(spark, events, f"{database}.staging_events", "by_name")
    staged_songs = stage_table(spark, catalog, f"{database}.staging_songs", "songs")
    for name, df in dimensions(staged_events, staged_songs).items():
        if name == "artists":
            write_colocated(df, f"{database}.artists", "artist_id", buckets, mode="append")
        else:
            df.write.mode("append").saveAsTable(f"{database}.{name}")
    fact_table = f"{database}.songplays"
    start = 0
    if spark.catalog.tableExists(fact_table):
        start = spark.table(fact_table).agg(F.coalesce(F.max("songplay_id") + 1, F.lit(0))).first()[0]
    fact = star.fact_warehouse(staged_events, staged_songs, start=start)
    write_colocated(fact, fact_table, "artist_id", buckets, sort_by=["start_time"], mode="append")
    return spark.table(fact_table)



COLOCATED_PLAYS_ARTISTS_SQL = """
WITH s AS (SELECT * FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL),
f AS (SELECT make_timestamp(CAST(floor(e.ts / 86400000) AS BIGINT) * 86400000000) AS start_time, s.song_id,
             s.artist_id
      FROM log_events e JOIN s ON s.title = e.song AND s.artist_name = e.artist
       AND CAST(round(s.duration) AS DECIMAL(18,0)) = CAST(round(e.length) AS DECIMAL(18,0))),
a AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location FROM song_catalog)
SELECT f.start_time, f.song_id, f.artist_id, a.name, a.location FROM f JOIN a ON a.artist_id = f.artist_id
"""
