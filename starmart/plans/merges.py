"""Merges of new log loads into stored dimension tables.

Users: names and gender keep their first value (stored rows always keep theirs), the level takes the
newest value by event time, so a late file cannot undo a newer level.  Artists: insert-ignore, stored
rows win.  Both are single aggregations over (stored rows union new rows), so the result is the same
whether new rows arrive in one batch or several, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import digits_to_int
from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.dedup import first_per_key, insert_ignore
from starmart.operators.filters import has_user, plays

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", "level_ts"]
POSITION = "struct<ts:bigint,sessionId:bigint,itemInSession:bigint>"


def user_batch(log_events: DataFrame) -> DataFrame:
    """One row per listener of the plays: names of the earliest play (with its time), newest level."""
    p = plays(log_events).where(has_user()).withColumn("user_id", digits_to_int("userId", "bigint"))
    position = [F.col("ts"), F.col("sessionId"), F.col("itemInSession")]
    agg = p.groupBy("user_id").agg(
        F.min_by(F.struct("ts", "firstName", "lastName", "gender"),
                 F.struct(*position, "firstName", "lastName", "gender")).alias("f"),
        F.max_by(F.struct("ts", "level"), F.struct(*position, "level")).alias("l"),
        F.min(F.struct(*position)).alias("first_at"), F.max(F.struct(*position)).alias("level_at"))
    return agg.select("user_id", F.col("f.firstName").alias("first_name"), F.col("f.lastName").alias("last_name"),
                      F.col("f.gender").alias("gender"), F.col("l.level").alias("level"),
                      epoch_ms_to_timestamp(F.col("l.ts")).alias("level_ts"),
                      epoch_ms_to_timestamp(F.col("f.ts")).alias("first_ts"), "first_at", "level_at")


def merge_users(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert listeners: first values kept, newest level by event time (a play wins a tie).

    ``first_ts`` (the time the kept names were seen) is carried when the stored table has it; stored rows
    without it always keep their names.  ``first_at`` and ``level_at`` carry the plays' whole positions, so
    plays of one millisecond give the same row in whatever order their batches come.
    """
    names = ["first_name", "last_name", "gender", "first_ts", "first_at"]
    kinds = {"first_ts": "timestamp", **dict.fromkeys(("first_at", "level_at"), POSITION)}
    s = stored.select(*USER_COLUMNS, *[F.col(c) if c in stored.columns else F.lit(None).cast(t).alias(c) for c, t in kinds.items()])
    both = s.unionByName(batch.select(*USER_COLUMNS, *kinds))
    # A missing position sorts first: such a stored row keeps its names and yields its level to a play.
    merged = both.groupBy("user_id").agg(
        F.min_by(F.struct(*names), F.struct("first_ts", "first_at", "first_name", "last_name", "gender")).alias("f"),
        F.max_by(F.struct("level", "level_ts", "level_at"), F.struct("level_ts", "level_at", "level")).alias("l"))
    return merged.select("user_id", "f.first_name", "f.last_name", "f.gender", "l.level", "l.level_ts", "f.first_ts",
                         "f.first_at", "l.level_at")


MERGE_USERS_UPSERT_SQL = """
WITH p AS (SELECT CAST(userId AS BIGINT) AS user_id, ts, sessionId, itemInSession, firstName, lastName, gender, level
           FROM log_events WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession,
        firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST) AS rn FROM p) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC,
        itemInSession DESC, level DESC NULLS LAST) AS rn FROM p) WHERE rn = 1),
b AS (SELECT f.user_id, f.firstName, f.lastName, f.gender, l.level, make_timestamp(l.ts * 1000) AS level_ts
      FROM f JOIN l ON f.user_id = l.user_id),
s AS (SELECT user_id, first_name, last_name, gender, level,
             CAST(level_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS level_ts FROM prior_users)
SELECT coalesce(s.user_id, b.user_id) AS user_id,
       CASE WHEN s.user_id IS NOT NULL THEN s.first_name ELSE b.firstName END AS first_name,
       CASE WHEN s.user_id IS NOT NULL THEN s.last_name ELSE b.lastName END AS last_name,
       CASE WHEN s.user_id IS NOT NULL THEN s.gender ELSE b.gender END AS gender,
       CASE WHEN b.user_id IS NOT NULL AND (s.user_id IS NULL OR b.level_ts >= s.level_ts) THEN b.level
            ELSE s.level END AS level,
       CASE WHEN b.user_id IS NOT NULL AND (s.user_id IS NULL OR b.level_ts >= s.level_ts) THEN b.level_ts
            ELSE s.level_ts END AS level_ts
FROM s FULL OUTER JOIN b ON s.user_id = b.user_id
"""


def new_artists(catalog: DataFrame) -> DataFrame:
    """One candidate row per catalog artist: its record with the smallest song_id, then file path."""
    first = first_per_key(catalog, ["artist_id"], ["song_id", "file_path"],
                          ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    return first.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def merge_artists(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored artists unchanged, plus new artist ids from the catalog."""
    return insert_ignore(stored, new_artists(catalog), ["artist_id"], [F.lit(0)])


MERGE_ARTISTS_INSERT_IGNORE_SQL = """
WITH n AS (SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
                  artist_longitude AS longitude
           FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id, file_path) AS rn
                 FROM song_catalog) WHERE rn = 1)
SELECT artist_id, name, location, latitude, longitude FROM prior_artists
UNION ALL
SELECT * FROM n WHERE artist_id NOT IN (SELECT artist_id FROM prior_artists)
"""
