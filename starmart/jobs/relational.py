"""Relational load: catalog then logs into a constrained star.

Artists and songs are inserted first-row-per-key; song records and plays that break a constraint are
quarantined; time takes the distinct play timestamps (weekday Monday=0); users keep their first names and gender and take
the last level; the fact gets one row per accepted play with a first-match song lookup and serial ids
that continue after the largest stored id.  Keys, foreign keys, domains and lengths are checked on the
batch before anything is appended; a failed check rejects the load and leaves nothing of it behind.

The fact is made of loads: each is written to a folder of its own and appears to readers all at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from starmart.functions.casts import digits_to_int
from starmart.functions.numbering import number_rows
from starmart.functions.time import calendar_parts, epoch_ms_to_timestamp
from starmart.operators import quality
from starmart.operators.filters import plays
from starmart.operators.joins import catalog_keys, first_match
from starmart.operators.tables import add_load, create_load_table, create_table, ensure_namespace, publish_version, reset_namespace
from starmart.plans import checks, merges, star
from starmart.session import materialize

SONGPLAYS = StructType([StructField(n, t) for n, t in [
    ("songplay_id", LongType()), ("start_time", TimestampType()), ("user_id", IntegerType()),
    ("level", StringType()), ("song_id", StringType()), ("artist_id", StringType()),
    ("session_id", IntegerType()), ("location", StringType()), ("user_agent", StringType())]])
USERS = StructType([StructField(n, t) for n, t in [
    ("user_id", IntegerType()), ("first_name", StringType()), ("last_name", StringType()),
    ("gender", StringType()), ("level", StringType())]])
SONGS = StructType([StructField(n, t) for n, t in [
    ("song_id", StringType()), ("title", StringType()), ("artist_id", StringType()), ("year", IntegerType()),
    ("duration", DecimalType(18, 5))]])
ARTISTS = StructType([StructField(n, t) for n, t in [
    ("artist_id", StringType()), ("name", StringType()), ("location", StringType()),
    ("latitude", DecimalType(18, 5)), ("longitude", DecimalType(18, 5))]])
TIME = StructType([StructField(n, IntegerType() if n != "start_time" else TimestampType()) for n in star.TIME_COLUMNS])
TABLES = {"songplays": SONGPLAYS, "users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME}

# Required (NOT NULL) columns, primary keys, foreign keys and text limits of the constrained star.
REQUIRED = {
    "songplays": ["start_time", "user_id", "level", "session_id", "location", "user_agent"],
    "users": ["first_name", "last_name", "gender", "level"],
    "songs": ["title", "year", "duration"],
    "artists": ["name", "location"],
    "time": ["hour", "day", "week", "month", "year", "weekday"],
}
KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id", "artists": "artist_id",
        "time": "start_time"}
FOREIGN_KEYS = [("songplays", "start_time", "time"), ("songplays", "user_id", "users"),
              ("songplays", "song_id", "songs"), ("songplays", "artist_id", "artists"), ("songs", "artist_id", "artists")]
LIMITS = {
    "songplays": {"song_id": 30, "artist_id": 30, "location": 200, "user_agent": 200},
    "users": {"first_name": 50, "last_name": 50},
    "songs": {"song_id": 30, "title": 100, "artist_id": 30},
    "artists": {"artist_id": 30, "name": 100, "location": 200},
}
#: Conditions that send a row of the input to quarantine, by the reason reported for it.
QUARANTINE_RULES = {
    "songs": {"not_null:title": "title IS NULL", "not_null:duration": "duration IS NULL",
              "max_length:title": f"char_length(title) > {star.SONG_TITLE_MAX}"},
    "songplays": {"not_null:user_id": "user_id IS NULL", "not_null:location": "location IS NULL",
                  "not_null:user_agent": "userAgent IS NULL",
                  "max_length:location": f"char_length(location) > {star.FACT_TEXT_MAX}",
                  "max_length:user_agent": f"char_length(userAgent) > {star.FACT_TEXT_MAX}"},
}
CODES = {"songplays": {"level": star.LEVELS}, "users": {"level": star.LEVELS, "gender": star.GENDERS}}


def reset(spark: SparkSession, database: str, location: str) -> None:
    """Drop and recreate the namespace and its empty typed tables."""
    reset_namespace(spark, database, location)
    for name, schema in TABLES.items():
        if name == "songplays":
            create_load_table(spark, f"{database}.{name}", schema, location)
        else:
            create_table(spark, f"{database}.{name}", schema)


def row_report(batch: dict[str, DataFrame]) -> DataFrame:
    """NULLs in required columns, values outside their domain and overlong text of a batch, as counts.

    These rows stay loaded: a listener without a name is still the parent of their plays.
    """
    return reduce(DataFrame.unionByName, [quality.row_checks(batch[name], name, columns, CODES.get(name, {}), LIMITS.get(name, {}))
                                          for name, columns in REQUIRED.items()])


def key_report(batch: dict[str, DataFrame]) -> DataFrame:
    """Primary-key and foreign-key checks of a batch (table_name, check_name, observed, passed)."""
    parts = []
    for name, key in KEYS.items():
        pk = quality.serial_key(batch[name], name, key) if name == "songplays" else quality.primary_key(batch[name], name, [key])
        parts.append(pk.select("table_name", F.lit(f"primary_key:{key}").alias("check_name"),
                               (F.col("duplicate_keys") + F.col("null_keys")).alias("observed"), "passed"))
    for child, col, parent in FOREIGN_KEYS:
        fk = quality.foreign_key(batch[child], child, col, batch[parent], parent, KEYS[parent])
        parts.append(fk.select(F.lit(child).alias("table_name"), F.lit(f"foreign_key:{col}").alias("check_name"),
                               F.col("orphans").alias("observed"), "passed"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def build_batch(events: DataFrame, catalog: DataFrame, start_id) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The five tables of one load, and the rows rejected by constraints (with a reason column)."""
    songs = star.songs_first_per_key(catalog)
    artists = star.artists_first_per_key(catalog)
    lookup = star.relational_lookup(catalog)
    rows = star.fact_relational_rows(events, lookup)
    fact = number_rows(rows, star.RELATIONAL_ORDER, "songplay_id", start=start_id).select(*star.RELATIONAL_FACT_COLUMNS)
    _, rejected_plays = star.accepted_plays(events)
    batch = {"songplays": fact, "users": star.users_current(events), "songs": songs, "artists": artists,
             "time": star.time_from_plays(events, "monday0")}
    rejected = {"songs": star.song_rejections(catalog), "songplays": rejected_plays}
    return batch, rejected


def run(spark: SparkSession, events: DataFrame, catalog: DataFrame, database: str, location: str,
        reset_first: bool = True, strict: bool = False) -> DataFrame:
    """Run the load into ``database`` and return the songplays table (the session's current database is
    left as it was).

    ``strict`` rejects the whole load, before anything is written, when a play lacks a required column;
    otherwise such plays are quarantined.
    """
    if strict:
        quality.raise_on_failure(checks.enforce_not_null(events))
    if reset_first:
        previous = spark.catalog.currentDatabase()
        reset(spark, database, location)
        spark.catalog.setCurrentDatabase(previous)
    stored = {name: spark.table(f"{database}.{name}") for name in TABLES}
    next_id = stored["songplays"].agg(F.coalesce(F.max("songplay_id") + 1, F.lit(1))).first()[0]
    batch, rejected = build_batch(events, catalog, next_id)
    # The dimensions are read by the checks and by the writes: write them once (the fact is already, by the numbering).
    for name in ("users", "songs", "artists", "time"):
        batch[name] = materialize(batch[name], name)
    report = materialize(key_report(batch).unionByName(row_report(batch)), "checks")
    # A duplicate or NULL primary key or a missing parent would corrupt the star: reject the whole load.
    quality.raise_on_failure(report.where("check_name LIKE '%\\_key:%'"))
    report.write.mode("append").saveAsTable(f"{database}.quality_report")
    for name, rows in rejected.items():
        rows.write.mode("append").saveAsTable(f"{database}.quarantine_{name}")
    # Dimensions: keep stored rows, add new keys (first row per key) -- users also take the newest level.
    for name in ("artists", "songs", "time"):
        key = KEYS[name]
        new_rows = batch[name].join(stored[name].select(key), key, "left_anti")
        new_rows.select(*TABLES[name].fieldNames()).write.insertInto(f"{database}.{name}")
    users = stored["users"].alias("s").join(batch["users"].alias("b"), "user_id", "full_outer").select(
        "user_id", *[F.coalesce(f"s.{c}", f"b.{c}").alias(c) for c in ("first_name", "last_name", "gender")],
        F.coalesce("b.level", "s.level").alias("level"))
    publish_version(spark, users, f"{database}.users", location)
    return add_load(spark, batch["songplays"], f"{database}.songplays", location)


def quarantine_report(spark: SparkSession, database: str) -> DataFrame:
    """How many quarantined rows break each rule of the load; a row counts under every rule it breaks."""
    parts = []
    for name, rules in QUARANTINE_RULES.items():
        wide = spark.table(f"{database}.quarantine_{name}").agg(*[F.count_if(F.expr(r)).alias(k) for k, r in rules.items()])
        parts.append(wide.unpivot([], list(rules), "reason", "rows").select(F.lit(name).alias("table_name"), "reason", "rows"))
    return reduce(DataFrame.unionByName, parts)


QUARANTINE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{reason}' AS reason, count(*) FILTER (WHERE {rule}) AS rows FROM {source}"
    for name, source in (("songs", "song_catalog"), ("songplays", "(SELECT *, TRY_CAST(userId AS INTEGER) AS user_id "
                         "FROM log_events WHERE page = 'NextSong')"))
    for reason, rule in QUARANTINE_RULES[name].items())


class LoadRejected(ValueError):
    """A strict load was refused before anything was written; ``columns`` lack values in some play."""

    def __init__(self, columns: list[str]):
        super().__init__(f"load rejected, plays lack {', '.join(columns)}")
        self.columns = columns


APPEND_FACT_COLUMNS = star.RELATIONAL_FACT_COLUMNS


def append_rows(events: DataFrame, catalog: DataFrame, start_id) -> DataFrame:
    """One fact row per play (no rows dropped), catalog first match, serial ids from ``start_id``."""
    valid = catalog.where(F.col("title").isNotNull() & F.col("duration").isNotNull()
                          & (F.char_length("title") <= star.SONG_TITLE_MAX))
    keyed = catalog_keys(valid, rounded=False, columns={"song_id": F.col("song_id"), "artist_id": F.col("artist_id")})
    matched = first_match(plays(events), keyed)
    rows = matched.select(epoch_ms_to_timestamp("ts").alias("start_time"),
                          digits_to_int("userId", "bigint").alias("user_id"), "level", "song_id", "artist_id",
                          F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
                          "itemInSession")
    return number_rows(rows, star.RELATIONAL_ORDER, "songplay_id", start=start_id).select(*APPEND_FACT_COLUMNS)


def append_load(spark: SparkSession, events: DataFrame, catalog: DataFrame, stored: dict[str, DataFrame],
                database: str, location: str, strict: bool = False) -> DataFrame:
    """Merge a new log load into a stored relational star.

    ``stored`` holds the tables as they are.  If ``database`` has no fact yet, the stored one becomes its first load;
    from then on a load writes only its own plays.

    ``strict`` raises :class:`LoadRejected`, before anything is written, if a play lacks a required value of the
    fact or of the users table.

    Plays are appended with ids continuing after the largest stored id; users are upserted (stored names
    kept, newest level by event time); artists are insert-ignore; time gains the new distinct timestamps.
    The dimensions are written to a new folder and the catalog switched to it; readers see the plays all at once, after
    the dimensions they refer to.  Returns the whole fact.
    """
    if strict:
        lacking = checks.plays_lacking_values(events).where("NOT passed").collect()
        if lacking:
            raise LoadRejected([row["check_name"].removeprefix("not_null:") for row in lacking])
    ensure_namespace(spark, database, location)
    table = f"{database}.songplays"
    top = stored["songplays"].agg(F.max("songplay_id")).first()[0]
    new_plays = append_rows(events, catalog, (top or 0) + 1)
    users = merges.merge_users(stored["users"], merges.user_batch(events)).select(*merges.USER_COLUMNS)
    artists = merges.merge_artists(stored["artists"], catalog)
    starts = new_plays.select("start_time").unionByName((stored["time"] if "time" in stored else stored["songplays"]).select("start_time"))
    time = starts.distinct().select("start_time", *calendar_parts(F.col("start_time"), "monday0"))
    if not spark.catalog.tableExists(table):
        create_load_table(spark, table, new_plays.schema, location)
        add_load(spark, stored["songplays"].select(*APPEND_FACT_COLUMNS), table, location)
    for name, df in (("users", users), ("artists", artists), ("time", time)):
        publish_version(spark, df, f"{database}.{name}", location)
    return add_load(spark, new_plays, table, location)


RELATIONAL_APPEND_LOAD_SQL = """
WITH c AS (SELECT * FROM song_catalog WHERE title IS NOT NULL AND duration IS NOT NULL AND length(title) <= 100),
lk AS (SELECT title, artist_name, duration, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
       FROM c GROUP BY title, artist_name, duration),
f AS (SELECT make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(NULLIF(p.userId, '') AS BIGINT) AS user_id,
             p.level, lk.song_id, lk.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
             p.itemInSession
      FROM log_events p LEFT JOIN lk ON lk.title = p.song AND lk.artist_name = p.artist AND lk.duration = p.length
      WHERE p.page = 'NextSong')
SELECT songplay_id, CAST(start_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS start_time, user_id, level, song_id,
       artist_id, session_id, location, user_agent FROM prior_songplays
UNION ALL
SELECT CAST((SELECT coalesce(max(songplay_id), 0) FROM prior_songplays) + row_number() OVER (ORDER BY start_time,
         session_id, itemInSession, user_id NULLS FIRST, level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
         location NULLS FIRST, user_agent NULLS FIRST) AS BIGINT),
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM f
"""
