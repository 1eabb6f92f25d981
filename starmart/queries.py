"""Every job and report as a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet`` (see ``starmart.schemas.INPUT_TABLES``).  Jobs that
write tables put them in a fresh folder below the session's shared checkpoint folder unless an output
folder is given.  Each function returns a DataFrame; none collects data rows to the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs import archive, erasure, gated, relational, sql_loads, warehouse
from starmart.jobs import serving as serving_job
from starmart.operators import quality as quality_ops
from starmart.operators.sinks import KEY_HASH, write_jdbc
from starmart.operators.spread import join_spread, write_spread
from starmart.operators.tables import ensure_namespace, load_table, publish_version, reset_report
from starmart.plans import approx, audits, business, checks, clusters, listeners, merges, model, recommend, reports, serving, star
from starmart.session import materialize, use_utc, work_dir
from starmart.schemas import CSV_LOG_ROW, INPUT_TABLES, LOG_EVENT, SONG_RECORD
from starmart.sources import views
from starmart.sources.inputs import Inputs
from starmart.sources.staging import parse_csv_log as parse_csv_rows
from starmart.sources.staging import stage_events_by_name, stage_events_by_position, stage_songs, stage_table


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    use_utc(spark)
    return Inputs(spark, data_dir)


# Listening reports -------------------------------------------------------------------------------

def top_songs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten (title, artist) pairs by plays per UTC day, ties kept."""
    return reports.top_songs_daily(_inputs(spark, data_dir).log_events)


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners per UTC weekday and hour."""
    return reports.plays_by_hour_weekday(_inputs(spark, data_dir).log_events)


def daily_active_users_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active listeners and plays per subscription level."""
    return reports.daily_active_users_by_level(_inputs(spark, data_dir).log_events)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listening session, repeated lines removed."""
    return reports.session_summary(_inputs(spark, data_dir).log_events)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a listener's subscription level."""
    return reports.user_level_history(_inputs(spark, data_dir).log_events)


def listening_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listener plays, distinct songs, listening seconds, first and last play."""
    return reports.listening_time_per_user(_inputs(spark, data_dir).log_events)


def catalog_match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of plays that find their song in the catalog, exactly and at whole seconds."""
    i = _inputs(spark, data_dir)
    return reports.catalog_match_rate_daily(i.log_events, i.song_catalog)


def unmatched_songs_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most played pairs without an exact catalog match."""
    i = _inputs(spark, data_dir)
    return reports.unmatched_songs_top(i.log_events, i.song_catalog)


def plays_by_listener_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners by the state part of the listener's location."""
    return reports.plays_by_listener_state(_inputs(spark, data_dir).log_events)


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener-song pairs played at least three times."""
    return reports.repeat_listens(_inputs(spark, data_dir).log_events)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week listener retention."""
    return reports.weekly_retention(_inputs(spark, data_dir).log_events)


def plays_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays by release year of the matched catalog song."""
    i = _inputs(spark, data_dir)
    return reports.plays_by_release_year(i.log_events, i.song_catalog)


def artist_plays_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly plays and listeners per catalog artist, with the change against the week before."""
    i = _inputs(spark, data_dir)
    return reports.artist_plays_weekly(i.log_events, i.song_catalog)


def catalog_match_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs for plays that miss an exact match by case, outer spaces or a fraction of a second."""
    i = _inputs(spark, data_dir)
    return reports.catalog_match_repair(i.log_events, i.song_catalog)


# Dimensions --------------------------------------------------------------------------------------


def dim_songs_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct songs after staging types."""
    return star.songs_distinct(_inputs(spark, data_dir).song_catalog)


def dim_songs_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constrained songs: one per song_id, first record wins (see ``dim_songs_rejected``)."""
    return star.songs_first_per_key(_inputs(spark, data_dir).song_catalog)


def dim_songs_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records the constrained song table rejects, with the broken constraint."""
    return star.song_rejections(_inputs(spark, data_dir).song_catalog)


def dim_artists_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artists with the catalog's column names."""
    return star.artists_raw_distinct(_inputs(spark, data_dir).song_catalog)


def dim_artists_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artists after staging types."""
    return star.artists_distinct(_inputs(spark, data_dir).song_catalog)


def dim_artists_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constrained artists: one per artist_id from its first song record."""
    return star.artists_first_per_key(_inputs(spark, data_dir).song_catalog)


def dim_users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listener rows seen on plays."""
    return star.users_distinct(_inputs(spark, data_dir).log_events)


def dim_users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listener: first names, last level."""
    return star.users_current(_inputs(spark, data_dir).log_events)


def dim_time_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct play timestamps with calendar parts, weekday Monday=0."""
    return star.time_from_plays(_inputs(spark, data_dir).log_events, "monday0")


def dim_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per UTC day with any event."""
    return star.time_daily(_inputs(spark, data_dir).log_events)


def dim_time_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time rows of every row of the hashed second-grain fact."""
    i = _inputs(spark, data_dir)
    fact = star.fact_gated(stage_events_by_position(i.log_events), stage_songs(i.song_catalog))
    return star.time_from_fact(fact)


def distinct_song_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (artist_id, song_id) pairs of the relational fact, incl. the all-NULL pair."""
    i = _inputs(spark, data_dir)
    return star.distinct_song_pairs(i.log_events, i.song_catalog)


def play_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relational fact rows with song, artist, listener and calendar attributes."""
    i = _inputs(spark, data_dir)
    return star.play_details(i.log_events, i.song_catalog)


def fact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake songplays fact (not written)."""
    i = _inputs(spark, data_dir)
    return star.fact_lake(i.log_events, i.song_catalog)


def fact_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational songplays fact (not written)."""
    i = _inputs(spark, data_dir)
    return star.fact_relational(i.log_events, i.song_catalog)


def fact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse day-grain songplays fact (not written)."""
    i = _inputs(spark, data_dir)
    return star.fact_warehouse(stage_events_by_name(i.log_events), stage_songs(i.song_catalog))


def fact_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashed second-grain songplays fact (not written)."""
    i = _inputs(spark, data_dir)
    return star.fact_gated(stage_events_by_position(i.log_events), stage_songs(i.song_catalog))


# Audits ------------------------------------------------------------------------------------------

def file_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat deliveries, arrival delay and rows per listed log file."""
    i = _inputs(spark, data_dir)
    return audits.file_arrival_audit(i.log_files, i.log_events, i.csv_log_rows)


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: events whose UTC day differs from the file's day."""
    return audits.late_event_report(_inputs(spark, data_dir).log_events)


def repeated_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that occur more than once."""
    return audits.repeated_event_report(_inputs(spark, data_dir).log_events)


def count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per JSON log file (listed empty files included) and the total."""
    i = _inputs(spark, data_dir)
    return audits.count_by_file(i.log_events, i.log_files)


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact repeats per raw input."""
    i = _inputs(spark, data_dir)
    return audits.count_duplicates({"log_events": i.log_events, "csv_log_rows": i.csv_log_rows,
                                    "song_catalog": i.song_catalog})


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A small sample of n log rows."""
    return audits.preview_rows(_inputs(spark, data_dir).log_events, n)


# Data quality ------------------------------------------------------------------------------------

CHECKED_TABLES = ["log_events", "csv_log_rows", "song_catalog", "log_files", "prior_users", "prior_artists",
                  "prior_songplays"]


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    i = _inputs(spark, data_dir)
    return {name: i.table(name) for name in CHECKED_TABLES}


def check_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per input table with a pass flag."""
    return checks.check_nonempty(_tables(spark, data_dir))


def check_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of every input table."""
    return checks.check_null_counts(_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness and NOT NULL of declared keys."""
    return checks.check_primary_keys(_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan child keys of the stored fact."""
    return checks.check_foreign_keys(_tables(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of coded columns outside their allowed sets."""
    return checks.check_domains(_tables(spark, data_dir))


def check_max_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text longer than the relational column limits (characters)."""
    i = _inputs(spark, data_dir)
    return checks.check_max_lengths(i.log_events, i.song_catalog)


def enforce_not_null(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """Plays with NULL in each required fact column; with ``enforce`` a failed check raises, so a load
    guarded by it writes nothing."""
    report = checks.enforce_not_null(_inputs(spark, data_dir).log_events)
    if enforce:
        quality_ops.raise_on_failure(report)
    return report


def quality_gate_suite(spark: SparkSession, data_dir: str, raise_on_failure: bool = True) -> DataFrame:
    """The ordered gate report over the staged star tables; the first failing check raises (naming the
    check and table) unless ``raise_on_failure`` is off."""
    i = _inputs(spark, data_dir)
    events, songs = stage_events_by_position(i.log_events), stage_songs(i.song_catalog)
    fact = materialize(star.fact_gated(events, songs), "gated-fact")
    report = materialize(checks.gate_report(checks.gated_dimensions(events, songs, fact)), "gate-report")
    if raise_on_failure:
        quality_ops.raise_on_failure(report, "check_order")
    return report


# Staging -----------------------------------------------------------------------------------------

def _staging_database(spark: SparkSession, name: str) -> str:
    location = work_dir(spark, name)
    database = f"starmart_{name}_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, database, location)
    return database


def stage_log_events(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Stage the JSON log by field name into a typed table (created if absent, appended)."""
    table = table or f"{_staging_database(spark, 'staging')}.staging_events"
    stage_table(spark, _inputs(spark, data_dir).log_events, table, "by_name")
    return spark.table(table)


def stage_events_lowercase(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Stage the JSON log by position into lower-case columns (created if absent, appended)."""
    table = table or f"{_staging_database(spark, 'staging')}.staging_events_lower"
    stage_table(spark, _inputs(spark, data_dir).log_events, table, "by_position")
    return spark.table(table)


def stage_song_catalog(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Stage the song catalog into a typed table (created if absent, appended)."""
    table = table or f"{_staging_database(spark, 'staging')}.staging_songs"
    stage_table(spark, _inputs(spark, data_dir).song_catalog, table, "songs")
    return spark.table(table)


def parse_csv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events from the CSV log text (see ``parse_csv_log_rejects``)."""
    typed, _ = parse_csv_rows(_inputs(spark, data_dir).csv_log_rows)
    return typed


def parse_csv_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV log rows rejected by the parser, with file_path and reason."""
    _, rejected = parse_csv_rows(_inputs(spark, data_dir).csv_log_rows)
    return rejected


# End-to-end loads --------------------------------------------------------------------------------

def _database(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh database name and folder for one run of a job."""
    return f"starmart_{name}_{uuid.uuid4().hex[:8]}", work_dir(spark, name)


def relational_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset and load the constrained relational star; returns the fact table."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, "relational")
    return relational.run(spark, i.log_events, i.song_catalog, database, location)


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and append the warehouse star; returns the day-grain fact table."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, "warehouse")
    return warehouse.run(spark, i.log_events, i.song_catalog, database, location)


def colocated_plays_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-grain fact joined to artists, both stored bucketed alike on artist_id, a popular one spread over buckets."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, "warehouse")
    fact = star.fact_warehouse(stage_events_by_name(i.log_events), stage_songs(i.song_catalog))
    artists = i.song_catalog.select("artist_id", F.col("artist_name").alias("name"),
                                    F.col("artist_location").alias("location")).distinct()
    ensure_namespace(spark, database, location)
    write_spread(fact, artists, f"{database}.songplays", f"{database}.artists", "artist_id", ["start_time"])
    stored = {name: spark.table(f"{database}.{name}") for name in ("songplays", "artists")}
    joined = join_spread(stored["songplays"].drop("location"), stored["artists"], "artist_id")
    return joined.select("start_time", "song_id", "artist_id", "name", "location")


def staged_star_load_gated(spark: SparkSession, data_dir: str, replace: bool = False) -> DataFrame:
    """Stage, load the hashed fact and dimensions, then gate on quality; returns the fact table."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, "gated")
    return gated.run(spark, i.log_events, i.song_catalog, database, location, replace=replace)


def serving_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quoted play extract and the three keyed tables; returns the extract."""
    database, location = _database(spark, "serving")
    return serving_job.run(spark, _inputs(spark, data_dir).csv_log_rows, database, location)


def _keyed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    database, location = _database(spark, "serving")
    ensure_namespace(spark, database, location)
    extract = serving.play_extract(_inputs(spark, data_dir).csv_log_rows)
    return serving_job.write_keyed_table(spark, extract, name, database)


def session_item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table: the song at each (sessionId, itemInSession)."""
    return _keyed(spark, data_dir, "session_item")


def user_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table: each listener session's plays in order."""
    return _keyed(spark, data_dir, "user_session").drop(KEY_HASH)


def song_listener_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table: who played each title, one row per play position."""
    return _keyed(spark, data_dir, "song_listener")


def keyed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows rejected by the keyed tables because a number does not parse."""
    _, rejected = serving.typed_extract(serving.play_extract(_inputs(spark, data_dir).csv_log_rows))
    return rejected


def song_by_session_item(spark: SparkSession, data_dir: str, session: int | None = None,
                         item: int | None = None) -> DataFrame:
    """artist, song, length at one session position (default: the table's first key)."""
    table = _keyed(spark, data_dir, "session_item")
    if session is None or item is None:
        session, item = serving.default_session_item(table)
    return serving.song_by_session_item(table, session, item)


def songs_by_user_session(spark: SparkSession, data_dir: str, user: int | None = None,
                          session: int | None = None) -> DataFrame:
    """One listener session in play order (default: the listener session with the most plays)."""
    table = _keyed(spark, data_dir, "user_session")
    if user is None or session is None:
        user, session = serving.default_user_session(table)
    return serving.songs_by_user_session(table, user, session)


def listeners_by_song(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    """Every listener of a title, one row per play (default: the most played title)."""
    table = _keyed(spark, data_dir, "song_listener")
    if title is None:
        title = serving.default_title(table)
    return serving.listeners_by_song(table, title)


def song_lookup(spark: SparkSession, data_dir: str, title: str | None = None, artist: str | None = None,
                duration=None) -> DataFrame:
    """song and artist ids for one (title, artist name, duration) in the constrained tables.

    Without arguments, looks up the first constrained song (smallest song_id) by its own key.
    """
    catalog = _inputs(spark, data_dir).song_catalog
    songs = star.songs_first_per_key(catalog)
    artists = star.artists_first_per_key(catalog)
    if title is None or artist is None or duration is None:
        row = songs.join(artists, "artist_id").orderBy("song_id").select("title", "name", "duration").first()
        title, artist, duration = row["title"], row["name"], row["duration"]
    match = songs.where((F.col("title") == F.lit(title)) & (F.col("duration") == F.lit(duration).cast("decimal(18,5)")))
    return match.join(artists.where(F.col("name") == F.lit(artist)), "artist_id").select("song_id", "artist_id")


def merge_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge listeners of the log into the stored users; publish the merged table as a new version."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, "users")
    ensure_namespace(spark, database, location)
    merged = merges.merge_users(i.prior_users, merges.user_batch(i.log_events))
    publish_version(spark, merged, f"{database}.users", location)
    return spark.table(f"{database}.users").select(*merges.USER_COLUMNS)


def merge_artists_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add catalog artists missing from the stored artists; publish the merged table as a new version."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, "artists")
    ensure_namespace(spark, database, location)
    publish_version(spark, merges.merge_artists(i.prior_artists, i.song_catalog), f"{database}.artists", location)
    return spark.table(f"{database}.artists")


def dimension_reload(spark: SparkSession, data_dir: str, replace: bool = True) -> DataFrame:
    """Load the distinct users dimension twice, emptying it first when ``replace``."""
    database, location = _database(spark, "reload")
    ensure_namespace(spark, database, location)
    users = star.users_distinct(_inputs(spark, data_dir).log_events)
    for _ in range(2):
        load_table(spark, users, f"{database}.users", users.schema, replace=replace)
    return spark.table(f"{database}.users")


def relational_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into the stored relational star (prior tables); returns the fact after the load."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, "relational_append")
    stored = {"songplays": i.prior_songplays, "users": i.prior_users, "artists": i.prior_artists}
    return relational.append_load(spark, i.log_events, i.song_catalog, stored, database, location)


def export_users_jdbc(spark: SparkSession, data_dir: str, url: str | None = None,
                      table: str = "USERS_CURRENT") -> DataFrame:
    """Append the current users dimension to a database table through the JDBC sink and read it back.

    Without a URL an embedded in-memory Derby database inside the Spark JVM is used (local sessions only).
    """
    users = star.users_current(_inputs(spark, data_dir).log_events)
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("pass the JDBC URL of a database the executors can reach")
        url = f"jdbc:derby:memory:starmart_{uuid.uuid4().hex[:8]};create=true"
    write_jdbc(users, url, table, mode="append", batch_size=1000)
    back = spark.read.format("jdbc").option("url", url).option("dbtable", table).load()
    return back.select(*[back[c.upper()].cast(users.schema[c].dataType).alias(c) if c.upper() in back.columns
                         else back[c].alias(c) for c in users.columns])


def sql_over_views(spark: SparkSession, data_dir: str, text: str | None = None, args: dict | None = None
                   ) -> DataFrame:
    """Register log_events and song_catalog as views and run SQL text with bound parameters."""
    i = _inputs(spark, data_dir)
    return views.sql_over_views(spark, {"log_events": i.log_events, "song_catalog": i.song_catalog},
                                text or views.PLAYS_PER_ARTIST_SQL, args if args is not None else {"page": "NextSong"})


# Loads and checks from SQL text, strict and repeated loads, the event archive --------------------

def _staged_database(spark: SparkSession, data_dir: str, name: str) -> str:
    """A fresh database with the staged events (lower-case names) and songs."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, name)
    ensure_namespace(spark, database, location)
    stage_table(spark, i.log_events, f"{database}.staging_events", "by_position")
    stage_table(spark, i.song_catalog, f"{database}.staging_songs", "songs")
    return database


def load_tables_from_sql(spark: SparkSession, data_dir: str,
                         loads: Sequence[sql_loads.TableLoad] = sql_loads.STAR_LOADS) -> DataFrame:
    """Run table loads given as SQL text twice over one staging; returns each table's rows after each run."""
    database = _staged_database(spark, data_dir, "sql_loads")
    tables = list(dict.fromkeys(load.table for load in loads))
    counted = []
    for _ in range(2):
        sql_loads.load_tables(spark, loads, database)
        counted.append([spark.table(f"{database}.{table}").count() for table in tables])
    return spark.createDataFrame(list(zip(tables, *counted)),
                                 "table_name string, rows_first_run bigint, rows_second_run bigint")


def custom_quality_checks(spark: SparkSession, data_dir: str,
                          named_checks: Sequence[sql_loads.SqlCheck] = sql_loads.STAR_CHECKS,
                          gate: bool = False) -> DataFrame:
    """Run named SQL checks over the staged star; with ``gate`` the first failing check raises."""
    database = _staged_database(spark, data_dir, "sql_checks")
    sql_loads.load_tables(spark, sql_loads.STAR_LOADS, database)
    return sql_loads.run_checks(spark, named_checks, database, gate)


def strict_relational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to the stored star unless a play lacks a required value; returns rows before and after."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, "strict")
    stored = {"songplays": i.prior_songplays, "users": i.prior_users, "artists": i.prior_artists}
    try:
        relational.append_load(spark, i.log_events, i.song_catalog, stored, database, location, strict=True)
        after, loaded = {name: spark.table(f"{database}.{name}") for name in stored}, True
    except relational.LoadRejected as rejection:
        logging.getLogger(__name__).warning("%s", rejection)
        after, loaded = stored, False
    rows = [(name, stored[name].count(), after[name].count(), loaded) for name in stored]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, loaded boolean")


def relational_star_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relational load and count the rows it quarantined by the rule they break."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, "relational")
    relational.run(spark, i.log_events, i.song_catalog, database, location)
    return relational.quarantine_report(spark, database)


def warehouse_star_load_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse load twice into the same tables; returns the stored fact, ids continuing."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, "warehouse")
    warehouse.run(spark, i.log_events, i.song_catalog, database, location)
    return warehouse.run(spark, i.log_events, i.song_catalog, database, location)


def event_archive_backfill(spark: SparkSession, data_dir: str,
                           cutoff: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Archive the log by event day, then the files that arrived from ``cutoff`` on; rows per day and load."""
    i = _inputs(spark, data_dir)
    root = work_dir(spark, "event_archive")
    on_time, late = archive.split_by_arrival(i.log_events, i.log_files, cutoff)
    archive.archive_events(on_time, root, archive.FIRST_LOAD)
    archive.archive_events(late, root, archive.BACKFILL)
    return archive.load_report(archive.read_archive(spark, root))


# Listeners over time -----------------------------------------------------------------------------

def listener_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners active in a week and absent for the next four, by level."""
    i = _inputs(spark, data_dir)
    return listeners.listener_churn(i.log_events, i.play_archive)


def dim_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a listener's attributes with its validity period."""
    return listeners.users_history(_inputs(spark, data_dir).log_events)


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten songs for every listener that they have not played."""
    return recommend.recommend(recommend.listens(_inputs(spark, data_dir).log_events))


def song_recommendation_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the recommendations hold a withheld song, next to random unplayed songs."""
    return recommend.skill(_inputs(spark, data_dir).log_events)


# Approximate reports, catalog clusters, upgrade model ----------------------------------------------

def approx_distinct_listeners_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners with plays per UTC day (HyperLogLog++)."""
    return approx.approx_distinct_listeners_daily(_inputs(spark, data_dir).log_events)


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of listening seconds per session, by the session's first level."""
    return approx.approx_session_length_quantiles(_inputs(spark, data_dir).log_events)


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most played (title, artist) pairs with their play counts."""
    return approx.approx_top_songs(_inputs(spark, data_dir).log_events)


def catalog_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids grouped into clusters of records that denote the same recording."""
    return clusters.duplicate_clusters(_inputs(spark, data_dir).song_catalog)


def upgrade_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the upgrade model on a hash split of free listeners; returns every listener's score."""
    scored, _ = model.upgrade_scores(_inputs(spark, data_dir).log_events)
    return scored


def reset_star_tables(spark: SparkSession, data_dir: str, tables: Sequence[str] = ("users", "artists", "songplays")) -> DataFrame:
    """Store the star as it was before the load, reset the named tables, and report every column with the row counts."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, "reset")
    ensure_namespace(spark, database, location)
    stored = {"users": i.prior_users, "artists": i.prior_artists, "songplays": i.prior_songplays}
    for name, df in stored.items():
        load_table(spark, df, f"{database}.{name}", df.schema)
    return reset_report(spark, database, {name: df.schema for name, df in stored.items()}, tables)


_RESET_TYPES = {"long": "bigint", "string": "string", "timestamp": "timestamp", "double": "double"}
RESET_STAR_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{table.removeprefix('prior_')}' AS table_name, {position} AS position, '{field.name}' AS column_name, "
    f"'{_RESET_TYPES[field.dataType.typeName()]}' AS data_type, (SELECT count(*) FROM {table}) AS rows_before, 0::BIGINT AS rows_after"
    for table in ("prior_users", "prior_artists", "prior_songplays") for position, field in enumerate(INPUT_TABLES[table].fields, start=1))


def artist_payout_monthly(spark: SparkSession, data_dir: str, amount: float = 1.0) -> DataFrame:
    """Monthly royalty statement: every paying listener's amount, split among the artists the listener played."""
    i = _inputs(spark, data_dir)
    return business.artist_payout_monthly(i.log_events, i.song_catalog, amount)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of listening sessions open at the same moment in every hour."""
    return business.peak_concurrent_sessions(_inputs(spark, data_dir).log_events)


def erase_listeners(spark: SparkSession, data_dir: str, listeners: Sequence[int] | None = None) -> DataFrame:
    """Store the logs and earlier tables, erase listeners from all of them (those who cancelled unless given), and return the receipt."""
    i = _inputs(spark, data_dir)
    database, location = _database(spark, "erasure")
    ensure_namespace(spark, database, location)
    for name in erasure.RECEIPT.values():
        publish_version(spark, i.table(name), f"{database}.{name}", location)
    ids = erasure.cancelled_listeners(i.log_events, i.csv_log_rows) if listeners is None else spark.createDataFrame(
        [(n,) for n in listeners], "user_id bigint")
    return erasure.erase_listeners(spark, {column: f"{database}.{name}" for column, name in erasure.RECEIPT.items()}, location, ids)
