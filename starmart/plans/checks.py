"""Data-quality reports over the inputs and the star tables, and the gate of the staged load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import digits_to_int
from starmart.operators import quality
from starmart.operators.filters import plays
from starmart.schemas import INPUT_TABLES
from starmart.plans.common import SQL_PLAY

# Declared keys of the stored tables and raw inputs.
PRIMARY_KEYS = {
    "prior_users": ["user_id"],
    "prior_artists": ["artist_id"],
    "prior_songplays": ["songplay_id"],
    "song_catalog": ["song_id"],
    "log_events": ["sessionId", "itemInSession"],
}

# Child column -> parent column of the stored fact.
FOREIGN_KEYS = [
    ("prior_songplays", "user_id", "prior_users", "user_id"),
    ("prior_songplays", "artist_id", "prior_artists", "artist_id"),
    ("prior_songplays", "song_id", "song_catalog", "song_id"),
]

# Allowed values of coded text columns.
DOMAINS = {
    "log_events": {"level": ["free", "paid"], "gender": ["M", "F"], "auth": ["Logged In", "Logged Out"],
                   "method": ["GET", "PUT"]},
    "prior_users": {"level": ["free", "paid"], "gender": ["M", "F"]},
}

# Character limits of the relational columns the raw fields load into.
MAX_LENGTHS = {
    "log_events": {"firstName": 50, "lastName": 50, "location": 200, "userAgent": 200},
    "song_catalog": {"song_id": 30, "artist_id": 30, "title": 100, "artist_name": 100, "artist_location": 200},
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_nonempty(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.nonempty(tables)


def nonempty_sql(names: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, 'nonempty' AS check_name, count(*) AS observed, count(*) >= 1 AS passed FROM {t}"
        for t in names)


def check_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([quality.null_counts(df, name) for name, df in tables.items()])


def null_counts_sql(names: list[str]) -> str:
    parts = []
    for t in names:
        for c in INPUT_TABLES[t].fieldNames():
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS observed, "
                         f"count(*) FILTER (WHERE \"{c}\" IS NULL) = 0 AS passed FROM {t}")
    return " UNION ALL ".join(parts)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([quality.primary_key(tables[t], t, keys) for t, keys in PRIMARY_KEYS.items()])


def primary_keys_sql() -> str:
    parts = []
    for t, keys in PRIMARY_KEYS.items():
        any_null = " OR ".join(f"{k} IS NULL" for k in keys)
        cols = ", ".join(keys)
        parts.append(f"""SELECT '{t}' AS table_name, '{','.join(keys)}' AS key_columns,
  count(*) FILTER (WHERE NOT ({any_null}) AND n > 1) AS duplicate_keys,
  CAST(coalesce(sum(n) FILTER (WHERE {any_null}), 0) AS BIGINT) AS null_keys,
  count(*) FILTER (WHERE NOT ({any_null}) AND n > 1) = 0 AND coalesce(sum(n) FILTER (WHERE {any_null}), 0) = 0
    AS passed
FROM (SELECT {cols}, count(*) AS n FROM {t} GROUP BY {cols})""")
    return " UNION ALL ".join(parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([quality.foreign_key(tables[c], c, cc, tables[p], p, pc) for c, cc, p, pc in FOREIGN_KEYS])


def foreign_keys_sql() -> str:
    return " UNION ALL ".join(
        f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count(*) AS orphans, count(*) = 0 AS passed
FROM {c} x WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})"""
        for c, cc, p, pc in FOREIGN_KEYS)


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([quality.domains(tables[t], t, allowed) for t, allowed in DOMAINS.items()])


def domains_sql() -> str:
    parts = []
    for t, allowed in DOMAINS.items():
        for c, values in allowed.items():
            inside = ", ".join(f"'{v}'" for v in values)
            cond = f"{c} IS NOT NULL AND {c} NOT IN ({inside})"
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {cond}) "
                         f"AS observed, count(*) FILTER (WHERE {cond}) = 0 AS passed FROM {t}")
    return " UNION ALL ".join(parts)


def check_max_lengths(log_events: DataFrame, song_catalog: DataFrame) -> DataFrame:
    return quality.max_lengths(plays(log_events), "log_events", MAX_LENGTHS["log_events"]).unionByName(
        quality.max_lengths(song_catalog, "song_catalog", MAX_LENGTHS["song_catalog"]))


def max_lengths_sql() -> str:
    parts = []
    for t, limits in MAX_LENGTHS.items():
        where = f" WHERE {SQL_PLAY}" if t == "log_events" else ""
        for c, n in limits.items():
            cond = f"length({c}) > {n}"
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
                         f"count(*) FILTER (WHERE {cond}) AS observed, count(*) FILTER (WHERE {cond}) = 0 AS passed "
                         f"FROM {t}{where}")
    return " UNION ALL ".join(parts)


# Required columns of the relational fact and the raw field each is loaded from.
FACT_REQUIRED = {
    "start_time": "ts",
    "user_id": "userId",
    "level": "level",
    "session_id": "sessionId",
    "location": "location",
    "user_agent": "userAgent",
}


def enforce_not_null(log_events: DataFrame) -> DataFrame:
    """Plays with NULL in each required fact column (``''`` user ids count as NULL)."""
    required = {name: digits_to_int(source) if name == "user_id" else F.col(source)
                for name, source in FACT_REQUIRED.items()}
    return quality.not_null(plays(log_events), "songplays", required)


# Columns of the users table that a listener's plays must fill.
LISTENER_REQUIRED = {"first_name": "firstName", "last_name": "lastName", "gender": "gender"}


def plays_lacking_values(log_events: DataFrame) -> DataFrame:
    """Plays with NULL in each column that the fact or the users table requires."""
    required = {name: F.nullif(F.col(source), F.lit("")) if name == "user_id" else F.col(source)
                for name, source in (FACT_REQUIRED | LISTENER_REQUIRED).items()}
    return quality.not_null(plays(log_events), "songplays", required)


ENFORCE_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT 'songplays' AS table_name, 'not_null:{name}' AS check_name, count(*) FILTER (WHERE {expr} IS NULL) "
    f"AS observed, count(*) FILTER (WHERE {expr} IS NULL) = 0 AS passed FROM log_events WHERE {SQL_PLAY}"
    for name, expr in [("start_time", "ts"), ("user_id", "TRY_CAST(NULLIF(userId, '') AS INTEGER)"),
                       ("level", "level"), ("session_id", "sessionId"), ("location", "location"),
                       ("user_agent", "userAgent")])


# The staged load's gate: every table non-empty, then no NULL key, in this order.
GATE_TABLES = ["songplays", "users", "songs", "artists", "time"]
GATE_KEYS = [("songplays", "playid"), ("users", "userid"), ("songs", "songid"), ("artists", "artistid"),
             ("time", "start_time")]


def gate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The ten ordered gate checks over the staged star (one aggregation per table gives both of its checks)."""
    parts = []
    for order, (name, key) in enumerate(GATE_KEYS, start=1):
        seen = tables[name].agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(key).isNull()).alias("nulls"))
        both = F.inline(F.array(*[
            F.struct(F.lit(place).alias("check_order"), F.lit(check).alias("check_name"), observed.alias("observed"),
                     passed.alias("passed"))
            for place, check, observed, passed in (
                (order, "nonempty", F.col("n"), F.col("n") >= 1),
                (order + len(GATE_KEYS), f"null:{key}", F.col("nulls"), F.col("nulls") == 0))]))
        parts.append(seen.select(F.lit(name).alias("table_name"), both))
    return _union(parts).select("check_order", "table_name", "check_name", "observed", "passed")


def gated_dimensions(staged_events: DataFrame, staged_songs: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """songs, artists and users as distinct rows, and time as one row per fact row (gated profile names)."""
    from starmart.plans.star import time_from_fact

    songs = staged_songs.select(F.col("song_id").alias("songid"), "title", F.col("artist_id").alias("artistid"),
                                "year", "duration").distinct()
    artists = staged_songs.select(F.col("artist_id").alias("artistid"), F.col("artist_name").alias("name"),
                                  F.col("artist_location").alias("location"),
                                  F.col("artist_latitude").alias("latitude"),
                                  F.col("artist_longitude").alias("longitude")).distinct()
    users = plays(staged_events).where(F.col("userid").isNotNull()).select(
        "userid", F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"), "gender",
        "level").distinct()
    return {"songplays": fact, "users": users, "songs": songs, "artists": artists, "time": time_from_fact(fact)}


def _gated_sql_tables() -> str:
    from starmart.plans.star import _GATED_FACT_BODY

    return _GATED_FACT_BODY + f""",
users AS (SELECT DISTINCT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS userid, firstName, lastName, gender, level
          FROM log_events WHERE {SQL_PLAY} AND TRY_CAST(NULLIF(userId, '') AS INTEGER) IS NOT NULL),
songs AS (SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, CAST(year AS INTEGER) AS year,
                 CAST(round(duration) AS DECIMAL(18,0)) AS duration FROM song_catalog),
artists AS (SELECT DISTINCT artist_id AS artistid, artist_name, artist_location,
                   CAST(round(artist_latitude) AS DECIMAL(18,0)) AS lat,
                   CAST(round(artist_longitude) AS DECIMAL(18,0)) AS lon FROM song_catalog)"""


def quality_gate_sql() -> str:
    rows = []
    for order, name in enumerate(GATE_TABLES, start=1):
        source = "fact" if name in ("songplays", "time") else name
        rows.append(f"SELECT {order} AS check_order, '{name}' AS table_name, 'nonempty' AS check_name, "
                    f"count(*) AS observed, count(*) >= 1 AS passed FROM {source}")
    for order, (name, key) in enumerate(GATE_KEYS, start=len(GATE_TABLES) + 1):
        source = "fact" if name in ("songplays", "time") else name
        rows.append(f"SELECT {order} AS check_order, '{name}' AS table_name, 'null:{key}' AS check_name, "
                    f"count(*) FILTER (WHERE {key} IS NULL) AS observed, "
                    f"count(*) FILTER (WHERE {key} IS NULL) = 0 AS passed FROM {source}")
    return _gated_sql_tables() + "\nSELECT CAST(check_order AS INTEGER) AS check_order, table_name, check_name, " \
        "observed, passed FROM (" + " UNION ALL ".join(rows) + ")"

