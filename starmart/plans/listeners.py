"""Reports that follow each listener over time: churn by week, and the history of the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.casts import digits_to_int
from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.filters import has_user, plays
from starmart.operators.ordered import with_previous
from starmart.plans.common import SQL_HAS_USER, SQL_PLAY


def listener_churn(log_events: DataFrame, play_archive: DataFrame, absent_weeks: int = 4) -> DataFrame:
    """Listeners active in a week, and those of them without a play in the ``absent_weeks`` after it.

    Plays are first reduced to one row per listener and week, so the comparison with the listener's next
    week sorts weeks, not plays.  Weeks whose following weeks are not complete yet are left out.
    """
    recent = plays(log_events).select(digits_to_int("userId", "bigint").alias("user_id"),
                                      epoch_ms_to_timestamp("ts").alias("played_at"), "level")
    every = recent.unionByName(play_archive.select("user_id", "played_at", "level")).where("user_id IS NOT NULL")
    week = F.date_trunc("week", "played_at").cast("date")
    weekly = every.groupBy("user_id", week.alias("week_start")).agg(
        F.max_by("level", F.struct("played_at", "level")).alias("level"))
    following = F.lead("week_start").over(Window.partitionBy("user_id").orderBy("week_start"))
    back_in_time = F.coalesce(following <= F.date_add("week_start", 7 * absent_weeks), F.lit(False))
    latest_week = every.agg(F.date_trunc("week", F.max("played_at")).cast("date")).scalar()
    per_level = weekly.withColumn("churned", ~back_in_time).where(
        F.col("week_start") <= F.date_sub(latest_week, 7 * (absent_weeks + 1))).groupBy("week_start", "level").agg(
        F.count(F.lit(1)).alias("active"), F.count_if("churned").alias("churned"))
    return per_level.select("*", (F.col("churned") / F.col("active")).alias("churn_rate"))


LISTENER_CHURN_SQL = f"""
WITH p AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, make_timestamp(ts * 1000) AS played_at, level
  FROM log_events WHERE {SQL_PLAY} AND {SQL_HAS_USER}
  UNION ALL SELECT user_id, CAST(played_at AT TIME ZONE 'UTC' AS TIMESTAMP), level FROM play_archive),
w AS (SELECT user_id, CAST(date_trunc('week', played_at) AS DATE) AS week_start, level,
             row_number() OVER (PARTITION BY user_id, date_trunc('week', played_at)
                                ORDER BY played_at DESC, level DESC) AS rn FROM p),
a AS (SELECT * FROM w WHERE rn = 1)
SELECT a.week_start, a.level, count(*) AS active, count(*) FILTER (WHERE NOT returned) AS churned,
       count(*) FILTER (WHERE NOT returned) / count(*) AS churn_rate
FROM (SELECT a.*, EXISTS (SELECT 1 FROM a b WHERE b.user_id = a.user_id AND b.week_start > a.week_start
                          AND b.week_start <= a.week_start + 28) AS returned FROM a) a
WHERE a.week_start <= (SELECT max(week_start) FROM a) - 35
GROUP BY 1, 2
"""

ATTRIBUTES = {"firstName": "first_name", "lastName": "last_name", "gender": "gender", "level": "level"}


def users_history(log_events: DataFrame) -> DataFrame:
    """Every version of a listener's attributes with the period in which it was valid.

    Repeated lines of one event count once.  A version starts at a listener's first event and at each event
    whose attributes differ from the event before; only those rows reach the numbering per listener.
    """
    position = ["ts", "sessionId", "itemInSession"]
    events = log_events.where(has_user()).groupBy("userId", *position).agg(
        *[F.min(c).alias(c) for c in ATTRIBUTES])
    compared = with_previous(events, ["userId"], position, ["ts", *ATTRIBUTES], "ts")
    changed = F.col("prev_ts").isNull()
    for c in ATTRIBUTES:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    order = Window.partitionBy("userId").orderBy(*position)
    return compared.where(changed).select(
        F.col("userId").alias("user_id"), F.row_number().over(order).alias("version"),
        *[F.col(c).alias(name) for c, name in ATTRIBUTES.items()], epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp(F.lead("ts").over(order)).alias("valid_to"))


USERS_HISTORY_SQL = f"""
WITH e AS (
  SELECT userId, ts, sessionId, itemInSession, min(firstName) AS firstName, min(lastName) AS lastName,
         min(gender) AS gender, min(level) AS level
  FROM log_events WHERE {SQL_HAS_USER} GROUP BY userId, ts, sessionId, itemInSession),
c AS (
  SELECT *, row_number() OVER w = 1 OR firstName IS DISTINCT FROM lag(firstName) OVER w
         OR lastName IS DISTINCT FROM lag(lastName) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w
         OR level IS DISTINCT FROM lag(level) OVER w AS starts
  FROM e WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession))
SELECT userId AS user_id, CAST(row_number() OVER v AS INTEGER) AS version, firstName AS first_name,
       lastName AS last_name, gender, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER v * 1000) AS valid_to
FROM c WHERE starts WINDOW v AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)
"""
