"""Figures for running the service: what artists are paid, and how many sessions are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.filters import has_user, plays
from starmart.operators.joins import catalog_keys, match_records

HOUR_MS = 3_600_000


def artist_payout_monthly(events: DataFrame, catalog: DataFrame, amount: float = 1.0) -> DataFrame:
    """What each artist gets per month: every paying listener's ``amount`` is split over the listener's plays.

    Repeated log lines count once.  A play goes to the artist of the smallest matching song_id; the parts of plays without a
    match are kept under a NULL artist_id.  Plays are counted per listener and song first, so a busy listener or a popular
    song is a few rows when it comes to the joins.
    """
    month = F.trunc(epoch_ms_to_timestamp("ts"), "month").alias("month")
    paid = plays(events.distinct()).where(has_user() & (F.col("level") == "paid"))
    songs = paid.groupBy(month, "userId", "song", "artist", "length").agg(F.count(F.lit(1)).alias("n"))
    records = catalog_keys(catalog, rounded=False, columns={"song_id": F.col("song_id"), "artist_id": F.col("artist_id")})
    first = records.groupBy("k_title", "k_artist", "k_duration").agg(F.min(F.struct("song_id", "artist_id")).alias("record"))
    matched = match_records(songs, first, rounded=False, how="left").groupBy("month", "userId", F.col("record.artist_id").alias("artist_id")).agg(
        F.sum("n").alias("n"))
    totals = songs.groupBy("month", "userId").agg(F.sum("n").alias("total"))
    return matched.join(totals, ["month", "userId"]).groupBy("month", "artist_id").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum(F.lit(float(amount)) * F.col("n") / F.col("total")).alias("payout"))


ARTIST_PAYOUT_MONTHLY_SQL = """
WITH p AS (SELECT DISTINCT * FROM log_events),
x AS (SELECT date_trunc('month', make_timestamp(ts * 1000))::DATE AS month, userId, song, artist, length,
             1.0::DOUBLE / count(*) OVER (PARTITION BY date_trunc('month', make_timestamp(ts * 1000)), userId) AS part
      FROM p WHERE page = 'NextSong' AND level = 'paid' AND userId <> ''),
c AS (SELECT title, artist_name, duration, min({'s': song_id, 'a': artist_id}).a AS artist_id FROM song_catalog GROUP BY ALL)
SELECT month, artist_id, count(*) AS plays, count(DISTINCT userId) AS listeners, sum(part) AS payout
FROM x LEFT JOIN c ON c.title = x.song AND c.artist_name = x.artist AND c.duration = x.length GROUP BY month, artist_id
"""


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """The most sessions open in one millisecond of every hour: hour_start, sessions (open at any moment), peak, peak_at.

    A session is open from its first to its last log line.  Openings and closings are summed per millisecond, so an hour has
    at most 3.6 million points however many sessions there are; only one row per hour is put in order as a whole.
    """
    spans = events.groupBy("sessionId").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    moves = spans.select(F.explode(F.array(F.struct(F.col("first").alias("ms"), F.lit(1).alias("change")),
                                           F.struct((F.col("last") + 1).alias("ms"), F.lit(-1).alias("change")))).alias("m")).select("m.*")
    points = moves.groupBy("ms").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("opened")).withColumn(
        "hour", F.floor(F.col("ms") / HOUR_MS))
    # Sessions that closed with the last millisecond before the hour take no part in it.
    closed = F.when(F.col("ms") == F.col("hour") * HOUR_MS, F.col("opened") - F.col("change")).otherwise(0)
    hours = points.groupBy("hour").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"), F.sum(closed).alias("closed"))
    order = Window.orderBy("hour")
    running = hours.select("*", (F.sum("change").over(order) - F.col("change")).alias("before"), F.lead("hour").over(order).alias("next"))
    # Hours without any opening or closing carry on what was open.
    every = running.select("*", F.explode(F.sequence("hour", F.coalesce(F.col("next") - 1, F.col("hour")))).alias("h")).select(
        F.col("h").alias("hour"), F.when(F.col("h") == F.col("hour"), F.col("before") - F.col("closed")).otherwise(F.col("before") + F.col("change")).alias("at_start"),
        F.when(F.col("h") == F.col("hour"), F.col("opened")).otherwise(0).alias("opened"))
    starts = every.select("hour", (F.col("hour") * HOUR_MS).alias("ms"), F.col("at_start").alias("change"))
    inside = points.select("hour", "ms", F.when(F.col("ms") == F.col("hour") * HOUR_MS, F.col("opened")).otherwise(F.col("change")).alias("change"))
    levels = starts.unionByName(inside).groupBy("hour", "ms").agg(F.sum("change").alias("change")).select(
        "hour", "ms", F.sum("change").over(Window.partitionBy("hour").orderBy("ms")).alias("open"))
    peaks = levels.groupBy("hour").agg(F.max("open").alias("peak"), F.min_by("ms", F.struct(-F.col("open"), "ms")).alias("peak_ms"))
    return every.join(peaks, "hour").where("at_start + opened > 0").select(
        F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"), (F.col("at_start") + F.col("opened")).alias("sessions"), "peak",
        F.timestamp_millis("peak_ms").alias("peak_at"))


PEAK_CONCURRENT_SESSIONS_SQL = """
WITH s AS (SELECT min(ts) AS a, max(ts) AS b FROM log_events GROUP BY sessionId),
h AS (SELECT unnest(range(a // 3600000, b // 3600000 + 1)) AS hour, a, b FROM s),
t AS (SELECT DISTINCT hour, greatest(a, hour * 3600000) AS ms FROM h),
n AS (SELECT t.hour, t.ms, count(*) AS open FROM t JOIN h ON h.hour = t.hour AND h.a <= t.ms AND h.b >= t.ms GROUP BY ALL),
p AS (SELECT hour, max(open) AS peak, min({'o': -open, 'ms': ms}).ms AS ms FROM n GROUP BY hour)
SELECT make_timestamp(hour * 3600000000) AS hour_start, count(*) AS sessions, any_value(peak) AS peak, make_timestamp(any_value(ms) * 1000) AS peak_at
FROM h JOIN p USING (hour) GROUP BY hour
"""
