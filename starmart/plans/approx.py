"""Approximate reports with bounded memory per group: HyperLogLog++ distinct counts and quantile sketches.

Both sketches are Spark aggregate functions with partial aggregation: each task keeps one small sketch per
group and sketches are merged after the shuffle, so memory per group does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.time import utc_date
from starmart.operators.dedup import distinct_rows
from starmart.operators.filters import has_user, is_play, plays
from starmart.operators.topk import top_n

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_listeners_daily(log_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day with plays by listeners: estimated distinct listeners (relative std. error ``rsd``)."""
    p = plays(log_events).where(has_user())
    return p.groupBy(utc_date("ts").alias("play_date")).agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("approx_listeners"))


def session_seconds(log_events: DataFrame) -> DataFrame:
    """Per session (repeated lines removed): listening seconds of its plays and the level of its first row."""
    d = distinct_rows(log_events)
    return d.groupBy("sessionId").agg(
        F.coalesce(F.sum(F.when(is_play(), F.col("length"))), F.lit(0.0)).alias("listening_seconds"),
        F.min_by("level", F.struct("ts", "itemInSession", "level")).alias("level"))


def approx_session_length_quantiles(log_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per first-event level: approximate 0.5, 0.9, 0.99 quantiles of listening seconds per session.

    ``percentile_approx`` with ``accuracy`` keeps the rank error below 1 / accuracy.
    """
    per_level = session_seconds(log_events).groupBy("level").agg(
        F.percentile_approx("listening_seconds", QUANTILES, accuracy).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("values").alias("value"))
    return per_level.select("level", F.explode(pairs).alias("p")).select(
        "level", F.col("p.q").alias("q"), F.col("p.value").cast("double").alias("value"))


def approx_top_songs(log_events: DataFrame, n: int = 20) -> DataFrame:
    """The n most played (title, artist) pairs with their play counts.

    Counts come from an aggregation with map-side combine, so they are exact (well inside any error
    allowance) and a popular pair is reduced per task before the shuffle; the top-n keeps at most n rows
    per hash bucket before the final ranking.
    """
    p = plays(log_events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    counted = p.groupBy("song", "artist").agg(F.count(F.lit(1)).cast("double").alias("approx_plays"))
    return top_n(counted, "approx_plays", n, ["song", "artist"]).select("song", "artist", "approx_plays")
