"""Recommend songs that a listener has not played yet.

Songs are placed in order of how many listeners play them.  What a listener has played leaves gaps in that
order, and the first free places are the recommendations: the work grows with the plays, never with
listeners times songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbering import number_rows
from starmart.operators.filters import has_user, plays
from starmart.session import materialize

SONG = ["song", "artist"]


def listens(log_events: DataFrame) -> DataFrame:
    """Which listener has played which song, once each."""
    known = F.col("song").isNotNull() & F.col("artist").isNotNull()
    return plays(log_events).where(has_user() & known).select(F.col("userId").alias("user_id"), *SONG).distinct()


def recommend(heard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs (all, if fewer) each listener is most likely to play next, best first.

    ``score`` is the share of listeners who play the song.
    """
    heard = materialize(heard, "listens")
    liked = heard.groupBy(*SONG).agg(F.count(F.lit(1)).alias("listeners"))
    placed = materialize(number_rows(liked, [F.col("listeners").desc(), *SONG], "place"), "song-places")
    listeners = heard.select("user_id").distinct()
    behind_last = listeners.select("user_id", (placed.agg(F.max("place")).scalar() + 1).alias("place"))
    taken = heard.join(placed, SONG).select("user_id", "place").unionByName(behind_last)
    in_order = Window.partitionBy("user_id").orderBy("place")
    gaps = taken.select("user_id", "place", F.lag("place", 1, 0).over(in_order).alias("after"),
                        (F.row_number().over(in_order) - 1).alias("passed"))
    # Of the places up to `after`, all but `passed` are free: a free place p of this gap has rank p - passed.
    last = F.least(F.col("place") - 1, F.col("passed") + k)
    free = gaps.where(F.col("after") < last).select(
        "user_id", "passed", F.explode(F.sequence(F.col("after") + 1, last)).alias("place"))
    n_listeners = listeners.agg(F.count(F.lit(1))).scalar()
    return free.join(placed, "place").select(
        "user_id", (F.col("place") - F.col("passed")).cast("int").alias("rank"), *SONG,
        (F.col("listeners") / n_listeners).alias("score"))


def skill(log_events: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """How often ``k`` recommendations hold a song withheld from each listener with several.

    One row: ``listeners`` tested, ``hit_rate``, and ``random_rate``, what random unplayed songs would reach.
    """
    heard = materialize(listens(log_events), "all-listens")
    draw = F.xxhash64(F.lit(seed), "user_id", *SONG)
    withheld = heard.groupBy("user_id").agg(F.min_by(F.struct(*SONG), draw).alias("s"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select("user_id", "s.song", "s.artist", "n")
    withheld = materialize(withheld, "withheld")
    known = heard.join(withheld, ["user_id", *SONG], "left_anti")
    found = withheld.join(recommend(known, k).select("user_id", *SONG, "rank"), ["user_id", *SONG], "left")
    n_songs = heard.agg(F.count_distinct(*SONG)).scalar()
    return found.agg(F.count(F.lit(1)).alias("listeners"), F.avg(F.col("rank").isNotNull().cast("int")).alias("hit_rate"),
                     F.avg(F.least(F.lit(1.0), k / (n_songs - F.col("n") + 1))).alias("random_rate"))
