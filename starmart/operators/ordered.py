"""Compare each row with the previous row of the same key, without one task per key.

A plain ``lag() OVER (PARTITION BY user ORDER BY ts)`` sends all rows of a key to one task, and one
listener can hold a large share of all rows.  Here the window runs per (key, time bucket); the last row of
every (key, bucket) is found with a map-side-combined aggregate, and a second, small window over those
bucket ends (one row per key and non-empty bucket) hands each bucket the last value of the bucket before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MS = 60_000


def with_previous(df: DataFrame, key: list[str], order: list[str], values: list[str], time_ms: str,
                  bucket_ms: int = MINUTE_MS) -> DataFrame:
    """Add ``prev_<value>`` for each value: the value on the previous row of the same key in ``order``.

    ``order`` must start with ``time_ms`` (epoch milliseconds), so that buckets of it follow the order.
    The first row of a key gets NULL.
    """
    bucket: Column = F.floor(F.col(time_ms) / F.lit(bucket_ms))
    rows = df.withColumn("__b", bucket)
    inside = Window.partitionBy(*key, "__b").orderBy(*order)
    with_lag = rows.select("*", F.row_number().over(inside).alias("__pos"),
                           *[F.lag(v).over(inside).alias(f"__lag_{v}") for v in values])
    ends = rows.groupBy(*key, "__b").agg(
        F.max_by(F.struct(*values), F.struct(*[F.col(c) for c in order])).alias("__last"))
    across = Window.partitionBy(*key).orderBy("__b")
    ends = ends.select(*key, "__b", F.lag("__last").over(across).alias("__prev_last"))
    joined = with_lag.join(ends, [*key, "__b"], "left")
    for v in values:
        joined = joined.withColumn(
            f"prev_{v}", F.when(F.col("__pos") == 1, F.col("__prev_last")[v]).otherwise(F.col(f"__lag_{v}")))
    return joined.drop("__b", "__pos", "__prev_last", *[f"__lag_{v}" for v in values])
