"""Tables stored for joins without a shuffle, also where a few keys hold much of the rows.

Both tables are bucketed alike on the join key and a slot.  Most keys have one slot.  The rows of a heavy key in the large
table are dealt over several, and its rows in the small table are stored once for each, so that no bucket, and no task of a
later join, gets much more than its part.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.sinks import bucket_count

SLOT = "slot"


def heavy_keys(df: DataFrame, key: str, buckets: int) -> dict:
    """Keys with more rows than the average bucket, and how many slots bring each down to that.

    A sketch finds the candidates, at most as many as there are buckets; only these are counted exactly.
    """
    held = df.where(F.col(key).isNotNull())
    total = held.count()
    if not total:
        return {}
    candidates = held.stat.freqItems([key], support=1 / max(2, buckets)).first()[0]
    counts = held.where(F.col(key).isin(list(candidates))).groupBy(key).count().collect()
    return {value: slots for value, count in counts if (slots := math.ceil(count * buckets / total)) > 1}


def write_spread(large: DataFrame, small: DataFrame, large_table: str, small_table: str, key: str, sort_by: list[str],
                 buckets: int | None = None) -> None:
    """Store two tables bucketed alike for a join on ``key``; the large one is sorted by ``sort_by`` in each bucket."""
    spark = large.sparkSession
    buckets = buckets or bucket_count(spark, large_table)
    heavy = heavy_keys(large, key, buckets)
    slots = F.lit(1)
    if heavy:
        slots = F.coalesce(F.create_map(*[F.lit(x) for pair in heavy.items() for x in pair])[F.col(key)], slots)
    dealt = large.withColumn(SLOT, F.pmod(F.xxhash64(*large.columns), slots).cast("int"))
    copied = small.withColumn(SLOT, F.explode(F.sequence(F.lit(0), slots - 1)))
    for rows, table, order in ((dealt, large_table, sort_by), (copied, small_table, [key])):
        rows.hint("rebalance", buckets, key, SLOT).write.format("parquet").bucketBy(buckets, key, SLOT).sortBy(*order).saveAsTable(table)


def join_spread(large: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Inner join of two tables stored by :func:`write_spread`; needs no shuffle."""
    return large.join(small, [key, SLOT]).drop(SLOT)
