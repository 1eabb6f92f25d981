"""Top-k with ties, in two stages so that no task ranks a whole group.

``rank = 1 + (rows in the group with a greater value)``; rows with rank <= k are kept and ties are kept.
Stage one ranks inside (group, hash bucket) partitions and keeps local rank <= k: a row whose global rank
is <= k has at most k - 1 greater rows anywhere, so it survives.  Stage two ranks the survivors of each
group (at most k per bucket plus ties), and a survivor's rank there equals its global rank whenever either
is <= k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_by: list[str], value: str, k: int, item_cols: list[str],
                    rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    bucket: Column = F.pmod(F.hash(*[F.col(c) for c in item_cols]), F.lit(buckets))
    local = Window.partitionBy(*group_by, bucket).orderBy(F.col(value).desc())
    survivors = df.withColumn("__local", F.rank().over(local)).where(F.col("__local") <= k).drop("__local")
    spec = Window.partitionBy(*group_by).orderBy(F.col(value).desc()) if group_by else \
        Window.orderBy(F.col(value).desc())
    ranked = survivors.withColumn(rank_col, F.rank().over(spec).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def top_n(df: DataFrame, value: str, n: int, tie_break: list[str], buckets: int = 64) -> DataFrame:
    """Exactly n rows (or fewer) with the greatest ``value``; ties broken by ``tie_break`` ascending."""
    bucket = F.pmod(F.hash(*[F.col(c) for c in tie_break]), F.lit(buckets))
    order = [F.col(value).desc(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    local = Window.partitionBy(bucket).orderBy(*order)
    survivors = df.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= n).drop("__r")
    return survivors.withColumn("__r", F.row_number().over(Window.orderBy(*order))).where(
        F.col("__r") <= n).drop("__r")
