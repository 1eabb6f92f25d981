"""Deduplication and merge rules.

All of them are one ``groupBy`` with ``min_by``/``max_by`` over a struct, which Spark aggregates partially
on the map side: a hot key (one listener with a large share of rows) is reduced to one row per task
before the shuffle, so no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(order: list[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*cols) if len(cols) > 1 else cols[0]


ROW_HASH = "__row_hash"


def row_hashes(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` with a 64-bit hash of each whole row, and how often (``n``) each hash occurs.

    Equal rows share a hash, so only rows with a repeated hash need to be compared in full.  Grouping the hashes takes a
    small part of the memory that whole rows take, and the rest is small unless most rows are copies.
    """
    hashed = df.withColumn(ROW_HASH, F.xxhash64(*df.columns))
    return hashed, hashed.groupBy(ROW_HASH).agg(F.count(F.lit(1)).alias("n"))


def with_repeated_hash(hashed: DataFrame, counts: DataFrame, repeated: bool = True) -> DataFrame:
    """The rows whose hash occurs more than once, or the others; the join streams them past the repeated hashes."""
    shared = counts.where("n > 1").select(ROW_HASH).hint("shuffle_hash")
    return hashed.join(shared, ROW_HASH, "left_semi" if repeated else "left_anti").drop(ROW_HASH)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL)."""
    hashed, counts = row_hashes(df)
    return with_repeated_hash(hashed, counts, repeated=False).unionByName(with_repeated_hash(hashed, counts).distinct())


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column], columns: list[str] | None = None
                  ) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (insert-ignore within a batch)."""
    columns = columns or [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*columns), _order(order)).alias("__row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("__row")[c].alias(c) for c in columns])


def last_per_key(df: DataFrame, keys: list[str], order: list[str | Column], columns: list[str] | None = None
                 ) -> DataFrame:
    """One row per key: the row that sorts last by ``order`` (the last write wins)."""
    columns = columns or [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*columns), _order(order)).alias("__row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("__row")[c].alias(c) for c in columns])


def insert_ignore(stored: DataFrame, batch: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Stored rows always win; new keys take their first batch row.  Returns the merged table."""
    new_rows = first_per_key(batch, keys, order, [c for c in stored.columns if c not in keys])
    added = new_rows.join(stored.select(*keys), keys, "left_anti")
    return stored.unionByName(added.select(*stored.columns))


def upsert_columns(stored: DataFrame, batch: DataFrame, keys: list[str], keep_first: list[str],
                   take_last: list[str], version: str) -> DataFrame:
    """Merge ``batch`` into ``stored``: ``keep_first`` columns keep the stored (or earliest) value and the
    ``take_last`` columns take the values of the row with the greatest ``version``.

    ``version`` orders rows by event time, not by arrival, so a late batch cannot undo a newer value.
    On equal versions the batch wins over the stored row.  The result does not depend on how the batch
    rows are split into loads or on their order.
    """
    tagged_stored = stored.select(*keys, *keep_first, *take_last, F.col(version).alias("__v"),
                                  F.lit(0).alias("__src"))
    tagged_batch = batch.select(*keys, *keep_first, *take_last, F.col(version).alias("__v"),
                                F.lit(1).alias("__src"))
    both = tagged_stored.unionByName(tagged_batch)
    # The stored row sorts before any batch row for the kept columns; the newest version wins the rest.
    first_order = F.struct(F.col("__src"), F.col("__v"), *[F.col(c) for c in keep_first])
    last_order = F.struct(F.col("__v"), F.col("__src"), *[F.col(c) for c in take_last])
    merged = both.groupBy(*keys).agg(
        F.min_by(F.struct(*keep_first), first_order).alias("__first"),
        F.max_by(F.struct(*take_last, F.col("__v").alias(version)), last_order).alias("__last"),
    )
    return merged.select(*keys, *[F.col("__first")[c].alias(c) for c in keep_first],
                         *[F.col("__last")[c].alias(c) for c in take_last + [version]])


def upsert_rows(stored: DataFrame, batch: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """The last whole row per key wins; batch rows come after stored rows, then ``order`` decides."""
    s = stored.withColumn("__src", F.lit(0))
    b = batch.select(*stored.columns).withColumn("__src", F.lit(1))
    return last_per_key(s.unionByName(b), keys, ["__src", *order], [c for c in stored.columns if c not in keys])
