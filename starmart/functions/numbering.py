"""Gapless row numbers at scale.

``row_number() OVER (ORDER BY ...)`` without a partition moves every row into one task.  Here rows are
range-partitioned on the sort key (the sampler splits even a hot leading value across tasks when the
rest of the key varies), sorted within each partition and tagged with (partition, position).  The tagged
rows are written once as Parquet below the shared checkpoint folder, which cuts the lineage: a lost
executor cannot re-derive a different range split, and later steps read the written rows.  One count
per partition (a table with one row per partition, so its size is bounded by the partition count) gives
each partition its offset, and a broadcast join adds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import COMPRESSION, work_dir

_PART = "__part"
_MONO = "__mono"


def number_rows(df: DataFrame, order_by: list[Column | str] | None, name: str, start: int | Column = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + 1, ... in ``order_by`` order (any order when ``order_by`` is None).

    Give a total order (break ties on every column) when reruns must give the same numbers.
    """
    spark = df.sparkSession
    if order_by:
        # The last keys are mostly long texts that many rows share.  Next to each other they take little room in the shuffle.
        df = df.sortWithinPartitions(*reversed(order_by))
        # A unique last sort key lets the range split separate rows that are equal in every ordering
        # column (copies of one line); such rows are interchangeable, so which gets which number is moot.
        df = df.withColumn("__tie", F.monotonically_increasing_id())
        keys = [*order_by, "__tie"]
        # Without a number, adaptive execution sizes the ranges from the data.
        ranges = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
        df = ranges.sortWithinPartitions(*keys).drop("__tie")
    tagged = df.withColumns({_PART: F.spark_partition_id(), _MONO: F.monotonically_increasing_id()})
    path = work_dir(spark, "numbering")
    tagged.write.parquet(path, compression=COMPRESSION)
    tagged = spark.read.schema(tagged.schema).parquet(path)
    per_part = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    position = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    first = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(
        name, (first.cast("long") + F.col("__offset") + position).cast("long"))
    return numbered.drop(_PART, _MONO, "__offset")
