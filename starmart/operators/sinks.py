"""Table writers: Parquet (plain and directory-partitioned), quoted CSV, JDBC, keyed (bucketed and sorted)
and co-located tables."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.filters import by_key
from starmart.session import COMPRESSION, local_path, ship_library


@contextmanager
def _small_tasks(spark: SparkSession, min_task_bytes: str) -> Iterator[None]:
    """Let adaptive execution keep tasks as small as this, so that many small files are written in parallel."""
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, min_task_bytes)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def write_partitioned(df: DataFrame, path: str, columns: list[str], mode: str = "errorifexists",
                      min_task_bytes: str = "8KB") -> str:
    """Write a directory-partitioned Parquet table.

    The ``rebalance`` hint clusters rows by the partition columns so each directory gets few files, and lets
    adaptive execution split a partition value that holds a large share of rows instead of sending it to
    one task.  A small table with many partition values is bound by file creation, not bytes, so the
    smallest task adaptive execution may coalesce to is lowered for this write: the directories are then
    written by many tasks in parallel instead of one task in turn.  Large tables are unaffected.
    """
    with _small_tasks(df.sparkSession, min_task_bytes):
        df.hint("rebalance", *columns).write.mode(mode).option("partitionOverwriteMode", "static") \
            .partitionBy(*columns).parquet(path)
    return path


# Characters that a folder name holds as %XX: all of ASCII but letters, digits, '-', '.' and '_'.
_ESCAPED = re.compile(r"[\x00-,/:-@\[-^`{-\x7F]")


def _folder(columns: list[str], values: tuple) -> str:
    name = lambda value: _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__"
    return "/".join(f"{name(column)}={name(value)}" for column, value in zip(columns, values, strict=True))


def _folder_writer(root: str, columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, hidden = f"part-{TaskContext.get().partitionId():05d}.parquet", f".{uuid.uuid4().hex}"
        current, writer, files = None, None, 0

        def finish() -> None:
            if writer is not None:
                writer.close()
                os.replace(f"{root}/{current}/{hidden}", f"{root}/{current}/{name}")

        for batch in batches:  # sorted by folder, so one file is open at a time
            data, start = batch.select(range(len(columns), batch.num_columns)), 0
            for values, rows in groupby(zip(*(batch.column(i).to_pylist() for i in range(len(columns))), strict=True)):
                n, folder = sum(1 for _ in rows), _folder(columns, values)
                if folder != current:
                    finish()
                    os.makedirs(f"{root}/{folder}", exist_ok=True)
                    current, files = folder, files + 1
                    writer = pq.ParquetWriter(f"{root}/{folder}/{hidden}", data.schema)
                writer.write_batch(data.slice(start, n))
                start += n
        finish()
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})
    return write


def write_small_partitions(df: DataFrame, path: str, columns: list[str], min_task_bytes: str = "8KB") -> str:
    """Write a directory-partitioned Parquet table with very many small partitions to a new folder.

    In a mounted file system Spark's writer starts a process for every file and folder to set its permissions, which takes
    far longer than writing a few rows.  There the tasks write the files with Arrow instead.  A file gets its name, which
    its task gives it, when it is complete: a repeated task replaces its files, and readers follow once all tasks are done.
    In other file systems this is :func:`write_partitioned`.
    """
    spark = df.sparkSession
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() != "file":
        return write_partitioned(df, path, columns, min_task_bytes=min_task_bytes)
    root = local_path(path)
    os.makedirs(root)
    ship_library(spark)
    names = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(f"__folder_{i}") for i, c in enumerate(columns)]
    rows = df.hint("rebalance", *columns).select(*names, *[c for c in df.columns if c not in columns])
    with _small_tasks(spark, min_task_bytes):
        rows.sortWithinPartitions(*[f"__folder_{i}" for i in range(len(columns))]).mapInArrow(
            _folder_writer(root, columns), "files long").agg(F.sum("files")).first()
    return path


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """CSV with a header, every field quoted, quotes doubled, and no trimming of blanks."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
               partitions: int | None = None, properties: dict | None = None) -> None:
    """Load rows into a relational database table: each task opens one connection and sends batches."""
    writer = df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    if partitions:
        writer = writer.option("numPartitions", str(partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def _clustered_for_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Rows hash-partitioned on the bucket column with as many partitions as buckets, so a task holds
    whole buckets and writes one file per bucket; adaptive execution may still split a bucket that
    holds a hot key across tasks (a few more files) instead of sending it to one task."""
    return df.hint("rebalance", buckets, key)


#: Stored hash of a partition key of several columns: the table is bucketed on it.
KEY_HASH = "key_hash"


def bucket_count(spark: SparkSession, table: str) -> int:
    """The bucket count of a stored table, or for a new one the session's number of shuffle partitions, which
    is set to the size of the data."""
    if spark.catalog.tableExists(table):
        stored = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
        if stored:
            return int(stored["data_type"])
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_keyed(df: DataFrame, table: str, partition_key: list[str], clustering: list[str],
                buckets: int | None = None, mode: str = "overwrite", path: str | None = None) -> str:
    """Lay a table out for lookups by its partition key: bucketed on the whole key and sorted by key and
    clustering columns within each bucket file.

    A key of several columns is bucketed on its stored hash, ``KEY_HASH``, as Spark reads a single bucket only for
    a filter on one column; :func:`has_key` makes that filter.  One busy value of a column then spreads out.
    """
    buckets = buckets or bucket_count(df.sparkSession, table)
    key = partition_key[0]
    if len(partition_key) > 1:
        key = KEY_HASH
        df = df.withColumn(KEY_HASH, F.xxhash64(*partition_key))
    writer = (_clustered_for_buckets(df, key, buckets).write.mode(mode).format("parquet")
              .bucketBy(buckets, key).sortBy(*partition_key, *clustering))
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return table


def has_key(table: DataFrame, **values) -> Column:
    """Rows of a keyed table with these partition-key values, given in the key's order."""
    condition = by_key(**values)
    if KEY_HASH in table.columns:
        condition &= F.col(KEY_HASH) == F.xxhash64(*[F.lit(v).cast(table.schema[c].dataType) for c, v in values.items()])
    return condition


def write_colocated(df: DataFrame, table: str, key: str, buckets: int | None = None, sort_by: list[str] | None = None,
                    mode: str = "overwrite", path: str | None = None) -> str:
    """Bucket a table on ``key`` so that joins with another table bucketed alike need no shuffle."""
    buckets = buckets or bucket_count(df.sparkSession, table)
    writer = _clustered_for_buckets(df, key, buckets).write.mode(mode).format("parquet").option("compression", COMPRESSION).bucketBy(buckets, key)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return table
