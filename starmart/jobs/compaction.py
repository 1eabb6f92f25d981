"""Merge the small files of a table stored in parts into few large ones.

Only parts with too many files are written again.  The new files are compared with the old ones and then published
together, so readers see every row once at any time; compacting a table that needs nothing changes no file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.parts import current_parts, read_parts, replace_parts
from starmart.session import materialize

TARGET_BYTES = 128 << 20


def part_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows, data files and their bytes of every part; parts without rows have none."""
    table = read_parts(spark, path)
    parts = [c for c in current_parts(spark, path).columns if c != "folder"]
    per_file = table.select(*parts, "_metadata.file_path", "_metadata.file_size").groupBy(*parts, "file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes"))
    return per_file.groupBy(*parts).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def compact_parts(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge files until each part has one, or files of at least half of ``target_bytes`` on average.

    Returns the number of times that files were written: merged rows take less space, so that a second pass may find
    that fewer files are enough.  Each pass leaves fewer files, so this ends.
    """
    wanted = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes))
    too_many = (F.col("files") > wanted) & ((wanted == 1) | (F.col("bytes") < F.col("files") * (target_bytes / 2)))
    passes = 0
    while current_parts(spark, path) is not None:
        chosen = part_files(spark, path).where(too_many).withColumn("wanted", wanted.cast("int")).drop("rows", "files", "bytes").collect()  # one row per part
        if not chosen:
            break
        _merge(spark, path, chosen)
        passes += 1
    return passes


def _merge(spark: SparkSession, path: str, chosen: list) -> None:
    """Write the chosen parts anew, each with the number of files in its ``wanted``."""
    parts = [c for c in chosen[0].asDict() if c != "wanted"]
    is_part = lambda row: reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(row[c])) for c in parts])
    rows = read_parts(spark, path, reduce(Column.__or__, map(is_part, chosen)))
    # Each new file is one task: a part's tasks follow each other, and its rows are dealt over them in turn.
    first, tasks = 0, []
    for row in chosen:
        tasks.append((*[row[c] for c in parts], first, row["wanted"]))
        first += row["wanted"]
    layout = spark.createDataFrame(tasks, ", ".join([f"part_{c} {rows.schema[c].dataType.simpleString()}" for c in parts] + ["first int", "wanted int"]))
    same = reduce(Column.__and__, [rows[c].eqNullSafe(layout[f"part_{c}"]) for c in parts])
    dealt = rows.withColumn("row_number", F.monotonically_increasing_id()).join(F.broadcast(layout), same).repartitionById(
        first, (F.col("first") + F.col("row_number") % F.col("wanted")).cast("int"))
    before = fingerprint(rows)

    def unchanged(written: DataFrame) -> None:
        after = fingerprint(written.select(rows.columns))
        if after != before:
            raise RuntimeError(f"{path}: merged files hold {after[0]} rows, not the same {before[0]} as before; they were not published")

    replace_parts(dealt.select(rows.columns), path, parts, unchanged, rebalance=False)


def fingerprint(rows: DataFrame) -> tuple:
    """Number of rows and two sums of their hashes: equal for the same rows in any order, repeats counted."""
    total = lambda *values: F.sum(F.xxhash64(*values).cast("decimal(38,0)"))
    missing = F.concat(*[F.isnull(c).cast("int").cast("string") for c in rows.columns])  # hashes skip NULLs
    return tuple(rows.agg(F.count(F.lit(1)), total(missing, *rows.columns), total(F.lit(1), *rows.columns, missing)).first())


def compaction_report(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact a table; returns its parts with their rows, and their data files before and after."""
    before = materialize(part_files(spark, path).drop("bytes").withColumnRenamed("files", "files_before"), "files-before")
    compact_parts(spark, path, target_bytes)
    after = part_files(spark, path).drop("bytes").withColumnRenamed("files", "files_after")
    parts = [c for c in before.columns if c not in ("rows", "files_before")]
    same = reduce(Column.__and__, [before[c].eqNullSafe(after[c]) for c in [*parts, "rows"]])
    return before.join(after, same, "left").select(*[before[c] for c in [*parts, "rows", "files_before"]], "files_after")
