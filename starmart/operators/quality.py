"""Data-quality checks.  Each returns a small report DataFrame; ``raise_on_failure`` turns it into a gate.

Every check over a table is one aggregation (all columns of a table share one scan), so a run of checks
costs a few passes over the data, not one pass per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityCheckFailed(ValueError):
    """A data-quality gate found a violation; the message names the check and the table."""

    def __init__(self, check_name: str, table_name: str, observed: int):
        super().__init__(f"data quality check {check_name!r} failed on table {table_name!r}: observed {observed}")
        self.check_name = check_name
        self.table_name = table_name
        self.observed = observed


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def nonempty(named: dict[str, DataFrame]) -> DataFrame:
    """One row per table: observed = row count, passed = at least one row."""
    parts = [df.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(name).alias("table_name"), F.lit("nonempty").alias("check_name"), "observed",
        (F.col("observed") >= 1).alias("passed")) for name, df in named.items()]
    return _union(parts)


def null_counts(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """One row per column: observed = rows where it is NULL (empty text and NaN are values), passed = none."""
    columns = columns or df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot([], columns, "column_name", "observed")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("observed").cast("long").alias("observed"), (F.col("observed") == 0).alias("passed"))


def not_null(df: DataFrame, table_name: str, columns: dict[str, Column]) -> DataFrame:
    """Rows where a required column is NULL; ``columns`` maps a target column to its source expression."""
    wide = df.agg(*[F.count_if(expr.isNull()).alias(name) for name, expr in columns.items()])
    long = wide.unpivot([], list(columns), "column", "observed")
    return long.select(F.lit(table_name).alias("table_name"),
                       F.concat(F.lit("not_null:"), F.col("column")).alias("check_name"),
                       F.col("observed").cast("long").alias("observed"), (F.col("observed") == 0).alias("passed"))


def primary_key(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, and rows with a NULL key part."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).withColumn("__null", any_null)
    return per_key.agg(
        F.count_if(~F.col("__null") & (F.col("__n") > 1)).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__n"))), F.lit(0)).cast("long").alias("null_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
             "duplicate_keys", "null_keys",
             ((F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)).alias("passed"))


def serial_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """:func:`primary_key` for a column of whole numbers that are mostly consecutive, such as serial ids.

    Each task marks its ids in bitmaps, so one bit an id is shuffled instead of the id.  Only if ids repeat, or lie so far
    apart that bitmaps don't pay, are the keys themselves grouped.
    """
    k = F.col(key)
    rows, ids, low, high = df.agg(F.count(F.lit(1)), F.count(k), F.min(k), F.max(k)).first()
    if ids and high - low < 64 * ids:
        place = k - F.lit(low) + 1
        marks = df.where(k.isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("__b")).agg(
            F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(place))).alias("__n"))
        if marks.agg(F.sum("__n")).first()[0] == ids:
            return df.sparkSession.range(1).select(
                F.lit(table_name).alias("table_name"), F.lit(key).alias("key_columns"), F.lit(0).cast("long").alias("duplicate_keys"),
                F.lit(rows - ids).cast("long").alias("null_keys"), F.lit(rows == ids).alias("passed"))
    return primary_key(df, table_name, [key])


def row_checks(df: DataFrame, table_name: str, required: list[str], allowed: dict[str, list[str]], limits: dict[str, int]) -> DataFrame:
    """NULLs in required columns, values outside their set and text over its limit, all counted in one pass.

    One row per rule (``not_null:<column>``, ``domain:<column>``, ``max_length:<column>``) as in :func:`not_null`.
    """
    broken = {f"not_null:{c}": F.col(c).isNull() for c in required}
    broken |= {f"domain:{c}": ~F.col(c).isin(*values) for c, values in allowed.items()}
    broken |= {f"max_length:{c}": F.char_length(c) > n for c, n in limits.items()}
    wide = df.agg(*[F.count_if(rule).alias(name) for name, rule in broken.items()])
    return wide.unpivot([], [F.col(f"`{name}`") for name in broken], "check_name", "observed").select(
        F.lit(table_name).alias("table_name"), "check_name", F.col("observed").cast("long").alias("observed"), (F.col("observed") == 0).alias("passed"))


def foreign_key(child: DataFrame, child_name: str, child_col: str, parent: DataFrame, parent_name: str,
                parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row; NULL keys pass."""
    parents = parent.select(F.col(parent_col).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    kids = child.select(F.col(child_col).alias("__k")).where(F.col("__k").isNotNull())
    orphans = kids.join(parents, "__k", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
        F.lit(f"{child_name}.{child_col}").alias("child"), F.lit(f"{parent_name}.{parent_col}").alias("parent"),
        "orphans", (F.col("orphans") == 0).alias("passed"))


def domains(df: DataFrame, table_name: str, allowed: dict[str, list[str]]) -> DataFrame:
    """Non-NULL values outside a fixed set, per column (exact comparison)."""
    wide = df.agg(*[F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).alias(c)
                    for c, values in allowed.items()])
    long = wide.unpivot([], list(allowed), "column_name", "observed")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("observed").cast("long").alias("observed"), (F.col("observed") == 0).alias("passed"))


def max_lengths(df: DataFrame, table_name: str, limits: dict[str, int]) -> DataFrame:
    """Values longer than a limit, counted in characters (code points), not bytes; NULL passes."""
    wide = df.agg(*[F.count_if(F.char_length(F.col(c)) > n).alias(c) for c, n in limits.items()])
    long = wide.unpivot([], list(limits), "column_name", "observed")
    limit_of = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(n))])
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       limit_of[F.col("column_name")].cast("int").alias("max_length"),
                       F.col("observed").cast("long").alias("observed"), (F.col("observed") == 0).alias("passed"))


def raise_on_failure(report: DataFrame, order_by: str | None = None) -> list:
    """Collect a (small) check report and raise on the first failing row, in declared order."""
    rows = report.orderBy(order_by).collect() if order_by else report.collect()
    for row in rows:
        if not row["passed"]:
            raise QualityCheckFailed(row["check_name"], row["table_name"], row["observed"])
    return rows
