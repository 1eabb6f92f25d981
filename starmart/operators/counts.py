"""Row counts: per table, per source file, and before/after removing exact repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedup import row_hashes, with_repeated_hash

def rows_per_file(rows: DataFrame, listed_paths: DataFrame | None = None, path: str = "file_path") -> DataFrame:
    """Rows per file plus a total row with NULL path; listed files without rows count 0.

    ``rollup`` gives the per-file counts and the grand total in one aggregation.  Listed files that hold no
    rows are added with an anti join against the (small) per-file result.
    """
    counted = rows.rollup(path).agg(F.count(F.lit(1)).alias("n_rows"))
    if listed_paths is None:
        return counted
    seen = counted.where(F.col(path).isNotNull()).select(path)
    empty = listed_paths.select(path).distinct().join(seen, path, "left_anti").withColumn("n_rows", F.lit(0).cast("long"))
    return counted.unionByName(empty)


def duplicate_summary(named: dict[str, DataFrame]) -> DataFrame:
    """Per table: total rows, distinct rows (all columns, NULL equal to NULL) and the difference.

    Rows are counted by their hashes; only rows that share one are grouped by every column.
    """
    parts = []
    for name, df in named.items():
        hashed, counts = row_hashes(df)
        single = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"), F.count_if(F.col("n") == 1).alias("distinct_rows"))
        shared = with_repeated_hash(hashed, counts).distinct().agg(F.lit(0).cast("long").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        both = single.unionByName(shared).agg(F.sum("total_rows").alias("total_rows"), F.sum("distinct_rows").alias("distinct_rows"))
        parts.append(both.select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                                 (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows")))
    return reduce(DataFrame.unionByName, parts)


def repeated_rows(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column that occur at least twice, with ``copies``."""
    return with_repeated_hash(*row_hashes(df)).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
