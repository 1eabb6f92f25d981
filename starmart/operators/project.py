"""Projections and concatenation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, columns: dict[str | int, str]) -> DataFrame:
    """Select, reorder and rename columns, each given by name or by position."""
    picked = []
    for source, target in columns.items():
        name = df.columns[source] if isinstance(source, int) else source
        picked.append(F.col(name).alias(target))
    return df.select(*picked)


def with_year_month(df: DataFrame, ts: str | Column) -> DataFrame:
    """Add ``year`` and ``month`` of a timestamp, the usual directory-partition columns."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return df.withColumns({"year": F.year(t), "month": F.month(t)})


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate same-shaped inputs by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)
