"""Serving load: the daily CSV logs merged into one quoted play extract and three keyed lookup tables.

The keyed tables can also be kept up to date: :func:`merge_extract` merges a later extract into the stored tables and
rewrites only the buckets that hold one of its keys.  Each bucket's files are sorted by the key and carry Bloom filters of
its columns, so :func:`lookup` opens one bucket and skips the row groups without the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dedup import upsert_rows
from starmart.operators.filters import by_key
from starmart.operators.parts import current_parts, read_parts, replace_parts
from starmart.operators.sinks import write_csv_quoted, write_keyed
from starmart.operators.tables import ensure_namespace
from starmart.plans import serving


def write_keyed_table(spark: SparkSession, extract: DataFrame, name: str, database: str,
                      buckets: int | None = None) -> DataFrame:
    spec = serving.KEYED_TABLES[name]
    table = serving.keyed_table(extract, spec)
    write_keyed(table, f"{database}.{name}", spec["partition"], spec["clustering"], buckets)
    return spark.table(f"{database}.{name}")


def run(spark: SparkSession, csv_rows: DataFrame, database: str, location: str,
        buckets: int | None = None) -> DataFrame:
    """Write the extract as quoted CSV and the three keyed tables; returns the extract.

    The CSV file is an export: reading it back would turn empty text into NULL.
    """
    ensure_namespace(spark, database, location)
    extract = serving.play_extract(csv_rows)
    write_csv_quoted(extract.drop("file_path"), f"{location.rstrip('/')}/play_extract")
    _, rejected = serving.typed_extract(extract)
    rejected.write.mode("overwrite").saveAsTable(f"{database}.rejected_rows")
    for name in serving.KEYED_TABLES:
        write_keyed_table(spark, extract, name, database, buckets)
    return extract.select(*serving.EXTRACT_COLUMNS)


BUCKET = "bucket_of_"  # with the number of buckets: the part column of a stored keyed table


def _bucket(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """Name of the table's bucket column; a new table gets ``buckets``, or as many as the session's shuffle partitions."""
    current = current_parts(spark, path)
    if current is not None:
        return next(c for c in current.columns if c.startswith(BUCKET))
    return f"{BUCKET}{buckets or spark.conf.get('spark.sql.shuffle.partitions')}"


def merge_rows(rows: DataFrame, spec: dict, path: str, buckets: int | None = None) -> list[tuple]:
    """Merge rows, one per key, into a stored keyed table: each replaces the stored row with its key as a whole.

    Returns the buckets that were rewritten; keys that ``rows`` lacks keep their row.
    """
    spark = rows.sparkSession
    name = _bucket(spark, path, buckets)
    bucket = F.pmod(F.xxhash64(*spec["partition"]), F.lit(int(name.removeprefix(BUCKET)))).cast("int")
    rows = rows.withColumn(name, bucket)
    touched = [value for value, in rows.select(name).distinct().collect()]
    stored = read_parts(spark, path, F.col(name).isin(touched)) if touched else None
    keys = spec["partition"] + spec["clustering"]
    merged = rows if stored is None else upsert_rows(stored, rows, [name, *keys], [])
    filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in spec["partition"]}
    return replace_parts(merged.select(*rows.columns), path, [name], sort_by=keys, options=filters)


def merge_extract(extract: DataFrame, location: str, columns: dict | None = None, buckets: int | None = None) -> dict[str, list[tuple]]:
    """Merge a play extract into the three keyed tables below ``location``, made by the first call.

    ``columns`` are expressions to store with every row, such as a load's number.  Returns the rewritten buckets by table.
    """
    rows = {name: serving.keyed_table(extract, spec).withColumns(columns or {}) for name, spec in serving.KEYED_TABLES.items()}
    return {name: merge_rows(rows[name], spec, f"{location.rstrip('/')}/{name}", buckets) for name, spec in serving.KEYED_TABLES.items()}


def stored_table(spark: SparkSession, location: str, name: str) -> DataFrame | None:
    """A stored keyed table as last merged."""
    table = read_parts(spark, f"{location.rstrip('/')}/{name}")
    return None if table is None else table.drop(*[c for c in table.columns if c.startswith(BUCKET)])


def lookup(spark: SparkSession, location: str, name: str, **key) -> DataFrame | None:
    """The rows of one partition key, such as ``sessionId=3``, read from the bucket that would hold it."""
    path, spec = f"{location.rstrip('/')}/{name}", serving.KEYED_TABLES[name]
    column = _bucket(spark, path)
    values = [F.lit(key[c]).cast("string" if c == "song" else "int") for c in spec["partition"]]
    rows = read_parts(spark, path, F.col(column) == F.pmod(F.xxhash64(*values), F.lit(int(column.removeprefix(BUCKET)))))
    return None if rows is None else rows.where(by_key(**key)).drop(column)
