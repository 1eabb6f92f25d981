"""Table lifecycle in the Spark catalog: namespaces, typed empty tables, appends and replacements,
and merges that publish a new version of a table before switching readers over to it."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.session import COMPRESSION


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


# Databases this process created; a reset drops only these, never a namespace it did not make.
_CREATED: set[str] = set()


def reset_namespace(spark: SparkSession, database: str, location: str) -> None:
    """Drop the database with its tables, create it again at ``location`` and make it current.

    Only a database created by this library in this process is dropped; resetting any other existing
    database is refused, so a reset never deletes data it did not write.
    """
    if spark.catalog.databaseExists(database):
        if database not in _CREATED:
            raise ValueError(f"refusing to drop database {database!r}: it was not created by this run")
        spark.sql(f"DROP DATABASE {quote(database)} CASCADE")
    spark.sql(f"CREATE DATABASE {quote(database)} LOCATION '{location}'")
    _CREATED.add(database)
    spark.catalog.setCurrentDatabase(database)


def ensure_namespace(spark: SparkSession, database: str, location: str) -> None:
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION '{location}'")
        _CREATED.add(database)


def create_table(spark: SparkSession, table: str, schema: StructType, partition_by: list[str] | None = None,
                 location: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a typed, empty Parquet table."""
    ddl = schema.toDDL()
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} ({ddl}) USING parquet OPTIONS (compression '{COMPRESSION}'){parts}{loc}")


def reset_tables(spark: SparkSession, tables: dict[str, StructType]) -> None:
    """Drop and recreate a set of empty typed tables; safe to repeat.

    Tables are dropped only inside databases this library created in this process.
    """
    for table in tables:
        database = table.split(".")[0] if "." in table else spark.catalog.currentDatabase()
        if spark.catalog.tableExists(table) and database not in _CREATED:
            raise ValueError(f"refusing to drop table {table!r}: its database was not created by this run")
        spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    for table, schema in tables.items():
        create_table(spark, table, schema)


def reset_report(spark: SparkSession, database: str, declared: dict[str, StructType], tables: Sequence[str]) -> DataFrame:
    """Reset the named tables of a database and describe all declared ones: one row per table and column.

    table_name, position (from 1), column_name, data_type, rows_before, rows_after.  A declared table that isn't stored yet
    counts as empty and is created if it is named.
    """
    count = lambda name: spark.table(f"{database}.{name}").count() if spark.catalog.tableExists(f"{database}.{name}") else 0
    before = {name: count(name) for name in declared}
    reset_tables(spark, {f"{database}.{name}": declared[name] for name in tables})
    rows = [(name, position, field.name, field.dataType.simpleString(), before[name], after)
            for name in declared if spark.catalog.tableExists(f"{database}.{name}")
            for after in [count(name)] for position, field in enumerate(spark.table(f"{database}.{name}").schema, start=1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, rows_before long, rows_after long")


LOAD = "load"  # the partition column of a table made of loads


def create_load_table(spark: SparkSession, table: str, schema: StructType, root: str) -> None:
    """``CREATE TABLE IF NOT EXISTS`` an empty table that :func:`add_load` appends to."""
    create_table(spark, table, StructType([*schema.fields, StructField(LOAD, LongType())]), [LOAD], f"{root.rstrip('/')}/{table.replace('.', '_')}")


def add_load(spark: SparkSession, df: DataFrame, table: str, root: str) -> DataFrame:
    """Append rows as one load; returns the table without its load number.

    The rows are written to a folder of their own, and readers see them all at once when the table's catalog entry gains
    it as a partition.  A load that fails before that leaves the table as it was; no earlier load is read or written.
    """
    numbers = [int(row[0].split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {quote(table)}").collect()]  # one per load
    folder = f"{root.rstrip('/')}/{table.replace('.', '_')}/{uuid.uuid4().hex}"
    schema = StructType([f for f in spark.table(table).schema if f.name != LOAD])
    conform(df, schema).write.parquet(folder, compression=COMPRESSION)
    spark.sql(f"ALTER TABLE {quote(table)} ADD PARTITION ({LOAD} = {max(numbers, default=0) + 1}) LOCATION '{folder}'")
    return spark.table(table).drop(LOAD)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to a table by position and cast them to its types (the staging-load rule)."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns do not fit a table of {len(schema.fields)}")
    renamed = df.toDF(*schema.fieldNames())
    return renamed.select(*[renamed[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(spark: SparkSession, df: DataFrame, table: str, schema: StructType, replace: bool = False) -> None:
    """Create the table if absent, then append the rows (or replace its contents when ``replace``)."""
    create_table(spark, table, schema)
    conform(df, spark.table(table).schema).write.insertInto(table, overwrite=replace)


# Version folders this process wrote; only these may be deleted.
_WRITTEN: set[str] = set()


def publish_version(spark: SparkSession, df: DataFrame, table: str, root: str,
                    partition_by: list[str] | None = None, small_partitions: bool = False) -> str:
    """Write ``df`` to a new folder below ``root`` and switch ``table`` to it.

    Overwriting a Parquet folder while reading it fails and empties it, so merges and reloads write the
    new version next to the old one and move readers over in one catalog update; nothing is deleted, and
    earlier versions stay in place for readers still holding them.  ``partition_by`` lays the version out
    in directories (see :func:`starmart.operators.sinks.write_partitioned`); ``small_partitions`` says that there
    are very many with few rows each.
    """
    from starmart.operators.sinks import write_partitioned, write_small_partitions

    path = f"{root.rstrip('/')}/{table.replace('.', '_')}/version={uuid.uuid4().hex}"
    _WRITTEN.add(path)
    if partition_by and small_partitions:
        write_small_partitions(df, path, partition_by)
    elif partition_by:
        write_partitioned(df, path, partition_by, mode="errorifexists")
    else:
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {quote(table)}")
    elif partition_by:
        _declare_partitioned(spark, table, df.schema, partition_by, path)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)
    return path


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE EXTENDED {quote(table)}").where("col_name = 'Location'").first()["data_type"]


def _url_decoded(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_small_partitions(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a partitioned table with very many partitions.

    Spark works out the partitions of a table's folders on the driver, in a time that grows with the square of their number.
    Here every task takes the partition's values from the paths of its own files.
    """
    columns = spark.catalog.listColumns(table)
    stored = ", ".join(f"`{c.name}` {c.dataType}" for c in columns if not c.isPartition)
    rows = spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(_location(spark, table))
    # The path is a URI of folder names, in which special characters are written as %XX already.
    value = lambda name: _url_decoded(_url_decoded(F.regexp_extract("_metadata.file_path", f"/{name}=([^/]*)/", 1)))
    return rows.select(*[F.nullif(value(c.name), F.lit("__HIVE_DEFAULT_PARTITION__")).cast(c.dataType).alias(c.name)
                         if c.isPartition else F.col(c.name) for c in columns])


def old_versions(spark: SparkSession, table: str, root: str) -> list[str]:
    """Folders of a table's versions other than the current one; an error if another run wrote any of them."""
    folder = f"{root.rstrip('/')}/{table.replace('.', '_')}"
    current = _location(spark, table).rsplit("/", 1)[1]
    names = [status.getPath().getName() for status in _file_system(spark, folder).listStatus(_hadoop_path(spark, folder))]
    old = [f"{folder}/{name}" for name in names if name.startswith("version=") and name != current]
    foreign = [path for path in old if path not in _WRITTEN]
    if foreign:
        raise ValueError(f"{table} has older versions that this run did not write; delete them first: {', '.join(foreign)}")
    return old


def delete_old_versions(spark: SparkSession, table: str, root: str) -> None:
    """Delete every version of a table but the current one; only versions that this process wrote can be deleted."""
    for path in old_versions(spark, table, root):
        _file_system(spark, path).delete(_hadoop_path(spark, path), True)


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _declare_partitioned(spark: SparkSession, table: str, schema: StructType, partition_by: list[str], path: str) -> None:
    """Declare a table whose partitions are found from its folders, not registered one by one.

    The catalog then holds one entry however many partitions there are, and a new version needs one change of
    location.  The declared types keep values such as '007' as text.
    """
    setting = "spark.sql.hive.manageFilesourcePartitions"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        create_table(spark, table, schema, partition_by, path)
    finally:
        spark.conf.set(setting, previous)
