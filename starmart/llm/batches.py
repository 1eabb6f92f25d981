"""Run a Python function over whole rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from starmart.session import ship_library


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes, so that Python sees exactly the stored characters; NULL stays NULL."""
    return F.encode(F.col(column).cast("string"), "UTF-8")


TEXTS_AT_ONCE = 1000


def send_few_texts(spark: SparkSession) -> None:
    """Send whole texts to Python in batches of at most ``TEXTS_AT_ONCE`` rows, from now on in this session.

    Spark's usual batch of 10,000 rows would hold tens of megabytes of text per task, in the executor and in Python alike.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(setting)) > TEXTS_AT_ONCE:
        spark.conf.set(setting, str(TEXTS_AT_ONCE))


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, out_rows: int | None = None) -> DataFrame:
    """Apply ``rows`` (an iterator of input tuples to an iterator of output tuples) to each partition.

    Results leave in batches of at most ``out_rows`` rows (``OUT_ROWS`` unless given), so a task's memory does not depend on how many
    rows a document gives.
    """
    ship_library(df.sparkSession)
    send_few_texts(df.sparkSession)
    kind = _parse_datatype_string(schema)
    assert isinstance(kind, StructType)
    target = to_arrow_schema(kind)
    most = out_rows or OUT_ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def values() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        held: list[tuple] = []
        for row in rows(values()):
            held.append(row)
            if len(held) >= most:
                yield _batch(held, target)
                held = []
        if held:
            yield _batch(held, target)

    return df.mapInArrow(run, kind)


OUT_ROWS = 5000


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
