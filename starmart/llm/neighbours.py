"""Approximate nearest neighbours by several shifted space-filling curves.

Each curve projects the vectors onto a few random directions, shifts the grid there by a random offset and
sorts the vectors by their place on a Hilbert curve through the cells.  What is near in space is often near
on a curve, and neighbours that one curve separates are close on another.  Spark range-partitions each
ordering; a query is compared with the rows in a window around its place on every curve, and the best of
all windows are ranked by their exact inner product.

The window is a share of the table.  The less structure the vectors have, the more of the table must be
looked at: for unit vectors without any, the default windows cover most of it; clustered vectors need far less.

Rows with equal vectors lie at one place of every curve.  They are searched as one, and give their smallest vec_ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.numbering import number_rows
from starmart.session import materialize, ship_library

CURVES, REACH = 16, 0.05
AXES, BITS = 8, 4
BLOCK_ROWS = 2048


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of grid cells (one row each, ``bits`` per axis).

    Goes from the coarsest bit to the finest.  Where a cell lies in the far half of an axis, the finer bits of
    the first axis are mirrored, else swapped with that axis'; a Gray code then orders the halves.
    """
    x = cells.astype(np.uint64).T.copy()
    axes = len(x)
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit, finer = one << np.uint64(level), (one << np.uint64(level)) - one
        for axis in range(axes):
            far = (x[axis] & bit) != 0
            swap = np.where(far, np.uint64(0), (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(far, finer, swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (one << np.uint64(level)), (one << np.uint64(level)) - one, np.uint64(0))
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            place = (place << one) | ((x[axis] >> np.uint64(level)) & one)
    return place.astype(np.int64)


def curve_places(vectors: np.ndarray, curve: int, axes: int = AXES, bits: int = BITS) -> np.ndarray:
    """Places of vectors on curve number ``curve``, whose directions and shift depend on that number alone."""
    random = np.random.default_rng([curve, vectors.shape[1]])
    directions, _ = np.linalg.qr(random.normal(size=(vectors.shape[1], min(axes, vectors.shape[1]))))
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = (vectors / length) @ directions * np.sqrt(vectors.shape[1])  # about one standard deviation per unit
    cells = np.floor((spread + random.uniform(-0.5, 0.5, spread.shape[1]) + 3) / 6 * (1 << bits))
    return hilbert_places(np.clip(cells, 0, (1 << bits) - 1), bits)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL, no NULL or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _place_rows(curves: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column(1))
            for curve in range(curves):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), curve, np.int32)), pa.array(curve_places(vectors, curve)), *batch.columns],
                    ["curve", "place", "vec_id", "vector", "is_query"])
    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best_in_block(top: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("vector").combine_chunks())
        queries, rows = np.flatnonzero(asks), np.flatnonzero(~asks)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        out: list[tuple] = []
        for at in range(0, len(queries), 256):
            some = queries[at:at + 256]
            for query, line in zip(some, vectors[some] @ vectors[rows].T, strict=True):
                best = np.flatnonzero(line >= np.partition(line, -top)[-top]) if len(line) > top else np.arange(len(line))
                best = best[np.argsort(-line[best], kind="stable")][:top]
                out.append((np.full(len(best), ids[query]), ids[rows[best]], line[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, names=["query", "vec_id", "score"])
    return run


def _merge_equal(rows: DataFrame, top: int) -> DataFrame:
    """One row per different vector: the smallest vec_id that has it, whether a query has it, and its ``top`` + 1 smallest vec_ids.

    A vector may belong to much of the table: the ids are cut down in groups by hash before they meet.
    """
    first = lambda ids: F.slice(F.array_sort(ids), 1, top + 1)
    place = F.row_number().over(Window.partitionBy("mark", "vector", "part").orderBy("vec_id"))
    parts = rows.withColumns({"mark": F.xxhash64("vector"), "part": F.pmod(F.xxhash64("vec_id"), F.lit(256))}).withColumn("place", place)
    few = parts.where((F.col("place") <= top + 1) | F.col("is_query")).groupBy("mark", "vector", "part").agg(
        first(F.collect_list(F.when(F.col("place") <= top + 1, F.col("vec_id")))).alias("ids"), F.max("is_query").alias("is_query"))
    return few.groupBy("mark", "vector").agg(first(F.flatten(F.collect_list("ids"))).alias("ids"), F.max("is_query").alias("is_query")).select(
        F.col("ids")[0].alias("vec_id"), "vector", "is_query", "ids")


def _expand(found: DataFrame, merged: DataFrame, each: DataFrame, top: int) -> DataFrame:
    """Pairs of rows (query_id, vec_id, score) from pairs of different vectors: the nearest of every query."""
    # One more than asked for, as the query's own row may be among them.
    nearest = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")) <= top + 1
    best = lambda pairs: pairs.withColumn("near", nearest).where("near").drop("near")
    vectors = best(found.groupBy("query", "vec_id").agg(F.max("score").alias("score")))
    rows = best(vectors.join(merged.select("vec_id", "ids"), "vec_id").select("query", "score", F.explode("ids").alias("vec_id")))
    answers = rows.groupBy("query").agg(F.collect_list(F.struct("vec_id", "score")).alias("answers"))
    owners = merged.where("is_query").select(F.col("vec_id").alias("query"), "vector")
    queries = each.where("is_query").withColumnRenamed("vec_id", "query_id").join(owners, "vector")
    return queries.join(answers, "query").select("query_id", F.inline("answers")).where("vec_id <> query_id")


def nearest_neighbours(vectors: DataFrame, queries: Column, top: int = 20, curves: int = CURVES, reach: float = REACH,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The nearest rows found for every query row: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; ``queries`` is a condition that marks the rows to search for.
    Nearest is the largest inner product, in double precision; ties go to the smaller vec_id; a query does
    not find its own vec_id.  ``reach`` is the share of the table looked at on each side of a query, per
    curve.  Rows take part if they have a vec_id and a vector that is not zero and has only finite numbers;
    of rows with one vec_id the first by content does; vectors must share the commonest length, others are
    left out.
    """
    ship_library(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("is_query")).where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score double"
    if length is None:
        found = vectors.sparkSession.createDataFrame([], result)
    else:
        each = materialize(rows.where(F.size("vector") == length["n"]).groupBy("vec_id").agg(F.min(F.struct("vector", "is_query")).alias("row")).select(
            "vec_id", "row.*"), "vectors")
        merged = materialize(_merge_equal(each, top), "different-vectors")
        rows = merged.select("vec_id", "vector", "is_query")
        count = rows.count()
        placed = rows.mapInArrow(_place_rows(curves), StructType.fromDDL("curve int, place long").add(rows.schema["vec_id"]).add(
            rows.schema["vector"]).add(rows.schema["is_query"]))
        ordered = number_rows(placed, ["curve", "place", "vec_id"], "position", start=0)
        on_curve = F.col("position") - F.col("curve") * count
        window = max(top, int(np.ceil(reach * count)))
        last = (count - 1) // block_rows
        spans = F.sequence(F.greatest(F.lit(0), F.floor((on_curve - window) / block_rows)), F.least(F.lit(last), F.floor((on_curve + window) / block_rows)))
        held = ordered.select("curve", F.floor(on_curve / block_rows).alias("block"), "vec_id", "vector", F.lit(False).alias("asks"))
        asked = ordered.where("is_query").select("curve", F.explode(spans).alias("block"), "vec_id", "vector", F.lit(True).alias("asks"))
        found = held.union(asked).groupBy("curve", "block").applyInArrow(
            _best_in_block(top + 1), "query long, vec_id long, score double")
        found = _expand(found, merged, each, top)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
