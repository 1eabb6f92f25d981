"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size.  The distinct blocks are sorted and each gets an integer name;
then neighbouring names are paired, the distinct pairs are sorted and named, and so on until one name is
left per document.  Equal names mean equal texts: names come from sorting contents, not from hashing, so
there are no collisions, and each round moves half as many rows as the one before.

Texts whose length and hash no other text has cannot have an equal and skip the naming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import ascii_lower
from starmart.session import materialize

BLOCK_BYTES = 4096
_KEY = ["doc_id", "bytes", "hash"]


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def _sorted_names(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of ``columns`` with a ``name`` that increases in their sort order.

    They are sorted by hash first, so the values that Spark samples to find the ranges stay short.
    """
    ordered = rows.select(*columns).distinct().withColumn("mark", F.xxhash64(*columns)).repartitionByRange("mark").sortWithinPartitions(
        "mark", *columns)
    return materialize(ordered.withColumn("name", F.monotonically_increasing_id()).drop("mark"), "names")


def _document_names(blocks: DataFrame, most_blocks: int) -> DataFrame:
    """Rows (doc_id, bytes, hash, name) from blocks (doc_id, bytes, hash, place, block)."""
    names = _sorted_names(blocks, ["block"]).withColumnRenamed("block", "content")
    named = materialize(blocks.join(names, F.col("block") == F.col("content")).select(*_KEY, "place", "name"), "named")
    while most_blocks > 1:
        pairs = named.groupBy(*_KEY, F.shiftright("place", 1).alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        names = _sorted_names(pairs, ["left", "right"])
        named = materialize(pairs.join(names, ["left", "right"]).select(*_KEY, "place", "name"), "named")
        most_blocks = (most_blocks + 1) // 2
    return named.select(*_KEY, "name").distinct()


def exact_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The group of equal texts of every document, and the one that stays.

    Returns one row per input row: doc_id, keep_id (largest doc_id of the group), group_size, kept,
    text_sha256.  Texts are equal when identical after lower-casing A-Z; NULL counts as empty.  Repeated
    rows count each and share their fate; rows without doc_id give way to any row with one.  Only doc_id
    and text are read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), ascii_lower(F.coalesce("text", F.lit(""))).alias("t")).select(
        "doc_id", "t", F.octet_length("t").alias("bytes"), F.xxhash64("t").alias("hash"))
    marked = materialize(texts.select(*_KEY, F.sha2("t", 256).alias("text_sha256")), "texts")
    repeated = materialize(marked.groupBy("bytes", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")
    longest = repeated.agg(F.max("bytes")).first()[0] or 0

    last = F.floor(F.greatest(F.col("bytes") - 1, F.lit(0)) / block_bytes).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(F.col("whole"), i * block_bytes + 1, F.lit(block_bytes)))
    # The same join at every size, as the list of repeated texts grows with the table.
    blocks = materialize(texts.join(repeated.hint("merge"), ["bytes", "hash"]).select(*_KEY, F.encode("t", "UTF-8").alias("whole")).select(
        *_KEY, F.posexplode(cut).alias("place", "block")), "blocks")
    names = _document_names(blocks, -(-longest // block_bytes))

    groups = marked.join(names, _same(marked, names, _KEY)).groupBy("name").agg(
        F.max(marked.doc_id).alias("largest"), F.count(F.lit(1)).alias("members"))
    # Only texts with an equal are joined by name: all others would meet in one task, as they have none.
    grouped = names.join(groups, "name")
    return marked.join(grouped, _same(marked, grouped, _KEY), "left").select(
        marked.doc_id, F.coalesce("largest", marked.doc_id).alias("keep_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
        marked.doc_id.eqNullSafe(F.coalesce("largest", marked.doc_id)).alias("kept"), "text_sha256")
