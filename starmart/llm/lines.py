"""Remove near-duplicate lines by an exact set-similarity join.

A line is its set of distinct words, in lower case (A-Z).  Two sets of similarity 0.8 or more must share one
of their few rarest words, so only these enter the index (prefix filter); sizes that are too far apart and
shared words that come too late in the order to leave enough for an overlap are skipped (length and
positional filters), and so are pairs whose 64-bit sketches differ in more bits than the sets may differ in
words.  What is left is verified on the whole sets.  A line goes if any earlier line of the table matches.

Equal sets are merged first.  Then each line is compared with the first line that shares one of its four keys, each
a pair of words that similar sets mostly agree on (min-hashing).  That settles nearly all lines of a large group of
near copies with four comparisons; only lines still unmatched meet all earlier ones.

Texts become sets in numpy, a megabyte at a time; the joins are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import utf8
from starmart.session import materialize, ship_library

SIMILARITY = 0.8
CLASSES, SLICE = 1 << 20, 1 << 14
UNIQUE, MOST_RANK = 1, 127
BLOCK_BYTES = 1 << 20  # a task's arrays take about 30 times as much
KEYS = 4
MARKS, _IDS = 1 << 27, (1 << 31) - 1
SKETCH = ["bits0", "bits1", "bits2", "bits3"]
_ORDERS = np.arange(1, 2 * KEYS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(32)) * _MIX
    return codes ^ codes >> np.uint64(29)


def word_codes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit code of every word of a text, in order."""
    data = np.frombuffer(text.lower() + b" " * 8, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    starts, left = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from each position on
    codes, open_words, at = left.astype(np.uint64), np.arange(len(starts)), starts
    while len(open_words):
        codes[open_words] = _mixed(codes[open_words] * _MIX + (eight[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        open_words, at, left = open_words[more], at[more] + 8, left[more] - 8
    return starts, codes


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, bytes]]:
    """Lines as (doc_ids, line numbers, text with one line feed after each), in blocks of a megabyte."""
    ids, numbers, held, size = [], [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for number, line in enumerate(text.as_py().split(b"\n")):
                ids.append(doc_id)
                numbers.append(number)
                held.append(line)
                size += len(line) + 1
                if size >= BLOCK_BYTES:
                    yield ids, numbers, b"\n".join(held) + b"\n"
                    ids, numbers, held, size = [], [], [], 0
    if ids:
        yield ids, numbers, b"\n".join(held) + b"\n"


def _sorted_sets(text: bytes, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, code and rank of the distinct words of every line, the rarest word of a line first."""
    starts, codes = word_codes(text)
    line = np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), starts)
    rank = ranks[codes & np.uint64(CLASSES - 1)]
    order = np.lexsort((rank.astype(np.uint64) << np.uint64(56) | codes >> np.uint64(8), line))
    line, codes, rank = line[order], codes[order], rank[order]
    new = np.r_[True, (line[1:] != line[:-1]) | (codes[1:] != codes[:-1])][:len(line)]
    return line[new], codes[new], rank[new]


def _map(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES, np.int64)
    for _, _, text in _blocks(batches):
        counts += np.bincount((word_codes(text)[1] & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES)
    slices = counts.reshape(-1, SLICE)
    used = [i for i in range(len(slices)) if slices[i].any()]
    yield pa.RecordBatch.from_pydict({"slice": pa.array(used, pa.int32()), "counts": pa.array([slices[i].tobytes() for i in used], pa.binary())})


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            sums[i] = sums.get(i, 0) + np.frombuffer(counts.as_py(), np.int64)
    ranks = [np.where(n < 64, n, np.minimum(MOST_RANK, 40 + 4 * np.log2(np.maximum(n, 1)))).astype(np.uint8).tobytes() for n in sums.values()]
    yield pa.RecordBatch.from_pydict({"slice": pa.array(list(sums), pa.int32()), "ranks": pa.array(ranks, pa.binary())})


def rarity(texts: DataFrame) -> np.ndarray:
    """Rank of each word class by how often its words occur in all texts; one byte for each of 2^20 classes.

    ``UNIQUE`` means once.  The table's size is fixed, so it can go to every task.
    """
    counts = _map(texts, _count_words, "slice int, counts binary").repartition("slice")
    table = np.full(CLASSES, UNIQUE, np.uint8)
    for row in _map(counts, _add_counts, "slice int, ranks binary").collect():
        table[row["slice"] * SLICE:][:SLICE] = np.frombuffer(row["ranks"], np.uint8)
    return table


def _lists(values: np.ndarray, line: np.ndarray, lines: int) -> pa.ListArray:
    ends = np.cumsum(np.bincount(line, minlength=lines))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(values))


def _keys(codes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Keys of every set, one after the other: two similar sets share each with at least about their squared similarity."""
    least = np.stack([np.minimum.reduceat(_mixed(codes * order), begin) for order in _ORDERS])
    return np.ascontiguousarray(_mixed(least[::2] * _MIX + least[1::2] + np.arange(KEYS, dtype=np.uint64)[:, None]).T).ravel().view(np.int64)


def line_sets(texts: DataFrame, ranks: np.ndarray, similarity: float) -> DataFrame:
    """One row per line with words: its set's code, size and sketch, and the rare words that enter the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers, text in _blocks(batches):
            line, codes, rank = _sorted_sets(text, ranks)
            if not len(line):
                continue
            used, begin, size = np.unique(line, return_index=True, return_counts=True)
            own = np.repeat(np.arange(len(used)), size)
            place = np.arange(len(line)) - begin[own]
            prefix = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
            keep = (place < prefix[own]) & (rank > UNIQUE)  # no other line has a unique word
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(np.array(ids, np.int64)[used]), "line": pa.array(np.array(numbers, np.int32)[used]),
                "set": pa.array(np.add.reduceat(_mixed(codes), begin).view(np.int64)), "size": pa.array(size.astype(np.int32)),
                "sketch": pa.array(np.bitwise_xor.reduceat(np.uint64(1) << (codes >> np.uint64(58)), begin).view(np.int64)),
                "keys": pa.FixedSizeListArray.from_arrays(pa.array(_keys(codes, begin)), KEYS).cast(pa.list_(pa.int64())),
                "words": _lists((codes[keep] >> np.uint64(20)).astype(np.uint32).view(np.int32), own[keep], len(used)),
                "places": _lists(place[keep].astype(np.int32), own[keep], len(used))})

    return _map(texts, run, "doc_id long, line int, set long, size int, sketch long, keys array<long>, words array<int>, places array<int>")


def _at_least(share: float, count: Column) -> Column:
    return F.ceil(count * share - 1e-9)


def _fits(new: Callable[[str], Column], old: Callable[[str], Column], similarity: float) -> Column:
    """Whether two lines can have similar sets, the old one being earlier: length and sketch filter."""
    size, old_size = new("size"), old("size")
    both = size + old_size
    common = _at_least(similarity / (1 + similarity), both)
    return (F.struct(new("doc_id"), new("line")) > F.struct(old("doc_id"), old("line"))) & (
        size >= _at_least(similarity, old_size)) & (old_size >= _at_least(similarity, size)) & (
        F.bit_count(new("sketch").bitwiseXOR(old("sketch"))) <= both - 2 * common)


def _places_fit(new: Callable[[str], Column], old: Callable[[str], Column], similarity: float) -> Column:
    """Positional filter: whether enough words follow the shared one in both sets."""
    return F.least(new("size") - new("place"), old("size") - old("place")) >= _at_least(
        similarity / (1 + similarity), new("size") + old("size"))


def removed_lines(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (doc_id, line) of the lines that match an earlier one, from rows (doc_id, text as bytes)."""
    sets = materialize(line_sets(texts, rarity(texts), similarity), "line-sets")
    row = F.struct("doc_id", "line", "size", "sketch", "keys", "words", "places")
    firsts = materialize(sets.groupBy("set").agg(F.min(row).alias("first"), F.count(F.lit(1)).alias("n")).select(
        "set", "first.*", "n"), "distinct-lines")
    repeated = firsts.where("n > 1").select("set", F.struct("doc_id", "line").alias("first"))
    copies = sets.select("doc_id", "line", "set").join(repeated, "set").where(
        F.struct("doc_id", "line") > F.col("first")).select("doc_id", "line")
    firsts = firsts.drop("set", "n")

    def matches(pairs: DataFrame) -> DataFrame:
        return materialize(_verified(materialize(pairs.distinct(), "line-pairs"), texts, similarity), "matched-lines")

    keyed = firsts.select("doc_id", "line", "size", "sketch", F.explode("keys").alias("key"))
    # Without NULLs both uses have the same filters, so that Spark shuffles the keys once.
    keyed = keyed.where(" AND ".join(f"{c} IS NOT NULL" for c in keyed.columns)).repartition("key")
    heads = keyed.groupBy("key").agg(F.min(F.struct("doc_id", "line", "size", "sketch")).alias("old"), F.count(F.lit(1)).alias("n"))
    settled = matches(keyed.join(heads.where("n > 1"), "key").where(_fits(F.col, lambda c: F.col("old")[c], similarity)).select(
        "doc_id", "line", F.struct("old.doc_id", "old.line").alias("old")))

    # Lines still open meet all earlier ones.  Both sides of the join have the same columns and filters, so that
    # Spark shuffles the index once: ``reach`` is the last document a line is compared with, none for settled lines.
    reach = F.when(F.col("settled").isNull(), F.col("doc_id")).otherwise(F.lit(-(1 << 63)))
    index = firsts.join(settled.withColumn("settled", F.lit(True)), ["doc_id", "line"], "left").select(
        "doc_id", "line", "size", "sketch", reach.alias("reach"), F.inline(F.arrays_zip(
            F.col("words").alias("word"), F.col("places").alias("place"))).alias("word", "place"))
    index = index.where(" AND ".join(f"{c} IS NOT NULL" for c in index.columns))
    new, old = index.alias("new"), index.alias("old")
    side = lambda name: lambda c: F.col(f"{name}.{c}")
    rest = matches(new.join(old, F.col("new.word") == F.col("old.word")).where(
        (F.greatest("old.doc_id", "old.reach") <= F.col("new.reach")) & _fits(side("new"), side("old"), similarity)
        & _places_fit(side("new"), side("old"), similarity)).select(
        "new.doc_id", "new.line", F.struct("old.doc_id", "old.line").alias("old")))
    # A copy of a line goes with it or because of it.
    return settled.union(rest).union(copies).distinct()


def _mark(doc_id: Any, line: Any) -> Any:
    """Place of a line among the ``MARKS`` marks; the same for Spark columns and numpy arrays of 64-bit numbers."""
    return (doc_id * 1640531527 + line * 1140071481) % (MARKS << 16)


def marked_lines(lines: DataFrame) -> np.ndarray:
    """One bit for each of ``MARKS`` groups of lines: whether it holds any of these lines (doc_id, line)."""
    mark = F.shiftright(_mark(F.pmod("doc_id", F.lit(_IDS)), F.col("line").cast("long")), 16)
    rows = lines.select(mark.alias("mark")).groupBy(F.shiftright("mark", 15).alias("slice")).agg(
        F.bitmap_construct_agg(F.col("mark").bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    table = np.zeros(MARKS >> 3, np.uint8)
    for row in rows.collect():
        table[row["slice"] << 12:][:1 << 12] = np.frombuffer(row["bits"], np.uint8)
    return table


def _sets_of(marked: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Word sets of the lines in marked groups, with a sketch of 256 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers, text in _blocks(batches):
            ids, numbers = np.array(ids, np.int64), np.array(numbers, np.int64)
            mark = _mark(ids % _IDS, numbers) >> 16
            chosen = np.flatnonzero(marked[mark >> 3] >> (mark & 7).astype(np.uint8) & 1)
            lines = text.split(b"\n")
            for at in range(0, len(chosen), 1000):
                part = chosen[at:at + 1000]
                sets = [np.unique(word_codes(lines[i])[1]) for i in part]
                size = np.array([len(codes) for codes in sets])
                own, codes = np.repeat(np.arange(len(part)), size), np.concatenate(sets)
                sketch = np.zeros((len(part), len(SKETCH)), np.uint64)
                np.bitwise_xor.at(sketch, (own, (codes >> np.uint64(56)).astype(np.int64) & 3), np.uint64(1) << (codes >> np.uint64(58)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[part]), "line": pa.array(numbers[part].astype(np.int32)), "size": pa.array(size.astype(np.int32)),
                    **{name: pa.array(sketch[:, i].copy().view(np.int64)) for i, name in enumerate(SKETCH)},
                    "words": _lists(codes.view(np.int64), own, len(part))})

    return run


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The later lines (doc_id, line) of the pairs that are similar enough on their whole sets.

    Texts stay where they are: each task picks the lines it needs by their marks, and only their sets are shuffled.
    Most pairs that differ are told apart by their longer sketches, before any set is joined.
    """
    marked = marked_lines(pairs.select("doc_id", "line").union(pairs.select("old.*")))
    sets = materialize(_map(texts, _sets_of(marked), "doc_id long, line int, size int, " + "".join(
        f"{name} long, " for name in SKETCH) + "words array<long>"), "compared-lines")

    def joined(pairs: DataFrame, columns: list[str]) -> DataFrame:
        # Both joins read the same columns in the same order, so that Spark shuffles them once.
        side = sets.select("doc_id", "line", *columns)
        row = pairs.select(F.struct("doc_id", "line").alias("later"), "old")
        for name, line in (("a", "later"), ("b", "old")):
            row = row.join(side.alias(name), (F.col(f"{line}.doc_id") == F.col(f"{name}.doc_id")) & (F.col(f"{line}.line") == F.col(f"{name}.line")))
        return row

    both = F.col("a.size") + F.col("b.size")
    differing = sum((F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}"))) for name in SKETCH), F.lit(0))
    near = joined(pairs, ["size", *SKETCH]).where(differing <= both - 2 * _at_least(similarity / (1 + similarity), both)).select(
        "later.*", "old").distinct()
    common = F.size(F.array_intersect("a.words", "b.words"))
    return joined(near, ["words"]).where(
        common >= _at_least(similarity, F.size("a.words") + F.size("b.words") - common)).select("later.*").distinct()


def line_numbers(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (doc_id, gone) with the numbers, from 0, of the lines that match an earlier one; none for other documents."""
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return removed_lines(texts, similarity).groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("gone"))


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, lines: str = "n_lines", removed: str = "n_removed") -> DataFrame:
    """``docs`` with the lines removed that match an earlier line; adds their number before, and how many went.

    ``lines`` and ``removed`` name these two columns, which replace columns of the same names.

    Earlier means a smaller (doc_id, line number).  Matching is judged on the input: a removed line still
    removes later ones.  Lines without words stay.  One row per input row with all columns; a NULL text
    stays NULL and has no lines.  Rows without doc_id stay whole; rows that share one lose the same lines.
    """
    gone = line_numbers(docs, similarity).select(F.col("doc_id").alias("gone_id"), "gone")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    joined = rows.join(gone, F.col("row.doc_id") == F.col("gone_id"), "left")
    text = F.split(F.col("row.text"), "\n")
    kept = F.filter(text, lambda line, i: ~F.array_contains(F.col("gone"), i))
    names = [c for c in docs.columns if c not in (lines, removed)]
    return joined.select(*(F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text")
                           if c == "text" else F.col("row")[c].alias(c) for c in names),
                         F.coalesce(F.size(text), F.lit(0)).cast("long").alias(lines),
                         F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias(removed))
