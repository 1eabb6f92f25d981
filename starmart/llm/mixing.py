"""Mix sources to target weights with exact quotas, dealt over shards by a splitting tree.

Every source's documents are laid in a random but repeatable order as one stream of words, read again from
the start when its target exceeds its size.  The part up to the target is cut into blocks.  Which shard
gets how many blocks of which source is a multivariate hypergeometric draw, as if all blocks were shuffled
and dealt out: a binary tree splits the block counts in halves until each leaf is a shard.  A shard then
owns a disjoint run of every source's stream, and orders its parts by a random key.

Sources may differ in size without limit: positions in a stream are prefix sums in two steps over hash
cells, so no task holds a source.  What is held per source is one row with a number per shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import word_count
from starmart.session import materialize

WEIGHTS = (5, 2, 1)
SHARE, MOST = 1.5, 2  # words of the mix by words of all sources; most readings of a source
BLOCK_WORDS = 64
SHARD_WORDS = 1 << 24
CELLS = 4096


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Rows (source, number, source_size, target): words per source, from rows with ``source`` and ``size``.

    Sources in code point order, NULL last, weigh ``weights`` in turn.  Targets follow the weights until
    one reaches ``most`` times its source; the rest goes to the others.  All sources below that limit then
    stand at one level of words per unit of weight, which is found over the sources sorted by their limit.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    by_turn = F.array(*map(F.lit, weights))
    ranked = totals.withColumn("number", turn).withColumn(
        "weight", F.element_at(by_turn, F.col("number") % len(weights) + 1)).withColumn(
        "limit", F.col("source_size") * float(most))
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, onward = full_first.rowsBetween(Window.unboundedPreceding, -1), full_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = ranked.withColumn("level", level)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                           F.struct(F.col("limit") / F.col("weight"), "number", "level"))).over(everything)["level"]
    return levels.withColumn("reached", reached).select(
        "source", "number", "source_size", F.least("limit", F.coalesce(F.col("reached") * F.col("weight"), "limit")).alias("target"))


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def hypergeometric(good: Column, bad: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` blocks, taken from ``good + bad``, are good: the inverse of the distribution at ``chance``.

    The probabilities are summed from ten standard deviations below the mean to ten above; what lies
    outside is below the precision of a double.
    """
    pool = (good + bad).cast("double")
    mean = draws * good / F.greatest(pool, F.lit(1.0))
    spread = 10 + 10 * F.sqrt(F.greatest(mean * bad / F.greatest(pool, F.lit(1.0)) * (pool - draws) / F.greatest(pool - 1, F.lit(1.0)), F.lit(0.0)))
    low = F.greatest(F.lit(0), draws - bad, F.floor(mean - spread).cast("long"))
    high = F.least(good, draws, F.ceil(mean + spread).cast("long"))

    def following(weight: Column, k: Column) -> Column:
        return weight * (good - k) * (draws - k) / ((k + 1.0) * (bad - draws + k + 1))

    def chosen(span: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"))
        total = F.aggregate(span, start, lambda a, k: F.struct(
            following(a["w"], k).alias("w"), (a["sum"] + a["w"]).alias("sum")), lambda a: a["sum"])
        begin = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"), span[0].alias("at"))
        return _let(total * chance, lambda goal: F.aggregate(span, begin, lambda a, k: F.struct(
            following(a["w"], k).alias("w"), (a["sum"] + a["w"]).alias("sum"),
            F.when(a["sum"] < goal, k).otherwise(a["at"]).alias("at")), lambda a: a["at"]))

    return _let(F.sequence(low, high), chosen)


def _half(counts: Column, node: Column, seed: int) -> Column:
    """Blocks per source of a node's left half: one hypergeometric draw per source from what is left."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n)
    start = F.struct(F.floor(total / 2).cast("long").alias("draws"), total.alias("pool"),
                     F.array().cast("array<bigint>").alias("out"))

    def step(a: Column, n: Column) -> Column:
        chance = F.xxhash64(F.lit(seed), node, F.size(a["out"])).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
        return _let(hypergeometric(n, a["pool"] - n, a["draws"], chance), lambda x: F.struct(
            (a["draws"] - x).alias("draws"), (a["pool"] - n).alias("pool"), F.array_append(a["out"], x).alias("out")))

    return F.aggregate(counts, start, step, lambda a: a["out"])


def shard_bounds(targets: DataFrame, levels: int, seed: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Rows (number, bounds): where in a source's stream, in blocks, each of ``2 ** levels`` shards begins and the last ends."""
    blocks = F.ceil(F.round("target") / block_words).cast("long")
    nodes = targets.agg(F.array_sort(F.collect_list(F.struct("number", blocks.alias("n")))).alias("all")).select(
        F.lit(1).cast("long").alias("node"), F.col("all")["n"].alias("counts"))
    for _ in range(levels):
        halves = nodes.withColumn("left", _half(F.col("counts"), F.col("node"), seed))
        right = F.zip_with("counts", "left", lambda n, x: n - x)
        nodes = halves.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("counts")),
            F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("counts")))).alias("half")).select("half.*")
    leaves = nodes.select("node", F.posexplode("counts").alias("number", "n"))
    so_far = F.sum("n").over(Window.partitionBy("number").orderBy("node"))
    ends = leaves.select("number", "node", so_far.alias("end"))
    return ends.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("node", "end"))).alias("shards")).select(
        "number", F.concat(F.array(F.lit(0).cast("long")), F.col("shards")["end"]).alias("bounds"))


def _shard_at(bounds: Column, block: Column, levels: int) -> Column:
    """The shard whose run of blocks holds ``block``: a binary search in ``bounds``."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(levels))), F.lit(0))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step) <= block, at + step).otherwise(at))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST,
             seed: int = 7, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Which words of every document go to which shard of the mix.

    Returns one row per input row: doc_id, size (words), source_size, target (its source's), and parts, an
    array of (shard, place, first_word, words): ``words`` words from ``first_word`` on go to ``shard``, whose
    parts are sorted by ``place``.  The words of a source's parts add up to its rounded target.  A NULL text has no
    words and no parts; a NULL source is a source.  The order depends on doc_id alone, so reruns agree;
    repeated rows lie next to each other.  Only doc_id, source and text are read.
    """
    sized = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")).alias("key")), "sizes")
    cell = F.shiftrightunsigned("key", 64 - CELLS.bit_length() + 1)
    targets = materialize(source_targets(sized, weights, share, most), "targets")
    total = targets.agg(F.sum("target")).first()[0] or 0
    levels = max(0, int(total // shard_words)).bit_length()
    bounds = materialize(targets.join(shard_bounds(targets, levels, seed, block_words), "number"), "shards")

    celled = sized.withColumn("cell", cell)
    in_source = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = celled.groupBy("source", "cell").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("cell").alias("c"), F.coalesce(F.sum("words").over(in_source), F.lit(0)).alias("offset"))
    in_cell = Window.partitionBy("source", "cell").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    streamed = celled.withColumn("before", F.coalesce(F.sum("size").over(in_cell), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c"))).select(
        "doc_id", "source", "size", "key", (F.col("before") + F.col("offset")).alias("at"))
    placed = streamed.join(bounds.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))

    quota, size = F.round("target").cast("long"), F.col("size")

    def reading(turn: Column) -> Column:
        """Parts of one reading of the source: the document's run of the stream, cut at the shards' bounds."""
        def cut(run: Column) -> Column:
            first = _shard_at(F.col("bounds"), F.floor(run["from"] / block_words), levels)
            last = _shard_at(F.col("bounds"), F.floor((run["to"] - 1) / block_words), levels)
            parts = F.transform(F.sequence(first, last), lambda i: _let(
                F.greatest(run["from"], F.get(F.col("bounds"), i) * block_words), lambda start: F.struct(
                    i.alias("shard"), F.xxhash64(F.lit(seed + 1), F.col("key"), start).alias("place"), (start - run["zero"]).alias("first_word"),
                    (F.least(run["to"], F.get(F.col("bounds"), i + 1) * block_words) - start).alias("words"))))
            return F.filter(F.when(run["to"] > run["from"], parts).otherwise(F.array()), lambda p: p["words"] > 0)

        start = turn * F.col("source_size") + F.col("at")
        return _let(F.struct(start.alias("zero"), start.alias("from"), F.least(start + size, quota).alias("to")), cut)

    readings = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), reading)
    return placed.select("doc_id", "size", "source_size", "target", F.flatten(readings).alias("parts"))


def taken_words(parts: Column) -> Column:
    """Words that the mix takes of a document, repeats counted."""
    return F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a + p["words"])


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as whole documents, in shard order: each row as often as the mix reads it, rounded to whole readings.

    All columns are kept.  Documents without words are left out, as they carry no weight.  Rows that share a
    doc_id are read equally often, as often as the one that the mix reads most; so are rows without a doc_id.
    """
    plan = mix_plan(docs, **settings).where(F.size("parts") > 0).select(
        F.col("doc_id").alias("mixed_id"), F.round(taken_words(F.col("parts")) / F.col("size")).cast("int").alias("copies"),
        F.col("parts")[0]["shard"].alias("shard"), F.col("parts")[0]["place"].alias("place")).where("copies > 0")
    # Rows that share a doc_id are one document here.
    plan = plan.groupBy("mixed_id").agg(F.max("copies").alias("copies"), F.min(F.struct("shard", "place")).alias("spot"))
    rows = docs.where(F.col("doc_id").isNotNull() | (word_count(F.col("text")) > 0)).select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    mixed = rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("mixed_id"))).select(
        "row", "spot", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("reading"))
    return mixed.repartitionByRange("spot", "reading").sortWithinPartitions("spot", "reading").select("row.*")
