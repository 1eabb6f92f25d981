"""The prefix trie of conversations: which openings they share, and what a cache of them saves.

A node is a distinct sequence of first turns; its members are the conversations that start with it.  Sums over a
node's subtree come from an Euler tour: every node has an arc that enters it and one that leaves it, linked into
one list that walks round the whole trie.  Ranking this list gives the sum of all weights from each arc to the
tour's end, and a subtree's sum is the difference between its node's two arcs.

The list is ranked without ever holding it in one place (see :func:`rank_list`), so neither the trie's size nor its
depth nor the number of children of a node limits it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbering import number_rows
from starmart.llm.batches import map_rows
from starmart.session import materialize

LIST_LIMIT = 100_000  # links that one task may rank
STRETCH = 1024  # turns of one conversation that are handled together
RULERS = 16  # one link in so many ends the pointer jumping of the links before it
ID_CHUNK = 8192  # conversation ids in one piece of the text that is digested


def first_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation with their position from 0: conv_id, at, said (digest), chars.

    Order: turn (missing first); turns at one place by the digest of their role and text.  A missing role or text is empty; rows without a conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text).cast("long").alias("chars"),
        # The role's length keeps (role, text) apart from other ways to split the same characters.
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256).alias("said"))
    numbered = number_rows(rows, ["conv_id", F.col("turn").asc_nulls_first(), "said"], "g")
    starts = numbered.groupBy("conv_id").agg(F.min("g").alias("start"))
    return numbered.join(starts, "conv_id").select("conv_id", (F.col("g") - F.col("start")).alias("at"), "said", "chars")


def shared_openings(turns: DataFrame, group: int = 100, most: int = 6) -> DataFrame:
    """Conversations whose openings are those of their group's first conversation, as agents with common prompts have.

    ``turns`` is what :func:`first_turns` gives.  Conversation c opens with the first h turns of conversation
    c - c % group and goes on with its own turns after its first h, where h = crc32(c in decimal) % most.  Returns
    one row per conversation and turn, depth from 1; a conversation left without turns has one row of depth 0.
    """
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).alias("h")
    convs = turns.groupBy("conv_id").agg(F.max("at").alias("last")).select(
        "conv_id", taken, (F.col("conv_id") - F.col("conv_id") % group).alias("donor"))
    heads = turns.where((F.col("conv_id") % group == 0) & (F.col("at") < most)).groupBy(F.col("conv_id").alias("donor")).agg(
        F.collect_list(F.struct("at", "said", "chars")).alias("head"))  # fewer than ``most`` turns
    opened = convs.join(heads, "donor", "left").select(
        "conv_id", "h", F.filter(F.coalesce("head", F.array().cast("array<struct<at:long,said:string,chars:long>>")),
                                 lambda x: x["at"] < F.col("h")).alias("head"))
    given = opened.select("conv_id", F.explode("head").alias("x")).select("conv_id", (F.col("x.at") + 1).alias("depth"), "x.said", "x.chars")
    own = turns.join(opened.select("conv_id", "h", F.size("head").alias("n")), "conv_id").where("at >= h").select(
        "conv_id", (F.col("at") - F.col("h") + F.col("n") + 1).alias("depth"), "said", "chars")
    root = convs.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("said"), F.lit(0).cast("long").alias("chars"))
    return root.unionByName(given).unionByName(own)


def _named(rows: DataFrame) -> DataFrame:
    """Add a 128-bit name of each row's whole prefix, ``name``, and of the prefix without its last turn, ``above``.

    A prefix's name combines hashes of its turns with their places, so it is summed up like any running total: within
    stretches of a conversation first, then over the stretches.
    """
    marks = {f"m{i}": F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.xxhash64("depth", "said", F.lit(i))) for i in (0, 1)}
    rows = rows.withColumns(marks | {"stretch": F.floor(F.col("depth") / STRETCH)})
    inside = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "stretch").agg(*[F.bit_xor(f"m{i}").alias(f"t{i}") for i in (0, 1)])
    totals = totals.select("conv_id", "stretch", *[F.coalesce(F.bit_xor(f"t{i}").over(before), F.lit(0)).alias(f"t{i}") for i in (0, 1)])
    summed = rows.withColumns({f"s{i}": F.bit_xor(f"m{i}").over(inside) for i in (0, 1)}).join(totals, ["conv_id", "stretch"])
    whole = [F.col(f"s{i}").bitwiseXOR(F.col(f"t{i}")) for i in (0, 1)]
    return summed.select("conv_id", "depth", "chars", F.struct("depth", *[w.alias(f"n{i}") for i, w in enumerate(whole)]).alias("name"),
                         F.struct((F.col("depth") - 1).alias("depth"), *[w.bitwiseXOR(F.col(f"m{i}")).alias(f"n{i}") for i, w in enumerate(whole)]).alias("above"))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of every node's ids, ascending and joined by commas; ``ends`` has (node, conv_id).

    Ids are sorted across all tasks and joined there in pieces; one task then only reads a node's pieces in order, as
    this digest can't be put together from parts.
    """
    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        node, ids = None, []
        for now, conv_id in rows:
            if ids and (now != node or len(ids) == ID_CHUNK):
                yield node, ids[0], ",".join(map(str, ids))
                ids = []
            node = now
            ids.append(conv_id)
        if ids:
            yield node, ids[0], ",".join(map(str, ids))

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        node, state = None, None
        for now, _, text in rows:
            if now != node:
                if state:
                    yield node, state.hexdigest()
                node, state = now, hashlib.sha256()
            else:
                state.update(b",")
            state.update(text.encode())
        if state:
            yield node, state.hexdigest()

    sorted_ids = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").select("node", "conv_id")
    joined = map_rows(sorted_ids, pieces, "node long, first long, ids string")
    return map_rows(joined.repartition("node").sortWithinPartitions("node", "first"), digests, "node long, ends_sha256 string")


def _walk(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Join the links of one task into stretches: (id, head, leaves, saved) with the sums from the head up to the link.

    Each row of a stretch also carries the stretch's exit and totals on its head's row.
    """
    table = {link: (after, leaves, saved) for link, after, leaves, saved in rows}
    inner = {after for after, _, _ in table.values() if after in table}
    for head in table:
        if head in inner:
            continue
        leaves = saved = 0
        link, members = head, []
        while link in table:
            after, own_leaves, own_saved = table[link]
            members.append((link, leaves, saved))
            leaves, saved, link = leaves + own_leaves, saved + own_saved, after
        for member, passed_leaves, passed_saved in members:
            first = member == head
            yield (member, head, passed_leaves, passed_saved, link if first else None, leaves if first else None, saved if first else None)


def _rank_here(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Sums from every link to the list's end, for a list of bounded length."""
    table = np.array([(link, -1 if after is None else after, *sums) for link, after, *sums in rows], np.int64).reshape(-1, 4)
    links, after, leaves, saved = table.T
    order = np.argsort(links)
    links, leaves, saved = links[order], leaves[order], saved[order]
    after = np.where(after[order] < 0, len(links), np.searchsorted(links, after[order]))
    leaves, saved, after = np.append(leaves, 0), np.append(saved, 0), np.append(after, len(links))
    while (after[:-1] < len(links)).any():  # doubles the way that each link sees in every round
        leaves, saved, after = leaves + leaves[after], saved + saved[after], after[after]
    yield from zip(links.tolist(), leaves[:-1].tolist(), saved[:-1].tolist(), strict=True)


def rank_list(links: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """For every link of a list the sums of ``leaves`` and ``saved`` from it to the end: id, leaves, saved.

    ``links`` has id, after (the next id; NULL at the end), leaves and saved.  Up to ``limit`` links are ranked in one
    task.  Of a longer list about one link in ``RULERS`` is drawn; all others jump ahead, twice as far in every round,
    until they meet a drawn one.  The drawn links form a shorter list with the same sums, which is ranked in the same way.
    """
    links = materialize(links, "tour")
    size = links.count()
    if size <= limit:
        return map_rows(links.select("id", "after", "leaves", "saved").repartition(1), _rank_here, "id long, leaves long, saved long")
    # The size varies the draw between a list and the shorter one made from it.
    ruler = lambda link: F.pmod(F.xxhash64(link, F.lit(size)), F.lit(RULERS)) == 0
    done = F.col("after").isNull() | ruler(F.col("after"))
    while not (moving := links.where(~done)).isEmpty():
        ahead = links.select(F.col("id").alias("after"), F.col("after").alias("next"), F.col("leaves").alias("l"), F.col("saved").alias("s"))
        moved = moving.join(ahead, "after").select("id", F.col("next").alias("after"), (F.col("leaves") + F.col("l")).alias("leaves"), (F.col("saved") + F.col("s")).alias("saved"))
        links = materialize(links.where(done).unionByName(moved), "tour")
    drawn = rank_list(links.where(ruler(F.col("id"))), limit).select(F.col("id").alias("after"), F.col("leaves").alias("l"), F.col("saved").alias("s"))
    return links.join(drawn, "after", "left").select(
        "id", (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"), (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved"))


def _tour(nodes: DataFrame) -> DataFrame:
    """Arcs of the Euler tour.  Node g is entered by arc 2g and left by arc 2g + 1; children have consecutive numbers."""
    families = nodes.groupBy(F.col("above").alias("name")).agg(F.min("g").alias("eldest"), F.max("g").alias("youngest"))
    homes = nodes.select("name", F.col("g").alias("parent")).join(families, "name")  # one row per node with children
    placed = (nodes.join(homes.select("parent", F.col("name").alias("above"), "youngest"), "above", "left")
              .join(homes.select(F.col("parent").alias("g"), "eldest", (F.col("youngest") - F.col("eldest") + 1).alias("n_children")), "g", "left"))
    enter = F.struct((F.col("g") * 2).alias("id"), F.when(F.col("eldest").isNull(), F.col("g") * 2 + 1).otherwise(F.col("eldest") * 2).alias("after"),
                     F.when(F.col("eldest").isNull(), 1).otherwise(0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    leave = F.struct((F.col("g") * 2 + 1).alias("id"), F.when(F.col("g") < F.col("youngest"), F.col("g") * 2 + 2).otherwise(F.col("parent") * 2 + 1).alias("after"),
                     F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return placed.select("g", "parent", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "conv_id", "depth", "n_convs",
                         F.array(enter, leave).alias("arcs"))


def subtree_sums(arcs: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Rank the tour; ``arcs`` has (id, after, leaves, saved, home), where arcs of one home mostly follow each other.

    Arcs of one home are first joined into stretches inside the tasks, so only about one link per branch of the trie is
    left for the ranking.
    """
    homes = arcs.repartition("home").select("id", "after", "leaves", "saved", "home").sortWithinPartitions("home")

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        home, held = None, []
        for *arc, now in rows:
            if held and now != home:
                yield from _walk(iter(held))
                held = []
            home = now
            held.append(tuple(arc))
        if held:
            yield from _walk(iter(held))

    walked = materialize(map_rows(homes, run, "id long, head long, l long, s long, after long, leaves long, saved long"), "stretches")
    ranks = rank_list(walked.where("id = head").select("id", "after", "leaves", "saved"), limit)
    return walked.select("id", "head", "l", "s").join(ranks.withColumnRenamed("id", "head"), "head").select(
        "id", (F.col("leaves") - F.col("l")).alias("leaves"), (F.col("saved") - F.col("s")).alias("saved"))


def prefix_trie(rows: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """One row per node of the trie over conversations given as (conv_id, depth, said, chars), with a row of depth 0 each.

    Columns: conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves and saved_tokens (sums over the
    subtree; a node saves its last turn's characters for every member but one) and ends_sha256 (members that end here).
    No conversations give no rows.
    """
    named = materialize(_named(rows), "prefixes")
    grouped = named.groupBy("name", "above").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"))
    nodes = number_rows(grouped.select("name", "above", "conv_id", F.col("name.depth").alias("depth"), "n_convs", "chars"),
                        ["depth", "above", "conv_id"], "g")
    tour = materialize(_tour(nodes), "arcs")
    home: Column = F.xxhash64("conv_id", F.floor(F.col("depth") / STRETCH))
    sums = subtree_sums(tour.select(F.explode("arcs").alias("a"), home.alias("home")).select("a.*", "home"), limit)
    nodes_sums = sums.groupBy(F.floor(F.col("id") / 2).alias("g")).agg(
        *[F.sum(F.when(F.col("id") % 2 == 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("leaves", "saved")])
    last = named.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))
    ends = _digests(last.join(nodes.select("name", F.col("g").alias("node")), "name").select("node", "conv_id"))
    parents = tour.select(F.col("g").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (tour.drop("arcs").join(parents, "parent", "left").join(nodes_sums, "g").join(ends.withColumnRenamed("node", "g"), "g", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
