"""Prefix trie of conversations: shared openings as nodes, with totals over every subtree.

A node stands for the first turns that some conversations share. Subtree totals come from parallel
tree contraction: each round rakes all leaves, adding them to their parents, and compresses chains
of nodes with a single child by splicing out every other one. A tree of n nodes is thus gone after
about log n rounds, however deep it is. Going back through the rounds, each spliced node gets its
own sum plus the total of the child it had.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import materialize, prepare

ROOT = "0:0:0"
# Turns of a conversation are numbered and hashed in slices of this many turn numbers.
SLICE_TURNS = 1024
# Ids are written into one piece for every this many id values, the most that a row holds.
PIECE_IDS = 1 << 16


def _running(rows: DataFrame, order: list, slice_by, aggregate, joined, **values) -> DataFrame:
    """Add running aggregates of ``values`` per ``conv``, over slices of it that run in parallel.

    ``joined`` puts the aggregates of two stretches together.
    """
    sliced = rows.withColumn("part", F.struct("conv", slice_by.alias("slice")))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("part.conv").orderBy("part.slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy("part").agg(*[aggregate(v).alias(f"{n}_slice") for n, v in values.items()]).select(
        "part", *[F.coalesce(aggregate(F.col(f"{n}_slice")).over(earlier), F.lit(0)).alias(f"{n}_before") for n in values])
    running = sliced.withColumns({n: aggregate(v).over(within) for n, v in values.items()}).join(before, "part")
    return running.select(*rows.columns, *[joined(F.col(n), F.col(f"{n}_before")).alias(n) for n in values])


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """One row (``conv``, ``node``, ``parent``, ``depth``, ``bytes``) per turn: the node that the turns up to it lead to.

    A node's name combines the hashes of all turns and their places (128 bits), so that taking a
    turn's own hash away gives the parent's name.
    """
    xor = lambda a, b: a.bitwiseXOR(b)
    placed = _running(turns, [F.asc_nulls_first("turn"), "role", "text"], F.floor(F.col("turn") / SLICE_TURNS),
                      F.sum, lambda a, b: a + b, place=F.lit(1))
    hashed = placed.select("conv", F.col("place").alias("depth"), F.octet_length("text").cast("long").alias("bytes"),
                           *[F.xxhash64(F.lit(seed), "place", "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b"))])
    summed = _running(hashed, ["depth"], F.floor(F.col("depth") / SLICE_TURNS), F.bit_xor, xor, all_a=F.col("a"), all_b=F.col("b"))
    name = lambda depth, a, b: F.concat_ws(":", depth.cast("string"), F.hex(a), F.hex(b))
    parent = name(F.col("depth") - 1, xor(F.col("all_a"), F.col("a")), xor(F.col("all_b"), F.col("b")))
    return summed.select("conv", name(F.col("depth"), F.col("all_a"), F.col("all_b")).alias("node"), parent.alias("parent"),
                         "depth", "bytes")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Per ``node`` the sums of ``values`` (bigint, not null) over itself and all nodes below it.

    ``tree`` has one row (``node``, ``parent``, ``depth``, values) per node; a root's parent is null.
    """
    deepest = tree.agg(F.max("depth")).first()[0] or 0
    live, raked, spliced = tree.select("node", "parent", "depth", *values), [], []
    plus = lambda more: [(F.col(v) + F.coalesce(f"{more}_{v}", F.lit(0))).alias(v) for v in values]
    while True:
        with_children = live.select(F.col("parent").alias("node")).where("node IS NOT NULL").distinct().withColumn("inner", F.lit(True))
        state = materialize(live.join(with_children, "node", "left"), "trie_nodes")
        if state.isEmpty():
            break
        # Rake: leaves are done and their sums go to their parents.
        leaf = F.col("inner").isNull()
        raked.append(state.where(leaf).select("node", *values))
        from_leaves = state.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(~leaf).alias("children"), *[F.sum(F.when(leaf, F.col(v)).otherwise(0)).alias(f"leaf_{v}") for v in values])
        # Compress: of nodes with one child left, one bit of the depth picks every other one along a chain.
        bit = len(raked) - 1
        picked = (F.col("children") == 1) & F.col("parent").isNotNull() & (F.getbit("depth", F.lit(bit % max(1, int(deepest).bit_length()))) == 1)
        left = state.where(~leaf).join(from_leaves, "node").select("node", "parent", "depth", *plus("leaf"), picked.alias("picked"))
        above = left.where("picked").select(F.col("node").alias("parent"), F.lit(True).alias("parent_picked"))
        left = materialize(left.join(above, "parent", "left").withColumn("gone", F.expr("picked AND parent_picked IS NULL")), "trie_chains")
        gone = left.where("gone").select(F.col("node").alias("old"), F.col("parent").alias("to"), *[F.col(v).alias(f"old_{v}") for v in values])
        kept = left.where("NOT gone").join(gone, F.col("parent") == F.col("old"), "left")
        spliced.append(kept.where("old IS NOT NULL").select(F.col("old"), F.col("node"), *[f"old_{v}" for v in values]))
        given = gone.groupBy(F.col("to").alias("node")).agg(*[F.sum(f"old_{v}").alias(f"given_{v}") for v in values])
        live = (kept.select("node", F.coalesce("to", "parent").alias("parent"), "depth", *values)
                .join(given, "node", "left").select("node", "parent", "depth", *plus("given")))
    totals = state.select("node", *values)
    for part in raked:
        totals = totals.unionByName(part)
    for chains in reversed(spliced):
        found = chains.join(totals, "node").select(F.col("old").alias("node"), *[(F.col(f"old_{v}") + F.col(v)).alias(v) for v in values])
        totals = totals.unionByName(materialize(found, "trie_totals"))
    return totals


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its pieces joined by commas; a node's pieces follow each other in order."""
    node, digest, found = None, None, []
    for batch in batches:
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                found += [(node, digest.hexdigest())] if digest else []
                node, digest = name, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(found)
        found = []
    yield _digest_rows([(node, digest.hexdigest())] if digest else [])


def _digest_rows(found: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one at depth 0 on.

    Columns: ``node`` and ``parent`` (names), ``depth`` (number of turns), ``conv_id`` (smallest
    conversation that opens so), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (bytes of last texts that conversations
    after the first share, over the subtree) and ``ends_sha256`` (digest of the ids of conversations that
    end there, ascending and joined by commas). Subtrees include their top.

    ``conversations`` (``conv_id``) lists those without turns too. Turns go by ``turn``, null first,
    ties by role and text; repeated rows are turns of their own; null roles and texts are empty; rows
    without ``conv_id`` belong to no conversation. No conversations give no nodes.
    """
    prepare(turns.sparkSession)
    given = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"))
    prefixes = materialize(conversation_prefixes(given), "conversation_prefixes")
    known = prefixes.select("conv")
    if conversations is not None:
        known = known.unionByName(conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).alias("conv")))
    last = known.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node")).distinct().unionByName(
        prefixes.select("conv", "depth", "node")).groupBy("conv").agg(F.max_by("node", "depth").alias("node"))
    last = materialize(last, "conversation_ends")

    top = last.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv",
        "n_convs", F.lit(0).cast("long").alias("bytes"))
    nodes = top.unionByName(prefixes.groupBy("node", "parent", "depth").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.first("bytes").alias("bytes")))
    nodes = materialize(nodes, "trie_openings")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("long")),
        "n_leaves": F.col("n_children").isNull().cast("long"), "saved_tokens": F.expr("(n_convs - 1) * bytes")}), "trie")

    # Ids that end at a node are joined in pieces, so that a node with very many never fills a row.
    pieces = last.groupBy("node", F.floor(F.col("conv") / PIECE_IDS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    ends = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(
        _digests, "node string, ends_sha256 string")
    totals = subtree_totals(nodes.select("node", "parent", "depth", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(parents, "parent", "left").join(ends, "node", "left")
            .select("node", "parent", "depth", F.col("conv").alias(conv_id), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
