"""Source mixing: how many words of every document a training mix takes to meet target weights.

Weights share out the words of the mix among the sources. The mix is counted in blocks of equal
size, and the Sainte-Laguë method gives the blocks to sources one by one, each to the source with
the highest quotient of its target and 1, 3, 5, ... Since later blocks never change earlier ones,
the quotas after every shard's last block are whole numbers, add up exactly and keep each shard
near the weights. A seed shuffles the documents of a source into its blocks; shards take them in
that order, starting again from the first where a source is repeated. Most documents thus stay whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source are added up in this many slices, so that no task holds a whole source.
SLICE_BITS = 12


def with_targets(sources: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Add ``number`` (place by code point, null last) and ``target`` to sources (``source``, ``source_size``).

    Targets share the sum of all sizes by weight. One stops at ``most_copies`` times its source's
    size, and the others share the rest; they all stand at the same multiple of their weight, the
    largest that any number of stopped sources, tightest first, leaves to the others.
    """
    everything = Window.partitionBy()
    by_name, tightest = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("room", "number")
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    numbered = (
        sources.withColumn("number", F.row_number().over(by_name))
        .withColumn("weight", F.get(cycle, (F.col("number") - 1) % len(weights)))
        .withColumn("most", F.lit(float(most_copies)) * F.col("source_size"))
        .withColumn("room", F.col("most") / F.col("weight")))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(tightest.rowsBetween(0, Window.unboundedFollowing))
    return (numbered.withColumn("level", left / weight_left).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("most"), F.col("level") * F.col("weight")))
            .select("source", "source_size", "number", "target"))


def with_quotas(sources: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Add ``ends``: how many blocks a source has given after each shard, by highest quotients.

    The number of blocks a source gets out of ``n`` lies within a few of its share of ``n``, so only
    the quotients of those few are ranked, whatever the size of the mix.
    """
    share = F.expr("if(total > 0, target / total, 0D)")
    everything, shard = Window.partitionBy(), Window.partitionBy("shard")
    seats = (
        sources.withColumns({"total": F.sum("target").over(everything), "sources": F.count("*").over(everything)})
        .withColumn("share", share)
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("blocks", F.expr(f"bigint(round(total / {block_words})) * shard div {shards}"))
        .withColumn("sure", F.expr("greatest(0, bigint(floor(share * (blocks - sources / 2) - 0.5)) - 1)"))
        .withColumn("open", F.expr("blocks") - F.sum("sure").over(shard))
        .withColumn("seat", F.explode(F.expr("sequence(sure + 1, bigint(ceil(share * (blocks + sources / 2) + 0.5)) + 1)")))
        .withColumn("rank", F.row_number().over(shard.orderBy(F.expr("share / (2 * seat - 1)").desc(), "number"))))
    quotas = seats.groupBy("number", "shard").agg((F.first("sure") + F.count_if(F.col("rank") <= F.col("open"))).alias("quota"))
    ends = quotas.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("shard", "quota")))["quota"].alias("ends"))
    return sources.join(ends, "number")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, block_words: int = 32, shards: int = 16,
                seed: int = 1) -> DataFrame:
    """One row (``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``pieces``) per document.

    ``size`` counts words, ``pieces`` lists what the mix takes: (shard, start, end) in words, one entry
    per copy and shard. Sources by code point, null last as a source of its own, take the positive
    ``weights`` in turn. No document is taken more than ``most_copies`` times, and a source's words meet
    its target to within a few blocks. Texts without words and null ones have size 0 and no pieces.
    Rows that repeat an id are documents of their own. Equal input gives equal output.
    """
    order = F.xxhash64(F.lit(seed), F.col(doc_id))
    sized = materialize(docs.select(
        F.col(doc_id).alias("id"), F.col(source).alias("source"), order.alias("place"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document_sizes")
    sources = with_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    sources = materialize(with_quotas(sources, block_words, shards), "source_quotas")

    # Where a document starts among the words of its source: sums within slices, and over slices before.
    sliced = sized.withColumn("part", F.struct("source", F.shiftright("place", 64 - SLICE_BITS).alias("slice")))
    earlier = Window.partitionBy("part.source").orderBy("part.slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("part").agg(F.sum("size").alias("words")).select(
        "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sliced.withColumn("upto", F.sum("size").over(within)).join(offsets, "part")
        .select("id", "source", "size", F.expr("before + upto - size").alias("start"))
        .alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")))
    pieces = F.expr(f"""filter(flatten(transform(
        filter(sequence(0, {most_copies - 1}), c -> start + c * source_size < element_at(ends, -1) * {block_words}),
        c -> transform(ends, (end, i) -> struct(
            i as shard,
            greatest(0L, if(i = 0, 0, ends[i - 1]) * {block_words} - start - c * source_size) as start,
            least(size, end * {block_words} - start - c * source_size) as end)))), p -> p.end > p.start)""")
    return placed.select(F.col("id").alias(doc_id), F.col("d.source").alias("source"), "size", "source_size", "target",
                         pieces.alias("pieces"))


def taken_words(pieces: str = "pieces"):
    """Number of words in all pieces, repeats counted."""
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
