"""Near-duplicate embeddings: p-stable hashing finds candidates, cosines in double precision decide.

Vectors are scaled to length 1, so a cosine threshold is a Euclidean distance. Each of ``TABLES``
hash tables quantises ``PROJECTIONS`` random Gaussian projections into steps of ``STEP``; near
vectors fall into the same bucket of some table with high probability (0.99 at cosine 0.95, more
above it), far ones rarely. Every pair that shares a bucket is checked exactly, in the first
table where it meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import materialize
from .components import connected_components

TABLES = 40
PROJECTIONS = 16
STEP = 2.0
SEED = 20_240_517
# A bucket is compared in blocks of about this many vectors; each pair of blocks is a group of its own.
BLOCK = 512


def _unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows of length 1, shorter ones padded with zeros, and their lengths."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(sizes), int(sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), sizes


def bucket_ids(vectors: pa.Array) -> np.ndarray:
    """One row of ``TABLES`` bucket numbers (32 bits) per vector; the hash family depends on the vectors' length."""
    rows, sizes = _unit_rows(vectors)
    buckets = np.zeros((len(rows), TABLES), np.int32)
    for size in np.unique(sizes):
        rng = np.random.default_rng([SEED, size])
        directions = rng.standard_normal((size, TABLES * PROJECTIONS))
        shifts = rng.uniform(0, STEP, TABLES * PROJECTIONS)
        mixers = rng.integers(1, 1 << 62, (TABLES, PROJECTIONS)) | 1
        these = sizes == size
        steps = np.floor((rows[these, :size] @ directions + shifts) / STEP).astype(np.int64)
        mixed = (steps.reshape(-1, TABLES, PROJECTIONS) * mixers).sum(axis=2)
        buckets[these] = (mixed >> 32).astype(np.int32)
    return buckets


def _linked_in_groups(group: np.ndarray, table: np.ndarray, same_block: np.ndarray, block: np.ndarray,
                      buckets: np.ndarray, rows: np.ndarray, sizes: np.ndarray, min_cosine: float) -> tuple:
    """Index pairs (i, j) of linked rows; rows of a group are adjacent."""
    firsts, seconds = [], []
    earlier = np.arange(buckets.shape[1]) < table[:, None]
    for apart in range(1, len(group)):
        i = np.flatnonzero(group[apart:] == group[:-apart])
        if not len(i):
            break
        j = i + apart
        i, j = (x[(same_block[i] | (block[i] != block[j])) & (sizes[i] == sizes[j])] for x in (i, j))
        new = ~((buckets[i] == buckets[j]) & earlier[i]).any(axis=1)
        i, j = i[new], j[new]
        near = np.einsum("ij,ij->i", rows[i], rows[j]) >= min_cosine
        firsts.append(i[near])
        seconds.append(j[near])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *firsts]), np.concatenate([none, *seconds])


def _smallest_reachable(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Per row the smallest id reachable over the links (i, j)."""
    root = ids.copy()
    while (root[i] != root[j]).any():
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
    return root


def _link_buckets(min_cosine: float):
    """Arrow function over rows sorted by group: links per row, and an id that joins it to its group's links."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        unit, sizes = _unit_rows(rows["embedding"].combine_chunks())
        buckets = rows["buckets"].combine_chunks().flatten().to_numpy().reshape(len(unit), -1)
        column = {c: rows[c].to_numpy() for c in ("node", "id", "copies", "table", "grp", "block", "alone")}
        i, j = _linked_in_groups(column["grp"], column["table"], column["alone"], column["block"], buckets, unit,
                                 sizes, min_cosine)
        count = np.bincount(i, column["copies"][j], len(unit)) + np.bincount(j, column["copies"][i], len(unit))
        root = _smallest_reachable(column["id"], i, j)
        found = count > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(column["node"][found]), pa.array(column["id"][found]), pa.array(root[found]),
             pa.array(count[found].astype(np.int64))], ["node", "id", "root", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the rows of the last group, which the next batch may continue
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*held, batch])
            groups = rows["grp"].to_numpy()
            whole = int(np.searchsorted(groups, groups[-1]))
            if whole:
                yield links(rows.slice(0, whole))
            held = rows.slice(whole).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           min_cosine: float = 0.95) -> DataFrame:
    """One row (``vec_id``, ``n_links``, ``component_id``, ``kept``) per vector.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the vector that has it. A vector that is null, empty or
    zero, or holds a null or non-finite component, links with nothing, nor does a row without id;
    vectors of different lengths never link. Equal vectors are compared once and counted as
    often as they occur. Rows that repeat an id with other vectors are one node of the components.
    """
    usable = F.expr("""id IS NOT NULL AND coalesce(exists(embedding, x -> x <> 0) AND NOT exists(embedding,
                       x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity')), false)""")
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("embedding")).withColumn("usable", usable)

    @F.arrow_udf("array<int>")
    def hashed(values: pa.Array) -> pa.Array:
        found = bucket_ids(values)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * TABLES, found.ravel())

    distinct = materialize(
        rows.where("usable").groupBy("embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()).withColumn("buckets", hashed("embedding")), "vectors")

    # Most buckets hold one vector; only the others' rows are joined with their vectors.
    places = distinct.select("node", F.posexplode("buckets").alias("table", "bucket"))
    shared = places.groupBy("table", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    compared = (
        places.join(shared, ["table", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("alone", F.expr("block = other"))
        .withColumn("grp", F.xxhash64("table", "bucket", F.least("block", "other"), F.greatest("block", "other")))
        .join(distinct, "node")
        .select("node", "id", "copies", "embedding", "buckets", "table", "grp", "block", "alone")
        .repartition("grp").sortWithinPartitions("grp"))
    found = materialize(compared.mapInArrow(_link_buckets(min_cosine), "node long, id long, root long, links long"),
                        "vector_links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "root").withColumnRenamed("node", "member")
    answers = (distinct.join(counts, "node", "left").join(groups, F.col("id") == F.col("member"), "left")
               .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    linked = rows.where("usable").join(answers, "embedding").select("id", "n_links", "component_id")
    others = rows.where("NOT usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(others).select(F.col("id").alias(vec_id), "n_links", "component_id",
                                             F.expr("id <=> component_id").alias("kept"))
