"""SimHash near-duplicates: word-shingle fingerprints linked at a small Hamming distance.

Fingerprints are embedded as the bit counts of 32 two-bit segments. Flipping one bit changes
one count by one, so the Manhattan distance of two embeddings never exceeds the Hamming
distance of the fingerprints. The 32 counts form blocks; a pair within ``max_bits`` agrees on
all but ``max_bits`` blocks, so a grid whose cells are choices of agreeing blocks brings every
such pair together in some cell. Candidates of a cell are tested by the Manhattan bound and
then exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .common import materialize, utf8
from .components import connected_components

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text: per bit, whether over half of the shingle hashes set it.

    Words are runs of non-space bytes with A-Z lower-cased; a text of fewer words than a shingle
    is one shingle, a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    ends = ends[min(shingle_words, len(words)) - 1:]
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(ends), SHINGLES_AT_ONCE):
        spans = zip(starts[i:i + SHINGLES_AT_ONCE].tolist(), ends[i:i + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``docs`` with a column ``fingerprint`` (bigint; one of that name is replaced). Null text counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return docs.withColumn("fingerprint", hashed(utf8(text)))


def near_fingerprints(prints: DataFrame, max_bits: int, agreeing_blocks: int = 4) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in 1 to ``max_bits`` bits, each pair once.

    ``prints`` has one row (id, fingerprint) per distinct fingerprint. ``agreeing_blocks`` says in how many
    blocks a cell's fingerprints agree. The pairs are the same for any value; more blocks make more rows and fewer
    candidates. At 4 bits, 4 blocks give 70 rows a fingerprint, and one in 100,000 others is a candidate; 5 blocks give
    126 rows and one in 245,000, 6 blocks 210 rows and one in 675,000.
    """
    blocks = max_bits + agreeing_blocks
    if not 0 < agreeing_blocks <= SEGMENTS - max_bits:
        raise ValueError(f"agreeing_blocks must lie between 1 and {SEGMENTS - max_bits}")
    of_segment = [s * blocks // SEGMENTS for s in range(SEGMENTS)]
    masks = [_signed(sum(3 << (2 * s) for s in range(SEGMENTS) if of_segment[s] == b)) for b in range(blocks)]
    # A cell: the counts in the blocks it fixes, and 3, which is no count, everywhere else.
    cells = [F.expr(f"{_counts('fingerprint')} | {_signed(~sum(masks[b] for b in chosen))}L")
             for chosen in combinations(range(blocks), agreeing_blocks)]
    gridded = prints.select("id", "fingerprint", F.explode(F.array(*cells)).alias("cell"))
    diff = f"({_counts('a.fingerprint')} ^ {_counts('b.fingerprint')})"
    fixed = " + ".join(f"if(a.cell & {m}L = {m}L, 0, {1 << b})" for b, m in enumerate(masks))
    others = "(" + " + ".join(f"if({diff} & {m}L = 0 AND a.cell & {m}L = {m}L, {1 << b}, 0)" for b, m in enumerate(masks)) + ")"
    manhattan = (f"bit_count({diff} & {LOW_BITS}L)"
                 f" + 2 * bit_count({diff} & ~shiftleft({diff}, 1) & {_signed(LOW_BITS << 1)}L)")
    # There are many times more cells than fingerprints, which Spark's estimate leaves out: no side may be broadcast.
    return gridded.alias("a").hint("merge").join(
        gridded.alias("b"),
        F.expr(f"""a.cell = b.cell AND a.fingerprint < b.fingerprint
                   AND {manhattan} <= {max_bits}
                   AND bit_count(a.fingerprint ^ b.fingerprint) <= {max_bits}
                   AND ({others} = 0 OR ({others} & -{others}) > ({fixed}))"""),  # in the first cell they share only
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def _counts(fingerprint: str) -> str:
    """Count of each two-bit segment, in place: 2 where both bits are set, 1 where one is."""
    other = f"shiftrightunsigned({fingerprint}, 1)"
    return f"(shiftleft({fingerprint} & {other} & {LOW_BITS}L, 1) | (({fingerprint} ^ {other}) & {LOW_BITS}L))"


def _signed(bits: int) -> int:
    """The value of a 64-bit pattern as a signed integer."""
    bits &= (1 << 64) - 1
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                          max_bits: int = 4, agreeing_blocks: int = 4) -> DataFrame:
    """One row (``doc_id``, ``fingerprint`` bigint, ``component_id``) per document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; a component is
    named by its smallest id. Equal fingerprints, however many, are one node of the search, so
    copies cost one row each. A null id keeps its row and never names a component unless the
    component has no other id. An empty table gives an empty result. ``agreeing_blocks`` is as in ``near_fingerprints``.
    """
    prints = materialize(with_fingerprint(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), "text",
                                          shingle_words).select("id", "fingerprint"), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    groups = connected_components(near_fingerprints(nodes.where("id IS NOT NULL"), max_bits, agreeing_blocks), "a", "b")
    named = (nodes.join(groups, F.col("id") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint").select(F.col("id").alias(doc_id), "fingerprint", "component_id")
