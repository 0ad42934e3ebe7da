"""Source mixing against plain versions of resharing, highest quotients and the limits on copies."""

import random
import re
from collections import defaultdict
from fractions import Fraction

from stockroom.llm import mixing
from stockroom.llm.common import prepare


def plain_targets(sizes, weights, most):
    """Share by weight, stop what is above its limit, share the excess again until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, stopped = sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in stopped]
        left = total - sum(stopped.values())
        target = {s: Fraction(left * weight[s], sum(weight[o] for o in open_)) for s in open_}
        above = {s: most * sizes[s] for s in open_ if target[s] > most * sizes[s]}
        if not above:
            return target | stopped
        stopped |= above


def highest_quotients(target, names, blocks):
    """Blocks given one by one."""
    got = dict.fromkeys(names, 0)
    for _ in range(blocks):
        got[max(names, key=lambda s: (Fraction(target[s], 2 * got[s] + 1), -names.index(s)))] += 1
    return got


def test_quotas_equal_blocks_given_one_by_one(spark):
    prepare(spark)
    targets = [0.0, 7000.0, 7000.0, 1.0, 350.0, 22000.0, 90.0, 13.0, 4000.0]
    sources = spark.createDataFrame([(f"s{i}", i, t) for i, t in enumerate(targets)], "source string, number int, target double")
    found = {r.number: r.ends for r in mixing.with_quotas(sources, 32, 7).collect()}
    blocks = round(sum(targets) / 32)
    for shard in range(7):
        expected = highest_quotients(dict(enumerate(map(Fraction, targets))), list(range(len(targets))), blocks * (shard + 1) // 7)
        assert {n: ends[shard] for n, ends in found.items()} == expected


def test_mix_meets_targets_and_copies_no_document_too_often(spark):
    prepare(spark)
    rng = random.Random(4)
    rows = [(None, None, "one row without an id"), (1, "a", None), (1, "a", ""), (2, "empty source", None)]
    for name, n in [("a", 400), ("b", 3), ("Z", 90), ("é", 40), (None, 30), ("", 8), ("日", 2)]:
        rows += [(rng.randrange(10_000), name, " \t".join("word" for _ in range(rng.randrange(1, 200)))) for _ in range(n)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, size string")
    mix = mixing.mix_sources(docs.repartition(5)).withColumn("taken", mixing.taken_words()).collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted(((r.doc_id, r.source, r.size) for r in mix), key=repr) == sorted(((i, s, words(t)) for i, s, t in rows), key=repr)
    sizes, taken, shards = defaultdict(int), defaultdict(int), defaultdict(lambda: defaultdict(int))
    for r in mix:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and all(0 <= p.start < p.end <= r.size for p in r.pieces)
        for p in r.pieces:
            shards[p.shard][r.source] += p.end - p.start
    targets = plain_targets(sizes, (5, 2, 1), 3)
    total = sum(sizes.values())
    for r in mix:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6
    for name, target in targets.items():
        assert abs(taken[name] - target) <= 64
        assert all(abs(s[name] - target / 16) <= 96 for s in shards.values())
    assert len(shards) == 16 and abs(sum(taken.values()) - total) <= 64 * len(sizes)
    again = mixing.mix_sources(docs.repartition(2)).withColumn("taken", mixing.taken_words()).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, mix))


def test_tables_without_words_give_no_pieces(spark):
    prepare(spark)
    schema = "doc_id long, source string, text string"
    assert mixing.mix_sources(spark.createDataFrame([], schema)).collect() == []
    (row,) = mixing.mix_sources(spark.createDataFrame([(1, "a", None)], schema)).collect()
    assert (row.size, row.target, row.pieces) == (0, 0.0, [])
