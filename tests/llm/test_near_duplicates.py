"""Near-duplicate searches against comparisons of all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stockroom.llm import embeddings, simhash
from stockroom.llm.common import prepare
from stockroom.llm.components import connected_components


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.fixture(autouse=True)
def prepared(spark):
    prepare(spark)


def test_components_of_chains_stars_and_nothing(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    expected = smallest_reachable({x for link in links for x in link}, links)
    alone = {a for a, b in links if a == b} - {x for a, b in links if a != b for x in (a, b)}
    assert found == {k: v for k, v in expected.items() if k not in alone}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def plain_fingerprint(text, width):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = ["", None, "  ", "One", "one two", "É été\tÉ\x0bx", "x " * 70_000]
    for _ in range(12):  # groups of made-up texts that differ in few words
        base = [rng.choice(words) for _ in range(300)]
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts + texts[:9])], "doc_id long, text string, fingerprint int")
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs, max_bits=6).collect()}
    prints = [plain_fingerprint(t, 4) for t in texts + texts[:9]]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(prints))] == prints
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 6]
    assert {i: r.component_id for i, r in found.items()} == smallest_reachable(range(len(prints)), links)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("agreeing_blocks", [1, 5])
def test_finer_and_coarser_cells_find_the_same_fingerprints(spark, agreeing_blocks):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints = sorted({p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in prints for k in range(5)})
    table = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "id long, fingerprint long")
    found = [tuple(sorted(r)) for r in simhash.near_fingerprints(table, 4, agreeing_blocks).collect()]
    assert sorted(found) == [(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 4]


def test_cells_of_fingerprints_are_never_broadcast(spark):
    # 70 cells a fingerprint: a small table of fingerprints becomes a large side of the join.
    links = simhash.near_fingerprints(spark.range(1000).selectExpr("id", "xxhash64(id) AS fingerprint"), 4)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_vector_links_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)  # so that a bucket of near copies spans several blocks
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 24))
    rows = [c + 0.05 * rng.standard_normal(24) for c in centres for _ in range(3)]
    rows += [centres[0] + 0.08 * rng.standard_normal(24) for _ in range(60)] + [rows[0], 3 * rows[1]]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [float("inf"), 1.0], [1.0, 2.0]]
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)] + [(None, rows[0].tolist())]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = list(zip(*(x.tolist() for x in np.nonzero(near))))
    label = smallest_reachable(range(len(rows)), links)
    by_id = {r.vec_id: r for r in found}
    assert len(found) == len(data)
    assert [by_id[i].n_links for i in range(len(rows))] == (near.sum(1) - 1).tolist()
    assert [by_id[i].component_id for i in range(len(rows))] == [label[i] for i in range(len(rows))]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert all(by_id[1000 + i].n_links == 0 and by_id[1000 + i].kept for i in range(len(odd)))
    assert by_id[None].n_links == 0
