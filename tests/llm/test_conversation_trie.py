"""Conversation tries against a plain one built turn by turn."""

import hashlib
import random
from collections import defaultdict

from stockroom.llm import conversation_trie as trie
from stockroom.llm.common import prepare

COLUMNS = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations):
    """Rows as ``COLUMNS`` from {conversation: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(((len(n), m[0], members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
                    hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items()), key=repr)


def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(trie, "PIECE_IDS", 7)
    monkeypatch.setattr(trie, "SLICE_TURNS", 3)
    rng = random.Random(8)
    # Made-up turns. Many conversations share openings, some are equal, one is very long.
    turns = [("user", "hi"), ("assistant", "hé"), ("user", ""), ("", "hi"), ("user", "hi ")]
    conversations = {i: [turns[min(rng.randrange(9), 4)] for _ in range(rng.randrange(9))] for i in range(0, 600, 2)}
    conversations |= {-3: [], 2**40: [("user", "hi")] * 70, 900: [("user", "hi")] * 41, 901: [("user", "hi")] * 70}
    rows = [(c, None if i == 0 and c % 3 == 0 else i, None if role == "" and c % 4 == 0 else role,
             None if text == "" else text, "clash") for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "clash")],
                                  "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.conversation_trie(table, ids).select(*COLUMNS).collect()
    assert sorted(map(tuple, found), key=repr) == plain_trie(conversations)


def test_totals_of_chains_stars_and_brooms(spark):
    prepare(spark)
    rng = random.Random(2)
    parent = {0: None} | {i: i - 1 for i in range(1, 120)} | {i: 60 for i in range(120, 160)}
    parent |= {i: rng.randrange(i) for i in range(160, 400)} | {400: None}
    depth, total = {}, {i: i + 1 for i in parent}
    for node, above in parent.items():
        depth[node] = 0 if above is None else depth[above] + 1
    for node in sorted(parent, key=depth.get, reverse=True):
        if parent[node] is not None:
            total[parent[node]] += total[node]
    tree = spark.createDataFrame([(str(n), None if p is None else str(p), depth[n], n + 1) for n, p in parent.items()],
                                 "node string, parent string, depth long, v long")
    assert {int(r.node): r.v for r in trie.subtree_totals(tree, ["v"]).collect()} == total


def test_tables_without_conversations_give_no_nodes(spark):
    assert trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
