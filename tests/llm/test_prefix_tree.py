import hashlib
import random
from collections import defaultdict

from regionlens.llm import prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth string"


def chats():
    """Made-up chats that branch: copies, one inside another, very long ones, odd rows, none at all."""
    rng = random.Random(3)
    rows = []
    for conv in range(150):
        kind = rng.randrange(6)
        for turn in range(rng.randrange(1, 12)):
            rows.append((conv * 91, turn, ("user", "assistant")[turn % 2], f"say {kind if turn < 3 else rng.randrange(3)} " * (turn % 3)))
    rows += [(20_000 + copy, turn, "user", "again and again") for copy in range(3) for turn in range(150 - 40 * copy)]
    rows += [(30_000 + copy, 0, "user", "copy") for copy in range(500)]
    rows += [(-5, None, None, None), (-5, 1, "user", "x"), (-5, 1, "user", "x"), (-6, 7, "", ""), (None, 0, "user", "of no conversation")]
    return [(*row, "clash", None) for row in rows]


def by_hand(rows, ids):
    talks = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks[conv].append(((turn is not None, turn), (role or "", text or "")))
    said = {conv: tuple(turn for _, turn in sorted(talks[conv])) for conv in {*talks, *ids}}
    members = defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(conv for conv in convs if said[conv] == node)))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        yield min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], digest


def test_every_node_equals_a_plain_tree(spark):
    rows, ids = chats(), [-9, 91, 77]
    tree = prefix_tree.build_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    assert sorted(map(tuple, tree.collect()), key=str) == sorted(by_hand(rows, ids), key=str)


def test_no_rows(spark):
    assert prefix_tree.build_tree(spark.createDataFrame([], SCHEMA)).count() == 0
