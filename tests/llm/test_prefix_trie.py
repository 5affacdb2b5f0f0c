"""The trie of conversations against a plain count of all beginnings. All turns are made up for the tests."""

import hashlib
import random

import pytest

from sparktally.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, key string, n int"


def plain(talks):
    """The rows of the trie by smallest conversation and depth."""
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}

    def below(p):
        parts = [below(q) for q in children[p]]
        size = len(p[-1][1].encode()) if p else 0
        return sum(x for x, _ in parts) or 1, sum(x for _, x in parts) + (len(members[p]) - 1) * size

    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below(p), digest(c for c in m if len(talks[c]) == len(p)))
                  for p, m in members.items())


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_a_plain_count(spark, partitions):
    rnd = random.Random(partitions)
    talks = {c: [(rnd.choice(["user", "assistant", ""]), rnd.choice(["", "hi", "hé", "no"])) for _ in range(rnd.randrange(6))] for c in range(300)}
    talks |= {c: talks[7] for c in range(4050, 4150)} | {2000: [("user", "on and on")] * 70, 2001: [("user", "on and on")] * 40}
    rows = [(c, n or None, r or None, t or None, "x", 1) for c, turns in talks.items() for n, (r, t) in enumerate(turns)] + [(None, 1, "user", "lost", "x", 1)]
    rnd.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        got = pt.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids=ids).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, got)) == plain(talks)


def test_radix_nodes_grow():
    rnd, root, keys = random.Random(3), pt.RadixNode(b""), set()
    for size in (4, 16, 48, 256):
        keys |= {bytes([rnd.randrange(size), rnd.randrange(3)]) + rnd.randbytes(rnd.randrange(3)) for _ in range(3 * size)}
        for key in keys:
            root.insert(key, key)
    found, stack = set(), [(root, b"")]
    while stack:
        node, path = stack.pop()
        if node.value:
            assert node.value == path
            found.add(path)
        stack += [(b, path + b.piece) for b in node.branches if b]
    assert found == keys and all(root.branch(k[0]) for k in keys)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert pt.conversation_trie(none).count() == 0
    only = pt.conversation_trie(none, ids=spark.createDataFrame([(3,), (1,)], "c int")).collect()
    assert [tuple(r) for r in only] == [(1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,3").hexdigest())]
