"""The tree of conversation beginnings against plain dictionaries.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from scigraph.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].encode().split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


@pytest.mark.parametrize("shard", [3, 1024])
def test_every_node(spark, monkeypatch, shard):
    monkeypatch.setattr(trie, "SHARD", shard)
    rng, conversations = random.Random(8), {}
    for conv in [*range(-5, 60), 10 ** 12, 10 ** 12 + 1]:
        conversations[conv] = tuple((rng.choice(["user", "assistant"]), "word " * rng.randint(0, 2)) for _ in range(rng.choice([1, 2, 3, 6])))
    conversations[70] = tuple(("user", f"turn {i}") for i in range(120))
    conversations[71] = conversations[70][:90]
    rows = [(conv, n, *turn, "mine") for conv, turns in conversations.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    conversations |= {80: (), 81: ()}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = trie.conversation_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert sorted(tuple(r) for r in got) == plain_trie(conversations)


def test_nulls_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (1, 2, "user", "hi", None), (2, 0, "", "", None), (2, 1, "user", "hi", None)]
    got = trie.conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    want = plain_trie({c: (("", ""), ("user", "hi")) for c in (1, 2)})
    assert sorted(tuple(r) for r in got) == want
    assert trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
