"""Fingerprint groups against comparing every pair.  All texts are made up for the test."""

import random

import numpy as np
import xxhash

from scigraph.llm import fingerprints


def groups_by_all_pairs(prints):
    label = {i: i for i in prints}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: root(i) for i in prints}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_of_documents(spark):
    rng, texts = random.Random(5), [None, "", " \n", "one", "ONE", "É two", "é two", "three words here"]
    for group in range(15):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(30 + 40 * group)]
        for edits in (0, 0, 1, 2, 5):
            copy = list(words)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts, start=7))
    docs = spark.createDataFrame(rows + rows[:2], "row long, text string")
    got = fingerprints.fingerprint_groups(docs).collect()
    want = {i: plain_fingerprint(t) for i, t in rows}
    groups = groups_by_all_pairs(want)
    assert len(got) == len(rows) + 2 and len(set(groups.values())) < len(rows) - 20
    assert all((r["fingerprint"], r["component"]) == (f"{want[r['row']]:016x}", groups[r["row"]]) for r in got)
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0


def test_no_close_pair_is_missed_in_skewed_bits(spark, monkeypatch):
    """Half of the fingerprints lie around one value, and buckets are cut into blocks."""
    monkeypatch.setattr(fingerprints, "BLOCK_MEMBERS", 40)
    rng, values = random.Random(6), set()
    for n in range(900):
        value = 0xFF00FF00FF00FF00 if n % 2 else rng.getrandbits(64) | 0xFFFF
        for _ in range(rng.randint(0, 5)):
            value ^= 1 << rng.randrange(64)
        values |= {value, value ^ 1 << rng.randrange(64) if n % 9 == 0 else value}
    prints = dict(enumerate(sorted(values)))
    rows = [(i, int(np.uint64(v).view(np.int64))) for i, v in prints.items()]
    links = fingerprints.close_fingerprints(spark.createDataFrame(rows, "row long, print long")).collect()
    assert all((prints[r["a"]] ^ prints[r["b"]]).bit_count() <= 3 for r in links)
    label = {i: i for i in prints}
    for _ in prints:
        before = dict(label)
        for r in links:
            label[r["a"]] = label[r["b"]] = min(label[r["a"]], label[r["b"]])
        if before == label:
            break
    assert label == groups_by_all_pairs(prints)


def test_units_go_where_lookups_are_cheap():
    costs = np.array([[[0.], [1], [2], [3], [4]], [[0], [100], [200], [300], [400]], [[0], [1.5], [9], [99], [999]]])
    assert fingerprints.divide_units(costs).tolist() == [[4, 0, 0]] and costs.shape == (3, 5, 1)
