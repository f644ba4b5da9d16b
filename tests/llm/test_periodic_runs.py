"""Runs of repeated words against a search that tries every period.  All texts are made up for the test."""

import hashlib
import random
from fractions import Fraction

from pyspark.sql import functions as F

from scigraph.llm.periodic_runs import periodic_runs, run_report


def all_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            stretch = words[start:i + q]
            long_enough = len(stretch) >= max(6, 4 * q)
            if long_enough and all(stretch[r:] != stretch[:-r] for r in range(1, q)):
                found.append((start, len(stretch), q))
            i += 1
    return sorted(found)


def made_up_texts():
    rng, texts = random.Random(3), [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "a b " * 4, "é x " * 7]
    for _ in range(400):
        words = [rng.choice("abcde"[:rng.choice([1, 2, 5])]) + "x" * rng.randint(0, 1) for _ in range(rng.randint(0, 150))]
        if len(words) > 20:
            start, period = rng.randrange(10), rng.randint(1, 30)
            for i in range(start, rng.randint(start, len(words))):
                words[i] = words[start + (i - start) % period]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    sentence = [f"w{i}" for i in range(700)]
    texts.append(" ".join(["intro", *sentence * 9, "end"]))
    return texts


def test_report_of_every_text(spark):
    texts = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame(texts + texts[:3], "doc_id long, text string").withColumn("found", F.lit("a column of the user"))
    got = run_report(docs).collect()
    assert len(got) == len(texts) + 3
    for row in got:
        words = (texts[row["doc_id"]][1] or "").encode().split()
        runs = all_runs(words) if len(words) < 1000 else [(1, 6300, 700)]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert tuple(row)[1:] == (len(runs), *best, best[0] is not None and 1000 * best[1] // best[2] or None,
                                  hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_collapsed_text_keeps_one_period(spark):
    docs = spark.createDataFrame([("call now " * 5 + "thanks",)], "text string")
    assert docs.select(periodic_runs(F.col("text")).collapsed).first()[0] == "call now thanks"
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
