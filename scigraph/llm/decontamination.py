"""Finding training documents that hold passages of benchmark items.

One pass over the corpus cuts out the passages around every word n-gram that a
test item has too and aligns them with the item by the Smith-Waterman algorithm
over words, so that edited and paraphrased copies are found too.

A document holds an item if the alignment covers half of it, or a fixed number
of words: a passage of a long item is as telling as a short item in full.  Half
of a short item is a turn of phrase that any text may have, so eight words must
align at least, and items of up to eight words are only found in full.

Every shared n-gram is a seed, however often it occurs: an edited copy may have
no rare one left.  Only passages with too few of the item's words to reach the
score are not aligned.  A copy without any n-gram of its item is not found.

Items are handled in blocks of bounded size, each sent to all tasks.  Null and
empty texts hold nothing, and items of fewer words than an n-gram are not
searched for.

Words are the parts of a text between white space, in lower case and without
punctuation.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scigraph.llm.partitions import spare_name

GRAM = 3
LEAST_SCORE = 0.5
# Unrelated texts hardly ever have so many words in common in the same order.
LEAST_WORDS = 13
# Fewer words in common are a turn of phrase.
PHRASE = 8
BLOCK_CHARS = 16_000_000

_SIGNS = re.compile(r"[\W_]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    return [w for w in (_SIGNS.sub("", part) for part in (text or "").lower().split()) if w]


class _Numbers(dict):
    """Remembers the number of every part of a text: 0 for unknown words, -1 for mere punctuation."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, part: str) -> int:
        word = _SIGNS.sub("", part)
        number = self[part] = self.vocabulary.get(word, 0) if word else -1
        return number


class Items:
    """Test items as arrays of word numbers, with a sorted index of their n-grams."""

    def __init__(self, items: list[tuple[int, str]], gram: int, least: float, least_words: int):
        self.gram, vocabulary = gram, {}
        self.ids = [item for item, _ in items]
        self.words = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)], dtype=np.int64)
                      for _, text in items]
        self.distinct = [np.unique(words) for words in self.words]
        self.needed = [max(min(max(math.ceil(round(least * len(words), 6)), PHRASE), least_words, len(words)), 1)
                       for words in self.words]
        self.known = _Numbers(vocabulary)
        grams = [self.grams(words) for words in self.words]
        order = np.argsort(np.concatenate([*grams, np.empty(0, np.int64)]), kind="stable")
        self.keys = np.concatenate([*grams, np.empty(0, np.int64)])[order]
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*[np.arange(len(g)) for g in grams], np.empty(0, np.int64)])[order]

    def numbers(self, text: str | None) -> np.ndarray:
        """The text's words as numbers, 0 for words that no item has."""
        parts = (text or "").lower().split()
        if len(self.known) > 1_000_000:
            self.known.clear()
        numbers = np.array(list(map(self.known.__getitem__, parts)), dtype=np.int64)
        return numbers[numbers >= 0]

    def grams(self, words: np.ndarray) -> np.ndarray:
        """One number per n-gram, 0 if it has a word that no item has."""
        count = len(words) - self.gram + 1
        if count <= 0:
            return np.empty(0, dtype=np.int64)
        value, known = np.zeros(count, dtype=np.uint64), np.ones(count, dtype=bool)
        for i in range(self.gram):
            value = value * _STEP + words[i:i + count].astype(np.uint64)
            known &= words[i:i + count] > 0
        return np.where(known, value, np.uint64(0)).view(np.int64)

    def areas(self, text: str | None) -> Iterator[tuple[int, np.ndarray]]:
        """Passages around the n-grams shared with an item: the item's index and the words.

        N-grams that would align at nearly the same place share a passage.  An
        alignment that reaches the needed score lies within the passage of each
        of its n-grams, as every added word costs 1.
        """
        words = self.numbers(text)
        grams = self.grams(words)
        at = np.flatnonzero(grams)
        first = np.searchsorted(self.keys, grams[at], side="left")
        last = np.searchsorted(self.keys, grams[at], side="right")
        starts: dict[int, list[int]] = {}
        for place, lo, hi in zip(*[x[last > first].tolist() for x in (at, first, last)]):
            for k in range(lo, hi):
                starts.setdefault(int(self.owner[k]), []).append(place - int(self.place[k]))
        for i, found in starts.items():
            found.sort()
            slack, lo = len(self.words[i]) - self.needed[i], found[0]
            for start, after in zip(found, [*found[1:], math.inf]):
                if after > lo + slack // 2:
                    yield i, words[max(lo - slack, 0):start + len(self.words[i]) + slack]
                    lo = after

    def could_reach(self, i: int, area: np.ndarray) -> bool:
        """Whether the item's score could be reached if all its words in ``area`` were in order."""
        own = self.distinct[i]
        shared = own[np.minimum(np.searchsorted(own, area), len(own) - 1)] == area
        total = np.concatenate([[0], np.cumsum(np.where(shared, 1, -1))])
        return (total - np.minimum.accumulate(total)).max() >= self.needed[i]

    def held_in(self, text: str | None) -> Iterator[tuple[int, float]]:
        """Items that the text holds, with the alignment score as a share of the item's words."""
        for i, area in self.areas(text):
            if self.could_reach(i, area):
                score = align(self.words[i], area)
                if score >= self.needed[i]:
                    yield self.ids[i], score / len(self.words[i])


def align(item: np.ndarray, text: np.ndarray) -> int:
    """Score of the best local alignment of ``item`` with ``text``.

    A common word scores 1; a changed, added or missing word costs 1.
    """
    steps = np.arange(1, len(text) + 1)
    above, best = np.zeros(len(text) + 1, dtype=np.int64), 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(text == word, 1, -1), above[1:] - 1)
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        best = max(best, int(row.max(initial=0)))
        above = np.concatenate([[0], row])
    return best


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items, about ``block_chars`` characters at a time."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    count = size // block_chars + 1
    for n in range(count):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(count)) == n).select("item_id", "text").collect()
        yield [tuple(r) for r in rows if r["text"]]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, gram: int = GRAM, least: float = LEAST_SCORE,
                            block_chars: int = BLOCK_CHARS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Pairs of a document and a test item that it holds: doc_id, item_id, score.

    ``score`` is the alignment score as a share of the item's words.  It is at
    least ``least``, or stands for ``least_words`` words or more, and never for
    fewer than eight words unless the whole item is shorter.  Documents with
    the same id count as one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    results = []
    for block in _blocks(benchmark, block_chars):
        items = Items(block, gram, least, least_words)

        def score(batches, items=items):
            for pdf in batches:
                rows = [(doc, *held) for doc, text in zip(pdf["doc_id"], pdf["text"]) for held in items.held_in(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score"])

        results.append(texts.mapInPandas(score, "doc_id long, item_id long, score double"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark passage; rows with a null ``doc_id`` are judged by their own text."""
    key, name = F.coalesce(F.col("doc_id"), F.xxhash64("text")), spare_name(docs.columns, "key")
    found = find_benchmark_passages(docs.select(key.alias("doc_id"), "text"), benchmark)
    return (docs.withColumn(name, key).join(found.select(F.col("doc_id").alias(name)).distinct(), name, "left_anti")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def contaminated_documents(spark, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the alignment score."""
    return find_benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"),
                                   spark.read.parquet(f"{root}/benchmark.parquet"))
