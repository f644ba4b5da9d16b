"""Stretches of text that repeat themselves, such as a sentence or a line printed over and over.

A run is a stretch of words with smallest period q (words q apart are the same) that is at least
four periods and six words long and that no neighbouring word extends.  It is found by seeds and
extension: two equal k-grams q words apart start a run's diagonal, which is then followed to the
first pair of words that differ.

The gram length follows from the overlap that is guaranteed.  Words of a run match their partner
q words on in at least 3q places (five for q = 1), so grams of k words find every period up to k
that is longer than k / 3.  With k at least q, a gram inside a run occurs next exactly one period
later, so only neighbouring occurrences are paired, never all of them, and the first seed of a run
is its first word.  Grams of 5, 18, 57, ... words cover all periods, each length three times the one
before.  The work is that of sorting a text's words a few times, also for very long texts.

Texts need no shuffle: every document is searched where it is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from scigraph.llm.wordhash import joined_hashes, sequence_hashes, word_hashes

PERIODS, LEAST = 4, 6
SEED = 5

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FOUND = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])


def matches_from(words: np.ndarray, start: int, lag: int) -> int:
    """How many words from ``start`` on equal the word ``lag`` places later."""
    total, size = 0, 64
    while True:
        later = words[start + total + lag:start + total + lag + size]
        differs = np.flatnonzero(words[start + total:start + total + len(later)] != later)
        if len(differs):
            return total + int(differs[0])
        total += len(later)
        if len(later) < size:
            return total
        size *= 2


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a sequence of word hashes, by start, then period."""
    runs: list[tuple[int, int, int]] = []
    covered: dict[int, int] = {}
    shorter, size, grams = 0, SEED, sequence_hashes(words, SEED)
    places = np.arange(len(grams))
    while len(places) > 1 and PERIODS * (shorter + 1) <= len(words):
        order = places[np.argsort(grams[places], kind="stable")]
        lag = np.diff(order)
        same = grams[order[1:]] == grams[order[:-1]]
        seeds = same & (lag > shorter) & (lag <= size)
        starts, lags = order[:-1][seeds], lag[seeds]
        by_lag = np.lexsort((starts, lags))
        starts, lags = starts[by_lag], lags[by_lag]
        # A seed right behind another of its lag lies on the same stretch.
        first = np.ones(len(starts), dtype=bool)
        first[1:] = (np.diff(starts) != 1) | (np.diff(lags) != 0)
        for start, period in zip(starts[first].tolist(), lags[first].tolist()):
            if start < covered.get(period, 0):
                continue
            matched = matches_from(words, start, period)
            covered[period] = start + matched
            if matched + period >= max(LEAST, PERIODS * period):
                runs.append((start, matched + period, period))
        # Only where a short gram occurs again can a longer one do so.
        again = np.zeros(len(order), dtype=bool)
        again[1:] |= same
        again[:-1] |= same
        shorter, size, grams = size, 3 * (size + 1), joined_hashes(joined_hashes(grams, size), size + 3)
        places = np.sort(order[again])
        places = places[places < len(grams)]
    return sorted(runs)


def collapse(text: bytes) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text, and its words joined by single spaces with one period left of every run."""
    words = text.split()
    runs = find_runs(word_hashes(words))
    if runs:
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return runs, b" ".join(words)


@F.arrow_udf(FOUND)
def _collapsed(texts: pa.Array) -> pa.Array:
    found = [collapse(text) for text in texts.cast(pa.binary()).to_pylist()]
    sizes = np.cumsum([0] + [len(runs) for runs, _ in found], dtype=np.int32)
    flat = np.array([run for runs, _ in found for run in runs], dtype=np.int64).reshape(-1, 3)
    runs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], names=["start", "length", "period"])
    rest = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(sizes), runs), rest], names=["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """The runs of a text column, and the text without their repetitions.

    A struct of ``runs`` (start and length in words from 0, and period, by start) and ``collapsed``, the
    kept words joined by single spaces.  Null and empty texts have no runs and collapse to an empty text.
    """
    return _collapsed(F.coalesce(text, F.lit("")))


def most_repeated(runs: Column) -> Column:
    """The run with most repetitions for its period; the first of several, null if there is none."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUN), better)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the most repeated one, and digests of all runs and of the collapsed text.

    ``docs`` has doc_id and text; repeated rows come back as often, other columns are left out.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found"))
    best = found.select("doc_id", "found", most_repeated(F.col("found.runs")).alias("best"))
    listed = F.transform("found.runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), "")
    return best.select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
