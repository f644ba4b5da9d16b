"""Rankings for one seed against scoring every candidate in plain Python."""

import base64
import binascii
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from scigraph.plans import snapshot_jobs as jobs
from scigraph.sources.tables import Snapshot


@pytest.fixture(params=["tiny", "odd"])
def tables(spark, request):
    return Snapshot(spark, request.getfixturevalue(request.param))


def floats(payload):
    """Components of a payload, or None when it isn't strict base64 of whole 32-bit floats."""
    try:
        raw = base64.b64decode(payload or "", validate=True)
    except binascii.Error:
        return None
    return np.frombuffer(raw, "<f4").astype(float) if raw and len(raw) % 4 == 0 else None


def ranked(scores, k=20):
    keep = [(i, s) for i, s in scores if s is not None and not math.isnan(s) and s >= 0]
    return sorted(keep, key=lambda r: (-r[1], r[0]))[:k]


def nearest(tables, kinds, names, seed_kind):
    """Ids, names and scores of the entities nearest to the first usable one of ``seed_kind``."""
    vectors = {r["entity_id"]: (r["entity_type"], floats(r["data"])) for r in tables.entity_embeddings.collect()}
    usable = {i: (kind, v[0], v[1:]) for i, (kind, v) in vectors.items() if v is not None and v[0] != 0}
    seed = min(i for i, (kind, _, _) in usable.items() if kind == seed_kind and (i in names or seed_kind == "FieldOfStudy"))
    _, size, vector = usable[seed]
    scores = [(i, v @ vector / (m * size) if len(v) == len(vector) else None) for i, (kind, m, v) in usable.items() if i != seed and kind in kinds]
    return [(i, names[i], usable[i][0], s) for i, s in ranked(scores) if i in names]


def names_of(table):
    return {r[0]: r["display_name"] for r in table.collect()}


def same(got, want):
    assert want and [tuple(r)[:-1] for r in got] == [w[:-1] for w in want]
    assert [r[-1] for r in got] == pytest.approx([w[-1] for w in want], rel=1e-9)


def in_order(df):
    return df.orderBy(df["score"].desc(), df[0]).collect()


def test_similar_affiliations(spark, tables):
    same(in_order(jobs.similar_affiliations(spark, tables.root)), nearest(tables, {"Affiliation"}, names_of(tables.affiliations), "Affiliation"))


def test_similar_fields(spark, tables):
    same(in_order(jobs.similar_fields(spark, tables.root)), nearest(tables, {"FieldOfStudy"}, names_of(tables.fields_of_study), "FieldOfStudy"))


def test_similar_venues(spark, tables):
    journals = names_of(tables.journals)
    names = {**journals, **names_of(tables.conference_series)}
    got = in_order(jobs.similar_venues(spark, tables.root).drop("normalized_name"))
    same(got, nearest(tables, {"Journal", "ConferenceSeries"}, names, "Journal"))


def test_recommendations_by_embedding(spark, tables):
    titles = {r["paper_id"]: r["paper_title"] for r in tables.papers.collect()}
    vectors = {r["entity_id"]: floats(r["data"]) for r in tables.paper_embeddings.collect()}
    usable = {i: v for i, v in vectors.items() if v is not None}
    seed = min(i for i, v in usable.items() if not np.isnan(v).any())
    best = ranked([(i, v @ usable[seed]) for i, v in usable.items() if i != seed and len(v) == len(usable[seed])])
    same(in_order(jobs.recommend_papers(spark, tables.root)), [(i, titles[i], s) for i, s in best if i in titles])


def test_recommendations_by_cocitation(spark, tables):
    titles = {r["paper_id"]: r["paper_title"] for r in tables.papers.collect()}
    cited = defaultdict(set)
    for paper, reference in tables.paper_references.collect():
        if reference is not None:
            cited[paper].add(reference)
    seed = Counter(r for refs in cited.values() for r in refs).most_common(1)[0][0]
    together = Counter(r for refs in cited.values() if seed in refs for r in refs if r != seed)
    got = in_order(jobs.recommend_papers(spark, tables.root, seed, "cocitation"))
    same(got, [(i, titles[i], float(s)) for i, s in ranked(together.items()) if i in titles])
