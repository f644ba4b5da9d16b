"""Queries without reference SQL, checked against brute force in numpy and pandas."""

import math
import os

import numpy as np
import pytest
from scigraph.operators import quality
from scigraph.plans import snapshot_jobs as jobs
from scigraph.sources import tables


def _cos(a, ma, b, mb):
    if a is None or b is None:
        return None
    if ma == 0 or mb == 0:
        return 0.0
    if len(a) != len(b):
        return None
    return float(np.dot(np.asarray(a, np.float64), np.asarray(b, np.float64))) / (float(ma) * float(mb))


def _top(scores, k=20):
    keep = [(s, i) for i, s in scores if s is not None and not math.isnan(s) and s >= 0.0]
    return sorted(keep, key=lambda t: (-t[0], t[1]))[:k]


def test_pagerank_matches_power_iteration(spark, tiny):
    papers = tables.read_table(spark, tiny, "papers").toPandas()
    refs = tables.read_table(spark, tiny, "paper_references").toPandas().dropna()
    ids = np.sort(papers.paper_id.unique())
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    refs = refs[(refs.paper_id != refs.paper_reference_id) & refs.paper_id.isin(idx)
                & refs.paper_reference_id.isin(idx)].drop_duplicates()
    src = refs.paper_id.map(idx).values
    dst = refs.paper_reference_id.astype("int64").map(idx).values
    out = np.bincount(src, minlength=n)
    pr = np.full(n, 1 / n)
    for _ in range(3000):
        new = np.full(n, 0.15 / n + 0.85 * pr[out == 0].sum() / n)
        np.add.at(new, dst, 0.85 * pr[src] / out[src])
        done = np.abs(new - pr).max() < 1e-16
        pr = new
        if done:
            break
    got = jobs.paper_pagerank(spark, tiny).toPandas().set_index("paper_id").pagerank.reindex(ids).values
    assert np.max(np.abs(got - pr) / pr) < 1e-4
    assert got.sum() == pytest.approx(1.0)


def _exact_degrees(paa):
    m = paa[["paper_id", "author_id"]].drop_duplicates()
    e = m.merge(m, on="paper_id")
    e = e[e.author_id_x != e.author_id_y][["author_id_x", "author_id_y"]].drop_duplicates()
    return e.groupby("author_id_x").size()


def test_approx_author_degree_within_bounds(spark, tiny):
    paa = tables.read_table(spark, tiny, "paper_author_affiliations").toPandas()
    exact = _exact_degrees(paa)
    got = jobs.approx_author_degree(spark, tiny).toPandas().set_index("author_id").approx_degree
    assert set(got.index) == set(exact.index)
    err = (got.reindex(exact.index) - exact).abs() / exact
    assert (err <= 0.05).mean() >= 0.95 and (err <= 0.2).all()


def test_approx_field_authors_within_bounds(spark, tiny):
    pfos = tables.read_table(spark, tiny, "paper_fields_of_study").toPandas()
    paa = tables.read_table(spark, tiny, "paper_author_affiliations").toPandas()
    exact = pfos.merge(paa, on="paper_id").groupby("field_of_study_id").author_id.nunique()
    got = jobs.approx_field_authors(spark, tiny).toPandas().set_index("field_of_study_id").approx_authors
    assert set(got.index) == set(exact.index)
    err = (got.reindex(exact.index) - exact).abs() / exact
    assert (err <= 0.02).mean() >= 0.95 and (err <= 0.1).all()


def test_approx_citation_quantiles_within_bounds(spark, tiny):
    counts = jobs.citation_counts(spark, tiny).toPandas().set_index("paper_id").citations
    pfos = tables.read_table(spark, tiny, "paper_fields_of_study").toPandas()
    fos = tables.read_table(spark, tiny, "fields_of_study").toPandas()
    top = set(fos[fos.level == 0].field_of_study_id)
    links = pfos[pfos.field_of_study_id.isin(top)][["paper_id", "field_of_study_id"]].drop_duplicates()
    links = links[links.paper_id.isin(counts.index)]
    got = jobs.approx_citation_quantiles(spark, tiny).toPandas().set_index("field_of_study_id")
    for fid, grp in links.groupby("field_of_study_id"):
        vals = np.sort(counts.reindex(grp.paper_id).values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = np.quantile(vals, max(0.0, q - 0.01), method="inverted_cdf")
            hi = np.quantile(vals, min(1.0, q + 0.01), method="inverted_cdf")
            assert lo <= got.loc[fid, col] <= hi


def test_name_variants_and_affiliation_matching(spark):
    # Invented author and institution names for the test.
    paa = spark.createDataFrame(
        [(1, 1, "Ana Lima", "Dept. of X, Unïv of Foo"), (2, 1, "ANA  LIMA", "univ of foo"), (3, 1, None, None),
         (4, 2, None, "Bar Inst."), (5, 3, "B. Chen", "")],
        "paper_id long, author_id long, original_author string, original_affiliation string")
    got = sorted(tuple(r) for r in quality.author_name_variants(paa).collect())
    assert got == [(1, 2, 1), (2, 0, 0), (3, 1, 1)]
    aff = spark.createDataFrame([(10, "univ of foo"), (11, "bar inst"), (12, "bar inst")],
                                "affiliation_id long, normalized_name string")
    m = sorted(tuple(r) for r in quality.affiliation_string_matching(paa, aff).collect())
    assert m == [("Bar Inst.", 11), ("Bar Inst.", 12), ("univ of foo", 10)]


def test_duplicate_titles(spark):
    papers = spark.createDataFrame([(1, "Graph Mining.", 2001), (2, "graph  mining", 2001), (3, "graph mining", 2002),
                                    (4, "x", None), (5, "X!", None), (6, "...", 2001), (7, "...", 2001)],
                                   "paper_id long, paper_title string, year int")
    got = sorted(tuple(r) for r in quality.duplicate_title_detection(papers).collect())
    assert got == [(1, 1, 2), (2, 1, 2), (4, 4, 2), (5, 4, 2)]


def test_topic_clusters_partition_the_papers(spark, tiny):
    got = jobs.paper_topic_clusters(spark, tiny).toPandas()
    assert got.paper_id.is_unique
    sizes = got.groupby("cluster_id").size()
    assert (got.cluster_size == got.cluster_id.map(sizes)).all()
    assert got.main_fields.map(len).max() <= 5
