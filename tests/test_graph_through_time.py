"""Growth, distances, works and authors of the graph against plain Python."""

from collections import defaultdict
from itertools import combinations

import pytest
from scigraph.operators import entities, fields, growth
from scigraph.plans import snapshot_jobs as jobs
from scigraph.sources.tables import Snapshot


@pytest.fixture(params=["tiny", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def rows(spark, root, name):
    return Snapshot(spark, root).table(name).collect()


def authors_of(links):
    found = defaultdict(set)
    for r in links:
        found[r["paper_id"]].add(r["author_id"])
    return found


def plain_growth(links, papers):
    year_of = {r["paper_id"]: r["year"] for r in papers if r["year"] is not None}
    by_year = defaultdict(list)
    for paper, authors in authors_of(links).items():
        if paper in year_of:
            by_year[year_of[paper]].append(authors)
    label, pairs, out = {}, set(), []
    members = {}
    for year in sorted(by_year):
        before = len(label)
        for authors in by_year[year]:
            for a in authors:
                if a not in label:
                    label[a], members[a] = a, {a}
            pairs |= {tuple(sorted(p)) for p in combinations(authors, 2)}
            for a in authors:
                one, other = label[a], label[min(authors)]
                if one != other:
                    for m in members[one]:
                        label[m] = other
                    members[other] |= members.pop(one)
        out.append((year, len(label), len(label) - before, len(pairs), max(map(len, members.values()))))
    return out


def test_components_of_years_are_searched_by_plain_numbers(spark, monkeypatch):
    kinds, search = set(), growth.connected_components
    monkeypatch.setattr(growth, "connected_components", lambda edges: kinds.update(t for _, t in edges.dtypes) or search(edges))
    far = 2 ** 63 - 1
    edges = spark.createDataFrame([(far, -far, 2001), (5, 6, 2003), (-far, 5, 2004), (7, 7, 2002)], "u long, v long, year int")
    assert sorted(map(tuple, growth.largest_components(edges).collect())) == [(2001, 2), (2003, 2), (2004, 4)]
    assert kinds == {"bigint"}


def test_growth(spark, root):
    got = [tuple(r) for r in jobs.collaboration_growth(spark, root).orderBy("year").collect()]
    assert got == plain_growth(rows(spark, root, "paper_author_affiliations"), rows(spark, root, "papers"))


def test_growth_of_small_graphs(spark):
    def grown(links):
        paa = spark.createDataFrame([(p, a) for p, a, _ in links], "paper_id long, author_id long")
        papers = spark.createDataFrame([(p, y) for p, _, y in links], "paper_id long, year int").distinct()
        return [tuple(r) for r in growth.collaboration_growth(paa, papers).orderBy("year").collect()]

    assert grown([]) == []
    assert grown([(1, 5, 2000), (2, 6, None)]) == [(2000, 1, 1, 0, 1)]
    # Two groups that a later year joins, and a year without any new pair.
    links = [(1, 1, 1990), (1, 2, 1990), (2, 3, 1991), (2, 4, 1991), (3, 2, 1995), (3, 3, 1995), (4, 1, 1996), (5, 9, 1997)]
    assert grown(links) == [(1990, 2, 2, 1, 2), (1991, 4, 2, 2, 2), (1995, 4, 0, 3, 4), (1996, 4, 0, 3, 4), (1997, 5, 1, 3, 4)]


def test_distances(spark, root):
    papers = authors_of(rows(spark, root, "paper_author_affiliations"))
    near = defaultdict(set)
    for authors in papers.values():
        for a in authors:
            near[a] |= authors
    start = min(near, key=lambda a: (-len(near[a]), a))
    steps, level, now = {start: 0}, 0, {start}
    while now:
        level += 1
        now = {b for a in now for b in near[a]} - set(steps)
        steps |= dict.fromkeys(now, level)
    assert dict(map(tuple, jobs.collaboration_distance(spark, root).collect())) == {a: steps.get(a) for a in near}


def test_distances_on_a_long_chain(spark):
    chain = spark.createDataFrame([(p, a) for p in range(40) for a in (p, p + 1)] + [(99, 99)], "paper_id long, author_id long")
    assert dict(map(tuple, growth.collaboration_distance(chain, 0).collect())) == {**{a: a for a in range(41)}, 99: None}
    assert {r["distance"] for r in growth.collaboration_distance(chain, 12345).collect()} == {None}


def test_inferred_parents(spark, root):
    t = Snapshot(spark, root)
    level = {r["field_of_study_id"]: r["level"] for r in t.fields_of_study.collect()}
    shared = defaultdict(set)
    for r in t.paper_fields_of_study.collect():
        if r["field_of_study_id"] in level:
            shared[r["paper_id"]].add(r["field_of_study_id"])
    able = {a for ids in shared.values() for a in ids if any(level[b] < level[a] for b in ids)}
    parents = fields.infer_parents(t.paper_fields_of_study, t.fields_of_study)
    got = dict(map(tuple, parents.collect()))
    assert set(got) == able and all(level[p] < level[f] for f, p in got.items())
    quality = fields.known_edge_share(parents, t.field_of_study_children).first()
    assert quality["proposals"] == len(got) and quality["share"] >= 0.8


def test_replaced_ids_leave_no_repeated_links(spark):
    works = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "paper_id long, work_id long")
    links = spark.createDataFrame([(2, 3), (1, 3), (3, None), (9, 2), (9, 1)], "paper_id long, paper_reference_id long")
    got = entities.with_work_ids(links, works, "paper_id", "paper_reference_id").collect()
    assert sorted(map(tuple, got), key=repr) == [(1, 3), (3, None), (9, 1)]
