"""Whole releases: loading dumps, comparing two releases, cutting out a part."""

import os

import pytest

from compare import duckdb_rows, same_rows
from scigraph.plans import releases
from scigraph.plans import snapshot_jobs as jobs
from scigraph.sources import tables


def test_changes_between_two_releases(spark, tiny, odd, tmp_path):
    out = str(tmp_path / "changes")
    got = {r[0]: tuple(r)[1:] for r in releases.release_changes(spark, tiny, odd, out).collect()}
    assert set(got) == set(tables.SNAPSHOT_SCHEMAS)
    for name, (added, removed, kept) in got.items():
        rows = [f"SELECT DISTINCT * FROM read_parquet('{tables.table_path(root, name)}')" for root in (odd, tiny)]
        want = [duckdb_rows(odd, f"SELECT count(*) FROM ({a} {op} {b})")[1][0][0]
                for a, op, b in ((*rows[:1], "EXCEPT", rows[1]), (rows[1], "EXCEPT", rows[0]), (rows[0], "INTERSECT", rows[1]))]
        assert [added, removed, kept] == want, name
    stored = spark.read.parquet(f"{out}/papers")
    lost = stored.where("change = 'removed'").drop("change")
    assert lost.count() == lost.intersect(tables.read_table(spark, tiny, "papers")).count() == got["papers"][1]
    same = releases.release_changes(spark, odd, odd, out).collect()
    assert all(r["added_rows"] == r["removed_rows"] == 0 for r in same)


def test_subgraph_is_complete_and_stable(spark, odd, tmp_path):
    field = duckdb_rows(odd, "SELECT normalized_name FROM fields_of_study WHERE level = 0 ORDER BY field_of_study_id LIMIT 1")[1][0][0]
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    cut = releases.cut_conference_subgraph(spark, odd, field, first).collect()
    assert sorted(cut) == sorted(releases.cut_conference_subgraph(spark, first, field, second).collect())
    for name in tables.SNAPSHOT_SCHEMAS:
        a, b = (tables.read_table(spark, root, name) for root in (first, second))
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0, name
    assert a.count() and not tables.read_table(spark, first, "papers").join(
        tables.read_table(spark, odd, "papers"), "paper_id", "left_anti").count()
    assert {r["rows"] for r in releases.cut_conference_subgraph(spark, odd, "no such field", second).collect()} == {0}


@pytest.fixture
def dump(tmp_path):
    """A made-up dump: one row or two in some tables, others empty."""
    rows = {name: [] for name in tables.SNAPSHOT_SCHEMAS}
    width = len(tables.DUMP_CATALOG["Papers"][1].split(", "))
    paper = ["7", "12", "", "Journal", ' "quoted', "back\\slash\\t \\", "", "1999", "1999-01-02"]
    rows["papers"] = [paper + [""] * (width - len(paper)), ["x", "2"] + ["é  "] * (width - 2)]
    rows["paper_fields_of_study"] = [["7", "3", "0.1"], ["7", "3", "NaN"], ["7", "4", ""]]
    for name, lines in rows.items():
        path = tmp_path / tables.DUMP_CATALOG[tables.dump_name(name)][0]
        path.parent.mkdir(exist_ok=True)
        path.write_bytes("".join("\t".join(line) + "\n" for line in lines).encode())
    return str(tmp_path)


def test_a_dump_becomes_typed_tables(spark, dump, tmp_path):
    out = str(tmp_path / "tables")
    for _ in range(2):
        profile = {tuple(r)[:2]: tuple(r)[2:] for r in releases.load_dump(spark, dump, out).collect()}
    first, second = tables.read_table(spark, out, "papers").orderBy("rank_value", ascending=False).collect()
    assert (first["paper_id"], first["doi"], first["paper_title"], first["original_title"], str(first["pub_date"])) == (
        7, None, ' "quoted', "back\\slash\\t \\", "1999-01-02")
    assert second["paper_id"] is None and second["doi"] == "é  " and second["year"] is None
    assert profile["papers", "paper_id"] == (2, 1, 1) and profile["journals", "issn"] == (0, 0, 0)
    assert profile["paper_fields_of_study", "score"] == (3, 2, 2) and profile["paper_fields_of_study", "paper_id"] == (3, 3, 1)
    assert len(profile) == sum(len(tables.schema_of(name)) for name in tables.SNAPSHOT_SCHEMAS)


def test_every_snapshot_column_is_in_the_dump():
    for name in tables.SNAPSHOT_SCHEMAS:
        declared = [c.split()[0] for c in tables.DUMP_CATALOG[tables.dump_name(name)][1].split(", ")]
        assert set(tables.schema_of(name).names) <= {tables.snapshot_column(c) for c in declared}
