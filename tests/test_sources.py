"""Readers: strict vector payloads, abstracts, dump tables and CSV round trips."""

import os
import tempfile

from scigraph.sources import csv_io, tables


def test_dirty_tsv(spark):
    folder = tempfile.mkdtemp()
    os.makedirs(os.path.join(folder, "mag"))
    with open(os.path.join(folder, "mag", "ConferenceSeries.txt"), "w") as f:
        f.write('1\t"Quoted\tQ\tQuoted\t5\t6\t2019-06-07\n')
        f.write("x\tok\tn\tN\t1\t2\tbad\n")
    got = tables.read_dump_table(spark, folder, "ConferenceSeries").collect()
    assert got[0].ConferenceSeriesId == 1 and got[0].Rank is None and got[0].NormalizedName == "Q"
    assert got[1].ConferenceSeriesId is None and got[1].CreatedDate is None


def test_graph_table_round_trip(spark, tiny):
    papers = tables.read_table(spark, tiny, "papers")
    folder = tempfile.mkdtemp()
    papers.write.mode("overwrite").parquet(folder + "/p")
    back = spark.read.schema(papers.schema).parquet(folder + "/p")
    assert back.exceptAll(papers).count() == 0 and papers.exceptAll(back).count() == 0
    try:
        tables.read_table(spark, tiny, "nope")
        raise AssertionError("unknown table accepted")
    except KeyError:
        pass


def test_csv_round_trip(spark, tiny):
    pfos = tables.read_table(spark, tiny, "paper_fields_of_study")
    folder = tempfile.mkdtemp() + "/csv"
    csv_io.write_csv(pfos, folder)
    back = csv_io.scan_csv(spark, folder)
    assert dict(back.dtypes) == {"paper_id": "bigint", "field_of_study_id": "int", "score": "double"}
    key = lambda r: (r[0], r[1], -1.0 if r[2] is None else r[2])
    a = sorted((tuple(r) for r in pfos.collect()), key=key)
    b = sorted((tuple(r) for r in back.collect()), key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and ((x[2] is None and y[2] is None) or abs(x[2] - y[2]) < 1e-6)
    csv_io.write_csv(pfos, folder, single_file=True)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1
