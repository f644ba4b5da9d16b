"""Batch rankings over a table of seeds equal the single-seed rankings."""

from pyspark.sql import functions as F

from scigraph.operators import fields, recommend
from scigraph.sources import tables


def test_cocitation_batch_equals_single(spark, tiny):
    refs = tables.read_table(spark, tiny, "paper_references")
    papers = tables.read_table(spark, tiny, "papers")
    ids = [r[0] for r in refs.where(F.col("paper_reference_id").isNotNull()).groupBy("paper_reference_id")
           .count().orderBy(F.desc("count"), "paper_reference_id").limit(4).collect()]
    seeds = spark.createDataFrame([(i,) for i in ids], "seed_id bigint")
    batch = recommend.recommend_by_cocitation_batch(refs, papers, seeds, k=8).collect()
    for i in ids:
        single = [(r.paper_id, r.score) for r in recommend.recommend_by_cocitation(refs, papers, i, k=8).collect()]
        mine = sorted((r.rank, r.paper_id, r.score) for r in batch if r.seed_id == i)
        assert [(p, s) for _, p, s in mine] == single


def test_concept_names_for_a_list(spark, tiny):
    fos = tables.read_table(spark, tiny, "fields_of_study")
    first = fos.orderBy("field_of_study_id").first()
    got = fields.concept_names_for(spark, [first.field_of_study_id, first.field_of_study_id, -1], fos).collect()
    assert [(r.field_of_study_id, r.display_name) for r in got] == [(first.field_of_study_id, first.display_name)] * 2
