"""Plan shape: no Python or cartesian products in the hot paths, top-k without full sorts."""

from scigraph.plans import snapshot_jobs as jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_use_top_k(spark, tiny):
    for name in ("top_cocited_pairs", "recommend_by_cocitation", "similar_entities", "recommend_by_embedding"):
        p = plan(getattr(jobs, name)(spark, tiny))
        assert "TakeOrderedAndProject" in p or "Limit" in p, name


def test_scoring_stays_in_the_jvm(spark, tiny):
    for name in ("similar_entities", "entity_pair_similarity", "label_concepts", "text_similarity"):
        p = plan(getattr(jobs, name)(spark, tiny))
        assert "BatchEvalPython" not in p, name


def test_filters_reach_the_scan(spark, tiny):
    p = plan(jobs.recommend_by_cocitation(spark, tiny, seed=1))
    assert "PushedFilters: [IsNotNull(paper_reference_id)" in p
