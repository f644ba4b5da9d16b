"""Citation network: counts, co-citation, coupling, ages, PageRank, authors.

A citation is a distinct pair (citing paper_id, cited paper_reference_id) with
a non-NULL cited id different from the citing id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scigraph.operators.pairs import member_pairs
from scigraph.session import cut_lineage, materialize, scalar

ROWS_PER_TASK = 1_000_000


def citations(refs: DataFrame) -> DataFrame:
    """Distinct (paper_id, paper_reference_id) citations, self-citations and NULLs removed."""
    return (refs.where(F.col("paper_reference_id").isNotNull()
                       & (F.col("paper_reference_id") != F.col("paper_id")))
            .select("paper_id", "paper_reference_id").distinct())


def reference_sets(refs: DataFrame) -> DataFrame:
    """Distinct (paper_id, paper_reference_id) with a non-NULL cited id (self-citations kept)."""
    return (refs.where(F.col("paper_reference_id").isNotNull())
            .select("paper_id", "paper_reference_id").distinct())


def cited_counts(refs: DataFrame) -> DataFrame:
    """(paper_id, citations) for every cited id with at least one citation."""
    return (citations(refs).groupBy(F.col("paper_reference_id").alias("paper_id"))
            .agg(F.count(F.lit(1)).alias("citations")))


def citation_counts(refs: DataFrame, papers: DataFrame) -> DataFrame:
    """(paper_id, citations) for every papers row; 0 when never cited."""
    return (papers.select("paper_id").join(cited_counts(refs), "paper_id", "left")
            .select("paper_id", F.coalesce("citations", F.lit(0)).cast("bigint").alias("citations")))


def cocitation_counts(refs: DataFrame) -> DataFrame:
    """(reference_id, co_reference_id, score): distinct citing papers citing both, smaller id first."""
    return (member_pairs(reference_sets(refs), "paper_id", "paper_reference_id", relation="<",
                         left="reference_id", right="co_reference_id")
            .groupBy("reference_id", "co_reference_id").agg(F.count(F.lit(1)).alias("score")))


def top_cocited_pairs(refs: DataFrame, n: int = 50) -> DataFrame:
    """The n most co-cited pairs, ties by ids, with rank 1..n."""
    top = cocitation_counts(refs).orderBy(F.desc("score"), "reference_id", "co_reference_id").limit(n)
    w = Window.orderBy(F.desc("score"), "reference_id", "co_reference_id")
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def bibliographic_coupling(refs: DataFrame, k: int = 20, min_shared: int = 2, hot_citers: int = 1024,
                           max_hot_refs: int = 10) -> DataFrame:
    """(paper_id, coupled_id, shared, rank): citing papers sharing the most references.

    Pairing the citers of every reference is quadratic in a landmark paper's
    citers, so references with more than ``hot_citers`` citers are "hot" and
    never paired through.  The exact top k per paper is assembled from three
    candidate sets, each scored exactly as cold shared references (counted by
    pairing through cold references) plus the overlap of the two papers' hot
    sets:

    * pairs sharing a cold reference;
    * for papers citing at most ``max_hot_refs`` hot references, papers that
      share a subset I of at least two of them: per subset only the k + 1
      smallest ids are kept, which is enough because every smaller paper
      containing I scores at least as high and ranks first on ties;
    * for papers citing more hot references, every paper sharing one with
      them, found by joining their hot references to the citers (linear in
      those citers).
    """
    sets = reference_sets(refs).select(F.col("paper_id").alias("p"), F.col("paper_reference_id").alias("r"))
    citers = sets.groupBy("r").agg(F.count(F.lit(1)).alias("_c"))
    hot = citers.where(F.col("_c") > hot_citers).select("r")
    cold_sets = sets.join(hot, "r", "left_anti")
    hot_sets = sets.join(hot, "r", "left_semi")

    cold = (member_pairs(cold_sets, "r", "p", relation="<", left="a", right="b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("cold")))
    hot_of = hot_sets.groupBy("p").agg(F.array_sort(F.collect_set("r")).alias("hs"))
    small = hot_of.where((F.size("hs") >= 2) & (F.size("hs") <= max_hot_refs))
    big = hot_of.where(F.size("hs") > max_hot_refs).select("p")

    # Every subset of at least two hot references of a small paper, via bit masks.
    masks = (small.select("p", "hs", F.explode(F.expr("sequence(3, shiftleft(1, size(hs)) - 1)")).alias("m"))
             .where(F.bit_count("m") >= 2))
    subsets = masks.select("p", F.expr("filter(hs, (x, i) -> ((m >> i) & 1) = 1)").alias("sub"))
    w = Window.partitionBy("sub").orderBy("p")
    smallest = (subsets.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k + 1)
                .select("sub", F.col("p").alias("q")))
    by_subset = (subsets.join(smallest, "sub").where(F.col("p") != F.col("q")).select("p", "q"))
    by_big = (big.join(hot_sets, "p").join(hot_sets.select("r", F.col("p").alias("q")), "r")
              .where(F.col("p") != F.col("q")).select("p", "q"))

    directed = (cold.select(F.col("a").alias("p"), F.col("b").alias("q"))
                .unionByName(cold.select(F.col("b").alias("p"), F.col("a").alias("q")))
                .unionByName(by_subset)
                .unionByName(by_big).unionByName(by_big.select(F.col("q").alias("p"), F.col("p").alias("q")))
                .distinct())
    lo, hi = F.least("p", "q"), F.greatest("p", "q")
    scored = (directed.withColumn("a", lo).withColumn("b", hi)
              .join(cold, ["a", "b"], "left")
              .join(hot_of.select("p", F.col("hs").alias("hp")), "p", "left")
              .join(hot_of.select(F.col("p").alias("q"), F.col("hs").alias("hq")), "q", "left")
              .select(F.col("p").alias("paper_id"), F.col("q").alias("coupled_id"),
                      (F.coalesce("cold", F.lit(0))
                       + F.size(F.array_intersect(F.coalesce("hp", F.array().cast("array<bigint>")),
                                                  F.coalesce("hq", F.array().cast("array<bigint>")))))
                      .cast("bigint").alias("shared"))
              .where(F.col("shared") >= min_shared))
    wr = Window.partitionBy("paper_id").orderBy(F.desc("shared"), F.asc("coupled_id"))
    return (scored.withColumn("rank", F.row_number().over(wr)).where(F.col("rank") <= k)
            .select("paper_id", "coupled_id", "shared", F.col("rank").cast("int")))


def citation_age_distribution(refs: DataFrame, papers: DataFrame) -> DataFrame:
    """(age, citations): citing year minus cited year over citations between dated papers."""
    dated = papers.where(F.col("year").isNotNull()).select("paper_id", "year")
    return (citations(refs)
            .join(dated.withColumnRenamed("year", "citing_year"), "paper_id")
            .join(dated.select(F.col("paper_id").alias("paper_reference_id"),
                               F.col("year").alias("cited_year")), "paper_reference_id")
            .groupBy((F.col("citing_year") - F.col("cited_year")).cast("int").alias("age"))
            .agg(F.count(F.lit(1)).alias("citations")))


def author_self_citations(refs: DataFrame, paa: DataFrame) -> DataFrame:
    """(author_id, self_citations): citations whose two papers both list the author."""
    members = paa.select("paper_id", "author_id").distinct()
    return (citations(refs).join(members, "paper_id")
            .join(members.select(F.col("paper_id").alias("paper_reference_id"), "author_id"),
                  ["paper_reference_id", "author_id"])
            .groupBy("author_id").agg(F.count(F.lit(1)).alias("self_citations")))


def author_h_index(refs: DataFrame, paa: DataFrame) -> DataFrame:
    """(author_id, total_citations, h_index) over each author's distinct papers.

    Papers are first compacted to (author, citation value, papers) so that a
    prolific author contributes one row per distinct citation value, not one
    per paper.  With P(c) the author's papers cited at least c times, the
    h-index is the largest min(c, P(c)) over the citation values present.
    """
    members = paa.select("paper_id", "author_id").distinct()
    per_paper = (members.join(cited_counts(refs), "paper_id", "left")
                 .select("author_id", F.coalesce("citations", F.lit(0)).alias("c")))
    compact = per_paper.groupBy("author_id", "c").agg(F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy("author_id").orderBy(F.desc("c"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at_least = compact.withColumn("at_least", F.sum("n").over(w))
    return (at_least.groupBy("author_id")
            .agg(F.sum(F.col("c") * F.col("n")).cast("bigint").alias("total_citations"),
                 F.max(F.least(F.col("c"), F.col("at_least"))).cast("int").alias("h_index")))


def venue_citation_counts(refs: DataFrame, papers: DataFrame, journals: DataFrame) -> DataFrame:
    """(journal_id, display_name, papers, citations) for every journal."""
    in_journal = papers.where(F.col("journal_id").isNotNull()).select("paper_id", "journal_id")
    cited = cited_counts(refs)
    per_journal = (in_journal.join(cited, "paper_id", "left")
                   .groupBy("journal_id")
                   .agg(F.count(F.lit(1)).alias("papers"),
                        F.sum(F.coalesce("citations", F.lit(0))).cast("bigint").alias("citations")))
    return (journals.select("journal_id", "display_name").join(per_journal, "journal_id", "left")
            .select("journal_id", "display_name",
                    F.coalesce("papers", F.lit(0)).cast("bigint").alias("papers"),
                    F.coalesce("citations", F.lit(0)).cast("bigint").alias("citations")))


def top_fields_of_papers(pfos: DataFrame, fields: DataFrame) -> DataFrame:
    """Distinct (paper_id, field_of_study_id) links to level-0 fields."""
    top = fields.where(F.col("level") == 0).select("field_of_study_id")
    return pfos.select("paper_id", "field_of_study_id").join(top, "field_of_study_id").distinct()


def field_citation_flow(refs: DataFrame, papers: DataFrame, pfos: DataFrame,
                        fields: DataFrame) -> DataFrame:
    """(citing_field_id, cited_field_id, citations) between top-level fields."""
    known = papers.select("paper_id")
    tops = top_fields_of_papers(pfos, fields)
    cites = (citations(refs).join(known, "paper_id", "left_semi")
             .join(known.withColumnRenamed("paper_id", "paper_reference_id"), "paper_reference_id",
                   "left_semi"))
    return (cites.join(tops.withColumnRenamed("field_of_study_id", "citing_field_id"), "paper_id")
            .join(tops.select(F.col("paper_id").alias("paper_reference_id"),
                              F.col("field_of_study_id").alias("cited_field_id")),
                  "paper_reference_id")
            .groupBy("citing_field_id", "cited_field_id").agg(F.count(F.lit(1)).alias("citations")))


def approx_citation_quantiles(refs: DataFrame, papers: DataFrame, pfos: DataFrame,
                              fields: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(field_of_study_id, p50, p90) of citations per paper within each top-level field."""
    counts = citation_counts(refs, papers)
    tops = top_fields_of_papers(pfos, fields)
    q = F.percentile_approx("citations", [0.5, 0.9], accuracy)
    return (tops.join(counts, "paper_id")
            .groupBy("field_of_study_id").agg(q.alias("q"))
            .select("field_of_study_id", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def clean_references(refs: DataFrame, papers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split citation rows into (kept edges, dropped rows with a reason).

    Reasons, tested in order: ``null`` cited id, ``self`` citation, ``dangling``
    id without a papers row, and ``repeat`` for every copy of a kept pair beyond
    the first.  Kept rows plus dropped rows equal the input rows.

    Ids are looked up in hashed parts of the papers while citations stream past,
    so a paper with very many citations costs its task no memory.  The number of
    parts follows the number of rows, which bounds every part.
    """
    rows = refs.count() + papers.count()
    parts = max(int(refs.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK + 1)

    def known(id_col: str, flag: str) -> DataFrame:
        ids = papers.select(F.col("paper_id").alias(id_col)).repartition(parts, id_col).distinct()
        return ids.withColumn(flag, F.lit(True)).hint("shuffle_hash")

    apart = F.when(F.col("paper_reference_id").isNull(), F.lit("null")).when(F.col("paper_reference_id") == F.col("paper_id"), F.lit("self"))
    named = refs.select("paper_id", "paper_reference_id", apart.alias("reason"))
    # All copies of a pair are in the part of their citing paper, so counting them there needs no further shuffle.
    pairs = (named.where("reason IS NULL").repartition(parts, "paper_id")
             .groupBy("paper_id", "paper_reference_id").agg(F.count(F.lit(1)).alias("copies"))
             .join(known("paper_id", "_citing_known"), "paper_id", "left"))
    linked = F.col("_citing_known").isNotNull() & F.col("_cited_known").isNotNull()
    looked_up = cut_lineage(pairs.repartition(parts, "paper_reference_id")
                            .join(known("paper_reference_id", "_cited_known"), "paper_reference_id", "left")
                            .select("paper_id", "paper_reference_id", "copies", linked.alias("linked")))
    kept = looked_up.where("linked").select("paper_id", "paper_reference_id")
    surplus = (looked_up.where("NOT linked OR copies > 1")
               .select("paper_id", "paper_reference_id", F.when(F.col("linked"), F.lit("repeat")).otherwise(F.lit("dangling")).alias("reason"),
                       F.explode(F.sequence(F.when(F.col("linked"), 2).otherwise(1).cast("bigint"), F.col("copies"))).alias("_copy"))
               .drop("_copy"))
    return kept, named.where("reason IS NOT NULL").unionByName(surplus)


def paper_pagerank(refs: DataFrame, papers: DataFrame, damping: float = 0.85,
                   tolerance: float = 1e-6,
                   rounds_per_job: int = 4) -> DataFrame:
    """(paper_id, pagerank) over citations between papers; scores sum to 1.

    The teleport share and the score of papers without out-edges are both
    spread evenly, so PageRank is proportional to u = sum_k (d M)^k (1/N), with
    M the citation matrix normalised by out-degree.  Rounds add one more power
    of d M; on a citation graph, which is nearly acyclic, the terms vanish after
    the longest citation chain.  Scores are u divided by its total, so no round
    needs a global sum.  Rounds run ``rounds_per_job`` at a time as one job, and
    stop when no score moved by more than ``tolerance`` relative to itself
    over the last block of rounds; the remaining error is then below
    ``tolerance * d / (1 - d)`` relative.  Damping makes every later term smaller, so
    the rounds always end.  Edges are checkpointed once, partitioned
    by citing paper; each round is persisted and checkpointed periodically.
    """
    nodes = cut_lineage(papers.select("paper_id").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("pagerank", F.lit(0.0))
    known = nodes.select("paper_id")
    edges = (citations(refs).join(known, "paper_id", "left_semi")
             .join(known.withColumnRenamed("paper_id", "paper_reference_id"), "paper_reference_id",
                   "left_semi"))
    out = edges.groupBy("paper_id").agg(F.count(F.lit(1)).alias("out"))
    weighted = cut_lineage(edges.join(out, "paper_id")
                           .select(F.col("paper_id").alias("src"), F.col("paper_reference_id").alias("dst"),
                                   (F.lit(damping) / F.col("out")).alias("w")))
    base = 1.0 / n
    u = cut_lineage(nodes.withColumn("u", F.lit(base)))
    cached = None
    while True:
        state = u.select("paper_id", "u")
        for _ in range(rounds_per_job):
            # Each round reads the previous state once, so chained rounds grow
            # the plan linearly and run as one job.
            inflow = (weighted.join(state.withColumnRenamed("paper_id", "src"), "src")
                      .groupBy(F.col("dst").alias("paper_id"))
                      .agg(F.sum(F.col("w") * F.col("u")).alias("inflow")))
            state = (nodes.join(inflow, "paper_id", "left")
                     .select("paper_id", (F.lit(base) + F.coalesce("inflow", F.lit(0.0))).alias("u")))
        nxt = (state.join(u.select("paper_id", F.col("u").alias("old")), "paper_id")
               .select("paper_id", "u", (F.abs(F.col("u") - F.col("old")) / F.col("u")).alias("change")))
        u, fresh = materialize(nxt)
        change = scalar(u.agg(F.max("change")), 0.0)
        if cached is not None:
            cached.unpersist()
        cached = fresh
        if change <= tolerance:
            break
    total = scalar(u.agg(F.sum("u")), 1.0)
    return u.select("paper_id", (F.col("u") / F.lit(total)).alias("pagerank"))
