"""Fields of study: lookup by name, trends, hierarchy, co-occurrence, rankings."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scigraph.operators.citations import top_fields_of_papers
from scigraph.operators.pairs import member_pairs
from scigraph.session import cut_lineage, scalar


def default_field_name(fields: DataFrame) -> str | None:
    """normalized_name of the level-0 field with the smallest id."""
    return scalar(fields.where(F.col("level") == 0)
                  .orderBy("field_of_study_id").select("normalized_name").limit(1))


def field_by_name(fields: DataFrame, name: str) -> DataFrame:
    """Every field whose normalized_name equals ``name`` exactly (case-sensitive)."""
    return fields.where(F.col("normalized_name") == F.lit(name))


def papers_in_field(papers: DataFrame, pfos: DataFrame, fields: DataFrame, name: str) -> DataFrame:
    """(paper_id, paper_title, year) of papers linked directly to a field named ``name``.

    The named field set is tiny, so it filters the link table through a
    broadcast semi-join before the papers are touched.
    """
    ids = field_by_name(fields, name).select("field_of_study_id")
    linked = pfos.select("paper_id", "field_of_study_id").join(F.broadcast(ids), "field_of_study_id",
                                                               "left_semi")
    return (papers.select("paper_id", "paper_title", "year")
            .join(linked.select("paper_id"), "paper_id", "left_semi"))


def field_papers_per_year(papers: DataFrame, pfos: DataFrame, fields: DataFrame, name: str) -> DataFrame:
    """(year, papers) for the named field; NULL year is its own row."""
    return (papers_in_field(papers, pfos, fields, name)
            .groupBy("year").agg(F.count(F.lit(1)).alias("papers")))


def papers_per_year(papers: DataFrame) -> DataFrame:
    """(year, papers) over all papers; NULL year is its own row."""
    return papers.groupBy("year").agg(F.count(F.lit(1)).alias("papers"))


def field_trend(papers: DataFrame, pfos: DataFrame, fields: DataFrame, name: str,
                first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """(year, all_papers, field_papers): the named field's yearly output beside the total.

    One aggregate over papers, flagged by a left join to the field's paper ids.
    With bounds, only years inside them (inclusive) remain and the bounds reach
    the Parquet scan as pushed filters.
    """
    scoped = papers.select("paper_id", "year")
    if first_year is not None:
        scoped = scoped.where(F.col("year") >= first_year)
    if last_year is not None:
        scoped = scoped.where(F.col("year") <= last_year)
    members = (papers_in_field(papers, pfos, fields, name)
               .select("paper_id", F.lit(1).alias("_in")))
    return (scoped.join(members, "paper_id", "left")
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("all_papers"),
                 F.count("_in").alias("field_papers")))


def top_field_trends(papers: DataFrame, pfos: DataFrame, fields: DataFrame) -> DataFrame:
    """(field_of_study_id, year, field_papers, all_papers) for every top field and year.

    Every (top field, year with papers) combination is a row, zeros included.
    The top-level field list comes from the small reference table and is
    spread over the yearly totals as a literal array.
    """
    top_ids = [r[0] for r in fields.where(F.col("level") == 0)
               .select("field_of_study_id").distinct().collect()]
    yearly = papers_per_year(papers).withColumnRenamed("papers", "all_papers")
    grid = yearly.select("year", "all_papers",
                         F.explode(F.array(*[F.lit(i).cast("bigint") for i in top_ids])
                                   if top_ids else F.array().cast("array<bigint>"))
                         .alias("field_of_study_id"))
    per_field = (top_fields_of_papers(pfos, fields)
                 .join(papers.select("paper_id", "year"), "paper_id")
                 .groupBy("field_of_study_id", "year").agg(F.count(F.lit(1)).alias("field_papers")))
    cond = ((grid["field_of_study_id"] == per_field["field_of_study_id"])
            & grid["year"].eqNullSafe(per_field["year"]))
    return (grid.join(per_field, cond, "left")
            .select(grid["field_of_study_id"], grid["year"],
                    F.coalesce(per_field["field_papers"], F.lit(0)).cast("bigint").alias("field_papers"),
                    grid["all_papers"]))


def concept_names(ids: DataFrame, fields: DataFrame) -> DataFrame:
    """(field_of_study_id, display_name) for each id in a bag of ids; unknown ids vanish."""
    return ids.select("field_of_study_id").join(
        fields.select("field_of_study_id", "display_name"), "field_of_study_id")


def field_cooccurrence(pfos: DataFrame) -> DataFrame:
    """(field1, field2, papers): papers linked to both fields, field1 < field2."""
    links = pfos.select("paper_id", "field_of_study_id").distinct()
    return (member_pairs(links, "paper_id", "field_of_study_id", relation="<",
                         left="field1", right="field2")
            .groupBy("field1", "field2").agg(F.count(F.lit(1)).alias("papers")))


def field_descendants(children: DataFrame) -> DataFrame:
    """(ancestor_id, descendant_id, distance): transitive closure with shortest distance.

    Breadth-first: each round extends the pairs found in the previous round by
    one edge and keeps only pairs not seen before, so a pair's first distance
    is its shortest.  Rounds end when no new pair is found, whatever the depth.
    """
    edges = (children.where(F.col("field_of_study_id") != F.col("child_field_of_study_id"))
             .select(F.col("field_of_study_id").alias("parent"),
                     F.col("child_field_of_study_id").alias("child")).distinct())
    edges = cut_lineage(edges)
    reach = edges.select(F.col("parent").alias("ancestor_id"), F.col("child").alias("descendant_id"),
                         F.lit(1).alias("distance"))
    reach = cut_lineage(reach)
    frontier = reach
    for depth in count(2):
        step = (frontier.join(edges, frontier["descendant_id"] == edges["parent"])
                .select("ancestor_id", F.col("child").alias("descendant_id"))
                .where(F.col("ancestor_id") != F.col("descendant_id"))
                .distinct()
                .join(reach.select("ancestor_id", "descendant_id"), ["ancestor_id", "descendant_id"],
                      "left_anti")
                .withColumn("distance", F.lit(depth)))
        frontier = cut_lineage(step)
        if frontier.isEmpty():
            break
        reach = cut_lineage(reach.unionByName(frontier))
    return reach


def field_rollup_counts(fields: DataFrame, children: DataFrame, pfos: DataFrame,
                        papers: DataFrame) -> DataFrame:
    """(field_of_study_id, direct_papers, total_papers) counting descendant links too."""
    links = (pfos.select("paper_id", "field_of_study_id")
             .join(papers.select("paper_id"), "paper_id", "left_semi").distinct())
    closure = field_descendants(children).select(
        F.col("ancestor_id").alias("field_of_study_id"), F.col("descendant_id").alias("_d"))
    via_descendants = (links.withColumnRenamed("field_of_study_id", "_d").join(closure, "_d")
                       .select("paper_id", "field_of_study_id"))
    direct = links.groupBy("field_of_study_id").agg(F.count(F.lit(1)).alias("direct_papers"))
    total = (links.unionByName(via_descendants).distinct()
             .groupBy("field_of_study_id").agg(F.count(F.lit(1)).alias("total_papers")))
    return (fields.select("field_of_study_id")
            .join(direct, "field_of_study_id", "left").join(total, "field_of_study_id", "left")
            .select("field_of_study_id",
                    F.coalesce("direct_papers", F.lit(0)).cast("bigint").alias("direct_papers"),
                    F.coalesce("total_papers", F.lit(0)).cast("bigint").alias("total_papers")))


def field_top_authors(fields: DataFrame, pfos: DataFrame, paa: DataFrame, papers: DataFrame,
                      k: int = 20) -> DataFrame:
    """(field_of_study_id, author_id, papers, rank): most productive authors of each top field."""
    tops = top_fields_of_papers(pfos, fields).join(papers.select("paper_id"), "paper_id", "left_semi")
    members = paa.select("paper_id", "author_id").distinct()
    counts = (tops.join(members, "paper_id")
              .groupBy("field_of_study_id", "author_id").agg(F.count(F.lit(1)).alias("papers")))
    w = Window.partitionBy("field_of_study_id").orderBy(F.desc("papers"), F.asc("author_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("field_of_study_id", "author_id", "papers", F.col("rank").cast("int")))


def approx_field_authors(pfos: DataFrame, paa: DataFrame, rsd: float = 0.005) -> DataFrame:
    """(field_of_study_id, approx_authors): HyperLogLog count of distinct authors per field."""
    links = pfos.select("paper_id", "field_of_study_id").distinct()
    members = paa.select("paper_id", "author_id")
    return (links.join(members, "paper_id")
            .groupBy("field_of_study_id")
            .agg(F.approx_count_distinct("author_id", rsd).cast("double").alias("approx_authors")))


def concept_names_for(spark, ids: list[int], fields: DataFrame) -> DataFrame:
    """(field_of_study_id, display_name) for a Python list of ids, repeats kept.

    The list becomes a small DataFrame that is broadcast into the join; its
    size is the caller's list.
    """
    listed = spark.createDataFrame([(int(i),) for i in ids], "field_of_study_id bigint")
    return F.broadcast(listed).join(fields.select("field_of_study_id", "display_name"), "field_of_study_id")


def infer_parents(pfos: DataFrame, fields: DataFrame) -> DataFrame:
    """(field_of_study_id, parent_id): for each field the broader one it is most associated with.

    Broader fields are those of a smaller level that share papers with it.  The association is the cosine
    n / sqrt(a * b) of common papers n and each field's papers a and b, so that a field common to most
    papers isn't everybody's parent.  Ties go to the nearer level, then to the smaller id.  As levels fall
    towards the parent, no field is its own ancestor.
    """
    levels = fields.select("field_of_study_id", "level")
    links = (pfos.select("paper_id", "field_of_study_id").distinct().join(levels.select("field_of_study_id"), "field_of_study_id", "left_semi"))
    sizes = links.groupBy("field_of_study_id").agg(F.count("*").alias("papers")).join(levels, "field_of_study_id")
    common = (member_pairs(links, "paper_id", "field_of_study_id").groupBy("left", "right").agg(F.count("*").alias("common")))
    sides = [sizes.select(F.col("field_of_study_id").alias(side), F.struct(F.col("field_of_study_id").alias("id"), "level", "papers").alias(f"{side}_field"))
             for side in ("left", "right")]
    pairs = common.join(sides[0], "left").join(sides[1], "right").where("left_field.level <> right_field.level")
    low_first = F.col("left_field.level") < F.col("right_field.level")
    ranked = pairs.select(F.when(low_first, F.col("right_field.id")).otherwise(F.col("left_field.id")).alias("field_of_study_id"),
                          F.when(low_first, F.col("left_field")).otherwise(F.col("right_field")).alias("parent"),
                          (F.col("common") / F.sqrt(F.col("left_field.papers") * F.col("right_field.papers"))).alias("score"))
    best = ranked.groupBy("field_of_study_id").agg(F.max(F.struct("score", "parent.level", (-F.col("parent.id")).alias("id"))).alias("best"))
    return best.select("field_of_study_id", (-F.col("best.id")).alias("parent_id"))


def known_edge_share(parents: DataFrame, children: DataFrame) -> DataFrame:
    """(proposals, known_edges, share): how many inferred parents are edges of a known hierarchy."""
    known = children.select(F.col("child_field_of_study_id").alias("field_of_study_id"), F.col("field_of_study_id").alias("parent_id"),
                            F.lit(1).alias("known")).distinct()
    return (parents.join(known, ["field_of_study_id", "parent_id"], "left")
            .agg(F.count("*").alias("proposals"), F.count("known").alias("known_edges"))
            .withColumn("share", F.try_divide("known_edges", "proposals")))
