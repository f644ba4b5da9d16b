"""The co-authorship graph through time: its size and distances inside it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scigraph.operators.collaboration import authorships
from scigraph.operators.components import connected_components
from scigraph.operators.pairs import member_pairs
from scigraph.session import cut_lineage

MOST_YEARS = 1 << 12     # more than there are different years


def largest_components(edges: DataFrame) -> DataFrame:
    """(year, size) of the largest component formed by edges of that year and all years before.

    ``edges`` has (u, v, year): from that year on, u and v are linked.  Only years in which something grows
    together appear.  The span of years is halved again and again.  The first half of a span keeps its
    edges; for the second half everything that grew together in the first half becomes one node with the
    size of all.  All spans of a level are solved at once, so y years take log2(y) searches for
    components, and an edge inside a component drops out.
    """
    years = sorted(r[0] for r in edges.select("year").distinct().collect())
    listed = F.array(*[F.lit(y) for y in years]).cast("array<int>")
    rows = _numbered(edges.where("u <> v").select((F.array_position(listed, F.col("year")) - 1).alias("at"), "u", "v"))
    span = 1 << max(len(years) - 1, 0).bit_length()
    sizes = _ends(rows, span).withColumn("size", F.lit(1).cast("long"))
    while span > 1:
        half = span // 2
        second = F.expr(f"at div {half} % 2 = 1")
        joined = _components(rows.where(~second), span)
        moved = rows.where(second).withColumn("span", F.expr(f"at div {span}"))
        for end in ("u", "v"):
            moved = (moved.join(joined.withColumnRenamed("node", end), ["span", end], "left")
                     .withColumn(end, F.coalesce("component", end)).drop("component"))
        rows = cut_lineage(rows.where(~second).unionByName(moved.where("u <> v").select("at", "u", "v").distinct()))
        later = (sizes.join(joined, ["span", "node"], "left").withColumn("node", F.coalesce("component", "node"))
                 .groupBy("span", "node").agg(F.sum("size").alias("size")))
        both = (sizes.select(F.expr("2 * span").alias("span"), "node", "size")
                .unionByName(later.select(F.expr("2 * span + 1").alias("span"), "node", "size")))
        # A size is needed only where the node still has edges.
        sizes = cut_lineage(both.join(_ends(rows, half), ["span", "node"], "left_semi"))
        span = half
    merged = (sizes.join(_components(rows, 1), ["span", "node"]).groupBy("span", "component").agg(F.sum("size").alias("size"))
              .groupBy("span").agg(F.max("size").alias("size")))
    return merged.select(F.get(listed, F.col("span").cast("int")).alias("year"), "size")


def _ends(rows: DataFrame, span: int) -> DataFrame:
    """Distinct (span, node) of all edges."""
    return (rows.select(F.expr(f"cast(at div {span} as bigint)").alias("span"), F.explode(F.array("u", "v")).alias("node")).distinct())


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with numbers in place of the ids u and v, small enough to share a bigint with a span."""
    numbers = cut_lineage(rows.select(F.explode(F.array("u", "v")).alias("node")).distinct()
                          .withColumn("number", F.monotonically_increasing_id()))
    for end in ("u", "v"):
        rows = rows.join(numbers.withColumnRenamed("node", end), end).withColumn(end, F.col("number")).drop("number")
    return cut_lineage(rows.select("at", "u", "v"))


def _components(rows: DataFrame, span: int) -> DataFrame:
    """(span, node, component) of the edges inside every span of years.

    Node and span are one bigint here, which is aggregated and joined far faster than a struct.
    """
    key = lambda end: F.expr(f"{end} * {MOST_YEARS} + at div {span}")
    found = connected_components(rows.select(key("u").alias("a"), key("v").alias("b")))
    return cut_lineage(found.selectExpr(f"node % {MOST_YEARS} AS span", f"node div {MOST_YEARS} AS node", f"component div {MOST_YEARS} AS component"))


def collaboration_growth(paa: DataFrame, papers: DataFrame) -> DataFrame:
    """(year, authors, new_authors, coauthor_pairs, largest_component) at the end of every year with a paper.

    Authorships of papers without a row or year don't count.  A pair counts from its first common paper on.
    """
    dated = cut_lineage(authorships(paa).join(papers.where("year IS NOT NULL").select("paper_id", "year"), "paper_id"))
    new_authors = dated.groupBy("author_id").agg(F.min("year").alias("year")).groupBy("year").agg(F.count("*").alias("new_authors"))
    pairs = member_pairs(dated.withColumn("paper", F.struct("paper_id", "year")), "paper", "author_id", keep_group=True)
    new_pairs = (pairs.groupBy("left", "right").agg(F.min("paper.year").alias("year"))
                 .groupBy("year").agg(F.count("*").alias("new_pairs")))
    # A star from each paper's smallest author links the same authors as all pairs do.
    centre = dated.groupBy("paper_id").agg(F.min("author_id").alias("v"))
    stars = (dated.join(centre, "paper_id").where("author_id <> v")
             .groupBy(F.col("author_id").alias("u"), "v").agg(F.min("year").alias("year")))
    years = dated.select("year").distinct()
    # One row per year is left here.
    so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("long")
    return (years.join(new_authors, "year", "left").join(new_pairs, "year", "left").join(largest_components(stars), "year", "left")
            .select("year", F.sum(F.coalesce("new_authors", zero)).over(so_far).alias("authors"),
                    F.coalesce("new_authors", zero).alias("new_authors"),
                    F.sum(F.coalesce("new_pairs", zero)).over(so_far).alias("coauthor_pairs"),
                    F.max(F.coalesce("size", F.lit(1).cast("long"))).over(so_far).alias("largest_component")))


def collaboration_distance(paa: DataFrame, start: int) -> DataFrame:
    """(author_id, distance): co-authorship steps from author ``start``; NULL where no path exists.

    Breadth-first over authors and their papers, so a paper with n authors costs n rows, not n * n.
    Co-authors of one step are at most one step nearer or farther, so a round needs only the two before it.
    """
    members = cut_lineage(authorships(paa))
    before = members.where(F.lit(False)).select("author_id")
    now = cut_lineage(members.where(F.col("author_id") == start).select("author_id").distinct())
    reached, distance = [], 0
    while not now.isEmpty():
        reached.append(now.withColumn("distance", F.lit(distance)))
        if len(reached) == 32:
            reached = [cut_lineage(reduce(DataFrame.unionByName, reached))]
        papers = members.join(now, "author_id", "left_semi").select("paper_id").distinct()
        near = members.join(papers, "paper_id", "left_semi").select("author_id").distinct()
        after = cut_lineage(near.join(now, "author_id", "left_anti").join(before, "author_id", "left_anti"))
        before, now, distance = now, after, distance + 1
    authors = members.select("author_id").distinct()
    if not reached:
        return authors.withColumn("distance", F.lit(None).cast("int"))
    return authors.join(reduce(DataFrame.unionByName, reached), "author_id", "left")
