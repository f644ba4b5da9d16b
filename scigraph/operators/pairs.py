"""Pairs of members that share a group, with hot groups split across tasks.

Co-authorship, co-citation, field co-occurrence and bibliographic coupling all
pair up the members of a group (the authors of a paper, the references of a
citing paper).  A plain self-join on the group key sends each group to one
task, so one paper with thousands of authors, or a landmark paper cited by a
large share of the graph, stalls the job.

Here a first, cheap aggregate measures every group.  Groups above
``hot_rows`` members are salted: the left copy of each member goes to one of
``s`` sub-groups by a hash of the member, and the right copy is replicated to
all ``s``, so every pair is still produced exactly once but by ``s`` tasks.
The table of hot groups is bounded by ``rows / hot_rows``; adaptive execution
broadcasts it when it proves small at run time and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 2048
MAX_SALTS = 512


def member_pairs(members: DataFrame, group: str, member: str, *, relation: str = "<",
                 left: str = "left", right: str = "right", keep_group: bool = False,
                 hot_rows: int = HOT_ROWS, max_salts: int = MAX_SALTS) -> DataFrame:
    """Every (left, right) pair of members of one group with ``left <relation> right``.

    ``members`` holds (group, member) rows; it is not de-duplicated here, so
    repeated rows pair repeatedly (callers de-duplicate when they need sets).
    ``relation`` is one of ``<``, ``>`` or ``!=``.
    """
    base = members.select(F.col(group).alias("_g"), F.col(member).alias("_m"))
    sizes = base.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    hot = (sizes.where(F.col("_n") > hot_rows)
           .select("_g", F.least(F.ceil(F.col("_n") / hot_rows), F.lit(max_salts))
                   .cast("int").alias("_salts")))
    tagged = base.join(hot, "_g", "left").withColumn("_salts", F.coalesce("_salts", F.lit(1)))
    lhs = tagged.select("_g", F.col("_m").alias(left),
                        F.pmod(F.xxhash64("_m"), F.col("_salts")).cast("int").alias("_salt"))
    rhs = tagged.select("_g", F.col("_m").alias(right),
                        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"))
    if relation == "<":
        cond = F.col(left) < F.col(right)
    elif relation == ">":
        cond = F.col(left) > F.col(right)
    elif relation == "!=":
        cond = F.col(left) != F.col(right)
    else:
        raise ValueError(f"unsupported relation: {relation!r}")
    pairs = lhs.join(rhs, ["_g", "_salt"]).where(cond)
    cols = ([F.col("_g").alias(group)] if keep_group else []) + [left, right]
    return pairs.select(*cols)


def join_spread(rows: DataFrame, table: DataFrame, key: str | list[str], how: str = "inner", parts: int = 64) -> DataFrame:
    """``rows`` joined with the few rows that ``table`` has for their ``key``, hot keys split across tasks.

    Rows are dealt to ``parts`` sub-keys by a hash of their contents.  The table's rows are first copied to
    the sub-keys that occur, at most ``parts`` a key, so no task holds more than its share of a hot key.
    """
    keys = [key] if isinstance(key, str) else key
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    spread = dealt.select(*keys, "_part").distinct().join(table, keys)
    return dealt.join(spread, [*keys, "_part"], how).drop("_part")
