"""The tree of all conversation beginnings: which conversations share their first turns, and how far.

Every distinct sequence of first turns is a node; the root is the empty beginning.  Conversations are
dealt to shards of neighbouring ids.  A shard holds vertical bitmaps: for each (position, turn) the set
of its conversations that have this turn there.  A depth-first walk intersects the set of a node with
these bitmaps, which gives its children, their sizes and the conversations that end there.  Only one
row per shard and node leaves a shard, so a first turn that a third of all conversations share, or a
conversation that occurs a million times, costs one row per shard.  The shards' rows are then merged
node by node, as a stream.

Totals over a node's subtree need no walk through the levels.  The smallest conversation of a node
also is the smallest of every later node on its path, so each node is counted once, by that
conversation, which adds its total to the nodes before its own part of the path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scigraph.operators.pairs import join_spread
from scigraph.session import cut_lineage

SHARD = 1024          # ids in a shard, and so the bits of a bitmap
WORD = r"[^\x20\x09-\x0D]+"
ROOT = b""

NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                  ("n_convs", pa.int64()), ("words", pa.int64()), ("ends", pa.string()), ("path", pa.list_(pa.binary()))])
NODE_DDL = "node binary, parent binary, depth long, conv_id long, n_convs long, words long, ends string, path array<binary>"


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """One ``NODE`` row per distinct beginning of a shard's conversations, given by ascending id.

    A conversation is (id, turns), a turn (digest, words).  ``ends`` lists the conversations that end at
    the node.  If its smallest conversation does, ``path`` holds the nodes from the root to this one.
    """
    postings: dict[tuple[int, bytes], int] = {}
    lengths: dict[int, int] = {}
    for i, (_, turns) in enumerate(conversations):
        lengths[len(turns)] = lengths.get(len(turns), 0) | 1 << i
        for at, (turn, _) in enumerate(turns):
            postings[at, turn] = postings.get((at, turn), 0) | 1 << i
    stack = [(0, (1 << len(conversations)) - 1, ROOT, ROOT, 0)]
    path: list[bytes] = []
    while stack:
        depth, members, node, parent, words = stack.pop()
        path[depth:] = [node]
        first = (members & -members).bit_length() - 1
        ended = members & lengths.get(depth, 0)
        ends = ",".join(str(conversations[i][0]) for i in _members(ended))
        yield (node, parent, depth, conversations[first][0], members.bit_count(), words, ends, list(path) if ended >> first & 1 else None)
        rest = members ^ ended
        while rest:
            turn, count = conversations[(rest & -rest).bit_length() - 1][1][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            stack.append((depth + 1, child, xxhash.xxh3_128_digest(node + turn), node, count))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of every shard; rows are sorted by shard, conversation and turn."""
    shard, held = None, []
    for batch in batches:
        for own, conv, turn, words in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if own != shard and held:
                yield _table(shard_nodes(held))
                held = []
            shard = own
            if not held or held[-1][0] != conv:
                held.append((conv, []))
            if turn is not None:
                held[-1][1].append((turn, words))
    if held:
        yield _table(shard_nodes(held))


def _table(rows: Iterator[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), NODE)], schema=NODE)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from the rows of its shards, which come sorted by node and conversation.

    ``ends`` becomes the SHA-256 digest of the whole list, built up piece by piece.
    """
    names = NODE.names
    head, total, digest, listed = None, 0, None, False
    done: list[tuple] = []

    def finished() -> tuple:
        return (*head[:4], total, head[5], digest.hexdigest(), head[7])

    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in names)):
            if head is None or row[0] != head[0]:
                if head is not None:
                    done.append(finished())
                head, total, digest, listed = row, 0, hashlib.sha256(), False
            total += row[4]
            if row[6]:
                digest.update((("," if listed else "") + row[6]).encode())
                listed = True
        if done:
            yield _table(iter(done))
            done = []
    if head is not None:
        yield _table(iter([finished()]))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: (conv_id, depth) name it, conv_id being its smallest conversation.

    ``turns`` has conv_id (bigint, never null), turn, role and text.  Turns are ordered by number, null first,
    then by role and a hash of the text; null roles and texts count as empty, repeated turns stay.
    ``conversations`` (conv_id) adds conversations without turns, which are members of the root only.

    Returned: parent_conv_id (null for the root); n_convs, the conversations that begin so; n_children;
    n_leaves, nodes without children in the subtree, the node itself included; saved_tokens, the words that
    needn't be stored or computed again when each beginning of the subtree is kept once; ends_sha256, a digest
    of the ids that end here.  Without conversations there are no nodes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(salt), role, text)), 16, "0") for salt in (1, 2)]))
    rows = turns.select("conv_id", F.col("turn").alias("at"), role.alias("role"), digest.alias("digest"),
                        F.regexp_count(text, F.lit(WORD)).alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    shard = F.expr(f"cast(floor(conv_id / {SHARD}) as bigint)")
    pieces = (rows.withColumn("shard", shard).repartition("shard").sortWithinPartitions("shard", "conv_id", "at", "role", "digest")
              .select("shard", "conv_id", "digest", "words").mapInArrow(_shards, NODE_DDL))
    nodes = cut_lineage(pieces.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_merged, NODE_DDL))

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = (nodes.join(children, "node", "left")
               .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
               .withColumn("leaves", (F.col("n_children") == 0).cast("long"))
               .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))
    later = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = (counted.withColumn("leaves", F.sum("leaves").over(later)).withColumn("saved", F.sum("saved").over(later))
           .withColumn("top", F.min("depth").over(Window.partitionBy("conv_id"))))
    own = cut_lineage(own)
    # The first of a conversation's own nodes carries its totals, the last one the path.
    paths = own.where("path is not null and top > 0").select("conv_id", F.expr("slice(path, 1, cast(top as int))").alias("path"))
    above = (own.where("depth = top").select("conv_id", "leaves", "saved").join(paths, "conv_id")
             .select(F.explode("path").alias("node"), "leaves", "saved")
             .groupBy("node").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
    parents = join_spread(own.where("depth = top and top > 0").select("conv_id", F.col("parent").alias("node")),
                          own.select("node", F.col("conv_id").alias("parent_conv_id")), "node").drop("node")
    return (own.join(above, "node", "left").join(parents, "conv_id", "left")
            .select("conv_id", "depth",
                    F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"), F.col("ends").alias("ends_sha256")))
