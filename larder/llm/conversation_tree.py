"""A prefix tree of conversations, by fixed-length block hashing.

Conversations that start with the same turns share the nodes of those turns.
Each turn is reduced to a digest of its role and text that also holds its
place, so the digests of the first turns combine into one for the whole prefix.

Prefixes are not grouped turn by turn. Conversations are cut into blocks of
several turns and grouped by the prefixes at both ends of a block first: one
row for each distinct block, however many conversations hold it. Only where a
prefix goes on in more than one block do the siblings part somewhere inside, and
only those blocks are taken apart and grouped again at every turn.

Sums over a subtree need no walk through the tree: every conversation
contributes to the prefixes that it starts with, so they are sums over the same
groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.components import saved

BLOCK_TURNS = 4
#: Ids written into one text at a time, for the digest of a node's last members.
IDS_PER_TEXT = 4096
#: Rows that look up one hot prefix are spread over this many keys.
SPREAD = 16


def _pair(first: Column, second: Column) -> Column:
    return F.struct(first.alias("a"), second.alias("b"))


def _prefixes(turns: DataFrame, conversations: DataFrame | None, key: str) -> DataFrame:
    """One row per conversation and prefix: conv, depth, node, parent, bytes of the last turn, left bytes and depth.

    The digest of a prefix is the exclusive or of its turns' digests, which hold their places.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.lit(1).alias("kind"), F.col("turn"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"),
        F.octet_length(text).cast("long").alias("bytes"))
    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv")))
    start = ids.distinct().select("conv", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                                  F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2"),
                                  F.lit(0).cast("long").alias("bytes"))
    own = Window.partitionBy("conv")
    order = own.orderBy("kind", F.col("turn").asc_nulls_first(), "h1", "h2")
    placed = rows.unionByName(start).withColumn("depth", F.row_number().over(order) - 1)
    for h in ("h1", "h2"):
        placed = placed.withColumn(h, F.when(F.col("depth") > 0, F.xxhash64("depth", h)).otherwise(0))
    upto = own.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    both = [F.bit_xor(h).over(upto) for h in ("h1", "h2")]
    return placed.withColumns({"node": _pair(*both), "last_depth": F.max("depth").over(own)}).select(
        "conv", "depth", "node", "bytes", "last_depth",
        _pair(F.col("node.a").bitwiseXOR(F.col("h1")), F.col("node.b").bitwiseXOR(F.col("h2"))).alias("parent"))


def _at_every_node(prefixes: DataFrame, sums: list[str]) -> DataFrame:
    """Group prefixes by node: parent, depth, bytes, members, first (smallest) member, and the sums.

    Whole blocks are grouped first, and single turns only inside blocks whose siblings diverge.
    """
    block = F.floor((F.col("depth") + BLOCK_TURNS - 1) / BLOCK_TURNS)
    turn = F.struct("depth", "node", "parent", "bytes", *sums)
    held = prefixes.groupBy("conv", block.alias("block")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    turns = F.col("turns")
    ends = held.withColumns({"above": turns[0]["parent"], "below": F.element_at(turns, -1)["node"]})
    # The first turn's columns are equal in a whole group, its sums are added up place by place.
    totals = [F.sum(F.get(turns, F.lit(i))[name]).alias(f"{name}_{i}") for name in sums for i in range(BLOCK_TURNS)]
    whole = ends.groupBy("block", "above", "below").agg(
        F.any_value("turns").alias("turns"), F.count("*").alias("members"), F.min("conv").alias("first"), *totals)
    added = [F.element_at(F.array(*[F.col(f"{name}_{i}") for i in range(BLOCK_TURNS)]),
                          F.col("place") + 1).alias(name) for name in sums]
    key = F.pmod(F.xxhash64("below"), F.lit(SPREAD)).cast("int")
    parted = whole.groupBy("block", "above").agg(F.count("*").alias("ways")).where("ways > 1").select(
        "block", "above", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    marked = whole.withColumn("spread", key).join(
        parted.withColumn("parted", F.lit(True)), ["block", "above", "spread"], "left")
    marked = marked.select("*", F.posexplode("turns").alias("place", "turn")).select(
        "parted", "turn.depth", "turn.node", "turn.parent", "turn.bytes", "members", "first", *added)
    alone = marked.where(F.col("parted").isNull()).drop("parted")
    refined = marked.where("parted").groupBy("depth", "node", "parent", "bytes").agg(
        F.sum("members").alias("members"), F.min("first").alias("first"), *[F.sum(name).alias(name) for name in sums])
    return alone.unionByName(refined)


def _digest_of_ids(lasts: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the comma-joined ids of the conversations that end at a node.

    The ids of one node come in pieces, in order, and are hashed piece by piece.
    """
    piece = F.floor(F.col("conv") / IDS_PER_TEXT)
    texts = lasts.groupBy("node", piece.alias("piece")).agg(F.array_join(
        F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    flat = texts.select("node.a", "node.b", "piece", "ids")
    parts = int(lasts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (flat.repartition(parts, "a", "b").sortWithinPartitions("a", "b", "piece")
             .mapInPandas(digest, "a long, b long, ends_sha256 string"))
    return found.select(_pair(F.col("a"), F.col("b")).alias("node"), "ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """Every distinct beginning of the conversations, as the nodes of a tree.

    ``turns`` has the key, ``turn``, ``role`` and ``text``; other columns are
    ignored. A conversation's turns are ordered by ``turn``, nulls first; turns
    of equal number follow in an order that depends on their content alone. A
    null role or text is empty, and turns without a key belong to no
    conversation. ``conversations`` may name further ones, which have no turns.

    Returns the key (the smallest member), ``depth`` in turns (0 is the root,
    which all conversations share), the parent's key, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (bytes that the subtree stores once instead of once per
    member) and ``ends_sha256``, the SHA-256 of the comma-joined ids of the
    members that end here. No conversations give no nodes.
    """
    prefixes = saved(_prefixes(turns, conversations, key))
    nodes = saved(_at_every_node(prefixes, []))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    # From some depth on a conversation is the smallest member of its prefixes; before that it shares them.
    owners = nodes.groupBy(F.col("first").alias("conv")).agg(
        F.min("depth").alias("top"), F.max((F.col("n_children") == 0).cast("long")).alias("leaves"))
    owned = prefixes.join(owners, "conv", "left").withColumn("leaves", F.coalesce("leaves", F.lit(0).cast("long")))
    onward = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    shared = F.when(F.col("top").isNull() | (F.col("depth") < F.col("top")), F.col("bytes")).otherwise(0)
    sums = _at_every_node(owned.withColumn("saved_tokens", F.sum(shared).over(onward)), ["saved_tokens", "leaves"])
    ends = _digest_of_ids(prefixes.where("depth = last_depth").select("conv", "node"))
    out = (nodes.join(sums.select("node", "saved_tokens", F.col("leaves").alias("n_leaves")), "node")
           .join(ends, "node", "left"))
    # Only the topmost node of a conversation has a parent that another one names.
    above = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("first").alias("above"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    out = out.withColumn("spread", F.pmod("first", F.lit(SPREAD)).cast("int")).join(above, ["parent", "spread"], "left")
    return out.select(
        F.col("first").alias(key), F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.col("above")).alias(f"parent_{key}"), F.col("members").alias("n_convs"),
        "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
