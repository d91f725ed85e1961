"""A trie of conversations, built from whole sequences: who shares which beginning, and what sharing it saves.

1. Each conversation is reduced to a hash of every prefix, and identical conversations collapse into one sequence with
   a weight and a list of the conversations that end there.
2. Sequences that are proper prefixes of others are dropped by an anti-join; the others are the leaves.
3. The prefixes of all sequences are summed up by weight, which gives the nodes.

A sum over a subtree is a sum over the sequences that pass through its top, each adding what follows from there on. Text
that counts once for each node is added by the sequence with the smallest conversation, so no pair of node and ancestor is
ever listed, and the work grows with the number of turns.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.ordered import joined_sha256

NODE = ["depth", "key_a", "key_b"]
WORD = r"[^\x20\x09-\x0D]+"
#: Nodes with more than this share of all nodes as children are joined by broadcast; there are at most 1 / share of them.
HOT_SHARE = 1e-5
HOT_CHILDREN = 10_000


class PrefixTrie(NamedTuple):
    """``nodes`` has a row for each distinct prefix, ``ends`` one for each conversation with the node it ends at."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn the prefix that ends with it, the prefix before, its words and those from it to the end.

    A prefix is known by its length and two 64-bit sums (exclusive or) of hashes of its turns and their places.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), text, role).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    depth = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b"))
    rows = rows.withColumn("depth", depth.cast("long")).withColumn("a", F.xxhash64("depth", "a")).withColumn(
        "b", F.xxhash64("b", "depth"))
    in_order = Window.partitionBy("conv_id").orderBy("depth")
    to_end = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    rows = rows.select("*", F.bit_xor("a").over(in_order).alias("key_a"), F.bit_xor("b").over(in_order).alias("key_b"),
                       F.lead("depth").over(in_order).isNull().alias("is_end"))
    return rows.select("conv_id", *NODE, F.col("key_a").bitwiseXOR(F.col("a")).alias("parent_a"),
                       F.col("key_b").bitwiseXOR(F.col("b")).alias("parent_b"), "words",
                       F.sum("words").over(to_end).alias("words_on"), "is_end")


def _parents(nodes: DataFrame) -> DataFrame:
    """``depth, key_a, key_b, parent_conv_id`` of each node but the root.

    Parents of very many nodes would fill one task of a shuffle, so these few are broadcast.
    """
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"),
                           F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = max(HOT_CHILDREN, nodes.count() * HOT_SHARE)
    hot, by = F.broadcast(parents.where(F.col("n_children") > many)), ["depth", "parent_a", "parent_b"]
    below = nodes.where("depth > 0").select(*NODE, "parent_a", "parent_b")
    found = below.join(hot, by).unionByName(
        below.join(hot, by, "left_anti").join(parents.where(F.col("n_children") <= many), by))
    return found.select(*NODE, "parent_conv_id")


def prefix_trie(turns: DataFrame, conversations: DataFrame, store: Callable[[str, DataFrame], DataFrame]) -> PrefixTrie:
    """The trie of the turns (``conv_id, turn, role, text``) of all ``conversations`` (``conv_id``), also those without turns.

    The turns of a conversation are taken by ``turn``, nulls first; equal numbers are ordered by a hash of their contents.
    Two turns are equal if role and text are; nulls count as empty. Rows without ``conv_id`` are left out.

    ``nodes``: ``conv_id`` (smallest one that begins so), ``depth``, two keys, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` of the subtree, and ``saved_words``: the words that storing each node once saves
    in the subtree. ``ends``: the node of each conversation's end. ``store(name, df)`` writes a table to shared storage and
    reads it back.
    """
    prefixes = store("prefixes", _prefixes(turns))
    root = {c: F.lit(0).cast("long") for c in (*NODE, "words")} | {
        c: F.lit(None).cast("long") for c in ("parent_a", "parent_b")}
    without = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(
        prefixes.where("depth = 1"), "conv_id", "left").withColumns(root | {
            "is_end": F.col("is_end").isNull(), "words_on": F.coalesce("words_on", F.lit(0).cast("long"))})
    prefixes = prefixes.unionByName(without)

    ends = prefixes.where("is_end").select(*NODE, "conv_id")
    sequences = store("sequences", ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight")))
    paths = store("paths", prefixes.join(sequences.select("conv_id", "weight"), "conv_id"))
    longer = paths.where("NOT is_end").select(*NODE).distinct()
    leaves = sequences.join(longer, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # The smallest conversation of a node is the smallest of all nodes below it on its path, too.
    first = paths.groupBy(*NODE).agg(F.min(F.struct("conv_id", "words_on")).alias("first"))
    own = first.groupBy("first.conv_id").agg(F.min(F.struct("depth", "first.words_on")).alias("top")).select(
        "conv_id", F.col("top.depth").alias("top"), F.col("top.words_on").alias("own_words"))
    once = F.when(F.col("depth") >= F.col("top"), F.col("words_on")).otherwise(F.coalesce("own_words", F.lit(0)))
    nodes = store("nodes", paths.join(leaves, "conv_id", "left").join(own, "conv_id", "left").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"),
        F.sum("weight").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).cast("long").alias("n_leaves"),
        (F.sum(F.col("weight") * F.col("words_on")) - F.sum(once)).alias("saved_words")))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"),
                                                F.col("parent_b").alias("key_b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = store("counted", nodes.join(children, NODE, "left").fillna(0, ["n_children"]))
    return PrefixTrie(nodes.join(_parents(nodes), NODE, "left").select(
        "conv_id", *NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"), ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``depth, key_a, key_b, ends_sha256``: digest of the conversations that end at each node, in ascending order.

    Runs of up to 65,536 conversations are joined first, so one task never sorts all the ends of a very common conversation.
    """
    runs = ends.groupBy(*NODE, F.floor(F.col("conv_id") / 65_536).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return joined_sha256(runs, NODE, ["run"], "ids", ",").withColumnRenamed("sha256", "ends_sha256")
