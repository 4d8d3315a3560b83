"""The prefix trie of a set of conversations: which beginnings they share, and what sharing them saves.

A node is a distinct sequence of first turns. Its digest is the exclusive or of
its turns' hashes, each taken with the turn's place, so a digest without its
last turn's hash is the parent's.

Most nodes belong to one conversation only. They form plain chains and need no
counting. Nodes that several conversations share are laid out in flat arrays: a
minimal perfect hash gives each digest of a shard its slot, the stored digest
verifies it, and sums run from the deepest nodes to their parents' slots. A
shard holds whole subtrees with a bounded number of members. The few nodes above
them come last, on top of the totals of what hangs below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.shingles import mix
from feedstar.operators.joins import FREQUENT_ROWS, join_lookup
from feedstar.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"
#: A subtree with more members is taken apart; there are never more than MAX_TOP nodes with so many.
MAX_MEMBERS, MAX_TOP = 100_000, 1_000_000
NODES_PER_SHARD = 200_000
#: Conversation ids that are joined to one text before they are hashed.
IDS_AT_ONCE = 1_000


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests: each gets a slot of its own from 0 up.

    Each level keeps the digests that are alone at their position in it and
    leaves the others to the next one.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.a, self.b = np.empty(len(a), np.uint64), np.empty(len(a), np.uint64)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        taken, left = 0, np.arange(len(a))
        while len(left):
            place = self._place(a[left], b[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = taken + np.cumsum(alone) - 1
            self.levels.append((alone, slots))
            kept = alone[place]
            self.a[slots[place[kept]]], self.b[slots[place[kept]]] = a[left[kept]], b[left[kept]]
            taken, left = taken + int(kept.sum()), left[~kept]

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(mix(a + np.uint64(level)) ^ b) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 for one that the table does not hold."""
        found = np.full(len(a), -1)
        left = np.arange(len(a))
        for level, (alone, slots) in enumerate(self.levels):
            place = self._place(a[left], b[left], level, len(alone))
            hit = alone[place]
            found[left[hit]] = slots[place[hit]]
            left = left[~hit]
        found[(self.a[found] != a) | (self.b[found] != b)] = -1
        return found


NODE = "a long, b long, parent_a long, parent_b long, depth long, conv_id long, n_convs long, words long"
TOTALS = "n_children long, n_leaves long, saved_tokens long"


def accumulate(nodes: pd.DataFrame) -> pd.DataFrame:
    """The nodes with the totals of their subtrees; on entry the totals hold what hangs below a node from outside ``nodes``."""
    digest = lambda name: nodes[name].to_numpy(np.int64).view(np.uint64)
    table = SlotTable(digest("a"), digest("b"))
    own, above = table.find(digest("a"), digest("b")), table.find(digest("parent_a"), digest("parent_b"))
    above[above == own] = -1  # the root's parent has the root's digest

    def scatter(values: pd.Series | np.ndarray) -> np.ndarray:
        flat = np.empty(len(nodes), np.int64)
        flat[own] = values
        return flat

    parent, depth = scatter(above), scatter(nodes["depth"])
    children = scatter(nodes["n_children"]) + np.bincount(parent[parent >= 0], minlength=len(nodes))
    leaves = scatter(nodes["n_leaves"]) + (children == 0)
    saved = scatter(nodes["saved_tokens"]) + scatter((nodes["n_convs"] - 1) * nodes["words"])
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    return nodes.assign(n_children=children[own], n_leaves=leaves[own], saved_tokens=saved[own])


def prefixes(turns: DataFrame) -> DataFrame:
    """Each conversation's prefixes: depth, digest, parent's digest, words of the last turn, and whether the conversation ends there.

    Turns are dealt by ranges of conversation and turn, so a long conversation
    may lie in several parts. What a part must know of those before it is a row
    for each part.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit("second"), role, text).alias("y"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words")
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "x", "y"]
    dealt = materialize(hashed.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    here = Window.partitionBy("conv_id", "part").orderBy(*order[1:])
    parts = Window.partitionBy("conv_id").orderBy("part")
    earlier = parts.rowsBetween(Window.unboundedPreceding, -1)

    sizes = dealt.groupBy("conv_id", "part").agg(F.count("*").alias("rows"))
    split = sizes.select("conv_id", "part", F.sum("rows").over(earlier).alias("rows_before"), F.lead("part").over(parts).isNotNull().alias("goes_on"))
    split = split.where("rows_before is not null or goes_on")
    depth = F.row_number().over(here) + F.coalesce("rows_before", F.lit(0))
    placed = dealt.join(F.broadcast(split), ["conv_id", "part"], "left").withColumn("depth", depth)
    ends = F.lead("depth").over(here).isNull() & ~F.coalesce("goes_on", F.lit(False))
    placed = materialize(placed.select("conv_id", "part", "turn", "x", "y", "words", "depth", F.xxhash64("depth", "x", "y").alias("ha"), F.xxhash64("y", "depth", "x").alias("hb"), ends.alias("ends")))

    sums = placed.groupBy("conv_id", "part").agg(F.bit_xor("ha").alias("ha"), F.bit_xor("hb").alias("hb"))
    carried = sums.select("conv_id", "part", F.bit_xor("ha").over(earlier).alias("a_before"), F.bit_xor("hb").over(earlier).alias("b_before")).where("a_before is not null")
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    digest = lambda column, before: F.bit_xor(column).over(so_far).bitwiseXOR(F.coalesce(before, F.lit(0)))
    whole = placed.join(F.broadcast(carried), ["conv_id", "part"], "left").withColumns({"a": digest("ha", "a_before"), "b": digest("hb", "b_before")})
    return whole.select("conv_id", F.col("depth").cast("long").alias("depth"), "a", "b", F.col("a").bitwiseXOR(F.col("ha")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("hb")).alias("parent_b"), "words", "ends")


def hash_members(ends: DataFrame) -> DataFrame:
    """For each digest (a, b), the SHA-256 of its conversation ids in ascending order, joined by commas.

    Ids are joined to longer texts where they lie in order, so that a digest
    with very many ids sends few rows to the task that hashes them.
    """

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), IDS_AT_ONCE):
                rows = batch.iloc[at : at + IDS_AT_ONCE].itertuples(index=False, name=None)
                runs = [(key, [conv_id for _, _, conv_id in run]) for key, run in groupby(rows, key=lambda r: r[:2])]
                yield pd.DataFrame([(*key, ids[0], ",".join(map(str, ids))) for key, ids in runs], columns=["a", "b", "first", "ids"])

    def hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for a, b, _, ids in batch.itertuples(index=False, name=None):
                if (a, b) == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(*current, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    ordered = ends.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    joined = ordered.mapInPandas(join_ids, "a long, b long, first long, ids string")
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInPandas(hash_ids, "a long, b long, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, max_members: int = MAX_MEMBERS, frequent_rows: int = FREQUENT_ROWS) -> DataFrame:
    """One row per node of the trie, the root without turns included; no conversations make no trie.

    ``turns`` has conv_id, turn, role and text; a null role or text is empty,
    and rows without a conv_id take no part. Turns follow their number, null
    first; turns with equal numbers have a fixed order that only depends on
    their content. ``conversations`` may name further ids, in column conv_id,
    that have no turns.

    Columns: ``conv_id``, the smallest of the node's members (the conversations
    that begin with it), and ``depth`` identify a node; ``parent_conv_id`` does
    so for its parent. ``n_convs``, ``n_children`` and ``n_leaves`` count
    members, children, and childless nodes in the node's subtree.
    ``saved_tokens`` is what computing shared turns once saves in the subtree,
    in words; ``ends_sha256`` digests the members that end at the node.
    """
    paths = materialize(prefixes(turns))
    ends = paths.where("ends").select("a", "b", "conv_id")
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id"))
    ends = materialize(ends)

    zero = [F.lit(0).cast("long").alias(name) for name in ("a", "b", "parent_a", "parent_b", "depth")]
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*zero, "conv_id", "n_convs", F.lit(0).cast("long").alias("words"), F.lit(False).alias("ends"))
    alike = [F.min(name).alias(name) for name in ("parent_a", "parent_b", "depth", "conv_id")]
    nodes = materialize(paths.groupBy("a", "b").agg(*alike, F.count("*").alias("n_convs"), F.min("words").alias("words"), F.bool_or("ends").alias("ends")).unionByName(root))

    shared = nodes.where("n_convs > 1 or depth = 0").drop("ends")
    parents = shared.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    digest_of_none = F.sha2(F.lit("").cast("binary"), 256)

    # A node of one conversation: its parent, if not shared, is of the same one; nothing below it is shared.
    own = materialize(join_lookup(nodes.where("n_convs = 1 and depth > 0"), parents, ["parent_a", "parent_b"], ["a", "b"], frequent_rows=frequent_rows))
    chains = own.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "conv_id").alias("parent_conv_id"), "n_convs",
        F.when(F.col("ends"), 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(digest_of_none).alias("ends_sha256"),
    )

    hanging = own.where("parent_conv_id is not null").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    open_nodes = shared.join(hanging, ["a", "b"], "left").withColumns({"n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.coalesce("n_children", F.lit(0)), "saved_tokens": F.lit(0).cast("long")})
    open_nodes = materialize(open_nodes)
    # Members of all nodes add up to the turns, which bounds how many nodes can have so many.
    limit = max(max_members, paths.count() // MAX_TOP)
    top = (F.col("n_convs") > limit) | (F.col("depth") == 0)
    cuts = paths.join(F.broadcast(open_nodes.where(top).select("a", "b")), ["a", "b"], "left_anti").groupBy("conv_id").agg(F.min_by(F.xxhash64("a", "b"), "depth").alias("cut"))
    below = open_nodes.where(~top)
    shards = below.count() // NODES_PER_SHARD + 1
    counted = materialize(below.join(cuts, "conv_id").withColumn("shard", F.pmod("cut", F.lit(shards))).groupBy("shard").applyInPandas(lambda nodes: accumulate(nodes.drop(columns=["cut", "shard"])), f"{NODE}, {TOTALS}"))

    tops = open_nodes.where(top).select(*counted.columns)
    under = counted.join(F.broadcast(tops.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"))), ["parent_a", "parent_b"], "left_semi")
    under = under.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("more_children"), F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    loaded = tops.join(under, ["a", "b"], "left").select(
        *[c for c in tops.columns if c not in ("n_children", "n_leaves", "saved_tokens")], plus("n_children", "more_children"), plus("n_leaves", "more_leaves"), plus("saved_tokens", "more_saved")
    )
    finished = counted.unionByName(loaded.groupBy().applyInPandas(accumulate, f"{NODE}, {TOTALS}"))

    with_parents = join_lookup(finished, parents, ["parent_a", "parent_b"], ["a", "b"], frequent_rows=frequent_rows)
    digests = hash_members(ends.join(shared.select("a", "b"), ["a", "b"], "left_semi"))
    branches = with_parents.join(digests, ["a", "b"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", digest_of_none).alias("ends_sha256")
    )
    return chains.unionByName(branches)
