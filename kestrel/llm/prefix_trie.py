"""The tree of all beginnings that conversations share, with sums over its branches.

A node stands for one sequence of first turns and is known by a digest of it.  In
each shard of conversations a minimal perfect hash gives every digest a slot, checked
against the digest that is stored there.  The values of the nodes lie in flat arrays by
slot and are added to the parents' slots, deepest nodes first.  Each node's own value
is counted in one shard only, so the sums of all shards add up.

A conversation may be longer than a task can hold: its turns are cut into pieces, and
what follows a piece is added to the last turn of the piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ordered import stored_in_order
from kestrel.session import work_dir

# A shard ends with the piece that brings it over this many turns.
SHARD_TURNS = 500_000
# Bits for each key that is still without a slot.
SPREAD = 2
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Trie(NamedTuple):
    """``nodes`` of the tree, and ``ends``: the node at which each conversation ends."""
    nodes: DataFrame
    ends: DataFrame


class SlotTable:
    """Minimal perfect hash of distinct keys, each a pair of 64-bit numbers.

    Every round hashes the keys left into a bitmap; those alone on their bit keep
    it.  The slot is the number of set bits before it.
    """

    def __init__(self, keys: np.ndarray):
        self.rounds: list[tuple[np.ndarray, np.ndarray]] = []
        left, before = keys, 0
        while len(left):
            at = self._bits(left, len(self.rounds), SPREAD * len(left))
            alone = np.bincount(at, minlength=SPREAD * len(left)) == 1
            self.rounds.append((alone, before + np.cumsum(alone) - alone))
            before += int(alone.sum())
            left = left[~alone[at]]
        self.keys = np.zeros((before, 2), np.uint64)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _bits(keys: np.ndarray, turn: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64(turn)) * GOLDEN
        mixed = (mixed ^ (mixed >> np.uint64(32)) ^ keys[:, 1]) * GOLDEN
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for turn, (alone, before) in enumerate(self.rounds):
            at = self._bits(keys[left], turn, len(alone))
            found = alone[at]
            slots[left[found]] = before[at[found]]
            left = left[~found]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slots of ``keys``, or -1 for those that the table does not hold."""
        slots = self._slots(keys)
        return np.where((slots >= 0) & (self.keys[slots] == keys).all(1), slots, -1)


def number_turns(turns: DataFrame, conv_col: str, order: list[Column]) -> DataFrame:
    """Stored ``turns`` with ``place``, from 1 in each conversation, ``length`` of the
    conversation, and ``_part`` and ``pieces``: the piece of it, and how many it has.

    ``order`` must be a total order but for equal rows.  Rows without conversation
    are left out.
    """
    stored = stored_in_order(turns.where(F.col(conv_col).isNotNull()), [F.col(conv_col), *order])
    whole = Window.partitionBy(conv_col)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (stored.groupBy(conv_col, "_part").agg(F.min("_place").alias("first"), F.count("*").alias("n"))
              .select(conv_col, "_part", F.sum("n").over(whole).alias("length"), F.count("*").over(whole).alias("pieces"),
                      (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return stored.join(pieces, [conv_col, "_part"]).withColumn("place", F.col("_place") + F.col("shift")) \
        .drop("_place", "shift")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: digest ``a``, ``b`` of all turns up to it, and ``pa``, ``pb`` of those before it.

    A digest is the exclusive or of the digests of each turn with its place, which
    can be taken over pieces.
    """
    own = {"a": F.xxhash64("place", "high", "low"), "b": F.xxhash64("low", "place", "high")}
    marked = turns.withColumns({f"own_{k}": v for k, v in own.items()})
    earlier = Window.partitionBy("conv").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (marked.groupBy("conv", "_part").agg(*[F.bit_xor(f"own_{k}").alias(k) for k in own])
              .select("conv", "_part", *[F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"before_{k}") for k in own]))
    so_far = Window.partitionBy("conv", "_part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = marked.join(pieces, ["conv", "_part"]).withColumns(
        {k: F.bit_xor(f"own_{k}").over(so_far).bitwiseXOR(F.col(f"before_{k}")) for k in own})
    return rows.select("conv", "_part", "pieces", "place", "length", "words", "a", "b",
                       *[F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"p{k}") for k in own])


def _shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Children, childless nodes and savings below each node, as far as a shard knows them."""
    def summed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)

        def column(name: str) -> np.ndarray:
            return rows.column(name).to_numpy()

        own, above = (np.stack([column(k).view(np.uint64) for k in names], 1) for names in (("a", "b"), ("pa", "pb")))
        slots = SlotTable(np.unique(np.concatenate((own, above)), axis=0))
        at, up = slots.find(own), slots.find(above)
        size = len(slots.keys)
        children, leaves, saved = np.zeros((3, size), np.int64)
        np.add.at(children, up, column("owned"))
        np.add.at(leaves, at, column("leaf"))
        np.add.at(saved, at, column("saved"))
        parent, depth = np.full(size, -1), np.zeros(size, np.int64)
        parent[at], depth[at] = up, column("place")
        # The turn before the first one of a piece is in another shard, where the
        # sum of this piece is counted already.
        known = np.zeros(size, bool)
        known[at] = True
        known |= (slots.keys == 0).all(1)
        order = np.argsort(-depth, kind="stable")
        order = order[(parent[order] >= 0) & known[parent[order]]]
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])
        keys = slots.keys.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[:, 0], keys[:, 1], children, leaves, saved)],
                                          ["a", "b", "n_children", "n_leaves", "saved"])

    held, size, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        piece = np.stack([batch.column(c).to_numpy() for c in ("conv", "_part", "pieces")], 1)
        before = np.concatenate((piece[:1] if last is None else last, piece[:-1]))
        # A conversation in pieces shares its shard with no other.
        alone = (np.maximum(piece[:, 2], before[:, 2]) > 1).tolist()
        at = 0
        for start in np.flatnonzero((piece != before).any(1)).tolist():
            if alone[start] or size + start - at >= SHARD_TURNS:
                yield summed([*held, batch.slice(at, start - at)])
                held, size, at = [], 0, start
        held.append(batch.slice(at))
        size += batch.num_rows - at
        last = piece[-1:]
    if size:
        yield summed(held)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Trie:
    """The tree of shared beginnings of all conversations in ``turns``.

    ``nodes`` has ``node`` (a digest), ``conv_id`` (the smallest conversation that
    begins so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree) and ``saved_tokens``: the words that need no second
    reading in the subtree when each node is read once.  ``ends`` has ``conv_id`` and
    ``node`` for every conversation.  The root stands for no turns at all.

    Conversations are numbers.  Turns are ordered by ``turn_col``, NULL first, and equal
    ones by digest; a NULL role or text is empty, and rows without conversation are left
    out.  ``conversations`` names all conversations by its first column, also those
    without turns; by default they are those of ``turns``.  Without any conversation
    there are no nodes.  Other columns are not carried.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat(F.md5(role), text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    lean = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), words.alias("words"),
                        *[F.conv(F.substring(digest, at, 16), 16, -10).cast("long").alias(k)
                          for k, at in (("high", 1), ("low", 17))])
    numbered = number_turns(lean, "conv", [F.col("turn").asc_nulls_first(), F.col("high"), F.col("low")])
    rows = _stored(_prefixes(numbered), "prefixes")
    ids = rows.select("conv") if conversations is None else conversations.select(
        F.col(conversations.columns[0]).cast("long").alias("conv")).where("conv is not null")
    ids = ids.distinct()

    # Equal digests must follow on equal digests at the same depth.
    alike = F.lit(True)
    for c in ("place", "pa", "pb"):
        alike &= F.min(c) == F.max(c)
    nodes = _stored(rows.groupBy("a", "b").agg(
        F.when(alike, F.min("conv")).otherwise(F.raise_error(F.lit("two beginnings share a digest")).cast("long")).alias("conv_id"),
        F.min("place").alias("depth"), F.min("pa").alias("pa"), F.min("pb").alias("pb"), F.count("*").alias("n_convs"),
        F.bool_and(F.col("place") == F.col("length")).cast("long").alias("leaf"),
        ((F.count("*") - 1) * F.min("words")).alias("saved")), "prefix-nodes")

    own = nodes.select(F.col("conv_id").alias("conv"), F.col("depth").alias("place"), "leaf", "saved", F.lit(1).alias("owned"))
    valued = rows.join(own, ["conv", "place"], "left").fillna(0, ["leaf", "saved", "owned"])
    later = Window.partitionBy("conv").orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    carried = (valued.where("pieces > 1").groupBy("conv", "_part").agg(
        F.max("place").alias("place"), F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
        .select("conv", "place", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"later_{c}") for c in ("leaf", "saved")]))
    valued = valued.join(carried, ["conv", "place"], "left").fillna(0, ["later_leaf", "later_saved"]).select(
        "conv", "_part", "pieces", "place", "a", "b", "pa", "pb", F.col("owned").cast("long").alias("owned"),
        *[(F.col(c) + F.col(f"later_{c}")).alias(c) for c in ("leaf", "saved")])
    sums = (valued.repartition("conv", "_part").sortWithinPartitions("conv", "_part")
            .mapInArrow(_shard_sums, "a long, b long, n_children long, n_leaves long, saved long")
            .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")]))

    none = F.lit(0).cast("long")
    root = ids.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        none.alias("a"), none.alias("b"), "conv_id", none.alias("depth"), F.lit(None).cast("long").alias("pa"),
        F.lit(None).cast("long").alias("pb"), "n_convs", F.lit(1).cast("long").alias("leaf"))
    every = _stored(nodes.drop("saved").unionByName(root), "prefix-tree")
    parents = every.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))

    def name(a: str, b: str) -> Column:
        return F.concat(*[F.lpad(F.lower(F.hex(c)), 16, "0") for c in (a, b)])

    # Only a root without turns has no sums.
    tree = every.join(sums, ["a", "b"], "left").join(parents, ["pa", "pb"], "left").select(
        name("a", "b").alias("node"), "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", none).alias("n_children"), F.coalesce("n_leaves", "leaf").alias("n_leaves"),
        F.coalesce("saved", none).alias("saved_tokens"))
    last = rows.where("place = length").select("conv", "a", "b")
    ends = ids.join(last, "conv", "left").select(
        F.col("conv").alias("conv_id"), name(F.coalesce("a", none), F.coalesce("b", none)).alias("node"))
    return Trie(tree, ends)
