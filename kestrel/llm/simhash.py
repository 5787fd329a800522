"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; bit i is set when it is set in over half of the
hashes of the text's word shingles.  Texts link when their fingerprints differ
in at most ``radius`` bits, and linked texts form groups.

Two fingerprints within the radius agree on at least two of ``radius + 2`` bit
blocks, so every fingerprint is sent to one shard per pair of blocks, keyed by
the bits of that pair, and meets there all fingerprints that can match it.  A
shard is a BK-tree: a child hangs on its parent by their Hamming distance, and
a search follows only the edges that can lead to a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.rows import stored, unpacked
from kestrel.operators.ordered import bounded_broadcast

SEED = 42
BITS = 64
# Most fingerprints in one tree; fuller shards are split into pairs of blocks.
TREE_SIZE = 50_000
HASH_CHUNK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of the ASCII-lower-cased words; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), HASH_CHUNK):
        spans = zip(starts[at:at + HASH_CHUNK].tolist(), ends[at:at + HASH_CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


class LinkingTree:
    """BK-tree that links each new fingerprint to the groups within the radius.

    A subtree known to lie in one group is skipped once the new fingerprint has
    joined that group, so a dense cloud of near copies costs one short walk each.
    """

    def __init__(self, radius: int):
        self.radius = radius
        self.root: list | None = None
        self.up: dict[int, int] = {}

    def find(self, value: int) -> int:
        up = self.up
        while up[value] != value:
            up[value] = value = up[up[value]]
        return value

    def add(self, value: int) -> list[int]:
        """Insert ``value``; returns one link to each group that it joins."""
        if value in self.up:
            return []
        self.up[value] = value
        if self.root is None:
            self.root = [value, {}, True]
            return []
        links, group, stack = [], value, [self.root]
        while stack:
            node = stack.pop()
            key, children, whole = node
            theirs = self.find(key)
            if whole and theirs == group:
                continue
            distance = (key ^ value).bit_count()
            if distance <= self.radius and theirs != group:
                self.up[group] = theirs
                group = theirs
                links.append(key)
            near = [(abs(edge - distance), edge) for edge in children
                    if abs(edge - distance) <= self.radius]
            near.sort(reverse=True)
            stack.extend(children[edge] for _, edge in near)
            if not whole:
                node[2] = all(c[2] and self.find(c[0]) == self.find(key) for c in children.values())
        node = self.root
        while True:
            if node[2] and self.find(node[0]) != group:
                node[2] = False
            edge = (node[0] ^ value).bit_count()
            if edge not in node[1]:
                node[1][edge] = [value, {}, True]
                return links
            node = node[1][edge]


def _shard_masks(radius: int) -> list[int]:
    """One mask for each pair of ``radius + 2`` blocks of bits, as signed longs."""
    cuts = np.linspace(0, BITS, radius + 3).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` within ``radius`` bits.

    A shard with more than ``tree_size`` fingerprints is cut into blocks, and
    each pair of its blocks gets a tree, so no tree outgrows its task.
    """
    shards = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                       for i, m in enumerate(_shard_masks(radius))])
    sent = fingerprints.select("fp", F.explode(shards).alias("s")).select("fp", "s.*")
    full = (sent.groupBy("pair", "bits").count().where(F.col("count") > tree_size)
            .select("pair", "bits", F.ceil(F.col("count") / tree_size).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    celled = (sent.join(bounded_broadcast(full), ["pair", "bits"], "left")
              .select("pair", "bits", F.explode(cells).alias("cell"), "fp"))

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, first, tree = None, None, None
        for batch in batches:
            found = []
            for *key, value in zip(*(batch[c].tolist() for c in ("pair", "bits", "cell", "fp"))):
                value &= (1 << BITS) - 1
                if key != shard:
                    shard, first, tree = key, value, None
                    continue
                if tree is None:
                    tree = LinkingTree(radius)
                    tree.add(first)
                found += [(value, other) for other in tree.add(value)]
            if found:
                yield pd.DataFrame(np.array(found, np.uint64).view(np.int64), columns=["a", "b"])

    keys = ["pair", "bits", "cell"]
    return (celled.repartition(*keys).sortWithinPartitions(*keys, "fp")
            .mapInPandas(grow, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id",
                          text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``fingerprint`` (long), ``component_id`` and ``is_first``.

    ``component_id`` is the smallest id reachable over links; ``is_first`` marks
    one row of each group, a row with that id.  A NULL or blank text has
    fingerprint 0 and links like any other.  Rows without id take part, but name
    a group only when no row of it has an id (``component_id`` is then NULL).
    Repeated rows stay and share their group.  Result columns replace input
    columns of the same name; ``keep_text=False`` leaves the texts out.
    """
    kept = docs if keep_text else docs.drop(text_col)
    marked = docs.select(F.struct(*kept.columns).alias("row"), F.col(id_col).alias("id"),
                         fingerprint(F.col(text_col), shingle).alias("fp"))
    # Stored once: row numbers and fingerprints must stay the same for all later steps.
    rows = stored(marked.withColumn("number", F.monotonically_increasing_id()), "fingerprints")

    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "number"))
    distinct = rows.groupBy("fp").agg(first.alias("first"))
    groups = connected_components(fingerprint_links(distinct.select("fp"), radius))
    labelled = stored(distinct.join(groups.withColumnRenamed("a", "fp"), "fp", "left")
                      .withColumn("group", F.coalesce("b", "fp")), "labelled")
    heads = stored(labelled.groupBy("group").agg(F.min("first").alias("head")), "heads")
    named = stored(labelled.join(heads, "group").select("fp", "head"), "named")
    return unpacked(rows.join(named, "fp"), fingerprint="fp", component_id=F.col("head.id"),
                    is_first=F.col("head.number") == F.col("number"))
