"""SimHash groups against a brute-force comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.simhash import LinkingTree, fingerprint_links, near_duplicate_groups, simhash

SCHEMA = "doc_id long, text string, fingerprint string, _tag string"


def slow_simhash(text, shingle=4):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\v\f\r":
            words += [word] if word else []
            word = ""
        else:
            word += c.lower() if c.isascii() else c
    if not words:
        return 0
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def slow_groups(values, radius):
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def near_values(rng, centres, each, flips):
    """Random 64-bit values with clouds of near copies around them."""
    out = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(each):
            value = centre
            for _ in range(rng.randrange(flips)):
                value ^= 1 << rng.randrange(64)
            out.add(value)
    return sorted(out)


def partition(group):
    parts = {}
    for value, name in group.items():
        parts.setdefault(name, set()).add(value)
    return {frozenset(p) for p in parts.values()}


def test_fingerprint_matches_definition():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "One", "a b c", "É é A a", "x" * 5000, "one two three four five six"]
    texts += [" ".join(rng.choice(["The", "cat", "sat", "ON", "mat,", "ñu"]) for _ in range(n))
              for n in (4, 5, 40, 700)]
    assert [simhash(t, 4) for t in texts] == [slow_simhash(t) for t in texts]


def test_tree_links_equal_all_pairs():
    for seed in range(5):
        rng = random.Random(seed)
        values = near_values(rng, 6, 60, 9)
        rng.shuffle(values)
        tree = LinkingTree(4)
        for v in values:
            tree.add(v)
        assert partition({v: tree.find(v) for v in values}) == partition(slow_groups(values, 4))


def test_links_connect_what_all_pairs_connect(spark):
    values = near_values(random.Random(9), 12, 25, 8)
    want = partition(slow_groups(values, 4))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for tree_size in (50_000, 7):
        links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 4, tree_size)
        group = {v: v for v in signed} | {r.a: r.b for r in connected_components(links).collect()}
        assert partition({v % (1 << 64): g for v, g in group.items()}) == want


def test_long_path_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.a, r.b) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 201)}


def test_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [(5, long_text), (3, long_text + " end"), (3, long_text + " end"), (9, None), (8, ""), (None, " "),
            (None, "alone in the world"), (7, "some other words that stand apart")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    out = near_duplicate_groups(docs, 4, 4).collect()
    assert len(out) == len(rows)
    assert {(r.doc_id, r.component_id) for r in out} == {
        (5, 3), (3, 3), (9, 8), (8, 8), (None, 8), (None, None), (7, 7)}
    assert sorted(str(r.doc_id) for r in out if r.is_first) == ["3", "7", "8", "None"]
    assert near_duplicate_groups(docs.limit(0), 4, 4).count() == 0
