"""Source targets and systematic sampling against plain computations."""

import random

import pytest

from kestrel.llm.mixing import mix_sources, repeated, source_targets

SCHEMA = "doc_id long, text string, source string, size string, first string"


def slow_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if shares[s] > most * sizes[s]]
        if not over:
            return fixed | shares
        fixed |= {s: most * sizes[s] for s in over}


def test_targets_equal_repeated_resharing(spark):
    rng = random.Random(4)
    for n in (1, 2, 5, 12):
        sizes = {f"s{i}" if i else None: rng.choice([0, 1, 40, 40, 900, 20_000]) for i in range(n)}
        sizes["zz"] = 10
        table = spark.createDataFrame([(s, v, 0) for s, v in sizes.items()],
                                      "source string, source_size long, first long")
        got = {r.source: r.target for r in source_targets(table, (5, 2, 1), 3).collect()}
        assert got == pytest.approx(slow_targets(sizes))


def test_mix_takes_the_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(60)), rng.choice(["a", "a", "a", "b", "c", None]), "?", "?")
            for i in range(3000)]
    rows += [(1, None, "d", "?", "?"), (None, "a b", "d", "?", "?"), (1, "a b", "d", "?", "?")] + rows[:50]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mix_sources(docs).collect()
    assert len(out) == len(rows)
    taken, target = {}, {}
    for r in out:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in taken)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))
    assert repeated(mix_sources(docs)).count() == sum(r.copies for r in out)


def test_empty_table_and_texts(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, None, None, "", "")], SCHEMA)
    assert [(r.size, r.target, r.copies) for r in mix_sources(blank).collect()] == [(0, 0.0, 0)]
