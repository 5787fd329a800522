"""Personal data against the plain patterns; all names and numbers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from kestrel.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, digits[::-1]))) % 10 == 0


def slow_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".") if kind == "ip"),
                    "card": 12 <= len(digits) <= 19 and luhn(digits or "0"), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, m.end(), kind))
    return sorted(found)


def documents():
    rng = random.Random(6)
    bits = ["a.b@c.de", "x@y", "@", ".", "-", "_", " ", "é😀", "1.2.3.4", "300.1.1.1", "010.2.3.255", "+1 (212) 555-0100",
            "+", "4111 1111 1111 1111", "4111111111111112", "79927398713", "q%w+e@a-b.c.d", "\n", "7", "word ", "(", ")"]
    return [None, "", "1" * 30_000, "a" * 30_000 + "@b.c", "a@" + "b." * 8_000 + "c"] + \
        ["".join(rng.choices(bits, k=rng.randrange(25))) for _ in range(600)]


def test_exact_spans_equal_the_patterns(spark):
    texts = documents()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    got = {r.doc_id: [tuple(s) for s in r.s] for r in docs.select(
        "doc_id", pii.exact_spans(F.coalesce("text", F.lit(""))).alias("s")).collect()}
    assert got == {i: slow_spans(t) for i, t in enumerate(texts)}


def test_look_alikes_are_added_and_hidden(spark):
    rng = random.Random(7)

    def phone():
        return f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"

    texts = [f"call me at +1 {phone()} or write, number {i} of {rng.randrange(99)}" for i in range(400)]
    texts += ["order 12 of 2024-01-05 for 3.50, then 17 and 1999"] * 50 + [f"call me at {phone()} today", None]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id int, text string, spans string, start string")
    found = pii.find_personal_data(docs)
    rows = {r.doc_id: r for r in found.withColumn("clean", pii.redacted(F.col("text"), F.col("spans"))).collect()}
    assert rows[450].exact == [] and [s.kind for s in rows[450].spans] == ["phone"]
    assert rows[450].clean == "call me at <PHONE> today"
    assert all(set(r.exact) <= set(r.spans) for r in rows.values())
    assert all(rows[i].spans == [] for i in range(400, 450)) and rows[451].clean is None


def test_numbers_without_plus_are_found_however_many_they_are(spark):
    rng = random.Random(8)
    codes = ["+1 ", "+1 ", ""]
    texts = [f"call {codes[i % 3]}({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} in room {i}" for i in range(600)]
    texts += [f"{i} of 2024-01-{i % 28 + 1:02d} for {i}.50, pages 1999 and 20240105123000" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert found == {i: [("phone", t[5:t.index(" in")])] if i < 600 else [] for i, t in enumerate(texts)}


def test_numbers_side_by_side_are_told_apart(spark):
    rng = random.Random(9)

    def phone():
        return f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"

    def card():
        return next(c for c in iter(lambda: str(rng.randrange(10**15, 10**16)), "") if luhn(c))

    texts = [f"{phone()} and {card()} or 10.2.{i}.7 on {i} days" for i in range(250)]
    a, b, c = phone(), card(), card()
    rows = [([("phone", a), ("ip", "190.137.223.204")], f"by {a} 190.137.223.204 or"),
            ([("card", b), ("card", c)], f"by {b} {c} or"), ([("phone", a), ("card", b)], f"by {a} {b} or"),
            ([("phone", a)], f"by {a}, 5th street")]
    docs = spark.createDataFrame(list(enumerate([t for _, t in rows] + texts)), "doc_id int, text string")
    found = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert [found[i] for i in range(len(rows))] == [want for want, _ in rows]


def test_sample_stays_small_when_one_text_fills_the_table(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("call 12").alias("text"))
    rows = pii.examples(docs).collect()
    assert sorted((r.kind, r.label, r.n) for r in rows) == [("card", 0.0, 8000), ("phone", 0.0, 8000)]
    assert len(rows) == 2


def test_a_single_text_fits_the_trees_and_sets_the_threshold(spark):
    """One text holds the only card number, which is made up; whatever text that is, it is learned from."""
    for i in range(4):
        docs = spark.createDataFrame([(1, f"card 4539 1488 0343 6467 in room {i}"), (2, "pages 1999 and 12")], "doc_id int, text string")
        assert pii.fit(docs).thresholds.keys() == {"card"}


def test_rare_numbers_of_a_large_table_are_learned_from(spark):
    """Two made-up card numbers among 60,000 texts."""
    cards = {1: "card 4539 1488 0343 6467", 2: "card 4485275742308327"}
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.coalesce(
        *[F.when(F.col("id") == i, text) for i, text in cards.items()], F.concat(F.lit("room "), F.col("id") % 50)).alias("text"))
    assert sum(r.n for r in pii.examples(docs).where("kind = 'card' and label = 1").collect()) == 2


def test_table_without_numbers(spark):
    docs = spark.createDataFrame([(1, "no data")], "doc_id int, text string")
    assert [r.spans for r in pii.find_personal_data(docs).collect()] == [[]]
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_long_rows_of_numbers(spark):
    """Made-up card numbers in a row of thousands of numbers, which is searched in windows."""
    rng = random.Random(4)
    cards = ["4539 1488 0343 6467", "4485275742308327", "6011000990139424"]
    parts = [rng.choice(cards) if i % 97 == 0 else str(rng.randrange(1, 999)) for i in range(3000)]
    texts = [(i, f"card {rng.choice(cards)} of {rng.randrange(1990, 2030)} costs {rng.randrange(99)}.50 and more") for i in range(200)]
    docs = spark.createDataFrame([*texts, (900, " | ".join(parts)), (901, " ".join(parts))], "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs).where("doc_id >= 900").collect()}
    assert {(s.start, s.end) for s in found[900].exact} == {
        m.span() for m in re.finditer("|".join(cards), found[900].text)}
    for r in found.values():
        spans = sorted((s.start, s.end) for s in r.spans)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
