"""Text counts against plain Python, and verdicts on a table with planted junk."""

import random
import re

from pyspark.sql import functions as F

from kestrel.llm.quality import quality_verdicts, text_statistics

SCHEMA = "doc_id long, text string, lang string, source string, distance string, x0 string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


def test_counts_equal_definition(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "a b c d e", "a b c d e f a b c d e", "a\n\na\n a\na", "é ñ 😀 #|<x>",
             " ".join(["again"] * 30), "w" * 20_000]
    texts += [rng.choice(["", " "]) + "".join(rng.choice(["a", "b", "cd"]) + rng.choice([" ", " ", "\n", "\t  "])
                                              for _ in range(rng.randrange(120))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: tuple(r.s)[:5] for r in docs.select("i", text_statistics(F.col("text")).alias("s")).collect()}
    assert got == {i: slow_counts(t) for i, t in enumerate(texts)}


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randrange(2, 9)))
                        + rng.choice(["", "", "", "", ",", "."]) for _ in range(n))

    rows = [(i, prose(rng.choice([12, 60, 300, 900])), rng.choice(["en", "fr", None]),
             rng.choice(["a", "a", "b", None]), "", "") for i in range(600)]
    junk = [(1000 + i, re.sub(" ", "$$$ ### ", prose(200)), "en", "a", "", "") for i in range(60)]
    odd = [(2000, None, None, None, None, None), (2001, "few words", "en", "a", "", ""),
           (2002, "same five words come again " * 9, "en", "a", "", ""), (None, prose(80), "xx", "new", "", "")]
    out = quality_verdicts(spark.createDataFrame(rows + junk + odd + odd[3:], SCHEMA)).collect()
    assert len(out) == len(rows + junk + odd) + 1
    kept = {r.doc_id: r.kept for r in out}
    assert sum(kept[r[0]] for r in rows) >= 598 and not any(kept[r[0]] for r in junk)
    assert not kept[2000] and not kept[2001] and not kept[2002] and kept[None]
    assert {r.doc_id for r in out if r.base_failed} == {2000, 2001, 2002}


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0
