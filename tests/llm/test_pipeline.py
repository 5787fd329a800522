"""The stages from raw documents to tokens, over odd rows and an empty table."""

import random

import corpus_pipeline
from kestrel.llm import bpe, jobs
from kestrel.session import work_dir

# Columns of documents, and extra ones with names that the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row string, kept string, fingerprint string, copies string, ids string")


def prose(rng):
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randrange(2, 9))) for _ in range(400)]
    return " ".join(rng.choices(words, k=rng.randrange(60, 90))) + "."


def document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, len(text or ""), "row", None, "x", "2", ""


def documents_folder(spark, rows):
    folder = work_dir(spark, "pipeline_test")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_each_stage_does_its_work_on_odd_rows(spark):
    rng = random.Random(3)
    texts = [prose(rng) for _ in range(40)]
    rows = [document(i, t, source=rng.choice(["web", "news"])) for i, t in enumerate(texts)]
    rows += [document(100, texts[0]), document(101, texts[0]), document(1, texts[1])]
    rows += [document(102, None), document(103, ""), document(104, "spam spam " * 200)]
    # A made-up address.
    rows += [document(105, prose(rng) + " Write to jo.doe@example.org today", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    folder, after = documents_folder(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        path = work_dir(spark, "pipeline_test")
        stage(spark, docs, folder).write.parquet(path)
        before, docs = docs.columns, spark.read.parquet(path)
        assert name == "tokens" or docs.columns == before
        after[name] = docs.collect()
    ids = {name: sorted(r.doc_id for r in found) for name, found in after.items()}
    assert not {102, 103, 104} & set(ids["quality rules"])
    assert {0, 100, 101, 105} <= set(ids["quality rules"])
    assert ids["near duplicates"] == sorted(set(ids["quality rules"]) - {100, 101})
    assert ids["personal data"] == ids["near duplicates"]
    assert not any("jo.doe@" in r.text for r in after["personal data"])
    untouched = {r.doc_id: r.text for r in after["personal data"] if r.doc_id < 40}
    assert untouched == {i: texts[i] for i in untouched}
    assert set(ids["source mix"]) <= set(ids["personal data"]) and ids["tokens"] == ids["source mix"]
    ranks = bpe.read_ranks(jobs.tokenizer_file(jobs.BYTE_RANKS))
    tokens = {rank: token for token, rank in ranks.items()}
    mixed = {r.doc_id: r.text for r in after["source mix"]}
    assert all(b"".join(tokens[i] for i in r.ids).decode() == mixed[r.doc_id] for r in after["tokens"])


def test_empty_table(spark):
    assert corpus_pipeline.run(spark, documents_folder(spark, [])).count() == 0
