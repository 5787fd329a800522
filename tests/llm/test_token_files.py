"""Stored token ids against the tokenizers library on whole texts."""

import os
import random

from tokenizers import Tokenizer

from kestrel.llm import token_files
from kestrel.session import work_dir

SCHEMA = "doc_id long, text string, part string, ids string"


def test_ids_and_starts(spark):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    odd = ["Don't", "É", "é", "ΑΣ", " ", "\n", "\x85", " ", "12a", "<|endoftext|>", "漢字", "!?", "\x1c", "word", "　"]
    texts = [None, "", "long " * 30_000] + ["".join(rng.choices(odd + [" "] * 5, k=rng.randrange(40)))
                                           for _ in range(300)]
    rows = [(i * 3, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no id", "", ""), (6, "twice", "", "")]
    folder = work_dir(spark, "test-tokens")
    token_files.write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(5), folder, path, 2)
    out = {(r.doc_id, r.start): (r.n_tokens, r.ids) for r in token_files.read_tokens(spark, folder).collect()}
    want, start = {}, 0
    for key, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want[key, start] = (len(ids), ids)
        start += len(ids)
    assert out == want


def test_plain_words_need_only_the_model():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True

    class Watched:
        model, asked = library.model, []

        def encode(self, text, **options):
            self.asked.append(text)
            return library.encode(text, **options)

    letters = [chr(c) for c in range(0xc0, 0x180)]
    marks = [chr(c) for c in range(0x21, 0x7f) if not chr(c).isalnum()]
    plain = ["the", "straße", "été.", "naïve?!", "dogs'", "...", "ÿ", *(f"word{m}" for m in marks)]
    odd = ["don't", "(a)", "x2", "'s'", "Été", "a÷b", "e\u0301t", "漢字", "<|endoftext|>", "\x00"]
    words = [*plain, *odd, *letters, *(f"a{c}e{m}" for c, m in zip(letters, marks * 6))]
    ids, counts = token_files.WordIds(Watched(), 2).encode([w.encode() for w in words])
    want = [library.encode(w, add_special_tokens=False).ids + [2] for w in words]
    assert counts.tolist() == list(map(len, want))
    assert ids.tolist() == sum(want, [])
    assert not set(plain) & set(Watched.asked) and set(odd) <= set(Watched.asked)


def test_empty_table(spark):
    folder = work_dir(spark, "test-tokens")
    token_files.write_tokens(spark.createDataFrame([], SCHEMA), folder,
                             os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    assert token_files.read_tokens(spark, folder).count() == 0
