import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import token_files
from eventlens.llm.common import new_folder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "It's  A\n\ntest,  1234.", "<|endoftext|> a<|startoftext|>b", "Ünïcode É ΑΣ ΑΣ. İi 日本", "x y\x1cz ,. .,", "a" * 5000]


def test_code_lengths_are_optimal_and_limited():
    def huffman_cost(counts):
        items, cost = sorted(counts), 0
        while len(items) > 1:
            pair = items.pop(0) + items.pop(0)
            cost += pair
            items = sorted([*items, pair])
        return cost

    rng = np.random.default_rng(1)
    for n in (2, 3, 17, 60):
        counts = rng.zipf(1.4, n).clip(max=10**6)
        assert (token_files.code_lengths(counts, 40) * counts).sum() == huffman_cost(counts.tolist())
        short = token_files.code_lengths(counts, 6)
        assert short.max() <= 6 and (2.0**-short).sum() <= 1
    assert token_files.code_lengths(2 ** np.arange(5), 3).tolist() == [3, 3, 3, 3, 1]
    with pytest.raises(ValueError):
        token_files.code_lengths(np.ones(9), 3)


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
def test_codebook_round_trip(n):
    ids = np.random.default_rng(n).geometric(0.01, n).astype("<u4")
    used, counts = np.unique(ids, return_counts=True)
    book = token_files.Codebook(used, token_files.code_lengths(counts))
    payload, checkpoints = book.encode(ids)
    assert book.decode(payload, checkpoints, n).tolist() == ids.tolist()


def test_files_give_back_the_ids_of_the_library(spark):
    library = Tokenizer.from_file(PATH)
    rows = [(i * 7 % 31, t) for i, t in enumerate(ODD * 3)] + [(3, "twice"), (3, "twice"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("other")).repartition(5)
    folder = new_folder(spark, "test-token-files")
    token_files.write_token_files(docs, folder, PATH, end_id=2)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")
    want, start = [], 0
    for doc_id, text in sorted(rows, key=key):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        want.append((doc_id, start, zlib.crc32(ids)))
        start += len(ids) // 4
    assert [(r["doc_id"], r["start"], zlib.crc32(r["ids"])) for r in got] == want


def test_every_letter_before_a_mark_equals_the_library():
    encoder, library = token_files.WordEncoder(PATH), Tokenizer.from_file(PATH)
    words = [w for c in map(chr, range(0x21, 0x250)) for w in (f"{c},", f"{c}.", f"KE{c},", f"a{c}b.")]
    words += ["T.C. KİMLİK BELGESİ, ANKARA"]
    for word in words:
        ids = np.array(library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.text(word) == ids, word


def test_new_words_of_letters_are_encoded_together(monkeypatch):
    encoder, library = token_files.WordEncoder(PATH), Tokenizer.from_file(PATH)
    text = " ".join(f"{a}{b}Été{a}{'.,!'[i % 3]}" for i, a in enumerate("abcdefghij") for b in "KLMNOPQRST")
    one_by_one, encode = [], encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda word: one_by_one.append(word) or encode(word))
    assert encoder.text(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert sorted(one_by_one) == ["!", ",", "."]


def test_forgetting_words_keeps_ids(monkeypatch):
    monkeypatch.setattr(token_files, "MAX_WORDS", 2)
    monkeypatch.setattr(token_files, "MAX_WORD_CHARS", 4)
    monkeypatch.setattr(token_files, "WORDS", 2)
    encoder, text = token_files.WordEncoder(PATH), "Some words, some longer; some\n\nwords again x1y2z3."
    assert [encoder.text(t) for t in (text, "", text)] == [encoder.encode(t) for t in (text, "", text)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = new_folder(spark, "test-token-files")
    token_files.write_token_files(docs, folder, PATH, end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0
