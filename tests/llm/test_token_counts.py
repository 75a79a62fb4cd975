import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a   b", "a\n b", "a \nb", "a\n\nb", "a\n\n  b \n", "\ta\t b", "word, word. it's WE'LL 're",
    "<|endoftext|>", "x <|endoftext|> y", "x<|endoftext|><|endoftext|> y", "<|endoftext", "été Straße 日本語 🙂🙂 á", "a b  c\x1cd \x1f e\x00",
    "x" * 3000, "ab" * 999 + " " * 500 + "1234567890" * 30, "$$$ *** ,,, ... .,.,", "don't 'tis o'clock'", "\r\n\r\n x\r\n",
]  # made-up texts with unusual spaces, special tokens and scripts


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_counts_equal_the_library(counter, library):
    texts = [*ODD, " ".join(ODD), "".join(ODD)]
    assert counter.count(texts).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.count([]).tolist() == []


@pytest.mark.parametrize("n", [8193, 16_384, 30_000])
def test_many_irregular_gaps(counter, library, n):
    source = "def f(x):\n" + "    if x:  # indented\n        return  x\n" * (n // 4)
    texts = ["a  b" * n, "plain words", source]
    assert counter.count(texts).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aehtns TE'sl,.\n\t 12é $<|>"), max_size=60) | st.text(max_size=30))
def test_counts_equal_the_library_on_random_texts(counter, library, text):
    assert counter.count([text])[0] == len(library.encode(text, add_special_tokens=False).ids)


def test_forgetting_compiled_states_keeps_counts(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 20)
    monkeypatch.setattr(token_counts, "MAX_CHUNKS", 3)
    text = "the quick brown foxes jumped over internationalization, twice. " * 3
    assert counter.count([text])[0] == len(library.encode(text, add_special_tokens=False).ids)


def test_columns_of_documents(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "one two", "y"), (2, "word " * 1025, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = token_counts.with_token_counts(docs, PATH)
    assert got.columns == ["doc_id", "text", "n_tokens", "n_bytes", "over_limit"]
    found = sorted(tuple(r) for r in got.select(F.coalesce("doc_id", F.lit(0)), "n_bytes", "n_tokens", "over_limit").collect())
    assert found == [(0, 7, 2, False), (1, 0, 0, False), (1, 0, 0, False), (2, 5125, 1026, True)]
    assert token_counts.with_token_counts(docs.limit(0), PATH).count() == 0


def test_words_of_a_list_by_line_equal_the_library(counter, library):
    texts = ["\n".join(f"word{'s' * (i % 3)}" for i in range(3000)), "of.\nThe end, of\nit. a\n\nb x\ny\nz, \nq"]
    assert counter.count(texts).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_words_with_marks_at_their_end_equal_the_library(counter, library):
    text = "So### it ends&&& here!!? a.,b $$$, été... x;;:: %% don't!!"
    assert counter.count([text])[0] == len(library.encode(text, add_special_tokens=False).ids)


def test_no_state_is_compiled_after_the_end_of_a_piece(counter):
    counter.transducer.restart()
    assert counter.transducer.count("q") == 1 and len(counter.transducer.cuts) == 1


def test_new_words_are_read_side_by_side(counter, library, monkeypatch):
    alone, count = [], counter.transducer.count
    monkeypatch.setattr(counter.transducer, "count", lambda piece: alone.append(piece) or count(piece))
    text = " ".join(f"{a}{b}word{a}é{'.,!'[i % 3]}\n{b}" for i, a in enumerate("abcdefghij") for b in "KLMNOPQRST") + " " + "x" * 100
    assert counter.count([text])[0] == len(library.encode(text, add_special_tokens=False).ids)
    assert len(alone) == 1  # the long one
