import random
import string

import pytest
from pyspark.sql import functions as F

from eventlens.llm import secrets

# all credentials here are made up
KEY, HEX = "AKIA" + "X7Q2" * 4, "0123456789abcdef01234567"


def test_pattern_spans():
    text = f'Password = "abc123"; tokeN:abc; {HEX} é {KEY}. api-key=1234567 apikey="abcdef'
    got = [(k, text[a:b]) for k, a, b in secrets.pattern_spans(text)]
    assert got == [("assign", 'Password = "abc123'), ("hex", HEX), ("access", KEY), ("assign", 'apikey="abcdef')]
    both = secrets.pattern_spans("token=" + HEX)
    assert both == [("assign", 0, 30), ("hex", 6, 30)]
    # a match that is too short still takes its characters
    assert secrets.pattern_spans("secret=token =abcdefgh") == []
    assert secrets.pattern_spans("toKen=abcdefgh") == [] and secrets.pattern_spans("") == []


def test_automaton_prefers_its_own_format():
    rng = random.Random(3)
    make = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    keys = ["sk-" + make("0123456789abcdef", 20) for _ in range(400)]
    words = ["".join(rng.choice(["ther", "ing", "ation", "ed"]) for _ in range(6)) for _ in range(800)]
    formats = secrets.fit_formats({"key": keys}, words)
    fresh = "sk-" + make("0123456789abcdef", 20)
    text = f"some therationingeding and {fresh} too"
    assert [(k, text[a:b]) for k, a, b in secrets.all_spans(text, formats)] == [("format", fresh)]
    assert len(secrets.Automaton(keys).edges[0]) == 1  # all begin alike


def test_documents_with_and_without_secrets(spark):
    rng = random.Random(4)
    code = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(30))
    rows = [(i, f"word password={code()} more {'ordinarywordswith' + 'out' * (i % 5)}", "x") for i in range(200)]
    rows += [(None, None, "x"), (1, "", None), (1, "", None), (2, f"é🙂 token={HEX} and {HEX}", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = docs.withColumn("s", secrets.secrets(F.col("text"), secrets.learn_formats(docs)))
    got = found.withColumn("clean", secrets.redacted(F.col("text"), F.col("s"))).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r["text"] or ""
        assert [tuple(s) for s in r["s"]] == secrets.pattern_spans(text)
        assert r["clean"] is None if r["text"] is None else HEX not in r["clean"] and "password" not in r["clean"]
    assert got[-1]["clean"] == "é🙂 [secret] and [secret]"
    assert docs.limit(0).select(secrets.secrets(F.col("text"), secrets.learn_formats(docs.limit(0)))).count() == 0


def test_bare_keys_of_a_quoted_format_are_found(spark):
    rng = random.Random(5)
    make = lambda: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789") for _ in range(32))
    word = lambda: "".join(rng.choice(["ther", "ing", "ation", "ed", "en"]) for _ in range(7))
    quoted = [f'{word()} {rng.choice(["password: ", "api_key="])}"{make()}" {word()}' for _ in range(300)]
    known = quoted[0].split('"')[1]
    bare = [make() for _ in range(5)]
    texts = quoted + [f"{word()} {word()} {4 * 10**15 + rng.randrange(10**15)}" for _ in range(600)]
    texts += [f"{word()} and {key} too" for key in [*bare, known]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.withColumn("s", secrets.secrets(F.col("text"), secrets.learn_formats(docs))).orderBy("doc_id").collect()
    spans = [[r["text"][s["start"] : s["end"]] for s in r["s"] if s["kind"] == secrets.LEARNT] for r in found]
    assert spans == [[]] * 900 + [[key] for key in [*bare, known]]


@pytest.mark.parametrize("n_bare", [4, 20, 100])
def test_bare_keys_are_found_however_many_there_are(spark, n_bare):
    rng = random.Random(n_bare)
    key = lambda: "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(32))  # made up
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 22))) for _ in range(3000)]
    texts = [f'Set password = "{key()}" now' for _ in range(300)] + [" ".join(rng.choices(words, k=60)) for _ in range(600)]
    texts += [f"see {key()} there" for _ in range(n_bare)]
    learnt = secrets.learn_formats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = [sum(kind == secrets.LEARNT for kind, _, _ in secrets.all_spans(t, learnt)) for t in texts]
    assert sum(found[900:]) >= 0.9 * n_bare and sum(found[:900]) <= 3
