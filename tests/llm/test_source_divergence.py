import re
from collections import Counter, defaultdict

import numpy as np

from eventlens.llm import source_divergence
from eventlens.llm.source_divergence import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = TERM.findall(text.translate(CAPITALS))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups.add((lang, source))
    found = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        others = sorted(s for x, s in groups if x == lang)

        def shares(of):
            n = {t: sum(counts[lang, s][t] for s in of) for t in kept}
            return {t: 1 + 1_000_000_000 * (k + 2) // (sum(n.values()) + 2 * len(kept)) for t, k in n.items()}

        p, whole = shares([source]), shares(others)
        pairs = [(sum((p[t] - q) ** 2 // (p[t] + q) for t, q in shares([s]).items()), s) for s in others if s != source]
        terms = [((p[t] - q) ** 2 // (p[t] + q), t) for t, q in whole.items() if counts[lang, source][t] and p[t] > q]
        for part, items, most in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
            found |= {(lang, source, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)}
    return found


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 3000)
    monkeypatch.setattr(source_divergence, "SOURCE_TILE", 2)
    monkeypatch.setattr(source_divergence, "TERM_BLOCK", 20)
    rng = np.random.default_rng(3)
    words = ["a", "The", "İstanbul", "straße", "eightbyt", "ninebytes", "exactlysixteenby", "exactlysixteenbytes", "中文" * 30]
    words += ["z" * 700, "don't", "x1y", "ÀB", "\x00q", "É"] + ["w" + "abcdefghij"[i % 10] * (i % 23) for i in range(80)]
    rows = [(None, None, None), ("en", "", ""), ("xx", "alone", "rare words"), ("yy", "a", "few"), ("yy", "b", None)]
    for i in range(400):
        picked = rng.choice(len(words), rng.integers(0, 30), p=None)
        text = rng.choice([" ", "\n", "-"]).join(words[k] for k in picked)
        rows.append((["en", "de", None][i % 3], [None, "hot", "hot", "web", "ß"][int(rng.integers(5))], text))
    rows += rows[50:60]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, Term string")
    got = [tuple(r) for r in divergence(documents, min_docs=5).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 5, 10)


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
