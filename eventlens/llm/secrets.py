"""Secrets in texts: fixed patterns, and formats learnt from the credentials those patterns find.

The values of credentials found by pattern train one probabilistic automaton
for each kind, and other long tokens train one for ordinary text: a prefix tree
of the values, whose states are merged where their continuations are
statistically alike. Ordinary tokens stand apart from all pattern matches and
are no credential's value elsewhere. A token that no pattern matches is a secret
too if some credential format explains it far better than ordinary text does, by
a margin that few of the ordinary tokens held back from training reach. Some of
those may be keys that no pattern finds, so the margin isn't above them all.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored

VALUE = r"[A-Za-z0-9+/_.=-]"
ASSIGN = rf"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE}+)"""
# pattern, group whose length counts, least length
KINDS = {"assign": (ASSIGN, 2, 6), "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
LEARNT = "format"  # kind of the spans that only the automata find
CANDIDATE_CHARS = 16  # shorter tokens say too little about their format
FALSE_POSITIVES = 0.01  # share of distinct ordinary tokens that may pass for secrets

_PATTERNS = {kind: re.compile(p, re.ASCII | re.IGNORECASE * (kind == "assign")) for kind, (p, _, _) in KINDS.items()}
_CANDIDATE = re.compile(f"{VALUE}{{{CANDIDATE_CHARS},}}", re.ASCII)

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end (code points, end exclusive) of all pattern matches, by start, then kind."""
    found = []
    for order, (kind, (_, group, least)) in enumerate(KINDS.items()):
        for m in _PATTERNS[kind].finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


class Automaton:
    """Probabilistic automaton merged from the prefix tree of some values."""

    def __init__(self, values: list[str], confidence: float = 0.05, least: int = 12):
        self.edges: list[dict[str, list[int]]] = [{}]  # symbol -> [target, count]
        self.total, self.ends = [0], [0]
        self._slack, self._least = math.sqrt(0.5 * math.log(2 / confidence)), least
        for value in values:
            state = 0
            for symbol in value:
                self.total[state] += 1
                if symbol not in self.edges[state]:
                    self.edges[state][symbol] = [len(self.edges), 0]
                    self.edges.append({})
                    self.total.append(0)
                    self.ends.append(0)
                edge = self.edges[state][symbol]
                edge[1] += 1
                state = edge[0]
            self.total[state] += 1
            self.ends[state] += 1
        self._merge_states()
        self.symbols = len({symbol for value in values for symbol in value}) + 2

    def _differ(self, a: int, n_a: int, b: int, n_b: int) -> bool:
        """Whether a of n_a and b of n_b are shares too far apart for one source."""
        return abs(a / n_a - b / n_b) > self._slack * (1 / math.sqrt(n_a) + 1 / math.sqrt(n_b))

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states end, and go on, with like frequencies, and so do the states that follow."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n_a, n_b = self.total[a], self.total[b]
            if min(n_a, n_b) < self._least:
                continue
            if self._differ(self.ends[a], n_a, self.ends[b], n_b):
                return False
            for symbol in self.edges[a].keys() | self.edges[b].keys():
                x, y = (self.edges[s].get(symbol, (-1, 0)) for s in (a, b))
                if self._differ(x[1], n_a, y[1], n_b):
                    return False
                if x[0] >= 0 and y[0] >= 0:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the states that its symbols reach from ``into``."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.total[a] += self.total[b]
            self.ends[a] += self.ends[b]
            for symbol, (target, n) in self.edges[b].items():
                if symbol in self.edges[a]:
                    self.edges[a][symbol][1] += n
                    pairs.append((self.edges[a][symbol][0], target))
                else:
                    self.edges[a][symbol] = [target, n]

    def _merge_states(self) -> None:
        """From the root on, merge each next state into the first settled one that it is like, or settle it."""
        settled, known = [0], {0}
        while True:
            fringe = [(self.total[e[0]], s, c) for s in settled for c, e in self.edges[s].items() if e[0] not in known]
            if not fringe:
                return
            _, source, symbol = max(fringe)
            edge = self.edges[source][symbol]
            like = next((s for s in settled if self._alike(s, edge[0])), None)
            if like is None:
                settled.append(edge[0])
                known.add(edge[0])
            else:
                tree, edge[0] = edge[0], like
                self._fold(like, tree)

    def log_likelihood(self, value: str) -> float:
        """Log probability of a value; symbols that a state never saw are rare there."""
        state, result = 0, 0.0
        for symbol in value:
            target, n = self.edges[state].get(symbol, (state, 0))
            result += math.log((n + 0.1) / (self.total[state] + 0.1 * self.symbols))
            state = target
        return result + math.log((self.ends[state] + 0.1) / (self.total[state] + 0.1 * self.symbols))


@dataclass(frozen=True)
class Formats:
    """Automata of credential formats and of ordinary tokens, and how far their log likelihoods must differ."""

    credentials: list[Automaton]
    ordinary: list[Automaton]
    margin: float

    def excess(self, value: str) -> float:
        """How much better the best credential format explains a value than ordinary text does."""
        best, plain = (max((a.log_likelihood(value) for a in x), default=-math.inf) for x in (self.credentials, self.ordinary))
        return best - plain


def _typical(values: list[str]) -> Callable[[str], bool]:
    """Whether a token is as likely, symbol by symbol, in the format of these credentials as nearly all of them are."""
    automaton, held_back = Automaton([v for i, v in enumerate(values) if i % 4] or values), values[::4]
    likelihood = lambda token: automaton.log_likelihood(token) / len(token)
    least = sorted(map(likelihood, held_back))[len(held_back) // 20]
    return lambda token: likelihood(token) >= least - 0.05


def fit_formats(credentials: dict[str, list[str]], ordinary: list[str], least_margin: float = 8.0) -> Formats:
    """Learn formats from values by kind; every fourth ordinary token is held back to set the margin.

    Tokens that are typical of a credential format may be leaked keys, however
    many there are, so they count neither as ordinary nor for the margin. At most
    FALSE_POSITIVES of the others held back exceed it, so none of fewer than a
    hundred. Ordinary tokens count in capitals too, as any text can be in
    capitals. Numbers are
    always ordinary and have an automaton of their own, or they would look like codes.
    """
    def with_capitals(tokens: list[str]) -> list[str]:
        return [w for v in tokens for w in dict.fromkeys((v, v.upper()))]

    kinds = [values for _, values in sorted(credentials.items()) if values]
    if not kinds:
        return Formats([], [Automaton([])], math.inf)
    automata, typical = [Automaton(values) for values in kinds], [_typical(values) for values in kinds]
    plain = [token for token in ordinary if token.isdigit() or not any(is_typical(token) for is_typical in typical)]
    training = with_capitals([v for i, v in enumerate(plain) if i % 4])
    numbers = [v for v in training if v.isdigit()]
    known = [Automaton([v for v in training if not v.isdigit()]), *([Automaton(numbers)] if numbers else [])]
    formats = Formats(automata, known, 0.0)
    held_back = sorted(map(formats.excess, with_capitals(plain[::4])), reverse=True)
    reached = held_back[int(FALSE_POSITIVES * len(held_back))] if held_back else -math.inf
    return Formats(automata, known, max(least_margin, reached))


def learn_formats(documents: DataFrame, max_values: int = 1000) -> Formats:
    """Learn formats from the credentials in all texts, at most ``max_values`` of each kind.

    Those whose values have the lowest hash are taken, so a rerun takes the
    same ones. Equal values count once. Without credentials, nothing is learnt.
    Ordinary tokens touch no pattern match, and no credential has their value.
    """
    def values(kind: str, text: Column, pattern: str, group: int, wanted: Callable[[Column], Column]) -> Column:
        found = F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda v: wanted(v))
        return F.transform(found, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    def at_least(least: int) -> Callable[[Column], Column]:
        return lambda v: F.length(v) >= least

    by_pattern = {kind: ("(?i)" * (kind == "assign") + p, group, at_least(n)) for kind, (p, group, n) in KINDS.items()}
    credential = rf"(?i:{ASSIGN})|AKIA[A-Z0-9]{{16}}|(?=[0-9]*[a-f])[0-9a-f]{{16}}"
    # a match becomes a mark that tokens may contain, so that what touches it is told apart
    marked = F.regexp_replace("text", rf"(?i:{ASSIGN})|AKIA[A-Z0-9]{{16,}}|[0-9a-f]{{24,}}", "\0")
    tokens = rf"[\x00{VALUE[1:]}{{{CANDIDATE_CHARS},}}", 0, lambda v: ~v.contains("\0") & ~v.rlike(credential)
    every = [values(kind, F.col("text"), *how) for kind, how in by_pattern.items()] + [values("ordinary", marked, *tokens)]
    labelled = documents.select(F.explode(F.concat(*every)).alias("v")).select("v.*").distinct()
    labelled = stored(labelled.withColumn("hash", F.xxhash64("value")), "credential-values")

    def sample(rows: DataFrame, n: int) -> list[str]:
        return [r["value"] for r in rows.orderBy("hash", "value").limit(n).collect()]

    bare = F.btrim("value", F.lit(".=_-")).alias("bare")  # a full stop after a value isn't part of it
    is_ordinary = F.col("kind") == "ordinary"
    known = labelled.where(~is_ordinary).select(bare).distinct()
    ordinary = labelled.where(is_ordinary).withColumn("bare", bare).join(known, "bare", "left_anti")
    credentials = {k: sample(labelled.where(F.col("kind") == k), max_values) for k in KINDS}
    return fit_formats(credentials, sample(ordinary, 4 * max_values))


def all_spans(text: str, formats: Formats) -> list[Span]:
    """Pattern matches, and the tokens apart from them that look like credentials, by start."""
    spans = pattern_spans(text)
    taken = [(start, end) for _, start, end in spans]
    added = [
        (LEARNT, m.start(), m.end())
        for m in _CANDIDATE.finditer(text)
        if formats.excess(m[0]) > formats.margin and not any(s < m.end() and m.start() < e for s, e in taken)
    ]
    return sorted(spans + added, key=lambda s: s[1]) if added else spans


def secrets(text: Column, formats: Formats) -> Column:
    """Array of kind, start and end (code points, end exclusive) of the secrets in each whole text; null counts as empty."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t, formats)] for t in texts]
            yield pd.Series(spans, dtype=object)

    return find(F.coalesce(text, F.lit("")))


def redacted(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mask``. Null stays null."""
    empty = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        done = F.when(apart, F.concat(state["done"], kept, F.lit(mask))).otherwise(state["done"])
        return F.struct(done.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    whole = F.aggregate(spans, empty, cut, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
