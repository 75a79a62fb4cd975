"""Quality rules as a ledger: every rule is evaluated once, and policies read the bits.

A document's row holds the measures and one bit for each rule that it fails. A
policy is a named set of rules, so a new version needs no new pass over the
texts, and what each rule costs follows from counts of the bit patterns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouts")

# name -> whether a document fails it; a rule's place is its bit, so new ones go to the end
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_windows": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 100 * F.col("n_symbols") > 20 * F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
    "short_or_long_words": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
    "shouting": lambda: 100 * F.col("n_shouts") > 10 * F.col("n_words"),
}
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "short_or_long_words"),
    "v2": tuple(RULES),
}


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words covered by windows of ``width`` words that occur twice or more in an array, the first time included."""

    def covered(keys: Column) -> Column:
        # windows sorted by content: repeated ones stand side by side
        same = lambda a, b: F.coalesce(F.get(keys, a)["h"] == F.get(keys, b)["h"], F.lit(False))
        repeated = F.filter(keys, lambda _, k: same(k, k - 1) | same(k, k + 1))
        places = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        return _given(places, steps)

    def steps(places: Column) -> Column:
        # each window adds what the next one doesn't cover
        added = F.transform(places, lambda p, k: F.least(F.coalesce(F.get(places, k + 1) - p, F.lit(width)), F.lit(width)))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    def windows(w: Column) -> Column:
        key = lambda i: F.struct(F.xxhash64(*(F.get(w, i + k) for k in range(width))).alias("h"), i.alias("at"))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - width), key))

    return F.when(F.size(words) > width, _given(windows(words), covered)).otherwise(0)


def measured(documents: DataFrame) -> DataFrame:
    """Add the MEASURES of each whole ``text``; null counts as empty. Columns of these names are replaced.

    ``word_chars`` are the characters in words, ``n_symbols`` those of
    ``#*$%&|<>``. Lines count if they have a word, and as repeated if they equal
    an earlier one. ``n_shouts`` counts words of capitals with two marks ``!``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            repeated_window_words(words).alias("n_repeat_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))

    found = {
        "of words": _given(F.filter(F.split(text, SPACE), lambda w: w != ""), of),
        "of lines": _given(lines, of_lines),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_shouts": F.regexp_count(text, F.lit(r"[A-Z]!!")),
    }
    result = documents.withColumns(found)
    for name in MEASURES:
        source = next((f"`{s}`.{name}" for s, own in _STRUCTS.items() if name in own), name)
        result = result.withColumn(name, F.col(source).cast("long"))
    return result.drop(*_STRUCTS)


_STRUCTS = {"of words": ("n_words", "word_chars", "n_repeat_words"), "of lines": ("n_lines", "n_dup_lines")}


def bits(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def ledger(documents: DataFrame) -> DataFrame:
    """Add the measures and ``failed``: one bit for each rule that a document fails."""
    flags = (F.when(fails(), F.lit(1 << k)).otherwise(0) for k, fails in enumerate(RULES.values()))
    return measured(documents).withColumn("failed", sum(flags, F.lit(0)).cast("long"))


def passes(policy: str) -> Column:
    """Whether a document of the ledger fails no rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: ``n_failed``, and ``n_only``, the documents that would stay without it.

    Rows are counted by bit pattern first, of which there are no more than sets of rules.
    """
    patterns = rows.groupBy("failed").count()
    in_policy = F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy])))
    rules = F.explode(F.map_from_arrays(F.array(*map(F.lit, POLICIES[policy])), F.array(*(F.lit(bits((r,))) for r in POLICIES[policy]))))
    each = patterns.select("count", in_policy.alias("failed"), rules.alias("rule", "bit"))
    n = lambda which: F.coalesce(F.sum(F.when(which, F.col("count"))), F.lit(0))
    only, any_ = F.col("failed") == F.col("bit"), F.col("failed").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(n(any_).alias("n_failed"), n(only).alias("n_only"))
