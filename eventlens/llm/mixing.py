"""Mixing a corpus to target weights: raking to several marginals, then sampling by calibrated rates.

Tokens are summed by cell, a combination of the categories that have targets.
Iterative proportional fitting scales the cells until the kept tokens have the
target share of every source, language and topic, with no cell above what it
has. The ratio of kept to present tokens is the cell's sampling rate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.operators.common import broadcast_if_small

OTHER = "(other)"
MAX_CELLS = 20_000  # more are raked on the cluster, to the same rates
ROUNDS = 100

Targets = dict[str, dict[str, float]]


def _grain(total: float) -> float:
    """Step that amounts of kept tokens are cut to: up to ``total``, their sums are then exact in any order."""
    return 2.0 ** (math.frexp(total)[1] - 52)


def rake(cells: dict[tuple[str, ...], float], targets: list[dict[str, float]], keep: float, rounds: int = ROUNDS) -> dict[tuple[str, ...], float]:
    """Sampling rate of each cell, so that ``keep`` of all tokens stay, in the target shares where cells allow it."""
    present = sum(cells.values())
    total, grain = keep * present, _grain(present)
    kept = {cell: math.floor(keep * n / grain) * grain for cell, n in cells.items()}
    for _ in range(rounds):
        for axis, shares in enumerate(targets):
            sums: dict[str, float] = {}
            for cell, n in kept.items():
                sums[cell[axis]] = sums.get(cell[axis], 0.0) + n
            factors = {k: total * shares.get(k, 0.0) / n if n > 0 else 1.0 for k, n in sums.items()}
            for cell, n in kept.items():
                kept[cell] = math.floor(min(cells[cell], n * factors[cell[axis]]) / grain) * grain
    return {cell: kept[cell] / n if n else 1.0 for cell, n in cells.items()}


def rake_table(cells: DataFrame, names: list[str], shares: list[DataFrame], keep: float, rounds: int = ROUNDS) -> DataFrame:
    """The same rates as :func:`rake`, for any number of cells: their categories ``names``, and ``sampling_rate``.

    ``cells`` has the tokens ``n`` of each, and each table of ``shares`` a category and its target ``share``.
    """
    present = cells.agg(F.sum("n")).first()[0] or 0.0
    total, grain = keep * present, _grain(present)
    kept = cells.withColumn("kept", F.floor(keep * F.col("n") / grain) * grain)
    for _ in range(rounds):
        for name, target in zip(names, shares):
            sums = kept.groupBy(name).agg(F.sum("kept").alias("of category")).join(target, name, "left")
            factor = F.when(F.col("of category") > 0, total * F.coalesce("share", F.lit(0.0)) / F.col("of category")).otherwise(1.0)
            scaled = kept.join(sums.select(name, factor.alias("factor")), name)
            kept = scaled.withColumn("kept", F.floor(F.least("n", F.col("kept") * F.col("factor")) / grain) * grain).drop("factor")
        kept = stored(kept, "raked-cells")
    return kept.select(*names, F.when(F.col("n") > 0, F.col("kept") / F.col("n")).otherwise(1.0).alias("sampling_rate"))


def tempered(cells: DataFrame, name: str, exponent: float = 0.7) -> DataFrame:
    """Target ``share`` of each category in proportion to a power of its present tokens: below 1, small categories gain."""
    powers = cells.groupBy(name).agg(F.sum("n").alias("n")).where("n > 0").select(name, F.pow("n", F.lit(exponent)).alias("power"))
    total = powers.agg(F.sum(F.col("power").cast("decimal(28,10)")).cast("double")).first()[0] or 1.0  # exact in any order
    return stored(powers.select(name, (F.col("power") / total).alias("share")), "shares")


def _category(name: str) -> Column:
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(OTHER))


def with_rates(documents: DataFrame, categories: list[str], tokens: Column, keep: float = 0.8, targets: Targets | None = None) -> DataFrame:
    """Add ``sampling_rate`` to each document, by its cell.

    Without ``targets`` of a category, they are the present shares, tempered. A
    null category is one of its own. Up to MAX_CELLS combinations are raked on
    the driver, more on the cluster, in the same steps: the rates don't depend
    on where. A column named ``sampling_rate`` is replaced.
    """
    spark = documents.sparkSession
    names = [f"cell {i}" for i in range(len(categories))]
    keys = [_category(c).alias(n) for c, n in zip(categories, names)]
    cells = stored(documents.groupBy(*keys).agg(F.coalesce(F.sum(tokens).cast("double"), F.lit(0.0)).alias("n")), "cells")
    given = {n: spark.createDataFrame(list(t.items()), f"`{n}` string, share double") for c, n in zip(categories, names) if (t := (targets or {}).get(c))}
    shares = [given[n] if n in given else tempered(cells, n) for n in names]
    found = cells.limit(MAX_CELLS + 1).collect()
    if len(found) > MAX_CELLS:
        table = rake_table(cells, names, shares, keep)
    else:
        present = {tuple(r[n] for n in names): r["n"] for r in found}
        rates = [(*cell, rate) for cell, rate in rake(present, [dict(map(tuple, t.collect())) for t in shares], keep).items()]
        schema = ", ".join([*(f"`{n}` string" for n in names), "sampling_rate double"])
        table = broadcast_if_small(spark.createDataFrame(rates, schema), known_rows=len(rates))
    keyed = documents.drop("sampling_rate").withColumns({n: _category(c) for c, n in zip(categories, names)})
    return keyed.join(table, names, "left").drop(*names)


def is_sampled(seed: int = 0) -> Column:
    """Whether a document with a ``sampling_rate`` is in the sample: always the same for the same id and text."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(1 << 52)) / float(1 << 52)
    return draw < F.col("sampling_rate")


def topic(text: Column) -> Column:
    """A coarse topic of a text by what it is about on its face."""
    return (
        F.when(F.coalesce(F.length(text), F.lit(0)) < 300, "note")
        .when(text.rlike(r"[Ll]icen[cs]e|[Cc]opyright"), "legal")
        .when(text.rlike(r"@[A-Za-z0-9-]+\.|\([0-9]{3}\) ?[0-9]{3}"), "contact")
        .when(F.length(text) > 10_000, "long read")
        .otherwise("article")
    )
