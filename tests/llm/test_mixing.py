import pytest
from pyspark.sql import functions as F

from eventlens.llm import mixing


def test_raking_meets_every_marginal():
    cells = {(a, b): n for a, row in {"x": (800, 100), "y": (50, 250)}.items() for b, n in zip("pq", row)}
    targets = [{"x": 0.5, "y": 0.5}, {"p": 0.4, "q": 0.6}]
    rates = mixing.rake(cells, targets, keep=0.3)
    kept = {c: rates[c] * n for c, n in cells.items()}
    assert all(0 <= r <= 1 for r in rates.values())
    for axis, shares in enumerate(targets):
        for value, share in shares.items():
            assert sum(n for c, n in kept.items() if c[axis] == value) == pytest.approx(360 * share, rel=1e-6)
    assert mixing.rake({}, [], 0.5) == {}


def test_sample_has_the_target_shares(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        F.lit("de").alias("lang"), F.lit("old").alias("sampling_rate"),
    )
    targets = {"source": {"hot": 0.2, mixing.OTHER: 0.3, **{f"s{k}": 0.1 for k in range(5)}}}
    rated = mixing.with_rates(docs, ["source", "lang"], F.lit(1), keep=0.5, targets=targets)
    assert rated.columns == docs.columns
    kept = rated.where(mixing.is_sampled())
    n = {r["source"]: r["count"] for r in kept.groupBy("source").count().collect()}
    assert sum(n.values()) == pytest.approx(10_000, rel=0.05)
    assert n["hot"] == pytest.approx(2000, rel=0.1) and n[None] == pytest.approx(3000, rel=0.1) and n["s3"] == pytest.approx(1000, rel=0.1)
    assert mixing.with_rates(docs.limit(0), ["source"], F.lit(1)).count() == 0


def test_thousands_of_categories_are_raked_on_the_cluster(spark, monkeypatch):
    source = F.concat(F.lit("web"), F.floor(F.pow(F.rand(1), 2) * 5000))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), source.alias("source"), F.col("id").alias("text"), (F.col("id") % 3).alias("lang"))
    docs = spark.createDataFrame(docs.toPandas())
    by_driver = mixing.with_rates(docs, ["source", "lang"], F.lit(2))
    monkeypatch.setattr(mixing, "MAX_CELLS", 1000)
    by_cluster = mixing.with_rates(docs, ["source", "lang"], F.lit(2))
    both = by_driver.select("doc_id", F.col("sampling_rate").alias("a")).join(by_cluster, "doc_id")
    n, apart = both.agg(F.count("a"), F.max(F.abs(F.col("a") - F.col("sampling_rate")))).first()
    assert n == 60_000 and apart < 0.01


def test_rates_do_not_depend_on_where_cells_are_raked(spark, monkeypatch):
    rows = [(i, "abcde"[i * i % 5], "xyz"[i * i * i % 7 % 3], 1 + i * i % 977) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long").coalesce(2)
    rates = []
    for cells in (mixing.MAX_CELLS, 1):
        monkeypatch.setattr(mixing, "MAX_CELLS", cells)
        rates.append(sorted(mixing.with_rates(docs, ["source", "lang"], F.col("n")).select("doc_id", "sampling_rate").collect()))
    assert rates[0] == rates[1] and len({rate for _, rate in rates[0]}) > 5
