import os

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import quality_model, queries


def test_measures():
    named = dict(zip(quality_model.FEATURES, quality_model.measure("Aa bb bb#\nx.\nx.")))
    assert np.isclose(named["word_chars"], 11 / 5) and np.isclose(named["commonest_word"], 2 / 5)
    assert np.isclose(named["repeated_next"], 1 / 5) and np.isclose(named["repeated_lines"], 1 / 3)
    assert np.isclose(named["symbols"], 1 / 15) and np.isclose(named["capitals"], 1 / 15)
    assert quality_model.measure(" \n") == [0.0] * len(quality_model.FEATURES)


def test_tables_and_pairs_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((6000, len(quality_model.FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # neither says anything alone
    model = quality_model.fit(x[:4000], y[:4000])
    assert ((model.probability(x[4000:]) > 0.5) == y[4000:]).mean() > 0.9
    one_sided = quality_model.fit(x[:10], np.ones(10))
    assert (one_sided.probability(x) > 0.9).all()


def test_held_out_documents_are_told_apart(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = queries.quality_scores(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    rows = got.where("held_out").groupBy("quality", "predicted").count().collect()
    n = {(r["quality"], r["predicted"]): r["count"] for r in rows}
    assert n[1, 1] > 0.98 * (n[1, 1] + n.get((1, 0), 0)) and n[0, 0] > 0.9 * (n[0, 0] + n.get((0, 1), 0))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "word " * 50_000)], "doc_id long, text string")
    measured = docs.withColumn("features", quality_model.features(F.col("text"))).withColumn("y", F.lit(None).cast("int"))
    model = quality_model.fit_on(measured, "y")  # no labels at all
    scores = [r[0] for r in measured.select(quality_model.score(F.col("features"), model)).collect()]
    assert scores == [0.5] * 4 and measured.limit(0).select(quality_model.score(F.col("features"), model)).count() == 0
