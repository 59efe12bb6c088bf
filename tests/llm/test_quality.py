import os
import random

import numpy as np

from firmgraph.llm import quality

SCHEMA = "doc_id long, text string, score string"


def _texts(n=900, seed=2):
    """Made-up texts: every third is junk, shouted or full of signs."""
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 60))]
        if i % 3:
            yield i, " ".join(words).capitalize() + ".", "x"
        else:
            yield i, rng.choice(["!! ", "%%% "]).join(words).upper(), "x"


def test_learns_and_calibrates(spark):
    docs = spark.createDataFrame(list(_texts()), SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900) if i % 5], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    held_out = [i for i in range(0, 900, 5)]
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in held_out]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())
    assert abs(np.mean(list(scores.values())) - 2 / 3) < 0.05


def test_partial_sums_equal_one_sum(spark):
    rng = np.random.default_rng(1)
    data = [(i, float(i % 2), 1.0 + i % 3, rng.random(quality.STATISTICS).tolist()) for i in range(200)]
    rows = spark.createDataFrame(data, "id long, label double, weight double, statistics array<double>")
    model = quality.QualityModel(np.zeros(quality.STATISTICS), np.ones(quality.STATISTICS), np.zeros(1))
    squares, targets = quality._normal_equations(rows, model)
    x, y, w = model.features(np.array([d[3] for d in data])), *(np.array([d[k] for d in data]) for k in (1, 2))
    np.testing.assert_allclose(squares, (x * w[:, None]).T @ x, atol=1e-8)
    np.testing.assert_allclose(targets, x.T @ (w * y), atol=1e-8)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (2, "", "a"), (None, "text", None), (4, "long words " * 100_000, "a")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 7)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5] * 5
    assert quality.score_quality(docs.limit(0), model).count() == 0
    assert np.isfinite(quality.document_statistics("x")).all()


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = quality.quality_scores(spark, folder).filter("held_out")
    rows = scored.join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").toPandas()
    good, bad = (rows[rows.quality == q] for q in (1, 0))
    assert len(bad) > 50 and (good.predicted == 1).mean() > 0.98 and (bad.predicted == 0).mean() > 0.9
