"""Quality scores: a kernel ridge classifier over document statistics, calibrated to probabilities.

Random Fourier features turn a Gaussian kernel over the statistics into a linear model. Its
normal equations are sums over documents, so each partition adds up its own part. Ridge scores
are then mapped to probabilities by isotonic regression on labelled documents set aside.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import bounded_sample, corpus_table, fold, stored

#: Labelled documents used per label value; more are sampled down to about this number.
TRAINING_ROWS = 12_000
#: Random features, kernel width (in standard deviations, per root of the number of statistics) and ridge.
FEATURES = 384
WIDTH = 1.5
RIDGE = 1e-3
THRESHOLD = 0.3

#: Byte classes: other, a-z, A-Z, 0-9, blank, line break, sentence marks, and each other ASCII sign by itself.
_CLASS = np.zeros(256, dtype=np.uint8)
for _n, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\r\n", b".,;:?'-")):
    _CLASS[list(_bytes)] = _n + 1
_SIGNS = [b for b in range(33, 127) if not _CLASS[b]]
_CLASS[_SIGNS] = 7
STATISTICS = 64 + len(_SIGNS) + 8


def document_statistics(text: str) -> np.ndarray:
    """What a text looks like: which kinds of characters follow each other, and how much repeats."""
    out = np.zeros(STATISTICS)
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    if not len(raw):
        return out
    kinds = _CLASS[raw]
    out[:64] = np.sqrt(np.bincount(kinds[:-1] * np.uint8(8) + kinds[1:], minlength=64) / len(raw))
    out[64:64 + len(_SIGNS)] = np.sqrt(np.bincount(raw, minlength=256)[_SIGNS] / len(raw))
    words, lines = text.split(), text.split("\n")
    different = len(set(words))
    out[-8:] = (math.log(len(raw)), math.log(len(words) + 1), len(raw) / (len(words) + 1) / 10,
                different / (len(words) + 1), math.log(different + 1) / math.log(len(words) + 2),
                len(set(lines)) / len(lines), math.log(len(lines)), math.log(len(words) / len(lines) + 1))
    return out


@dataclass
class QualityModel:
    """Standardisation, random features, ridge weights and the steps of the calibration."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    seed: int = 7

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.directions = rng.normal(0, 1 / (WIDTH * math.sqrt(STATISTICS)), (STATISTICS, FEATURES))
        self.phases = rng.uniform(0, 2 * math.pi, FEATURES)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * math.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        return np.interp(self.raw(np.array([document_statistics(t) for t in texts])), *self.steps)


def _labelled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> DataFrame:
    """(id, label, weight, statistics) of about ``most`` documents per label; a row stands for ``weight``."""
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("double").alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    weight = F.when(F.col("label") == 1, max(1.0, totals.get(1.0, 0) / most)).otherwise(
        max(1.0, totals.get(0.0, 0) / most))
    picked = bounded_sample(known, "id", "label", most).withColumn("weight", weight)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(statistics=[document_statistics(t) for t in batch["text"]])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .join(F.broadcast(picked), "id").select(F.xxhash64("id").alias("id"), "label", "weight", "text")
    return stored(rows.mapInPandas(measure, "id long, label double, weight double, statistics array<double>"),
                  "quality-training")


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Weighted sums of features x features and of features x label, over all rows."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch["statistics"].to_numpy()))
                total += (x * batch["weight"].to_numpy()[:, None]).T @ np.column_stack([x, batch["label"]])
        yield pd.DataFrame({"i": range(len(total)), "sums": list(total)})

    def together(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": parts["i"].iloc[:1], "sums": [np.sum(parts["sums"].to_list(), axis=0)]})

    # the rows are a bounded sample, so a fixed number of partial sums is enough
    schema = "i int, sums array<double>"
    sums = rows.repartition(12, "id").mapInPandas(add_up, schema).groupBy("i").applyInPandas(together, schema)
    total = np.array([r["sums"] for r in sums.orderBy("i").collect()])
    return total[:, :-1], total[:, -1]


def train_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", rows_per_label: int = TRAINING_ROWS) -> QualityModel:
    """Fit the model on labelled documents, about ``rows_per_label`` of each label at most.

    A quarter of them, chosen by hash, only calibrates the scores. Labels other than 0 and 1 are
    left out; an id labelled twice counts as 0 if one of its labels says so. Without labelled
    documents every text scores 0.5.
    """
    rows = _labelled(docs, labels, id_col, text_col, label_col, rows_per_label)
    fit, aside = (rows.filter((F.pmod("id", F.lit(4)) == 0) == held) for held in (False, True))
    moments = fit.select(F.posexplode("statistics").alias("at", "value")).groupBy("at") \
        .agg(F.mean("value"), F.stddev_pop("value")).orderBy("at").collect()
    if not moments or not aside.limit(1).count():
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1),
                            (np.array([0.0]), np.array([0.5])))
    model = QualityModel(np.array([m[1] for m in moments]), np.array([m[2] for m in moments]) + 1e-3,
                         np.zeros(FEATURES + 1))
    squares, targets = _normal_equations(fit, model)
    model.weights = np.linalg.solve(squares + RIDGE * np.trace(squares) / len(squares) * np.eye(len(squares)), targets)

    @F.pandas_udf("double")
    def raw(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(statistics.to_numpy())))

    calibration = aside.select("label", "weight", array_to_vector(F.array(raw("statistics"))).alias("features"))
    fitted = IsotonicRegression(weightCol="weight").fit(calibration)
    model.steps = (fitted.boundaries.toArray(), fitted.predictions.toArray())
    return model


def score_quality(docs: DataFrame, model: QualityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every whole text: the probability that its label is 1.

    A null text scores like an empty one. Repeated rows stay; other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": model.score(batch["text"].tolist())})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double") \
        .withColumnRenamed("id", id_col)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning labels only from the four folds that are not held out."""
    docs, labels = (corpus_table(spark, folder, t) for t in ("documents", "labels"))
    model = train_quality(docs, labels.filter(fold("doc_id", 5) != 0))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
