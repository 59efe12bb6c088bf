"""Toxicity scores by weak supervision: many voters, a label model, one linear classifier.

Each voter looks for one thing in a text: a listed insult, a pattern such as a threat, or a word
stem that the labelled documents show to be typical of toxic texts. Single votes and human labels can both be wrong,
so a generative model estimates how often each voter fires on toxic and on clean texts, and
which voters merely repeat each other. Its posterior labels train the classifier that then
scores every document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import bounded_sample, corpus_table, fold, stored

#: Insults that count in any corpus, as word beginnings: English, French, German, Spanish.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "clown", "trash", "pathetic", "worthless", "disgusting",
           "imbécile", "connard", "abruti", "crétin", "arschloch", "dummkopf", "trottel", "abschaum",
           "estúpido", "imbécil", "gilipollas", "escoria")

#: Ways of writing that hint at toxic texts: threats, insults to the reader's face, words with
#: masked letters, and shouting. A pattern can only match texts with one of its literals, if it has any.
PATTERNS = (
    (("find", "hurt", "kill", "trouver", "tuer", "töten", "matar", "encontrar"), re.compile(
        r"\b(?:i(?:'ll| will)|je vais|ich werde|voy a) (?:\w+ )?(?:find|hurt|kill|trouver|tuer|töten|matar|encontrar)", re.I)),
    (INSULTS, re.compile(rf"\b(?:you|you're|tu|t'es|du|ihr|eres) (?:\w+ ){{0,3}}(?:{'|'.join(INSULTS)})", re.I)),
    (("**", "$$", "##", "@@"), re.compile(r"(?<=[^\W\d_])[*$#@]{2}")),
    ((), re.compile(r"(?:[A-Z]{4,}[ ,!]+){3}")))

#: Labelled documents used per label value; more are sampled down to about this number.
TRAINING_ROWS = 15_000
#: Learned stems: their lengths, and the least share of toxic ones among the documents that have
#: them. From the higher share on, one such word is telling by itself.
STEM_LENGTHS = (4, 5, 6, 7, 8)
STEM_PURITY, TELLING_PURITY = 0.3, 0.85

#: Correlation of two voters' errors from which they count as repeating each other.
TOGETHER = 0.6

#: Share of toxic and of clean documents that people label as toxic.
LABELLED_TOXIC = (0.95, 0.005)

THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """Voters, and the classifier's weights over them.

    The first ``telling`` stems are telling by themselves and vote on the labels, as the patterns
    do; the others only weigh in the classifier. ``weights`` has the intercept, the weights of any
    telling hit and of their number, and one weight per stem and per pattern.
    """

    stems: list[str]
    telling: int
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        finder = _finder(self.stems)
        found = (self.features(_hits(finder, len(self.stems), t)) for t in texts)
        return _sigmoid(np.array([values @ self.weights[columns] for columns, values in found]))

    def features(self, hits: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Columns and values of a text's features; all others are 0."""
        voters, counts = np.unique(np.array(hits, dtype=np.int64), return_counts=True)
        alone = counts[voters < self.telling].sum()
        return np.r_[0, 1, 2, voters + 3], np.r_[1, alone > 0, np.log1p(alone), np.log1p(counts)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _finder(stems: list[str]) -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for i, stem in enumerate(stems):
        finder.add_word(stem, (i, len(stem)))
    if stems:
        finder.make_automaton()
    return finder


def _hits(finder: ahocorasick.Automaton, stems: int, text: str) -> list[int]:
    """Voters that fire in a text: stems once per word that begins with them, then patterns."""
    low = text.lower()
    found = [i for end, (i, size) in finder.iter(low) if end < size or not low[end - size].isalpha()] if stems else []
    return found + [i for i, (literals, pattern) in enumerate(PATTERNS, stems)
                    if (not literals or any(x in low for x in literals)) and pattern.search(text)]


def typical_stems(train: DataFrame) -> dict[str, float]:
    """Word beginnings that are typical of toxic documents, with the share of toxic ones among
    the documents that have them. A longer one is left out if its own beginning is as good.

    Words must be typical beyond chance: the likelihood gained by their own share of toxic
    documents has to outweigh the number of beginnings that were tried. Copies of a text tell
    no more than the text, so a word counts once per word that stands before it.
    ``train`` has (text, toxic, weight): a row stands for ``weight`` documents of its label.
    """
    train = train.withColumn("words", F.split(F.lower("text"), r"[^\p{L}]+"))
    words = train.select("toxic", "weight", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.sum(F.col("toxic") * F.col("weight")).alias("toxic"), F.sum((1 - F.col("toxic")) * F.col("weight")).alias("clean"))
    before = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.when(i > 0, F.get("words", i - 1)).alias("before")))
    places = train.filter("toxic = 1").select(F.explode(before).alias("p")).select("p.*").distinct() \
        .groupBy("word").agg(F.count("*").alias("places"))
    stem = F.explode(F.array_distinct(F.array(*[F.substring("word", 1, n) for n in STEM_LENGTHS])))
    stems = words.filter(F.length("word") >= min(STEM_LENGTHS)).join(places, "word", "left") \
        .select(stem.alias("stem"), "places", "toxic", "clean").groupBy("stem").agg(
            F.sum("places").alias("hits"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    stems = stored(stems, "toxicity-stems")
    base, tried = train.agg(F.sum(F.col("toxic") * F.col("weight")) / F.sum("weight")).first()[0], stems.count()
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    others = F.when(share < 1, (1 - share) / share * F.log((1 - share) / (1 - F.lit(base)))).otherwise(0)
    found = stems.filter((share >= STEM_PURITY) & (share > F.lit(base))
                         & (F.col("hits") * (F.log(share / F.lit(base)) + others) >= math.log(max(tried, 1)))).collect() \
        if base else []  # of a bounded sample
    kept: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (len(r.stem), -r.hits, r.stem)):
        purity = row.toxic / (row.toxic + row.clean)
        shorter = max((kept.get(row.stem[:n], 0) for n in STEM_LENGTHS if n < len(row.stem)), default=0)
        if shorter < min(purity, TELLING_PURITY):
            kept[row.stem] = purity
    return kept


def posterior_labels(votes: np.ndarray, label: np.ndarray, weight: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probability that each row is toxic, from its votes and its human label.

    A vote is 1 for toxic, 0 for clean or -1 for none. Expectation maximisation estimates how
    often each voter casts which vote on toxic and on clean rows. What a voter does beyond
    that is its error. Voters whose errors go together share one say: each counts by one over
    the sum of its correlations above ``TOGETHER``. The label's own error rates are given
    (``LABELLED_TOXIC``), which keeps the estimates in place.
    """
    given = np.log(np.where(label > 0, LABELLED_TOXIC[0] / LABELLED_TOXIC[1],
                            (1 - LABELLED_TOXIC[0]) / (1 - LABELLED_TOXIC[1])))
    cast = [(votes == v).astype(np.float32) for v in (1, 0) if (votes == v).any()]
    if not cast:
        return _sigmoid(given)
    share = (weight / weight.sum()).astype(np.float32)
    toxic = np.where(label > 0, 0.98, 0.005)
    for _ in range(rounds):
        on, off = toxic * weight, (1 - toxic) * weight
        errors = cast[0].copy()
        for side in (toxic > 0.5, toxic <= 0.5):
            errors[side] -= share[side] @ errors[side] / share[side].sum() if side.any() else 0
        errors *= np.sqrt(share)[:, None]
        together = np.abs(errors.T @ errors)
        spread = np.sqrt(together.diagonal()) + 1e-6  # voters that never vote correlate with none
        together /= np.outer(spread, spread)
        say = 1 / np.maximum(1, np.where(together > TOGETHER, together, 0).sum(axis=0))
        odds = given + np.log(on.sum() + 1) - np.log(off.sum() + 1)
        for seen in cast:
            odds = odds + seen @ (say * np.log(((on @ seen + 0.1) / (on.sum() + 0.2)) / ((off @ seen + 0.1) / (off.sum() + 0.2))))
        toxic = _sigmoid(odds)
    return toxic


def _linear_fit(features: list[tuple[np.ndarray, np.ndarray]], size: int, target: np.ndarray, weight: np.ndarray,
                ridge: float = 0.3, steps: int = 1500) -> np.ndarray:
    """Logistic regression on soft targets over sparse rows, by accelerated gradient steps.

    Each weight has its own step, which bounds the curve of the loss from above. The
    penalty leaves small weights to features with little evidence, however many there are.
    """
    row = np.repeat(np.arange(len(features)), [len(c) for c, _ in features])
    column, value = (np.concatenate([f[k] for f in features]) for k in (0, 1))
    column = column.astype(np.int64)
    penalty = np.full(size, ridge)
    penalty[0] = 1e-3
    mass = np.bincount(row, np.abs(value), len(features))
    bound = np.bincount(column, (weight * mass)[row] * np.abs(value) / 4, size) + penalty
    w = ahead = np.zeros(size)
    pace = 1.0
    for _ in range(steps):
        p = _sigmoid(np.bincount(row, value * ahead[column], len(features)))
        slope = np.bincount(column, value * (weight * (p - target))[row], size) + penalty * ahead
        new, faster = ahead - slope / bound, (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        if slope @ (new - w) > 0:  # overshot: start the acceleration afresh
            pace = faster = 1.0
        ahead, w, moved, pace = new + (pace - 1) / faster * (new - w), new, np.abs(new - w).max(), faster
        if moved < 1e-5:
            break
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", rows_per_label: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the model on labelled documents, about ``rows_per_label`` of each label at most.

    Labels other than 0 and 1 are left out; an id labelled twice counts as toxic if one of
    its labels says so. Without labelled texts of both kinds, the listed insults alone decide.
    """
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = bounded_sample(known, "id", "toxic", rows_per_label)
    weight = F.when(F.col("toxic") == 1, max(1.0, totals.get(1, 0) / rows_per_label)) \
        .otherwise(max(1.0, totals.get(0, 0) / rows_per_label))
    train = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text IS NOT NULL") \
        .join(F.broadcast(picked), "id").select("text", "toxic", weight.alias("weight"))
    train = stored(train, "toxicity-training")

    typical = typical_stems(train)
    telling = list(dict.fromkeys([*INSULTS, *(s for s, purity in typical.items() if purity >= TELLING_PURITY)]))
    model = ToxicityModel([*telling, *(s for s in typical if s not in telling)], len(telling), np.zeros(0))
    stems = model.stems

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = _finder(stems)
        for batch in batches:
            yield batch[["toxic", "weight"]].assign(hits=[_hits(finder, len(stems), t) for t in batch["text"]])

    rows = train.mapInPandas(vote, "toxic int, weight double, hits array<int>").toPandas()
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(list(INSULTS), len(INSULTS), np.r_[-4.0, 6.0, 1.0, np.zeros(len(INSULTS) + len(PATTERNS))])
    # rows with the same votes and label have the same posterior, so each kind is judged once
    voters = np.r_[np.arange(model.telling), len(stems) + np.arange(len(PATTERNS))]
    votes = [tuple(np.intersect1d(h, voters)) for h in rows["hits"]]
    kinds = rows.assign(votes=votes).groupby(["votes", "toxic"], sort=False)
    each = kinds["weight"].sum().reset_index()
    table = np.full((len(each), len(voters)), -1, dtype=np.int8)
    for i, fired in enumerate(each["votes"]):
        table[i, np.searchsorted(voters, np.array(fired, dtype=np.int64))] = 1
    target = posterior_labels(table, each["toxic"].to_numpy(), each["weight"].to_numpy())[kinds.ngroup().to_numpy()]
    model.weights = _linear_fit([model.features(h) for h in rows["hits"]], 3 + len(stems) + len(PATTERNS), target,
                                rows["weight"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, score) of every whole text: the probability that it is toxic.

    A null text scores like an empty one. Repeated rows stay; other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": model.score(batch["text"].tolist())})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double") \
        .withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD,
                  text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return docs.filter(score(F.coalesce(F.col(text_col), F.lit(""))) < threshold)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning labels only from the two folds that are not held out."""
    docs, labels = (corpus_table(spark, folder, t) for t in ("documents", "labels"))
    model = train_toxicity(docs, labels.filter(fold("doc_id", 3) != 1))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
