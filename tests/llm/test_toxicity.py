import os
import random

import numpy as np

from firmgraph.llm import toxicity

WORDS = [a + b for a in ("ba", "lo", "mi", "ter", "sun") for b in ("ka", "ren", "to", "vel", "sh")]


def _corpus(n=600, seed=3):
    """Made-up texts: a fifth is toxic through an invented insult stem, and some labels are wrong."""
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        toxic = i % 5 == 0
        words = rng.choices(WORDS, k=40) + [f"grobble{rng.choice(WORDS)}"] * (2 * toxic)
        rng.shuffle(words)
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic) if i % 50 else 0))
    return docs, labels


def test_learns_unseen_insults_despite_wrong_labels(spark):
    docs, labels = _corpus()
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    known = spark.createDataFrame([x for x in labels if x[0] % 3 != 1], "doc_id long, toxic int")
    model = toxicity.train_toxicity(frame, known)
    got = {r.doc_id: r.score >= toxicity.THRESHOLD for r in toxicity.score_toxicity(frame, model).collect()}
    assert got == {i: i % 5 == 0 for i in range(600)}
    kept = toxicity.without_toxic(frame, model)
    assert kept.columns == frame.columns and kept.count() == 480


def test_samples_of_both_labels_keep_the_share_of_toxic_hits(spark):
    # made-up texts: every toxic one has the invented insult, and so has a fifth of the clean ones
    rows = [(i, " ".join([*random.Random(i).choices(WORDS, k=8), *["grobble"] * (i % 10 < 6)]), int(i % 10 < 5))
            for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for most in (4000, 100):
        assert "grob" in toxicity.train_toxicity(frame, frame, rows_per_label=most).stems


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity.toxicity_scores(spark, folder).filter("held_out")
    rows = scored.join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").toPandas()
    caught, said = rows[rows.toxic == 1].predicted.mean(), rows[rows.predicted == 1].toxic.mean()
    # one in ten toxic labels of this table is on a text without any toxic word
    assert len(rows) > 1000 and caught > 0.88 and said > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "you idiot"), (4, "Idiots! " * 50_000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 7)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    got = sorted(((r.doc_id, r.score > toxicity.THRESHOLD) for r in toxicity.score_toxicity(docs, model).collect()),
                 key=str)
    assert got == [(1, False), (2, False), (2, False), (4, True), (None, True)]
    empty = docs.limit(0)
    assert toxicity.score_toxicity(empty, toxicity.train_toxicity(empty, labels)).count() == 0


def test_voters_that_repeat_each_other_count_once():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.3
    noisy = lambda miss: np.where(rng.random(4000) < miss, ~truth, truth)
    good, bad = noisy(0.1), noisy(0.35)
    votes = np.column_stack([good, noisy(0.1), noisy(0.15), *[bad] * 12]).astype(int)
    found = toxicity.posterior_labels(votes, noisy(0.03), np.ones(4000)) > 0.5
    assert (found == truth).mean() > 0.96


def test_label_model_equals_a_plain_version():
    """The same expectation maximisation, one row, one voter and one pair of voters at a time."""
    from math import exp, log, sqrt

    rng = random.Random(2)
    truth = [rng.random() < 0.3 for _ in range(80)]
    votes = [[1 if rng.random() < (0.7 if t else 0.1 * k) else -1 for k in range(3)] for t in truth]
    votes = [[*v, v[0]] for v in votes]  # the last voter repeats the first
    label = [int(t != (rng.random() < 0.05)) for t in truth]
    weight = [rng.choice([1.0, 2.5]) for _ in truth]
    rate = toxicity.LABELLED_TOXIC
    belief = [0.98 if x else 0.005 for x in label]
    for _ in range(15):
        def mean(k, side):
            rows = [i for i, b in enumerate(belief) if (b > 0.5) == side]
            return sum(weight[i] * (votes[i][k] == 1) for i in rows) / sum(weight[i] for i in rows)
        means = [[mean(k, side) for side in (False, True)] for k in range(4)]
        error = [[(v[k] == 1) - means[k][b > 0.5] for k in range(4)] for v, b in zip(votes, belief)]
        cov = [[sum(w * e[a] * e[b] for w, e in zip(weight, error)) / sum(weight) for b in range(4)] for a in range(4)]
        corr = [[abs(cov[a][b]) / (sqrt(cov[a][a]) * sqrt(cov[b][b])) for b in range(4)] for a in range(4)]
        say = [1 / max(1, sum(c for c in row if c > toxicity.TOGETHER)) for row in corr]
        on, off = sum(w * b for w, b in zip(weight, belief)), sum(w * (1 - b) for w, b in zip(weight, belief))
        fired = [[sum(w * (b if side else 1 - b) * (v[k] == 1) for w, b, v in zip(weight, belief, votes))
                  for side in (True, False)] for k in range(4)]
        belief = []
        for v, x in zip(votes, label):
            odds = log(rate[0] / rate[1]) if x else log((1 - rate[0]) / (1 - rate[1]))
            odds += log(on + 1) - log(off + 1)
            odds += sum(say[k] * log((fired[k][0] + 0.1) / (on + 0.2) / ((fired[k][1] + 0.1) / (off + 0.2)))
                        for k in range(4) if v[k] == 1)
            belief.append(1 / (1 + exp(-odds)))
    got = toxicity.posterior_labels(np.array(votes), np.array(label), np.array(weight))
    assert np.allclose(got, belief, atol=1e-3)


def test_every_typical_stem_votes(spark):
    # made-up insults without a common beginning: more than any fixed number of places would hold
    names = [a + b for a in ("bl", "gr", "kn", "sp", "tw", "fl", "cr", "dr", "sk", "pr") for b in
             (x + y + z for x in "aeiou" for y in "bdfgklmnpt" for z in "aeiou")][:1200]
    rows = [(i, f"{n} {names[(i + 1) % 1200]} {names[(i + 7) % 1200]} word", 1) for i, n in enumerate(names)]
    rows += [(5000 + i, "word only " * 3, 0) for i in range(1200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert len(toxicity.train_toxicity(frame, frame).stems) >= len({n[:4] for n in names})


def test_patterns_fire_on_their_own_texts():
    # made-up toxic phrases, and a harmless one
    texts = ["I will find you", "you are such a moron", "what an id***", "GET OUT RIGHT AWAY NOW! LEAVE THIS PLACE!", "I will be there"]
    fired = [toxicity._hits(None, 0, t) for t in texts]
    assert fired == [[0], [1], [2], [3], []]


def test_copies_of_a_toxic_text_make_no_stems(spark):
    # made-up texts: thirty copies of one toxic text with rare words, and toxic texts with a common insult
    rows = [(i, "grobble " + " ".join(random.Random(7).choices(WORDS, k=20)) + " zanterol quimbash", 1) for i in range(30)]
    rows += [(100 + i, " ".join([*random.Random(i).choices(WORDS, k=20), "grobble"]), 1) for i in range(60)]
    rows += [(300 + i, " ".join(random.Random(i).choices(WORDS, k=40)), 0) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    stems = toxicity.train_toxicity(frame, frame).stems
    assert "grob" in stems and "zant" not in stems and "quim" not in stems
