import random

import pytest
from pyspark.sql import functions as F

from firmgraph.llm import fingerprint
from firmgraph.llm.fingerprint import likeness, paragraph_digests, version_changes


def _pairs(spark, rows):
    texts = spark.createDataFrame([(*r, "x") for r in rows], "pair long, a string, b string, width string")
    return texts.select("pair", paragraph_digests("a").alias("old"), paragraph_digests("b").alias("new"))


@pytest.mark.parametrize("expected", [1.0, 0.01])  # 0.01: the first tables are too small, so larger ones must follow
def test_recovers_the_set_difference(spark, expected):
    rng = random.Random(3)
    digests = lambda n: [rng.randrange(-2**63, 2**63) for _ in range(n)]
    rows = []
    for i in range(60):
        common, size = digests(rng.choice([0, 3, 200])), rng.choice([0, 1, 30, 400])
        rows.append((i, common + digests(size), digests(size // 2) + common))
    frame = spark.createDataFrame(rows, "pair long, old array<long>, new array<long>")
    got = {r.pair: (set(r.removed), set(r.added)) for r in version_changes(frame, expected=expected).collect()}
    assert got == {i: (set(a) - set(b), set(b) - set(a)) for i, a, b in rows}


def test_likeness_and_odd_rows(spark):
    base = "\n".join(f"paragraph {i} " + " ".join(f"w{i * j % 97}" for j in range(20)) for i in range(40))
    rows = [(1, base, base), (2, base, base.replace("paragraph 7 ", "paragraph seven ")), (3, base, "other words"),
            (4, None, ""), (5, None, "something"), (6, "a b", "a b"), (6, "a b", "a b"), (None, "x y", "x y")]
    got = {r.pair: r.likeness for r in likeness(_pairs(spark, rows)).collect()}
    assert got == {1: 1.0, 2: pytest.approx(0.975, abs=0.02), 3: 0.0, 4: 1.0, 5: 0.0, 6: 1.0, None: 1.0}
    assert likeness(_pairs(spark, [])).count() == 0


@pytest.mark.parametrize("limit", [60, 400])
def test_texts_of_slightly_different_length_are_cut_alike(spark, limit):
    words = [f"w{i * i % 9973}" for i in range(100)]
    size = next(n for n in range(100) if len(" ".join(words[:n])) > limit)
    longer, shorter = " ".join(words[:size]), " ".join(words[:size - 2])
    assert len(shorter) < limit < len(longer)
    assert likeness(_pairs(spark, [(1, longer, shorter)])).first().likeness > 0.7


def test_equal_texts_have_equal_fingerprints(spark):
    texts = ["", None, "a b c", "a b c", "a b d", "long text " * 90_000 + "end", "long text " * 90_000 + "End"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [r[0] for r in frame.withColumn("d", paragraph_digests("text")).orderBy("doc_id")
              .select(fingerprint.fingerprint("d")).collect()]
    assert prints[0] == prints[1] and prints[2] == prints[3] and len(set(prints)) == 5
    assert {len(p) for p in prints} == {24 * 16}
