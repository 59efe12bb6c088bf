import random
import re

import pytest
from xxhash import xxh64_intdigest

from firmgraph.llm import simhash


def _plain_simhash(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(prints):
    """Smallest id reachable, by comparing every pair."""
    label = {i: i for i, _ in prints}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if i < j and (a ^ b).bit_count() <= 2:
                x, y = sorted((root(i), root(j)))
                label[y] = x
    return {i: root(i) for i, _ in prints}


def test_fingerprints_equal_a_plain_count():
    texts = ["", "  \n", "One", "one TWO", "É é A", "a b c d e f g " * 50, "x\x1cy z\x85w q", "a\x0bb\x0cc d"]
    assert [simhash._simhash(t) % 2**64 for t in texts] == [_plain_simhash(t) for t in texts]


@pytest.mark.parametrize("paired", [32, 2])  # with 2, larger groups take the way for crowded segments
def test_components_equal_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_AT_MOST", paired)
    rng = random.Random(5)
    prints = []
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 9])):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 2, 3])))
            prints.append(value)
    prints = list(enumerate(prints + [0, 3, (1 << 63) | (1 << 31), 2**64 - 1]))
    signed = [(i, v - 2**64 if v >> 63 else v) for i, v in prints]
    frame = spark.createDataFrame(signed, "id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *a, **k: frame)
    got = {r.doc_id: r.component for r in simhash.near_duplicates(frame).collect()}
    assert got == _plain_components(prints)


def test_odd_rows(spark):
    long_text = "word other third " * 20_000
    rows = [(5, long_text), (3, long_text), (8, None), (9, ""), (9, ""), (None, "alone in the world"), (11, "Short"),
            (12, "short")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    got = sorted(((r.doc_id, r.component) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == [(11, 11), (12, 11), (3, 3), (5, 3), (8, 8), (9, 8), (9, 8), (None, None)]
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["11", "3", "8", "None"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
