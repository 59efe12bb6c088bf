import os
import re
from collections import Counter

import pytest

from firmgraph.llm import collocations


def plain_collocations(rows, least, most, percent):
    """The same by counting every phrase of every text in one dictionary."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = [(c, a) for c, a in counts.items() if len(c) > 2 and a >= least]
    out = []
    for (lang, *words), a in found:
        cuts = [(1_000_000 * a * a // (l * r), k, l, r) for k in range(1, len(words))
                for l, r in [(counts[(lang, *words[:k])], counts[(lang, *words[k:])])]]
        phrase = " ".join(words)
        if not any(c[0] == lang and len(c) - 1 > len(words) and 100 * n >= percent * a
                   and f" {phrase} " in f" {' '.join(c[1:])} " for c, n in found):
            score, _, l, r = min(cuts)
            out.append((lang, -score, -a, phrase.encode(), l, r))
    ranked = []
    for lang in sorted({r[0] for r in out}):
        for rank, (_, score, a, phrase, l, r) in enumerate(sorted(r for r in out if r[0] == lang)[:most], 1):
            ranked.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


@pytest.mark.parametrize("held", [50, 2_000_000])
def test_equals_a_plain_count(spark, data_root, monkeypatch, held):
    monkeypatch.setattr(collocations, "WORDS_HELD", held)
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).limit(150).cache()
    extra = [(None, "New York City, New York City! new york\tcity"), ("x", ""), ("x", None), ("x", "a a a a a a b"),
             ("x", "É é ﬁ\x1cz É é ﬁ\x1cz"), ("x", ",;: .")]
    table = docs.select("lang", "text").unionByName(spark.createDataFrame(extra, "lang string, text string")) \
        .selectExpr("*", "1 as head", "'x' as phrase")
    want = plain_collocations([(r.lang, r.text) for r in table.collect()], 3, 60, 50)
    got = collocations.collocations(table, least=3, most=60).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == want and len(want) > 100


def test_phrases_that_begin_with_the_name_of_their_language(spark):
    rows = [("es", "es un libro. esto es todo")] * 12 + [("it", "it is, it is")] * 5
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = collocations.collocations(docs).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == plain_collocations(rows, 10, 2000, 50)
    assert {r.phrase for r in got} == {"es un libro", "esto es todo", "it is"}


def test_products_beyond_64_bits(spark, monkeypatch):
    n = 3_000_000_000
    rows = [("x", p, len(p.split()), c) for p, c in [("", 9 * n), ("a", 2 * n), ("b", 3 * n), ("a b", n)]]
    counts = spark.createDataFrame(rows, "lang string, phrase string, words int, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_, **__: counts)
    assert [tuple(r) for r in collocations.collocations(counts).collect()] == [
        ("x", 1, "a b", n, 2 * n, 3 * n, 9 * n, 1_000_000 // 6)]


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
