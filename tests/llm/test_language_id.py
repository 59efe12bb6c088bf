import itertools
import os

import numpy as np
import pytest

from firmgraph.llm import language_id

ENGLISH = "the quick brown fox jumps over the lazy dog while children are reading their favourite books outside"
GERMAN = "der schnelle braune fuchs springt über den faulen hund während kinder draußen ihre bücher lesen"
RUSSIAN = "быстрая коричневая лиса прыгает через ленивую собаку пока дети читают книги"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, t, g) for i, (t, g) in enumerate([(ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru")] * 3)]
    rows += [(50, None, "xx"), (51, "no language", None)]
    return language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_spans_of_mixed_text(spark, model):
    text = f"{ENGLISH} {GERMAN}. {RUSSIAN}"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = language_id.identify_languages(docs, model).collect()[0]
    assert [(s.lang, s.words) for s in row.spans] == [
        (g, len(t.split())) for t, g in ((ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru"))]


def test_viterbi_equals_every_path(model):
    model._scores = np.random.default_rng(2).normal(0, 12, (30, 3)).astype(np.float32)
    stretches = [np.arange(i, i + n, dtype=np.int32) for i, n in ((0, 6), (7, 1), (8, 0), (10, 7), (20, 4))]
    for words, path in zip(stretches, model._viterbi(stretches)):
        def total(p):
            return sum(model._scores[w, s] for w, s in zip(words, p)) \
                - language_id.SWITCH_PENALTY * sum(a != b for a, b in zip(p, p[1:]))
        assert total(path) == pytest.approx(max(map(total, itertools.product(range(3), repeat=len(words)))), abs=1e-3)
    model._ids, model._scores = language_id._WordIds(), None


def test_long_text_is_labelled_to_its_end(spark, model):
    text = f"{ENGLISH} " * 400 + f"{GERMAN} " * 900
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = language_id.identify_languages(docs, model).collect()[0]
    assert row.lang_pred == "de"
    assert [(s.lang, s.words) for s in row.spans] == [("en", 400 * len(ENGLISH.split())), ("de", 900 * len(GERMAN.split()))]


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (2, ""), (3, "12 %%"), (None, ENGLISH)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    got = sorted(((r.doc_id, r.lang_pred) for r in language_id.identify_languages(docs, model).collect()), key=str)
    assert got == [(1, "und"), (2, "und"), (2, "und"), (3, "und"), (None, "en")]
    nothing = language_id.train_language_model(docs.limit(0).withColumnRenamed("score", "lang"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0), model).count() == 0


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = language_id.document_languages(spark, folder).filter("held_out")
    rows = found.join(spark.read.parquet(os.path.join(folder, "documents.parquet")), "doc_id").toPandas()
    assert len(rows) > 100 and (rows.lang == rows.lang_pred).mean() > 0.98


def test_number_signs_are_no_letters():
    assert language_id.WORD.findall("½ ² Ⅳ ① 7 _") == [] and language_id.WORD.findall("x² 一二 é") == ["x", "一二", "é"]


def test_words_are_found_as_the_pattern_says():
    every = "".join(c for c in map(chr, range(0x30000)) if c.isprintable())
    for text in ("", "12 %", "no signs_here", "x²y ½ a", every):
        assert language_id.words_of(text) == language_id.WORD.findall(text)
