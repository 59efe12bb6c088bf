"""The corpus stages in order, on made-up documents with one case for each stage."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double"
BANNER = "accept all cookies to go on reading"
PASSAGE = "seven quick questions about the capital of a country that no map has ever shown"


def _tables(spark, folder):
    rng = random.Random(1)
    words = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("n", "rt", "st", "ll")]
    text = lambda: " ".join(rng.choices(words, k=60))
    docs = {i: text() for i in range(60)}
    docs |= {100 + i: f"{text()} you grumblefoot {text()} grumblefeet" for i in range(12)}  # an invented insult
    docs |= {200 + i: f"{text()}\n{BANNER}\n{text()}" for i in range(5)}
    docs |= {300 + i: docs[7] for i in range(3)} | {310: docs[8].replace(" ", "  ")}
    docs |= {400: f"{text()} {PASSAGE.upper()} {text()}", 500: None}
    rows = [(i, t, "xx", f"s{i % 2 if i < 200 else i}", len(t or ""), None) for i, t in docs.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(100 <= i < 200)) for i in docs if i < 200]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_stage_takes_its_case(spark, tmp_path):
    docs = _tables(spark, str(tmp_path))
    frame = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = str(tmp_path / name.replace(" ", "-"))
        stage(spark, frame, str(tmp_path)).write.parquet(out)
        frame = spark.read.parquet(out)
        assert frame.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = {r.doc_id: r for r in frame.collect()}
    toxic = {i for i in docs if 100 <= i < 200}
    assert set(kept["toxicity"]) == set(docs) - toxic
    lines = kept["line dedup"]
    assert [BANNER in lines[i].text for i in range(200, 205)] == [True] + [False] * 4
    assert all(r.n_chars == len(r.text) for r in lines.values() if r.text)
    assert set(lines) - set(kept["SimHash near-dedup"]) == {310} | _emptied(lines)
    assert set(kept["SimHash near-dedup"]) - set(kept["benchmark decontamination"]) == {400}


def _emptied(rows):
    """Copies whose lines all went are alike without text; one of them stays."""
    return set(sorted(i for i, r in rows.items() if not r.text)[1:])


def test_run_encodes_what_is_left(spark, tmp_path):
    _tables(spark, str(tmp_path))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} >= set(range(60)) and not {r.doc_id for r in rows} & {100, 301, 400}
    assert all(len(r.ids) % 4 == 0 for r in rows)
