import random
import re

import pytest

from firmgraph.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items):
    """Slide every window of every item over every document."""
    out = []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            wanted = _words(item)
            size = min(10, len(wanted))
            for s in range(len(wanted) - size + 1) if size and item_id is not None else ():
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == wanted[s:s + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def _case(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "of", "É", "é", "x9", "Zorb", "a", "b"] + [f"w{i}" for i in range(30)])
    items = [(i, rng.choice([" ", ", ", "\n"]).join(word() for _ in range(rng.choice([1, 2, 4, 10, 12, 30]))))
             for i in range(12)]
    items += [(3, "second text under a known id with more than ten words in it"), (90, None), (91, "?!"), (None, "the")]
    docs = []
    for i in range(60):
        words = [word() for _ in range(rng.choice([0, 1, 5, 40]))]
        for _ in range(rng.choice([0, 1, 2])):
            passage = _words(rng.choice(items)[1])
            a = rng.randrange(len(passage) + 1)
            words[len(words) // 2:len(words) // 2] = passage[a:] if rng.random() < 0.4 else passage
        docs.append((i, rng.choice(["", ". "]) + " ".join(words) + rng.choice(["", "."])))
    return docs + [(70, None), (71, ""), (72, "--"), (5, "the of"), (None, items[3][1])], items


@pytest.mark.parametrize("limit", [500_000, 0])  # with 0, every key list takes the way for large ones
def test_equals_sliding_windows(spark, monkeypatch, limit):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", limit)
    docs, items = _case(limit + 4)
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, term string")
    found = decontaminate.contamination(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=str) == _plain(docs, items)


def test_long_repetitions(spark):
    docs = [(1, "one two " * 20_000)]
    items = [(7, "two one " * 8)]
    found = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == [(40_000, 40_000, ["7"])]


def test_near_phrases_allow_a_changed_word_count(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, item.replace("delta", "delta or so")), (2, "alpha " + "x " * 30 + "beta")],
                                 "doc_id long, text string")
    terms = decontaminate.benchmark_terms(spark.createDataFrame([(1, item)], "item_id long, text string"))
    index = decontaminate.build_index(docs, terms)
    assert decontaminate.exact_phrases(index, terms).count() == 0
    near = decontaminate.near_phrases(index, terms).join(index.rows, "row").select("id").distinct().collect()
    assert [r.id for r in near] == [1]


def test_filter_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "exactly these words")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "not Exactly these words!", 3), (2, "clean", 4)], "doc_id long, text string, row int")
    kept = decontaminate.without_contaminated(docs, items)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]
    assert decontaminate.without_contaminated(docs, items.limit(0)).count() == 2
    assert decontaminate.without_contaminated(docs.limit(0), items).count() == 0
