"""Merges and work lists on small made-up states."""

import datetime as dt

from pyspark.sql import functions as F

from firmgraph.operators.merge import analysis_upsert, company_upsert, domain_upsert, email_upsert
from firmgraph.operators.state import pending_discovery

FIRMS = "id long, tax_id string, name string, municipality string, district string, source string"


def upsert(spark, rows, stored=()):
    st = spark.createDataFrame([(i, t, n, m, "Aveiro", "csv_manual") for i, t, n, m in stored], FIRMS)
    inc = spark.createDataFrame([("f", k + 1, 0, t, n, m) for k, (t, n, m) in enumerate(rows)],
                                "o1 string, o2 long, o3 long, tax_id string, name string, municipality string")
    c, m, r = company_upsert(st, inc)
    return (sorted((x.id, x.tax_id, x.name, x.municipality) for x in c.collect()),
            sorted((x.o2, x.company_id) for x in m.collect()), sorted((x.o2, x.reason) for x in r.collect()))


def test_upsert_sequences(spark):
    assert upsert(spark, [(None, "A", "X"), ("1", "A", "X")])[0] == [(1, "1", "A", "X")]
    assert upsert(spark, [("1", "A", "X"), ("2", "A", "X")])[0] == [(1, "2", "A", "X")]
    assert upsert(spark, [("1", "A", "X"), ("1", "B", "X"), (None, "A", "X")])[0] == \
        [(1, "1", "B", "X"), (2, None, "A", "X")]
    assert upsert(spark, [("1", "A", "X"), ("1", "B", None), (None, "B", "X")])[0] == [(1, "1", "B", "X")]
    assert upsert(spark, [(None, "A", None), (None, "A", None)])[0] == [(1, None, "A", None)]
    c, m, r = upsert(spark, [("1", "A", "X"), ("2", "B", "X"), ("1", "B", "X")])
    assert c == [(1, "1", "A", "X"), (2, "2", "B", "X")] and r == [(3, "duplicate_name_municipality")]


def test_upsert_against_stored(spark):
    c, m, _ = upsert(spark, [("9", "A", "X"), ("3", "C", "Y"), (None, "D", "Z")],
                     stored=[(5, "1", "A", "X"), (7, None, "C", "Y"), (8, "4", "E", None)])
    assert c == [(5, "9", "A", "X"), (7, "3", "C", "Y"), (8, "4", "E", None), (9, None, "D", "Z")]
    assert m == [(1, 5), (2, 7), (3, 9)]


def sequential_model(rows):
    """Row-at-a-time application of the merge rules: (tax_id, name, municipality) rows."""
    comp, order = {}, []
    for t, n, m in rows:
        match = next((k for k in order if t and comp[k][0] == t), None)
        if match is None:
            cands = [k for k in order if comp[k][1] == n and comp[k][2] == m]
            match = min(cands) if cands else None
        if match is None:
            k = len(order) + 1
            comp[k] = [t, n, m]
            order.append(k)
            continue
        new = list(comp[match])
        new[1] = n
        if t is not None:
            new[0] = t
        if m is not None:
            new[2] = m
        clash = any(k != match and ((new[0] and comp[k][0] == new[0]) or
                                    (new[2] is not None and comp[k][1] == new[1] and comp[k][2] == new[2]))
                    for k in order)
        if not clash:
            comp[match] = new
    return sorted((k, *comp[k]) for k in order)


def test_upsert_matches_sequential_model(spark):
    """Random small batches against a row-at-a-time model of the same rules."""
    import random
    rng = random.Random(3)
    for _ in range(4):
        rows = [(rng.choice([None, "1", "2", "3"]), rng.choice(["A", "B", "C"]), rng.choice([None, "X", "Y"]))
                for _ in range(12)]
        got, _, rej = upsert(spark, rows)
        assert got == sequential_model(rows)


def test_renames_to_keys_that_no_record_holds(spark):
    """Many small batches in which most rows lack a municipality, merged at once: their tax ids and
    names are kept apart by a prefix, so each batch must come out as if it were alone."""
    import random
    rng = random.Random(8)
    batches = [[(rng.choice([None, "1", "2"]), rng.choice("ABC"), rng.choice([None, None, "X", "Y"])) for _ in range(9)]
               for _ in range(150)]
    rows = [(t and f"{b}-{t}", f"{b}-{n}", m) for b, batch in enumerate(batches) for t, n, m in batch]
    got, _, _ = upsert(spark, rows)
    want = [(t and f"{b}-{t}", f"{b}-{n}", m) for b, batch in enumerate(batches) for _, t, n, m in sequential_model(batch)]
    assert sorted(map(str, (c[1:] for c in got))) == sorted(map(str, want))


def test_a_common_name_is_not_one_group(spark):
    """A third of the rows share a name, some of them without a municipality or a tax id."""
    from firmgraph.operators.merge import _linked, _records

    rows = [("f", i, 0, str(i), "Common" if i % 3 == 0 else f"N{i}", None if i % 30 == 0 else f"M{i % 97}") for i in range(1, 900)]
    rows.append(("f", 900, 0, None, "Common", None))
    incoming = spark.createDataFrame(rows, "o1 string, o2 long, o3 long, tax_id string, name string, municipality string")
    stored = spark.createDataFrame([], FIRMS + ", created_at timestamp, activity_code string, parish string, act_date string, "
                                   "act_type string, status string, source_url string, raw_html_path string")
    sizes = _linked(_records(stored, incoming)).groupBy("label").count()
    assert sizes.agg(F.max("count")).first()[0] < 40


def test_tangled_component_spanning_arrow_batches(spark):
    """One large tangled component replayed while it streams through 2-row Arrow batches."""
    import random
    rng = random.Random(11)
    rows = [(rng.choice([None, "1", "2", "3", "4"]), rng.choice(["A", "B"]), rng.choice([None, "X", "Y"]))
            for _ in range(60)]
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        got, _, _ = upsert(spark, rows)
    finally:
        spark.conf.set(key, before)
    assert got == sequential_model(rows)


def test_domain_upsert_keeps_score(spark):
    stored = spark.createDataFrame([(1, None, None, "google", 40.0, False)],
                                   "company_id long, domain string, homepage_url string, method string, "
                                   "score double, validated boolean")
    new = spark.createDataFrame([(1, "x.pt", None, "csv_manual", None, True)], stored.schema)
    r = domain_upsert(stored, new).first()
    assert (r.domain, r.method, r.score, r.validated) == ("x.pt", "csv_manual", 40.0, True)


def test_email_markers(spark):
    t = dt.datetime(2025, 1, 1)
    stored = spark.createDataFrame([(1, None, None, t), (1, None, None, t), (2, "A@x.pt", "/", t)],
                                   "company_id long, email string, source_path string, created_at timestamp")
    new = spark.createDataFrame([(1, None, None), (2, "A@x.pt", "/contacto"), (2, "a@x.pt", "/"), (3, None, None)],
                                "company_id long, email string, source_path string")
    got = sorted((r.company_id, r.email or "", r.source_path or "") for r in email_upsert(stored, new).collect())
    assert got == [(1, "", ""), (2, "A@x.pt", "/contacto"), (2, "a@x.pt", "/"), (3, "", "")]


def test_unvalidated_row_is_not_pending(spark):
    firms = spark.createDataFrame([(1, None, "A", "X", "Aveiro", "csv_manual"), (2, None, "B", "X", "Aveiro", "csv_manual")], FIRMS)
    domains = spark.createDataFrame([(1, None, False)], "company_id long, domain string, validated boolean")
    assert [r.id for r in pending_discovery(firms, domains).collect()] == [2]


def test_new_analysis_replaces_the_stored_one_with_its_nulls(spark):
    day = dt.datetime(2025, 1, 1)
    schema = "company_id long, chatbot_type string, widget string, failure_example string, signals_json string, analyzed_at timestamp"
    stored = spark.createDataFrame([(1, "chatbot_ia_real", "crisp", "x", "{}", day), (2, "sem_chatbot", "drift", "y", "{}", day)], schema)
    new = spark.createDataFrame([(1, "sem_chatbot", None, None, None, day), (3, "sem_chatbot", None, None, None, day)], schema)
    assert sorted(tuple(r)[:5] for r in analysis_upsert(stored, new).collect()) == [
        (1, "sem_chatbot", None, None, None), (2, "sem_chatbot", "drift", "y", "{}"), (3, "sem_chatbot", None, None, None)]


def test_latest_of_repeated_addresses_stays(spark):
    days = [dt.datetime(2025, 1, d) for d in (1, 2)]
    rows = [(1, "a@x.pt", "/new", days[1]), (1, "a@x.pt", "/old", days[0]), (2, "b@x.pt", None, days[0]), (2, "b@x.pt", "/b", days[0]),
            (2, "b@x.pt", "/a", days[0]), (3, None, None, days[0]), (3, None, "/x", days[0]), (4, "c@x.pt", "/", None)]
    stored = spark.createDataFrame(rows, "company_id long, email string, source_path string, created_at timestamp")
    got = {(r.company_id, r.source_path, r.created_at) for r in email_upsert(stored, stored.limit(0)).collect()}
    assert got == {(1, "/new", days[1]), (2, "/a", days[0]), (3, "/x", days[0]), (4, "/", None)}
