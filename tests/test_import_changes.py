"""Stored values that an import would overwrite, against a row-at-a-time model (all rows are made up)."""

import random

from firmgraph.operators.merge import company_upsert
from firmgraph.operators.preview import import_change_report

FIRMS = ("id long, tax_id string, name string, activity_code string, municipality string, parish string, "
         "district string, source string")
ROWS = "o1 string, o2 long, o3 long, tax_id string, name string, activity_code string, municipality string, parish string"
FIELDS = ("tax_id", "name", "activity_code", "municipality", "parish")


def report(spark, stored, rows):
    firms = spark.createDataFrame([(*r, "Aveiro", "csv_manual") for r in stored], FIRMS)
    incoming = spark.createDataFrame([("f", i, 0, *r) for i, r in enumerate(rows)], ROWS)
    companies, mapping, _ = company_upsert(firms, incoming)
    got = import_change_report(firms, incoming, companies, mapping)
    return {(r.company_id, r.field): (r.old_value, r.new_value, r.o2, r.matched_by) for r in got.collect()}


def model(stored, rows):
    """Apply the rows one by one and note which of them changed each field last."""
    firms = {r[0]: list(r[1:]) for r in stored}
    setters = {}
    for at, row in enumerate(rows):
        row = (row[0] or None, *row[1:])
        found, how = next((k for k, f in firms.items() if row[0] and f[0] == row[0]), None), "tax_id"
        if found is None:
            found, how = min((k for k, f in firms.items() if (f[1], f[3]) == (row[1], row[3])), default=None), "name"
        if found is None:
            firms[max(firms) + 1] = list(row)
            continue
        new = [old if value is None else value for value, old in zip(row, firms[found])]
        if any(k != found and (new[0] and f[0] == new[0] or new[3] is not None and (f[1], f[3]) == (new[1], new[3]))
               for k, f in firms.items()):
            continue
        setters |= {(found, field): (at, how) for field, a, b in zip(FIELDS, firms[found], new) if a != b}
        firms[found] = new
    return {(r[0], field): (old, new, *setters[r[0], field])
            for r in stored for field, old, new in zip(FIELDS, r[1:], firms[r[0]]) if old != new}


def test_names_the_row_that_set_each_value(spark):
    stored = [(1, "1", "A", None, "X", None), (2, None, "B", "10", "X", "p"), (3, "3", "C", None, None, None)]
    rows = [("1", "A2", "20", None, None), ("1", "A", "30", None, None), ("1", "A", "30", None, "q"),  # renamed and back
            ("9", "B", "10", "X", None), ("9", "B", "11", "X", "p"), ("", "New", None, "X", None)]
    assert report(spark, stored, rows) == {
        (1, "activity_code"): (None, "30", 1, "tax_id"), (1, "parish"): (None, "q", 2, "tax_id"),
        (2, "tax_id"): (None, "9", 3, "name"), (2, "activity_code"): ("10", "11", 4, "tax_id")}
    assert report(spark, stored, []) == {}


def test_equals_applying_the_rows_one_by_one(spark):
    """Many small batches at once, kept apart by a prefix of their tax ids and names."""
    rng = random.Random(5)
    stored, rows = [], []
    for b in range(120):
        for n, name in enumerate("ABC"):
            stored.append((3 * b + n + 1, rng.choice([None, f"{b}-{n}"]), f"{b}-{name}", rng.choice([None, "1"]),
                           rng.choice([None, "X", "Y"]), None))
        rows += [(rng.choice([None, "", f"{b}-{rng.randrange(4)}"]), f"{b}-{rng.choice('ABCD')}", rng.choice([None, "1", "2"]),
                  rng.choice([None, "X", "Y"]), rng.choice([None, "p", "q"])) for _ in range(8)]
    want = model(stored, rows)
    assert len(want) > 200
    assert report(spark, stored, rows) == want
