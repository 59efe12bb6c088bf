"""CSV and registry imports on small made-up files."""

import datetime as dt
import time

import pandas as pd

from firmgraph.operators.merge import ROWS_HELD, _replay_partitions, company_resolve
from firmgraph.tables import STORED_SCHEMAS


def empty(spark, name):
    return spark.createDataFrame([], STORED_SCHEMAS[name])


def files(spark, **contents):
    return spark.createDataFrame(list(contents.items()), "file string, content string")


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_resolve_prefers_the_tax_id(spark):
    firms = spark.createDataFrame([(1, "11", "A", "X"), (2, None, "A", None), (3, "", "B", "X"), (4, "44", "B", "X")],
                                  "id long, tax_id string, name string, municipality string")
    incoming = spark.createDataFrame([("11", "B", "X"), ("99", "A", None), ("", "B", "X"), (None, "A", "x")],
                                     "tax_id string, name string, municipality string")
    got = rows(company_resolve(firms, incoming), "tax_id", "company_id", "matched_by")
    assert got == sorted([("11", 1, "tax_id"), ("99", 2, "name_municipality"), ("", 3, "name_municipality"),
                          (None, None, None)], key=str)


def tangled_rows(n):
    """Incoming rows of one group, two for each tax id."""
    frame = pd.DataFrame({"label": "x", "phase": 1, "id": None, "o1": "f", "o2": range(n), "o3": 0,
                          "name": [f"n{i}" for i in range(n)], "tax_id": [str(i // 2) for i in range(n)]})
    for c in ("activity_code", "municipality", "parish", "act_date", "act_type", "status", "source_url",
              "raw_html_path", "district", "source", "created_at"):
        frame[c] = None
    return frame


def test_replay_holds_few_rows_at_a_time():
    sizes = [len(f) for f in _replay_partitions([tangled_rows(5 * ROWS_HELD)])]
    assert max(sizes) <= ROWS_HELD and sum(sizes) == 7.5 * ROWS_HELD


def test_replay_time_grows_with_the_rows():
    def seconds(n):
        frame = tangled_rows(n)
        started = time.process_time()
        assert sum(len(f) for f in _replay_partitions([frame])) == n + n // 2
        return time.process_time() - started

    seconds(1000)
    assert seconds(40_000) < 20 * max(seconds(10_000), 0.05)
