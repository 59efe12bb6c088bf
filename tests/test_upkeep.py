"""Upkeep of known companies, and model replies that become stored rows (all data is made up)."""

import datetime as dt
import json
from firmgraph.plans.enrich import changed_sites

T = [dt.datetime(2026, m, 1) for m in range(1, 7)]
PAGES = "domain string, path string, status int, html string, error string, fetched_at timestamp, chat_excerpt string"


def result(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_changed_sites(spark):
    firms = spark.createDataFrame([(i, f"Firma {i}") for i in range(1, 5)], "id long, name string")
    domains = spark.createDataFrame([(1, "a.pt", True), (2, "a.pt", True), (3, "b.pt", True), (4, "b.pt", False)],
                                    "company_id long, domain string, validated boolean")
    analyses = spark.createDataFrame([(1, None, T[1]), (2, "crisp", T[3]), (3, "crisp", T[0]), (4, "crisp", T[0])],
                                     "company_id long, widget string, analyzed_at timestamp")
    pages = spark.createDataFrame([("a.pt", "", 200, "code.tidio.co", None, T[2], None), ("b.pt", "", 200, "plain", None, T[1], None),
                                   ("b.pt", "", 500, "code.tidio.co", None, T[4], None)], PAGES)
    got = result(changed_sites(firms, domains, analyses, pages))
    assert {i: r[:4] for i, r in got.items()} == {1: ("a.pt", None, "tidio", "added"), 3: ("b.pt", "crisp", None, "removed")}
    assert "Firma 1" in got[1][4] and "tidio" in got[1][4]
