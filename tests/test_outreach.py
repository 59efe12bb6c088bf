"""Outreach requests and reports on hand-made companies (all names are made up for the tests)."""

import json
from firmgraph.operators.state import address_domain_mismatch

FIRMS = "id long, name string, activity_code string, municipality string"


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_address_domain_mismatch(spark):
    firms = frame(spark, [(i, f"c{i}", None, None) for i in range(1, 7)], FIRMS)
    domains = frame(spark, [(1, "Um.pt", True), (2, "dois.pt", True), (3, "grupo.pt", True), (4, "grupo.pt", True),
                            (5, "cinco.pt", False), (99, "gone.pt", True)], "company_id long, domain string, validated boolean")
    mails = frame(spark, [(1, "a@dois.pt"), (1, "A@DOIS.pt. "), (1, "x@grupo.pt"), (1, None), (2, "a@um.pt"), (2, "a@dois.pt"),
                          (3, "a@grupo.pt"), (4, "a@sub.um.pt"), (5, "a@um.pt"), (5, "a@um.pt"), (6, None), (99, "a@um.pt")],
                  "company_id long, email string")
    got = sorted(tuple(r) for r in address_domain_mismatch(firms, domains, mails).collect())
    assert got == [(1, "Um.pt", 3, "dois.pt,grupo.pt", 3), (5, None, 1, "um.pt", 1)]
