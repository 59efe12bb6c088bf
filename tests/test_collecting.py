"""Requests for the next collection run, on made-up companies."""

import datetime as dt

from firmgraph.plans.collecting import collection_requests

DAY = dt.datetime(2026, 1, 1)


def test_missing_requests(spark):
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    firms = frame([(i, f"c{i}", None if i == 1 else "Ovar", None) for i in range(1, 8)],
                  "id long, name string, municipality string, district string")
    domains = frame([(3, "WWW.a.pt", True), (4, "a.pt", True), (5, "b.pt", True), (6, "c.pt", True), (7, "not a host", True)],
                    "company_id long, domain string, validated boolean")
    analyses = frame([(5,)], "company_id long")
    emails = frame([(4,), (6,)], "company_id long")
    responses = frame([(1, None, "timeout"), (2, "{}", None)], "company_id long, payload string, error string")
    pages = frame([("a.pt", "", 200, "<p>", None), ("b.pt", "", 500, None, None), ("www.b.pt", "/about", 404, None, None),
                   ("c.pt", "", None, None, "timeout")],
                  "domain string, path string, status int, html string, error string")
    replies = frame([(3, "{}", None, DAY), (4, "no json", None, DAY)],
                    "company_id long, reply string, error string, replied_at timestamp")
    got = {tuple(r) for r in collection_requests(firms, domains, analyses, emails, responses, pages, replies).collect()}
    rest = ("/contacto", "/contactos", "/contact", "/contact-us", "/sobre", "/sobre-nos", "/about-us", "/quem-somos")
    assert got == {("search", 1, "c1", 1), ("model", 4, "a.pt", 1), ("page", 6, "https://c.pt", 1),
                   ("page", 3, "https://a.pt/about", 1)} | {
        ("page", i, f"https://{site}{p}", 1) for i, site in ((3, "a.pt"), (5, "b.pt")) for p in rest}
