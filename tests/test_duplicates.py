"""Merging companies written differently, and rechecking rejected candidates (made-up rows)."""

import datetime as dt
import json
from firmgraph.operators.recheck import recheck_rejected_domains
from firmgraph.tables import  conform


def table(spark, name, rows, schema):
    return conform(spark.createDataFrame(rows, schema), name)


def test_recheck_rejected_domains(spark):
    day = dt.datetime(2026, 1, 1)
    firms = spark.createDataFrame([(1, "509000001", "Quinta (Nova) + Filhos"), (2, None, "Quinta  (nova) + FILHOS"),
                                   (3, "509000003", "Zzz"), (4, " ", None)], "id long, tax_id string, name string")
    items = [{"title": "x", "link": f"https://{d}/p"} for d in ("news.pt", "www.owner.pt", "never-fetched.pt")]
    responses = spark.createDataFrame([(i, "google", "q", json.dumps({"items": items}), None, day) for i in (1, 2, 3, 4)],
                                      "company_id long, provider string, query string, payload string, error string, "
                                      "fetched_at timestamp")
    pages = spark.createDataFrame([
        (1, "owner.pt", 200, "<p>NIF PT509000001.</p><script>509000003</script>", None, day),
        (2, "news.pt", 200, "<p>the quinta\n (Nova) + Filhos, 1509000001</p>", None, day),
        (3, "news.pt", 200, "<p>older</p>", None, day - dt.timedelta(1)), (4, "owner.pt", 404, "509000003", None, day)],
        "fetch_id long, domain string, status int, html string, error string, fetched_at timestamp")
    domains = spark.createDataFrame([(3, None, False)], "company_id long, domain string, validated boolean")
    got = {r.company_id: (r.domain, r.homepage_url, r.confirmed_by, r.pages_checked)
           for r in recheck_rejected_domains(firms, domains, responses, pages).collect()}
    assert got == {1: ("owner.pt", "https://www.owner.pt/p", "tax_id", 2), 2: ("news.pt", "https://news.pt/p", "name", 2),
                   3: (None, None, None, 2), 4: (None, None, None, 2)}
