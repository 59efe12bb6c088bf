"""Own rule lists in every phase, and what they change (sites and companies are made up)."""

import datetime as dt
import json
from dataclasses import replace

from firmgraph.functions.rules import DEFAULT_RULES, RuleLists
from firmgraph.operators import sites as S
from firmgraph.operators.preview import rule_list_preview

DAY = dt.datetime(2026, 1, 1)
PAGES = "domain string, path string, status int, html string, error string, fetched_at timestamp"
OWN = RuleLists(blocked_domains=("alfa.pt",), excluded_email_domains=("beta.pt",), contact_paths=("/onde",),
                contact_keywords=("onde estamos",), widgets=(("own", ("own-chat.js",)),))


def site_pages(spark):
    html = "own-chat.js a@beta.pt b@example.com <a href='/onde'>Onde estamos</a> <a href='/c'>Contacto</a>"
    return spark.createDataFrame([("s.pt", p, 200, html, None, DAY) for p in ("", "/onde")], PAGES)


def test_every_list_can_be_replaced(spark):
    pages = site_pages(spark)
    assert {r.widget for r in S.widget_detect(pages, rules=OWN).collect()} == {"own"}
    assert [r.contact_href for r in S.contact_link(pages, rules=OWN).collect()] == ["/onde"]
    assert [(r.email, r.source_path) for r in S.email_first_seen(pages, rules=OWN).collect()] == [("b@example.com", "/onde")]
    domains = spark.createDataFrame([("s.pt", True)], "domain string, validated boolean")
    assert [r.url for r in S.contact_urls(domains, rules=OWN).collect()] == ["https://s.pt/onde"]


def test_preview_lists_differences_only(spark):
    firms = spark.createDataFrame([(1, "Alfa"), (2, "Gama")], "id long, name string")
    payload = [json.dumps({"items": [{"title": n, "link": f"https://{n}.pt"}]}) for n in ("alfa", "gama")]
    responses = spark.createDataFrame([(i + 1, "google", p, None, DAY) for i, p in enumerate(payload)],
                                      "company_id long, provider string, payload string, error string, fetched_at timestamp")
    pages = site_pages(spark)
    got = {tuple(r) for r in rule_list_preview(firms, responses, pages, OWN).collect()}
    assert got == {("domain", "1", "alfa.pt", None), ("widget", "s.pt", None, "own"),
                   ("emails", "s.pt", "a@beta.pt", "b@example.com")}
    assert rule_list_preview(firms, responses, pages, DEFAULT_RULES).count() == 0
    one = replace(DEFAULT_RULES, blocked_domains=("gama.pt",))
    assert [tuple(r) for r in rule_list_preview(firms, responses, pages, one).collect()] == [("domain", "2", "gama.pt", None)]
