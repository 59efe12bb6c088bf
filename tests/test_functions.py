"""Column functions against hand-made inputs (all inputs below are made up for the tests)."""

import json
import random
from pyspark.sql import functions as F

from firmgraph.functions.domains import normalize_domain, resolve_url
from firmgraph.functions.widgets import WIDGET_SIGNATURES, detect_widget


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_domain_normalize(spark):
    cases = {
        "HTTPS://WWW.Acme.PT:8080/a b?x=1": "acme.pt", "acme.pt?x=1": "acme.pt",
        "acme.pt/r?u=http://b.pt": "acme.pt", "www.www.acme.pt": "www.acme.pt", "10.0.0.1": "10.0.0.1",
        "www.pt": None, "info@acme.pt": None, "acme.pt.": None, "//acme.pt": None, "ação.pt": None,
        "": None, "   ": None, " www.x.pt ": "x.pt", "x.pt/contactos?lang=pt": "x.pt",
        "HTTPS://WWW.X.PT:443/index.html": "x.pt", "n/d": None, "mailto:a@b.pt": None,
        "sub.a-b.com.pt": "sub.a-b.com.pt", "https://acme.pt\n/x": None, "-a.pt": None, "a_b.pt": None, "pt.linkedin.com": "pt.linkedin.com",
    }
    got = one_col(spark, list(cases), normalize_domain)
    assert dict(zip(cases, got)) == cases


def test_url_resolve(spark):
    df = spark.createDataFrame([("https://a.pt/", "/c"), ("https://a.pt/", "//b.pt/c"),
                                ("https://a.pt", "http://x.pt/y"), ("https://a.pt", "mailto:x@a.pt")],
                               "base string, href string")
    got = [r[0] for r in df.select(resolve_url(F.col("base"), F.col("href"))).collect()]
    assert got == ["https://a.pt/c", "https://a.pt/b.pt/c", "http://x.pt/y", "https://a.pt/mailto:x@a.pt"]


def test_widget_detect(spark):
    # one page per marker, built from the marker list, and the rules around it
    for label, markers in WIDGET_SIGNATURES:
        pages = [f"<footer>{'x' * 50}</footer><script>load({m!r})" for m in markers]
        assert one_col(spark, pages, detect_widget) == [label] * len(markers)
    cases = {
        "see code.tidio.co and embed.tawk.to": "tidio",  # the order of the list decides, not the page
        "CODE.TIDIO.CO": None,
        "<img class='my livechat icon'>": "generico", '<a data-src = "/chat">': None, '<a SRC="/CHAT/1">': "generico",
        "<i id=chat>": None, "chat with us": None, " ": None,
    }
    assert dict(zip(cases, one_col(spark, list(cases), detect_widget))) == cases


def _lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def test_unescape_each_matches_piecewise_decoding(spark):
    import html

    from firmgraph.functions.html import unescape_each

    arrays = [
        ["a&amp;b", None, "", "x&#64;y.pt", "&", "amp;", "&#", "65;", "caf&eacute", "&notanentity;"],
        [],
        None,
        [None],
        [""],
        ["mailto:geral&#x40;acme.pt?subject=Ol&aacute;"],
    ]
    got = one_col(spark, arrays, unescape_each, "array<string>")
    want = [None if a is None else [None if v is None else html.unescape(v) for v in a] for a in arrays]
    assert got == want
