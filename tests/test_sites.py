"""Page text, links and addresses on hand-made pages (made up for the tests)."""

import datetime as dt

from firmgraph.operators import sites as S

T0 = dt.datetime(2025, 5, 1, 12, 0, 0)


def pages_df(spark, rows):
    data = [(d, p, st, h, e, T0 + dt.timedelta(seconds=i), None) for i, (d, p, st, h, e) in enumerate(rows)]
    return spark.createDataFrame(data, "domain string, path string, status int, html string, error string, "
                                       "fetched_at timestamp, chat_excerpt string")


def emails_of(spark, html):
    df = pages_df(spark, [("a.pt", "", 200, html, None)])
    return sorted(r.email for r in S.email_filter(S.email_extract(df)).collect())


def test_addresses_from_text_and_links(spark):
    page = ("<table><tr><td>Vendas</td><td>vendas+pt@loja-nova.com.pt;</td></tr></table>"
            "<a class=m href='mailto: Apoio@loja-nova.com.pt ?cc=x@y.pt'>escreva</a> a.b_c@sub.loja.pt."
            "<i>vendas+pt@loja-nova.com.pt</i> ola@loja ola@@loja.pt")
    assert emails_of(spark, page) == ["Apoio@loja-nova.com.pt", "a.b_c@sub.loja.pt", "vendas+pt@loja-nova.com.pt"]


def test_address_filter_looks_past_the_ends(spark):
    kept = ["a@x.pt.", " ;b@x.pt", "c@w3.org.pt", "x" * 248 + "@x.pt", "d@x.png.pt", "e@exam ple.com"]
    dropped = [" f@W3.ORG,;", "g@x.SVG.", "x" * 250 + "@x.pt", "@@email.com", "godaddy.com"]
    frame = spark.createDataFrame([(e,) for e in kept + dropped], "email string")
    assert sorted(r.email for r in S.email_filter(frame).collect()) == sorted(kept)


# Markup that a simple pattern reads wrongly: each page publishes ok@x.pt and links to /next.
TRICKY = [
    "<script>var open = '<!--';</script><p>ok@x.pt</p><a href='/next'>About</a>",
    "<!-- <script> --><p>ok@x.pt</p><a href='/next'>About</a><!-- </script> no@x.pt -->",
    '<p title="a > b no@x.pt">ok@x.pt</p><a title="x > y" href="/next">About</a>',
    "<style media='a>b'>p{} no@x.pt</style><p>ok@x.pt<a data-x='<b>' href=/next>About</a>",
    "<p a=b=c>ok@x.pt<br/><a href = '/next' >About</a><script>no@x.pt",
    "<img src='data:" + "A" * 300_000 + "'>ok@x.pt<a href='/next'>About</a>",
]


def test_tricky_markup(spark):
    df = pages_df(spark, [(f"s{i}.pt", "", 200, h, None) for i, h in enumerate(TRICKY)])
    assert sorted((r.domain, r.email) for r in S.email_extract(df).collect()) == [
        (f"s{i}.pt", "ok@x.pt") for i in range(len(TRICKY))]
    assert {r.contact_href for r in S.contact_link(df).collect()} == {"/next"}
    assert {r.href for r in S.url_resolve(df).collect()} == {"/next"}
    texts = [r.text for r in S.page_text(df).collect()]
    assert all(t.replace(" ", "") == "ok@x.ptAbout" for t in texts), texts


def test_fetch_filter_and_first_seen(spark):
    df = pages_df(spark, [
        ("a.pt", "", 200, "<p>x@a.pt</p>", None),
        ("a.pt", "/contacto", 200, "<p>x@a.pt y@a.pt</p>", None),
        ("a.pt", "/sobre", 404, "<p>z@a.pt</p>", None),
        ("a.pt", "/about", None, None, "timeout"),
        ("a.pt", "/empresas/1", 200, "<p>w@a.pt</p>", None),
    ])
    assert S.fetch_ok_filter(df).count() == 3
    got = sorted((r.email, r.source_path) for r in S.email_first_seen(df).collect())
    assert got == [("x@a.pt", "/"), ("y@a.pt", "/contacto")]


def test_contact_link(spark):
    html = ('<a href="">Contacto</a><a href="/contactos">Contactos</a><a href="/sobre">Sobre nós</a>'
            '<!-- <a href="/x">contacto</a> -->')
    df = pages_df(spark, [("a.pt", "", 200, html, None),
                          ("b.pt", "", 200, '<a href="//b.pt/c">About</a>', None),
                          ("c.pt", "", 200, "<a>nada</a>", None), ("d.pt", "", None, None, "timeout")])
    got = {r.domain: (r.contact_href, r.contact_url) for r in S.contact_link(df).collect()}
    assert got["a.pt"] == ("/contactos", "https://a.pt/contactos")
    assert got["b.pt"] == ("//b.pt/c", "https://b.pt/b.pt/c")
    assert got["c.pt"] == got["d.pt"] == (None, None)


def test_page_text(spark):
    html = ("<html><head><title>T</title><style>p{}</style></head><body><p>Olá&nbsp;&amp; "
            "adeus</p><script>x()</script><p>fim</p></body></html>")
    df = pages_df(spark, [("a.pt", "", 200, html, None)])
    r = S.page_text(df).first()
    assert r.text == "T Olá & adeus fim"
    assert r.body_text == "Olá & adeus fim"
