import random

from firmgraph.llm.url_filter import DEFAULT_RULES, SITE_RULES, RuleIndex, judge_urls, site_rule, split_url


def test_split_url():
    cases = {None: ("", ""), "no scheme/x": ("", ""), "http://A.Net": ("a.net", ""), "x://É.Org/P?q": ("É.org", "/P"),
             "http://a?b/c": ("a", ""), "http://a#/c": ("a", ""), "http://a/b://c/?": ("a", "/b://c/"), "://": ("", "")}
    assert {u: split_url(u) for u in cases} == cases


def _plain(host, path):
    """Try every site rule by string comparison."""
    fits = []
    for rule, verdict in SITE_RULES:
        name, _, below = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + below):
            fits.append((len(rule), rule, verdict))
    return max(fits)[1:] if fits else None


def test_site_rules_equal_trying_all(spark):
    rng = random.Random(4)
    part = lambda *x: rng.choice(x)
    urls = [f"http{part('', 's')}://{part('', 'www.', 'my', 'a.b.')}{part('example', 'net', 'other')}"
            f".{part('net', 'com', 'org', 'ORG', 'de')}{part('', '/', '/en', '/en/', '/fr/1', '/de/x', '/EN/')}"
            f"{part('', '?q=/en/', '#x')}" for _ in range(800)]
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for row in judge_urls(frame).collect():
        assert (row.rule, row.verdict) == (_plain(*split_url(urls[row.page_id])) or (None, "allow"))


def test_odd_rows_and_junk_hosts(spark):
    rows = [(1, None), (1, None), (None, "http://x.com/"), (4, "http://www.cheap-pills.com/a"),
            (5, "http://caterpills.com/"), (6, "http://x.com/cheap-pills"), (7, "http://cheap-pills.org/fr/1"),
            (8, "http://x.net/" + "a/" * 100_000)]
    got = sorted(((r.page_id, r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame(rows, "page_id long, url string")).collect()), key=str)
    assert got == [(1, None, "allow"), (1, None, "allow"), (4, None, "block"), (5, None, "allow"), (6, None, "allow"),
                   (7, "org/fr/", "allow"), (8, "net/", "block"), (None, None, "allow")]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_rules_are_filed_under_their_rarest_word():
    index = RuleIndex(DEFAULT_RULES, {"net": 900, "example": 500, "en": 20})
    assert [r.name for _, r in index.by_word["en"]] == ["example.net/en/"]
    open_ended = site_rule("example.com/d", "block")
    assert open_ended.words == ("example", "com")
    assert RuleIndex([open_ended], {}).decide("example.com", "/details") == ("example.com/d", "block")
