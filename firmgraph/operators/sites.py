"""Fetched site pages: success filter, text, links, widgets and contact addresses.

Every per-page extraction runs map-side on the page row (regular expressions
on the JVM plus one Arrow helper for entity decoding). Only the small results
(addresses, flags, labels) are shuffled, never the HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import html as H
from ..functions.domains import normalize_domain, resolve_url, site_root
from ..functions.emails import email_kept, mailto_target, text_emails
from ..functions.rules import DEFAULT_RULES, RuleLists
from ..functions.widgets import detect_widget


def fetch_ok() -> Column:
    """A fetch succeeded: no error, a status below 400 and a body."""
    status = F.col("status")
    return F.col("error").isNull() & status.isNotNull() & (status < 400) & F.col("html").isNotNull()


def fetch_ok_filter(pages: DataFrame) -> DataFrame:
    """Fetches with no error, a status below 400 and a body; repeated rows stay repeated."""
    return pages.filter(fetch_ok())


def widget_detect(pages: DataFrame, *, rules: RuleLists = DEFAULT_RULES) -> DataFrame:
    return (pages.filter(F.col("html").isNotNull())
            .select("domain", "path", "fetched_at", detect_widget(F.col("html"), rules.widgets).alias("widget")))


def page_text(pages: DataFrame, limit: int = 8000) -> DataFrame:
    """Readable text of each page, whole and body-only (first ``limit`` characters)."""
    visible = H.visible_markup(F.col("html"))
    return (pages.filter(F.col("html").isNotNull())
            .select("domain", "path", "fetched_at", visible.alias("_v"))
            .select("domain", "path", "fetched_at",
                    H.markup_to_text(F.col("_v")).alias("text"),
                    F.substring(H.markup_to_text(H.body_markup(F.col("_v"))), 1, limit).alias("body_text")))


def with_anchors(pages: DataFrame) -> DataFrame:
    """Add ``anchors``: array of struct(position, href, text) with decoded href and text."""
    raw = H.anchors(H.visible_markup(F.col("html")))
    staged = pages.withColumn("_a", raw)
    hrefs = H.unescape_each(F.transform("_a", lambda a: a["href"]))
    texts = H.unescape_each(F.transform("_a", lambda a: a["text"]))
    staged = staged.withColumn("_h", hrefs).withColumn("_t", texts)
    anchors = F.transform(F.arrays_zip(F.col("_h").alias("h"), F.col("_t").alias("t")),
                          lambda p, i: F.struct(i.alias("position"), p["h"].alias("href"),
                                                H.collapse_ws(p["t"]).alias("text")))
    return staged.withColumn("anchors", anchors).drop("_a", "_h", "_t")


def url_resolve(pages: DataFrame) -> DataFrame:
    """Every anchor href of every successful page, made absolute against https://<domain>."""
    ok = fetch_ok_filter(pages).select("domain", "path", "fetched_at", "html")
    # explode_outer: a plain explode makes Spark infer a size(...) > 0 filter and push
    # it below the spread of the input, which would run the whole extraction twice
    a = with_anchors(ok).select("domain", "path", "fetched_at", F.explode_outer("anchors").alias("a"))
    return (a.filter(F.col("a.href").isNotNull())
            .select("domain", "path", "fetched_at", F.col("a.position").cast("int").alias("position"),
                    F.col("a.href").alias("href"),
                    resolve_url(site_root(F.col("domain")), F.col("a.href")).alias("url")))


def contact_href(anchors: Column, keywords: tuple[str, ...] = DEFAULT_RULES.contact_keywords) -> Column:
    """First usable contact link: per keyword in order, the first anchor whose text
    contains it (case-insensitive); its href if non-empty, else the next keyword."""
    choice = None
    for kw in keywords:
        first = F.get(F.filter(anchors, _contains(kw)), 0)
        cand = F.when(F.coalesce(first["href"], F.lit("")) != "", first["href"])
        choice = cand if choice is None else F.coalesce(choice, cand)
    return choice


def _contains(kw: str):
    return lambda a: F.lower(a["text"]).contains(kw)


def contact_link(pages: DataFrame, *, rules: RuleLists = DEFAULT_RULES) -> DataFrame:
    """Per home-page fetch, the contact link's href and its absolute URL.

    Both are NULL when the page has no such link or was not received.
    """
    home = pages.filter(F.col("path") == "").select("domain", "fetched_at", "html")
    href = contact_href(F.col("anchors"), rules.contact_keywords)
    return (with_anchors(home)
            .select("domain", "fetched_at", href.alias("contact_href"))
            .withColumn("contact_url", F.when(F.col("contact_href").isNotNull(),
                                              resolve_url(site_root(F.col("domain")), F.col("contact_href")))))


def page_emails(html: Column) -> Column:
    """Set union of mailto targets and addresses in the visible text (case-sensitive)."""
    return F.array_distinct(F.concat(F.col("_mailtos"), text_emails(F.col("_text"))))


def with_emails(pages: DataFrame) -> DataFrame:
    """Add ``emails``: the distinct addresses a page publishes (unfiltered)."""
    visible = H.visible_markup(F.col("html"))
    staged = pages.withColumn("_v", visible)
    raw_hrefs = F.transform(H.anchors(F.col("_v")), lambda a: a["href"])
    staged = (staged.withColumn("_hrefs", H.unescape_each(raw_hrefs))
              .withColumn("_text", H.markup_to_text(F.col("_v"))))
    mailtos = F.filter(F.transform("_hrefs", lambda h: mailto_target(h)), lambda m: m.isNotNull())
    staged = staged.withColumn("_mailtos", mailtos)
    return staged.withColumn("emails", page_emails(F.col("html"))).drop("_v", "_hrefs", "_text", "_mailtos")


def email_extract(pages: DataFrame) -> DataFrame:
    """One row per (domain, path, fetched_at, email) of successful pages, unfiltered."""
    ok = fetch_ok_filter(pages).select("domain", "path", "fetched_at", "html")
    # explode_outer plus a NULL test: see url_resolve
    return (with_emails(ok).select("domain", "path", "fetched_at", F.explode_outer("emails").alias("email"))
            .filter(F.col("email").isNotNull())
            .dropDuplicates(["domain", "path", "fetched_at", "email"]))


def email_filter(found: DataFrame, *, rules: RuleLists = DEFAULT_RULES) -> DataFrame:
    """Drop image names, template/tracker addresses and over-long strings; keep the original."""
    return found.filter(email_kept(F.col("email"), rules.excluded_email_domains))


def latest_contact_fetches(pages: DataFrame, domain_col: Column | None = None, *,
                           rules: RuleLists = DEFAULT_RULES) -> DataFrame:
    """Latest fetch per (site, contact path) with its filtered addresses.

    Extraction happens on every fetch row before the shuffle, so only
    (site, path, time, ok, addresses) rows move. ``site`` is the stored
    domain unless ``domain_col`` (for example a normalised key) is given.
    """
    site = F.col("domain") if domain_col is None else domain_col
    rank = F.array_position(F.array(*[F.lit(p) for p in rules.contact_paths]), F.col("path")) - 1
    rows = (pages.filter(F.col("path").isin(*rules.contact_paths))
            .select(site.alias("site"), "path", "fetched_at", "html", "error", "status")
            .filter(F.col("site").isNotNull()))
    rows = with_emails(rows.withColumn("html", F.when(fetch_ok(), F.col("html"))))
    kept = F.filter(F.coalesce(F.col("emails"), F.array().cast("array<string>")), lambda e: email_kept(e, rules.excluded_email_domains))
    small = rows.select("site", "path", rank.cast("int").alias("path_rank"), "fetched_at",
                        fetch_ok().alias("ok"), kept.alias("emails"))
    # latest per (site, path); ties broken towards a successful fetch with more addresses
    best = (small.groupBy("site", "path", "path_rank")
            .agg(F.max(F.struct("fetched_at", "ok", F.size("emails").alias("n"), "emails")).alias("m")))
    return best.select("site", "path", "path_rank", F.col("m.fetched_at").alias("fetched_at"),
                       F.col("m.ok").alias("ok"), F.col("m.emails").alias("emails"))


def first_seen(latest: DataFrame, *, rules: RuleLists = DEFAULT_RULES) -> DataFrame:
    """(site, ..., emails) -> one row per (site, email) with the lowest-ranked path."""
    ex = latest.filter("ok").select("site", "path_rank", F.explode("emails").alias("email"))
    best = ex.groupBy("site", "email").agg(F.min("path_rank").alias("path_rank"))
    paths = F.array(*[F.lit(p if p else "/") for p in rules.contact_paths])
    return best.select("site", "email", F.get(paths, F.col("path_rank")).alias("source_path"))


def email_first_seen(pages: DataFrame, *, rules: RuleLists = DEFAULT_RULES) -> DataFrame:
    """Distinct addresses per stored domain with the first contact path they appear on."""
    return first_seen(latest_contact_fetches(pages, rules=rules), rules=rules).withColumnRenamed("site", "domain")


def contact_urls(domains: DataFrame, *, rules: RuleLists = DEFAULT_RULES) -> DataFrame:
    """The ranked candidate URLs per distinct validated domain."""
    d = (domains.filter(F.col("validated") & F.col("domain").isNotNull())
         .select("domain").distinct())
    paths = F.array(*[F.lit(p) for p in rules.contact_paths])
    return (d.select("domain", F.posexplode(paths).alias("path_rank", "path"))
            .select("domain", F.col("path_rank").cast("int").alias("path_rank"), "path",
                    F.concat(F.lit("https://"), F.col("domain"), F.col("path")).alias("url")))


def latest_home_pages(pages: DataFrame, extra: list[str] | None = None, *,
                      rules: RuleLists = DEFAULT_RULES) -> DataFrame:
    """Latest successful home-page fetch per normalised site, with its widget.

    The widget (and any ``extra`` per-page columns the caller derives first)
    is computed before the shuffle; the HTML does not travel.
    """
    cols = ["site", "fetched_at", "widget"] + (extra or [])
    home = (pages.filter((F.col("path") == "") & fetch_ok())
            .withColumn("site", normalize_domain(F.col("domain")))
            .filter(F.col("site").isNotNull())
            .withColumn("widget", detect_widget(F.col("html"), rules.widgets)))
    # latest fetch per site (ties towards a non-NULL, then larger, widget) as an
    # aggregation that combines map-side, so a site with many fetches is no hot task
    best = home.groupBy("site").agg(F.max(F.struct(*cols[1:])).alias("m"))
    return best.select("site", *[F.col(f"m.{c}").alias(c) for c in cols[1:]])


def site_widget_contacts(pages: DataFrame, *, rules: RuleLists = DEFAULT_RULES) -> DataFrame:
    """Per normalised site: its widget and its distinct published addresses."""
    sites = (pages.select(normalize_domain(F.col("domain")).alias("site"))
             .filter(F.col("site").isNotNull()).distinct())
    widget = latest_home_pages(pages.select("domain", "path", "status", "error", "html", "fetched_at"), rules=rules) \
        .select("site", "widget")
    seen = first_seen(latest_contact_fetches(pages, normalize_domain(F.col("domain")), rules=rules), rules=rules)
    mails = seen.groupBy("site").agg(F.array_sort(F.collect_set("email")).alias("e"))
    out = sites.join(widget, "site", "left").join(mails, "site", "left")
    return out.select(F.col("site").alias("domain"), "widget",
                      F.array_join(F.coalesce(F.col("e"), F.array().cast("array<string>")), ",").alias("emails"),
                      F.coalesce(F.size("e"), F.lit(0)).cast("long").alias("email_count"))


def stale_site_fetches(firms: DataFrame, domains: DataFrame, pages: DataFrame, as_of, *,
                       days: int = 180) -> DataFrame:
    """Validated sites of known companies whose latest successful home-page fetch
    is more than ``days`` days before ``as_of`` (or that were never fetched).

    The latest fetch per site is an aggregation over small (site, time) rows,
    combined map-side; ``days_since`` counts calendar days and is NULL for a
    site never fetched successfully.
    """
    last = (pages.filter((F.col("path") == "") & fetch_ok())
            .select(normalize_domain(F.col("domain")).alias("site"), "fetched_at")
            .filter(F.col("site").isNotNull())
            .groupBy("site").agg(F.max("fetched_at").alias("last_fetched_at")))
    sites = (domains.filter(F.col("validated") & F.col("domain").isNotNull())
             .join(firms.select(F.col("id").alias("company_id")), "company_id", "left_semi")
             .select("company_id", "domain", normalize_domain(F.col("domain")).alias("site")))
    as_of_ts = F.lit(as_of).cast("timestamp")
    j = sites.join(last, "site", "left")
    stale = F.col("last_fetched_at").isNull() | (
        F.col("last_fetched_at") < as_of_ts - F.make_interval(days=F.lit(days)))
    return j.filter(stale).select(
        "company_id", "domain", "last_fetched_at",
        F.datediff(F.to_date(as_of_ts), F.to_date("last_fetched_at")).cast("int").alias("days_since"))


# Plain-SQL statements of the same results (DuckDB dialect), for cross-checks.

FETCH_OK_FILTER_SQL = """
SELECT domain, path, status, fetched_at
FROM site_pages
WHERE error IS NULL AND status IS NOT NULL AND status < 400 AND html IS NOT NULL
"""

CONTACT_URLS_SQL = """
WITH d AS (SELECT DISTINCT domain FROM firm_domains WHERE validated AND domain IS NOT NULL),
     p AS (SELECT * FROM (VALUES (0, ''), (1, '/contacto'), (2, '/contactos'), (3, '/contact'),
                                 (4, '/contact-us'), (5, '/sobre'), (6, '/sobre-nos'), (7, '/about'),
                                 (8, '/about-us'), (9, '/quem-somos')) AS t(path_rank, path))
SELECT d.domain, CAST(p.path_rank AS INTEGER) AS path_rank, p.path, 'https://' || d.domain || p.path AS url
FROM d CROSS JOIN p
"""

WIDGET_DETECT_SQL = """
SELECT domain, path, fetched_at,
  CASE
    WHEN html IS NULL OR html = '' THEN NULL
    WHEN contains(html, 'widget.intercom.io') OR contains(html, 'intercomcdn.com')
         OR contains(html, 'Intercom(''boot''') THEN 'intercom'
    WHEN contains(html, 'driftt.com') OR contains(html, 'drift.load(') THEN 'drift'
    WHEN contains(html, 'code.tidio.co') THEN 'tidio'
    WHEN contains(html, 'static.zdassets.com') OR contains(html, 'zendesk.com/embeddable') THEN 'zendesk'
    WHEN contains(html, 'client.crisp.chat') OR contains(html, 'window.$crisp') THEN 'crisp'
    WHEN contains(html, 'embed.tawk.to') THEN 'tawk.to'
    WHEN regexp_matches(html, '(?i)(id|class|src)=["''][^"'']*chat[^"'']*["'']') THEN 'generico'
  END AS widget
FROM site_pages
WHERE html IS NOT NULL
"""
