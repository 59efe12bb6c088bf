"""Phases 2-4: domains from search responses, analyses from model replies,
addresses from site pages. Each works only on what is still pending and
returns the merged next version of its table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import html as H
from ..functions.domains import normalize_domain, resolve_url, site_root
from ..functions.rules import DEFAULT_RULES, RuleLists
from ..functions.widgets import detect_widget
from ..operators import sites as S
from ..operators.classify import classification_normalize, classifier_prompt, latest_replies
from ..operators.discovery import DEFAULT_THRESHOLD, best_domain, latest_responses
from ..operators.merge import analysis_upsert, domain_upsert, email_upsert
from ..operators.state import pending_analysis, pending_discovery, pending_emails
from .common import PhaseResult, restrict_then_extract


def discover_domains(firms: DataFrame, domains: DataFrame, responses: DataFrame, *,
                     threshold: float = DEFAULT_THRESHOLD, rules: RuleLists = DEFAULT_RULES,
                     now: Column | None = None) -> PhaseResult:
    """Pending companies with a usable stored response -> one domain decision each."""
    now = now if now is not None else F.current_timestamp()
    pending = pending_discovery(firms, domains).select("id", "name")
    latest = latest_responses(responses.join(pending.select(F.col("id").alias("company_id")),
                                             "company_id", "left_semi"))
    best = best_domain(latest, pending, threshold=threshold, rules=rules)
    rows = best.select("company_id", "domain", "homepage_url", F.col("provider").alias("method"), "score",
                       "validated").checkpoint()  # scored once, for the table, the counters and the result
    merged = domain_upsert(domains, rows.withColumn("created_at", now), now=now)
    counters = rows.agg(F.count(F.lit(1)).cast("long").alias("processed"),
                        F.sum(F.col("validated").cast("int")).cast("long").alias("validated")) \
        .select("processed", F.coalesce("validated", F.lit(0)).alias("validated"),
                (F.col("processed") - F.coalesce("validated", F.lit(0))).alias("other"))
    return PhaseResult(rows=rows, tables={"firm_domains": merged}, counters=counters)


def home_pages(pages: DataFrame, sites: DataFrame | None = None, *, whole_text: bool = False,
               rules: RuleLists = DEFAULT_RULES) -> DataFrame:
    """Latest successful home page per normalised site, reduced to what analysis needs.

    Widget, body text, contact link and chat excerpt are extracted before the
    shuffle; ``sites`` (column ``site``) restricts the pages first. The text is cut to
    what a model request holds, unless ``whole_text`` is set.
    """
    home = (pages.filter((F.col("path") == "") & S.fetch_ok())
            .select("domain", "fetched_at", "html", "chat_excerpt")
            .withColumn("site", normalize_domain(F.col("domain")))
            .filter(F.col("site").isNotNull()))

    def extract(h: DataFrame) -> DataFrame:
        return S.with_anchors(h).select(
            "site", "fetched_at", detect_widget(F.col("html"), rules.widgets).alias("widget"),
            (H.body_text(F.col("html"), None) if whole_text else H.body_text(F.col("html"))).alias("text"),
            S.contact_href(F.col("anchors"), rules.contact_keywords).alias("contact_href"), "chat_excerpt")

    ext = extract(home) if sites is None else restrict_then_extract(home, sites, "site", extract)
    best = ext.groupBy("site").agg(F.max(F.struct("fetched_at", "widget", "text", "contact_href",
                                                  "chat_excerpt")).alias("m"))
    return best.select("site", "m.*")


def build_classifier_prompts(firms: DataFrame, domains: DataFrame, analyses: DataFrame,
                             pages: DataFrame, *, rules: RuleLists = DEFAULT_RULES) -> PhaseResult:
    """One classification request per pending company that has a stored home page."""
    pending = pending_analysis(firms, domains, analyses).withColumn("site", normalize_domain(F.col("domain")))
    home = home_pages(pages, pending, rules=rules)
    j = pending.join(home, "site")
    contact_url = F.when(F.col("contact_href").isNotNull(),
                         resolve_url(site_root(F.col("domain")), F.col("contact_href")))
    rows = j.select(F.col("id").alias("company_id"), "domain", "widget", contact_url.alias("contact_url"),
                    "chat_excerpt",
                    classifier_prompt(F.col("name"), F.col("widget"), F.col("text"),
                                      F.col("chat_excerpt")).alias("prompt"))
    return PhaseResult(rows=rows, tables={})


def changed_sites(firms: DataFrame, domains: DataFrame, analyses: DataFrame, pages: DataFrame, *,
                  rules: RuleLists = DEFAULT_RULES) -> DataFrame:
    """New classification requests for analysed companies whose site has another widget since.

    (company_id, domain, old_widget, new_widget, change, prompt). Only a home page fetched after
    the analysis counts; no widget is a value like others.
    """
    sites = (firms.select(F.col("id").alias("company_id"), "name")
             .join(domains.filter(F.col("validated") & F.col("domain").isNotNull()).select("company_id", "domain"), "company_id")
             .join(analyses.select("company_id", F.col("widget").alias("old_widget"), "analyzed_at"), "company_id")
             .withColumn("site", normalize_domain(F.col("domain"))))
    rows = sites.join(home_pages(pages, sites, rules=rules).withColumnRenamed("widget", "new_widget"), "site") \
        .filter((F.col("fetched_at") > F.col("analyzed_at")) & ~F.col("old_widget").eqNullSafe(F.col("new_widget")))
    change = F.when(F.col("old_widget").isNull(), "added").when(F.col("new_widget").isNull(), "removed").otherwise("replaced")
    prompt = classifier_prompt(F.col("name"), F.col("new_widget"), F.col("text"), F.col("chat_excerpt"))
    return rows.select("company_id", "domain", "old_widget", "new_widget", change.alias("change"), prompt.alias("prompt"))


def analyze_sites(firms: DataFrame, domains: DataFrame, analyses: DataFrame, pages: DataFrame,
                  replies: DataFrame, *, rules: RuleLists = DEFAULT_RULES, now: Column | None = None) -> PhaseResult:
    """Latest good reply per pending company -> typed analysis merged into site_analyses."""
    now = now if now is not None else F.current_timestamp()
    pending = pending_analysis(firms, domains, analyses).withColumn("site", normalize_domain(F.col("domain")))
    ids = pending.select(F.col("id").alias("company_id"))
    latest = latest_replies(replies.join(ids, "company_id", "left_semi")).checkpoint()
    parsed = latest.select("company_id", "replied_at", "reply", "error").transform(classification_normalize)
    failed = latest.join(parsed.select("company_id"), "company_id", "left_anti") \
        .select("company_id", "replied_at", "reply")
    widgets = S.latest_home_pages(pages, rules=rules).select("site", "widget")
    site_of = pending.select(F.col("id").alias("company_id"), "site")
    j = parsed.join(site_of, "company_id").join(widgets, "site", "left")
    rows = j.select("company_id", "chatbot_type", "widget", "failure_example", "service_count",
                    "qualified_form", "has_blog", "languages", "signals_json").checkpoint()
    new = rows.select("company_id", "chatbot_type", "widget", "failure_example", "signals_json",
                      now.alias("analyzed_at"))
    merged = analysis_upsert(analyses, new, now=now)
    counters = latest.agg(F.count(F.lit(1)).cast("long").alias("processed")).crossJoin(
        rows.agg(F.count(F.lit(1)).cast("long").alias("saved")))
    return PhaseResult(rows=rows.drop("signals_json"), tables={"site_analyses": merged},
                       side={"failed_replies": failed}, counters=counters)


def collect_emails(firms: DataFrame, domains: DataFrame, emails: DataFrame, pages: DataFrame, *,
                   rules: RuleLists = DEFAULT_RULES, now: Column | None = None) -> PhaseResult:
    """Pending companies -> addresses of their sites' contact pages, or one empty marker."""
    now = now if now is not None else F.current_timestamp()
    pending = pending_emails(firms, domains, emails).withColumn("site", normalize_domain(F.col("domain")))
    sites = pending.select("site").filter(F.col("site").isNotNull())
    keyed = pages.withColumn("site", normalize_domain(F.col("domain")))
    latest = restrict_then_extract(keyed, sites, "site",
                                   lambda p: S.latest_contact_fetches(p, F.col("site"), rules=rules)).checkpoint()
    attempted = latest.select("site").distinct()
    found = S.first_seen(latest, rules=rules)
    per_company = pending.select(F.col("id").alias("company_id"), "site")
    hits = per_company.join(found, "site").select("company_id", "email", "source_path")
    markers = (per_company.join(attempted, "site", "left_semi")
               .join(hits.select("company_id").distinct(), "company_id", "left_anti")
               .select("company_id", F.lit(None).cast("string").alias("email"),
                       F.lit(None).cast("string").alias("source_path")))
    rows = hits.unionByName(markers)
    merged = email_upsert(emails, rows.withColumn("created_at", now), now=now)
    counters = rows.agg(
        F.count_distinct("company_id").cast("long").alias("processed"),
        F.count_distinct(F.when(F.col("email").isNotNull(), F.col("company_id"))).cast("long").alias("with_address"),
        F.count("email").cast("long").alias("total_addresses"))
    return PhaseResult(rows=rows, tables={"email_candidates": merged}, counters=counters)
