"""Second look at search candidates that name scoring rejected, on their own home pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.domains import normalize_domain
from ..functions.html import page_text
from .discovery import best_domain, domain_candidates, latest_responses
from .sites import fetch_ok


def _names(text: Column, tax_id: Column, name: Column) -> tuple[Column, Column]:
    """Whether a text holds the tax id, and whether it holds the name, each as a whole."""
    number = F.concat(F.lit(r"(?<![0-9])\Q"), F.trim(tax_id), F.lit(r"\E(?![0-9])"))
    words = F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+\z", ""), r"(?U)\s+", r"\\E\\s+\\Q")
    phrase = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])\Q"), words, F.lit(r"\E(?![\p{L}\p{N}])"))
    return (F.coalesce(F.trim(tax_id) != "", F.lit(False)) & F.call_function("rlike", text, number),
            F.coalesce(words != "", F.lit(False)) & F.call_function("rlike", text, phrase))


def recheck_rejected_domains(firms: DataFrame, domains: DataFrame, responses: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per searched company without a validated domain, with the candidate that its page confirms.

    A candidate's latest successful home page confirms it by the company's tax id, or else by
    its name; a tax id anywhere beats a name, then the lower rank wins. ``provider`` is the
    search service that named the candidate.
    """
    latest = latest_responses(responses)
    rejected = best_domain(latest, firms).filter(~F.col("validated")).select("company_id", "provider") \
        .join(domains.filter("validated").select("company_id"), "company_id", "left_anti").checkpoint()
    candidates = domain_candidates(latest.join(rejected.select("company_id"), "company_id", "left_semi")
                                   .select("company_id", F.posexplode("res").alias("rank", "r"))
                                   .select("company_id", "rank", F.col("r.url").alias("url")))
    # the newest page of each site is chosen by small columns; only texts of candidates are joined
    sites = pages.filter(fetch_ok()).withColumn("site", normalize_domain(F.col("domain")))
    newest = sites.groupBy("site").agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
    texts = sites.join(newest.select("fetch_id"), "fetch_id", "left_semi").select(
        F.col("site").alias("domain"), page_text(F.col("html")).alias("text"))
    by_tax, by_name = _names(F.col("text"), F.col("tax_id"), F.col("name"))
    checked = candidates.join(firms.select(F.col("id").alias("company_id"), "tax_id", "name"), "company_id") \
        .join(texts, "domain").select("company_id", "rank", "domain", "url",
                                      F.when(by_tax, 0).when(by_name, 1).alias("by"))
    best = checked.groupBy("company_id").agg(
        F.min(F.when(F.col("by").isNotNull(), F.struct("by", "rank", "domain", "url"))).alias("b"),
        F.count_distinct("domain").alias("pages_checked"))
    return rejected.join(best, "company_id", "left").select(
        "company_id", "provider", F.col("b.domain").alias("domain"), F.col("b.url").alias("homepage_url"),
        F.when(F.col("b.by") == 0, "tax_id").when(F.col("b.by") == 1, "name").alias("confirmed_by"),
        F.coalesce("pages_checked", F.lit(0)).alias("pages_checked"))
