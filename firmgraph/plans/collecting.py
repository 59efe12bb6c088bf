"""What the next collection run has to fetch: requests whose responses are not stored yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.domains import normalize_domain
from ..operators.classify import classification_normalize, latest_replies
from ..operators.discovery import search_requests, usable
from ..functions.rules import CONTACT_PATHS
from ..operators.sites import fetch_ok
from ..operators.state import pending_analysis, pending_discovery, pending_emails


def collection_requests(firms: DataFrame, domains: DataFrame, analyses: DataFrame, emails: DataFrame,
                        responses: DataFrame, pages: DataFrame, replies: DataFrame) -> DataFrame:
    """(kind, company_id, target, waiting) for every missing search, page fetch and model reply.

    Failed searches, unusable replies and failed home pages of sites that await analysis are
    asked for again; other failed pages are not. A page is listed once: ``company_id`` is the
    lowest id that waits for it and ``waiting`` their number.
    """
    searches = search_requests(pending_discovery(firms, domains)) \
        .join(usable(responses).select("company_id"), "company_id", "left_anti") \
        .select(F.lit("search").alias("kind"), "company_id", F.col("query").alias("target"),
                F.lit(1).cast("long").alias("waiting"))

    def with_site(pending: DataFrame) -> DataFrame:
        return pending.select(F.col("id").alias("company_id"), normalize_domain(F.col("domain")).alias("site")) \
            .filter(F.col("site").isNotNull())

    fetched = pages.select(normalize_domain(F.col("domain")).alias("site"), "path", fetch_ok().alias("ok"))
    home = fetched.filter("ok AND path = ''").select("site").distinct()
    analysed = with_site(pending_analysis(firms, domains, analyses))
    answered = classification_normalize(latest_replies(replies)).select("company_id")
    models = analysed.join(home, "site", "left_semi").join(answered, "company_id", "left_anti") \
        .select(F.lit("model").alias("kind"), "company_id", F.col("site").alias("target"),
                F.lit(1).cast("long").alias("waiting"))

    paths = F.explode(F.array(*[F.lit(p) for p in CONTACT_PATHS])).alias("path")
    contacts = with_site(pending_emails(firms, domains, emails)).select("company_id", "site", paths) \
        .join(fetched.select("site", "path").distinct(), ["site", "path"], "left_anti")
    homes = analysed.join(home, "site", "left_anti").withColumn("path", F.lit(""))
    fetches = contacts.unionByName(homes).groupBy("site", "path").agg(
        F.min("company_id").alias("company_id"), F.count_distinct("company_id").alias("waiting")) \
        .select(F.lit("page").alias("kind"), "company_id", F.concat(F.lit("https://"), "site", "path").alias("target"), "waiting")
    return searches.unionByName(models).unionByName(fetches)
