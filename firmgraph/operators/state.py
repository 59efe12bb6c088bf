"""Work lists, the outreach view and state counters over the stored tables.

"Done" means a child row exists, even a negative one, so every work list is
a ``left_anti`` join: a re-run only picks up what is still pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.emails import trim_marks
from ..tables import CONTACT_STATUSES


def _validated(domains: DataFrame) -> DataFrame:
    return (domains.filter(F.col("validated") & F.col("domain").isNotNull())
            .select("company_id", "domain"))


def pending_discovery(firms: DataFrame, domains: DataFrame) -> DataFrame:
    """Companies with no domain row at all (an unvalidated row counts as an attempt)."""
    return (firms.select("id", "name", "municipality", "district")
            .join(domains.select(F.col("company_id").alias("id")), "id", "left_anti"))


def pending_analysis(firms: DataFrame, domains: DataFrame, analyses: DataFrame) -> DataFrame:
    """Companies with a validated domain and no site analysis."""
    v = _validated(domains).withColumnRenamed("company_id", "id")
    return (firms.select("id", "name", "municipality").join(v, "id")
            .join(analyses.select(F.col("company_id").alias("id")), "id", "left_anti"))


def pending_emails(firms: DataFrame, domains: DataFrame, emails: DataFrame) -> DataFrame:
    """Companies with a validated domain and no address row or empty marker."""
    v = _validated(domains).withColumnRenamed("company_id", "id")
    return (firms.select("id", "name", "municipality").join(v, "id")
            .join(emails.select(F.col("company_id").alias("id")), "id", "left_anti"))


def batch_limit(pending: DataFrame, n: int) -> DataFrame:
    """The ``n`` pending companies with the smallest ids; 0 means all (a top-k, planned
    as ``TakeOrderedAndProject``)."""
    ordered = pending.orderBy("id")
    return ordered.limit(n) if n and n > 0 else ordered


def company_count(firms: DataFrame) -> DataFrame:
    return firms.agg(F.count(F.lit(1)).cast("long").alias("company_count"))


def run_summary(firms: DataFrame, domains: DataFrame, analyses: DataFrame, emails: DataFrame) -> DataFrame:
    """One row of state counters; rows of unknown companies are not counted."""
    ids = firms.select("id")
    d = (domains.groupBy(F.col("company_id").alias("id"))
         .agg(F.max(F.col("validated").cast("int")).alias("v")))
    a = analyses.select(F.col("company_id").alias("id")).distinct().withColumn("a", F.lit(1))
    e = (emails.groupBy(F.col("company_id").alias("id"))
         .agg(F.count_distinct("email").alias("n_addr")))
    j = ids.join(d, "id", "left").join(a, "id", "left").join(e, "id", "left")
    return j.agg(
        F.count(F.lit(1)).cast("long").alias("companies"),
        F.count("v").cast("long").alias("searched"),
        F.sum(F.coalesce("v", F.lit(0))).cast("long").alias("validated"),
        F.count("a").cast("long").alias("analysed"),
        F.count("n_addr").cast("long").alias("email_attempted"),
        F.sum(F.when(F.col("n_addr") > 0, 1).otherwise(0)).cast("long").alias("with_email"),
        F.coalesce(F.sum("n_addr"), F.lit(0)).cast("long").alias("addresses"))


def outreach_view(firms: DataFrame, domains: DataFrame, analyses: DataFrame, rankings: DataFrame,
                  sequences: DataFrame, outreach: DataFrame) -> DataFrame:
    """One row per company joining identity, domain, analysis, ranking, messages and contact state.

    Child tables are keyed on company_id, so each left join adds at most one row.
    """
    f = firms.select("id", "tax_id", "name", "municipality", "activity_code")
    d = domains.select(F.col("company_id").alias("id"), "domain")
    a = analyses.select(F.col("company_id").alias("id"), "chatbot_type",
                        F.col("signals_json").alias("signals"), "failure_example")
    r = rankings.select(F.col("company_id").alias("id"), F.col("service_order_json").alias("service_order"),
                        F.col("justifications_json").alias("justifications"))
    s = sequences.select(F.col("company_id").alias("id"), "email_1", "email_2", "email_3")
    o = outreach.select(F.col("company_id").alias("id"), "contact_email", "decision_maker", "contact_status")
    v = f.join(d, "id", "left").join(a, "id", "left").join(r, "id", "left").join(s, "id", "left") \
        .join(o, "id", "left")
    return v.select("id", "tax_id", "name", "domain", "municipality", "activity_code", "chatbot_type",
                    "signals", "failure_example", "service_order", "justifications", "email_1", "email_2",
                    "email_3", "contact_email", "decision_maker", "contact_status")


def shared_domain_groups(firms: DataFrame, domains: DataFrame) -> DataFrame:
    """Validated domains held by two or more known companies, with their ids ascending."""
    v = _validated(domains).join(firms.select(F.col("id").alias("company_id")), "company_id", "left_semi")
    g = v.groupBy("domain").agg(F.count(F.lit(1)).alias("company_count"),
                                F.array_sort(F.collect_list("company_id")).alias("ids"))
    return g.filter("company_count >= 2").select(
        "domain", F.col("company_count").cast("long"),
        F.array_join(F.transform("ids", lambda x: x.cast("string")), ",").alias("ids"))


def shared_domain_conflicts(firms: DataFrame, domains: DataFrame) -> DataFrame:
    """Companies whose validated domain is also validated for a different tax id.

    A domain is in conflict when the known companies holding it carry two or
    more distinct non-NULL tax ids: discovery (or an import) gave one site to
    different legal entities. Every company on such a domain is listed with
    the domain's company and tax-id counts, a review list rather than all
    pairs. Counts are one aggregation per domain (combined map-side) joined
    back to its companies.
    """
    v = _validated(domains).join(firms.select(F.col("id").alias("company_id"), "tax_id", "name"),
                                 "company_id")
    per_domain = v.groupBy("domain").agg(F.count(F.lit(1)).cast("long").alias("domain_companies"),
                                         F.count_distinct("tax_id").cast("long").alias("domain_tax_ids"))
    return (v.join(per_domain.filter("domain_tax_ids >= 2"), "domain")
            .select("domain", "company_id", "tax_id", "name", "domain_companies", "domain_tax_ids"))


def chatbot_prevalence(firms: DataFrame, analyses: DataFrame) -> DataFrame:
    """Per municipality (as stored, NULL its own group): analysed companies by chatbot type."""
    j = analyses.select("company_id", "chatbot_type", "widget").join(
        firms.select(F.col("id").alias("company_id"), "municipality"), "company_id")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return j.groupBy("municipality").agg(
        F.count(F.lit(1)).cast("long").alias("analysed"),
        count_if(F.col("chatbot_type") == "sem_chatbot").alias("sem_chatbot"),
        count_if(F.col("chatbot_type") == "chatbot_deterministico").alias("chatbot_deterministico"),
        count_if(F.col("chatbot_type") == "chatbot_ia_real").alias("chatbot_ia_real"),
        count_if(F.col("widget").isNotNull()).alias("widget_count"))


def outreach_status_funnel(firms: DataFrame, analyses: DataFrame, outreach: DataFrame) -> DataFrame:
    """Per municipality and chatbot type: how many companies sit in each contact status.

    Every stored company counts once. ``chatbot_type`` is NULL for companies
    not analysed yet; ``no_outreach`` counts companies without an outreach row
    and ``unknown_status`` those whose status is not one of the allowed values
    (exact case). One pass of left joins and a grouped count that combines
    map-side, so a municipality holding most companies is no hot task.
    """
    j = (firms.select(F.col("id").alias("company_id"), "municipality")
         .join(analyses.select("company_id", "chatbot_type"), "company_id", "left")
         .join(outreach.select("company_id", F.col("contact_status").alias("status"),
                               F.lit(True).alias("has_row")), "company_id", "left"))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return j.groupBy("municipality", "chatbot_type").agg(
        F.count(F.lit(1)).cast("long").alias("companies"),
        *[count_if(F.col("status") == s).alias(s) for s in CONTACT_STATUSES],
        count_if(F.col("has_row") & (F.col("status").isNull() | ~F.col("status").isin(*CONTACT_STATUSES)))
        .alias("unknown_status"),
        count_if(F.col("has_row").isNull()).alias("no_outreach"))


#: Contact pages as stored in ``source_path``, in the order addresses are preferred.
CONTACT_SOURCE_PATHS = ("/", "/contacto", "/contactos", "/contact", "/contact-us", "/sobre", "/sobre-nos",
                        "/about", "/about-us", "/quem-somos")


def contact_address_choice(firms: DataFrame, domains: DataFrame, emails: DataFrame) -> DataFrame:
    """Per known company with stored addresses, the one to write to first.

    Addresses on the company's validated domain (or a subdomain of it) come
    first, then the earliest contact page they were found on (unknown pages
    last), then the address itself and its page, in code-point order. The
    choice is a ``min(struct)`` aggregation, combined map-side, so a company
    with very many addresses is no hot task.
    """
    own_domain = domains.filter(F.col("validated") & F.col("domain").isNotNull()).select(
        "company_id", F.lower(F.col("domain")).alias("_domain"))
    host = F.lower(F.trim(F.substring_index(F.col("email"), "@", -1)))
    own = F.coalesce((host == F.col("_domain")) | host.endswith(F.concat(F.lit("."), F.col("_domain"))), F.lit(False))
    pos = F.array_position(F.array(*[F.lit(p) for p in CONTACT_SOURCE_PATHS]), F.col("source_path"))
    rank = F.when(pos > 0, pos - 1).otherwise(F.lit(len(CONTACT_SOURCE_PATHS)))
    cand = (emails.filter(F.col("email").isNotNull())
            .join(firms.select(F.col("id").alias("company_id")), "company_id", "left_semi")
            .join(own_domain, "company_id", "left")
            .select("company_id", F.struct(
                F.when(own, 0).otherwise(1).alias("own_rank"), rank.cast("int").alias("path_rank"), "email",
                F.col("source_path").isNull().alias("no_path"), "source_path").alias("k")))
    best = cand.groupBy("company_id").agg(F.min("k").alias("b"))
    return best.select("company_id", F.col("b.email").alias("email"), F.col("b.source_path").alias("source_path"),
                       (F.col("b.own_rank") == 0).alias("own_domain"))


# Plain-SQL statements of the same results, over tables registered under their
# own names (used by the tests to cross-check the Spark plans in DuckDB).

def address_domain_mismatch(firms: DataFrame, domains: DataFrame, emails: DataFrame) -> DataFrame:
    """Companies whose stored addresses are all on domains validated for other companies only.

    A hint that the collection read a page of another company. An address's domain is what
    follows its last ``@``; a subdomain is not its parent. A company has one validated domain
    at most, so the owners of different domains are different companies.
    """
    ids = firms.select(F.col("id").alias("company_id"))
    own = _validated(domains).join(ids, "company_id", "left_semi")
    owned = own.select("company_id", F.lower("domain").alias("address_domain"), F.lit(True).alias("mine"))
    owners = owned.groupBy("address_domain").agg(F.count_distinct("company_id").alias("owners"))
    host = F.lower(trim_marks(F.substring_index("email", "@", -1)))
    found = emails.filter(F.col("email").isNotNull()).join(ids, "company_id", "left_semi") \
        .select("company_id", "email", host.alias("address_domain")).distinct()
    per_domain = found.groupBy("company_id", "address_domain").agg(F.count("*").alias("addresses")) \
        .join(owners, "address_domain", "left").join(owned, ["company_id", "address_domain"], "left")
    foreign = F.col("owners").isNotNull() & F.col("mine").isNull()
    listed = per_domain.groupBy("company_id").agg(
        F.min(foreign).alias("all_foreign"), F.sum("addresses").alias("address_count"),
        F.array_join(F.array_sort(F.collect_set("address_domain")), ",").alias("address_domains"),
        F.sum("owners").alias("owner_count")).filter("all_foreign")
    return listed.join(own.select("company_id", F.col("domain").alias("own_domain")), "company_id", "left") \
        .select("company_id", "own_domain", "address_count", "address_domains", "owner_count")


PENDING_DISCOVERY_SQL = """
SELECT f.id, f.name, f.municipality, f.district
FROM firms f
WHERE NOT EXISTS (SELECT 1 FROM firm_domains d WHERE d.company_id = f.id)
"""

PENDING_ANALYSIS_SQL = """
SELECT f.id, f.name, f.municipality, d.domain
FROM firms f JOIN firm_domains d ON d.company_id = f.id
WHERE d.validated AND d.domain IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM site_analyses a WHERE a.company_id = f.id)
"""

PENDING_EMAILS_SQL = """
SELECT f.id, f.name, f.municipality, d.domain
FROM firms f JOIN firm_domains d ON d.company_id = f.id
WHERE d.validated AND d.domain IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM email_candidates e WHERE e.company_id = f.id)
"""

BATCH_LIMIT_SQL = """
SELECT f.id, f.name
FROM firms f
WHERE NOT EXISTS (SELECT 1 FROM firm_domains d WHERE d.company_id = f.id)
ORDER BY f.id
LIMIT 100
"""

COMPANY_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS company_count FROM firms"

RUN_SUMMARY_SQL = """
WITH d AS (SELECT company_id, max(CAST(validated AS INTEGER)) AS v FROM firm_domains GROUP BY company_id),
     a AS (SELECT DISTINCT company_id FROM site_analyses),
     e AS (SELECT company_id, count(DISTINCT email) AS n FROM email_candidates GROUP BY company_id)
SELECT CAST(count(*) AS BIGINT) AS companies,
       CAST(count(d.v) AS BIGINT) AS searched,
       CAST(coalesce(sum(d.v), 0) AS BIGINT) AS validated,
       CAST(count(a.company_id) AS BIGINT) AS analysed,
       CAST(count(e.n) AS BIGINT) AS email_attempted,
       CAST(coalesce(sum(CASE WHEN e.n > 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS with_email,
       CAST(coalesce(sum(e.n), 0) AS BIGINT) AS addresses
FROM firms f
LEFT JOIN d ON d.company_id = f.id
LEFT JOIN a ON a.company_id = f.id
LEFT JOIN e ON e.company_id = f.id
"""

OUTREACH_VIEW_SQL = """
SELECT f.id, f.tax_id, f.name, d.domain, f.municipality, f.activity_code, a.chatbot_type,
       a.signals_json AS signals, a.failure_example, r.service_order_json AS service_order,
       r.justifications_json AS justifications, s.email_1, s.email_2, s.email_3,
       o.contact_email, o.decision_maker, o.contact_status
FROM firms f
LEFT JOIN firm_domains d ON d.company_id = f.id
LEFT JOIN site_analyses a ON a.company_id = f.id
LEFT JOIN service_rankings r ON r.company_id = f.id
LEFT JOIN email_sequences s ON s.company_id = f.id
LEFT JOIN outreach o ON o.company_id = f.id
"""

SHARED_DOMAIN_GROUPS_SQL = """
SELECT d.domain, CAST(count(*) AS BIGINT) AS company_count,
       string_agg(CAST(d.company_id AS VARCHAR), ',' ORDER BY d.company_id) AS ids
FROM firm_domains d
WHERE d.validated AND d.domain IS NOT NULL
  AND EXISTS (SELECT 1 FROM firms f WHERE f.id = d.company_id)
GROUP BY d.domain
HAVING count(*) >= 2
"""

CHATBOT_PREVALENCE_SQL = """
SELECT f.municipality,
       CAST(count(*) AS BIGINT) AS analysed,
       CAST(sum(CASE WHEN a.chatbot_type = 'sem_chatbot' THEN 1 ELSE 0 END) AS BIGINT) AS sem_chatbot,
       CAST(sum(CASE WHEN a.chatbot_type = 'chatbot_deterministico' THEN 1 ELSE 0 END) AS BIGINT)
           AS chatbot_deterministico,
       CAST(sum(CASE WHEN a.chatbot_type = 'chatbot_ia_real' THEN 1 ELSE 0 END) AS BIGINT) AS chatbot_ia_real,
       CAST(sum(CASE WHEN a.widget IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS widget_count
FROM site_analyses a JOIN firms f ON f.id = a.company_id
GROUP BY f.municipality
"""

OUTREACH_STATUS_FUNNEL_SQL = """
SELECT f.municipality, a.chatbot_type,
       CAST(count(*) AS BIGINT) AS companies,
       CAST(sum(CASE WHEN o.contact_status = 'por_contactar' THEN 1 ELSE 0 END) AS BIGINT) AS por_contactar,
       CAST(sum(CASE WHEN o.contact_status = 'email_1_enviado' THEN 1 ELSE 0 END) AS BIGINT) AS email_1_enviado,
       CAST(sum(CASE WHEN o.contact_status = 'email_2_enviado' THEN 1 ELSE 0 END) AS BIGINT) AS email_2_enviado,
       CAST(sum(CASE WHEN o.contact_status = 'email_3_enviado' THEN 1 ELSE 0 END) AS BIGINT) AS email_3_enviado,
       CAST(sum(CASE WHEN o.contact_status = 'respondeu' THEN 1 ELSE 0 END) AS BIGINT) AS respondeu,
       CAST(sum(CASE WHEN o.contact_status = 'reuniao_marcada' THEN 1 ELSE 0 END) AS BIGINT) AS reuniao_marcada,
       CAST(sum(CASE WHEN o.contact_status = 'sem_interesse' THEN 1 ELSE 0 END) AS BIGINT) AS sem_interesse,
       CAST(sum(CASE WHEN o.contact_status = 'convertido' THEN 1 ELSE 0 END) AS BIGINT) AS convertido,
       CAST(sum(CASE WHEN o.company_id IS NOT NULL AND (o.contact_status IS NULL OR o.contact_status NOT IN
                ('por_contactar', 'email_1_enviado', 'email_2_enviado', 'email_3_enviado', 'respondeu',
                 'reuniao_marcada', 'sem_interesse', 'convertido')) THEN 1 ELSE 0 END) AS BIGINT) AS unknown_status,
       CAST(sum(CASE WHEN o.company_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_outreach
FROM firms f
LEFT JOIN site_analyses a ON a.company_id = f.id
LEFT JOIN outreach o ON o.company_id = f.id
GROUP BY f.municipality, a.chatbot_type
"""

CONTACT_ADDRESS_CHOICE_SQL = """
WITH own AS (SELECT company_id, lower(domain) AS dom FROM firm_domains WHERE validated AND domain IS NOT NULL),
c AS (
  SELECT e.company_id, e.email, e.source_path,
         CASE WHEN lower(trim(split_part(e.email, '@', -1))) = o.dom
                   OR ends_with(lower(trim(split_part(e.email, '@', -1))), '.' || o.dom) THEN 0 ELSE 1 END AS own_rank,
         coalesce(list_position(['/', '/contacto', '/contactos', '/contact', '/contact-us', '/sobre', '/sobre-nos',
                                 '/about', '/about-us', '/quem-somos'], e.source_path) - 1, 10) AS path_rank
  FROM email_candidates e
  LEFT JOIN own o ON o.company_id = e.company_id
  WHERE e.email IS NOT NULL AND e.company_id IN (SELECT id FROM firms)),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id
                                   ORDER BY own_rank, path_rank, email, source_path NULLS LAST) AS n FROM c)
SELECT company_id, email, source_path, own_rank = 0 AS own_domain FROM r WHERE n = 1
"""

SHARED_DOMAIN_CONFLICTS_SQL = """
WITH v AS (SELECT d.domain, f.id AS company_id, f.tax_id, f.name
           FROM firm_domains d JOIN firms f ON f.id = d.company_id
           WHERE d.validated AND d.domain IS NOT NULL),
g AS (SELECT domain, CAST(count(*) AS BIGINT) AS domain_companies,
             CAST(count(DISTINCT tax_id) AS BIGINT) AS domain_tax_ids
      FROM v GROUP BY domain HAVING count(DISTINCT tax_id) >= 2)
SELECT v.domain, v.company_id, v.tax_id, v.name, g.domain_companies, g.domain_tax_ids
FROM v JOIN g ON g.domain = v.domain
"""
