"""Ready-to-run jobs over a folder of ``<table>.parquet`` files.

Each job takes ``(spark, folder)``, reads the tables it needs from that
folder, runs one operator or phase and returns a DataFrame. Jobs that change
state write the next version of each table (and side tables such as rejects)
into a fresh folder under the session's checkpoint directory and return the
rows read back from it.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import session as _session
from .functions.domains import normalize_domain
from .functions.rules import DEFAULT_RULES, RuleLists
from .operators import classify as CL
from .operators import discovery as DI
from .operators import duplicates as DU
from .operators import outreach as OU
from .operators import recheck as RC
from .operators import registry as RG
from .operators import sites as SI
from .operators import state as ST
from .operators import upkeep as UP
from .operators.clusters import duplicate_company_clusters as _clusters
from .operators.html_tables import page_tables
from .operators.merge import company_resolve as _resolve
from .operators.merge import company_upsert as _upsert
from .operators.merge import domain_upsert
from .operators.preview import import_change_report, rule_list_preview
from .operators.quality import cascade_delete as _cascade
from .operators.quality import constraint_check as _check
from .plans import enrich as EN
from .plans import importing as IM
from .plans.collecting import collection_requests
from .sources import csv_files as CSV
from .tables import CHILD_TABLES, STORED_SCHEMAS, conform, load_input, load_stored, save_table


#: Rule lists under review: one more blocked host, one address domain let in, one more widget vendor.
PROPOSED_RULES = replace(
    DEFAULT_RULES, blocked_domains=(*DEFAULT_RULES.blocked_domains, "pt.linkedin.com"),
    excluded_email_domains=tuple(d for d in DEFAULT_RULES.excluded_email_domains if d != "example.com"),
    widgets=(*DEFAULT_RULES.widgets, ("livechat", ("LiveChat-box",))))


def _prep(spark: SparkSession) -> None:
    _session.work_root(spark)
    _session.ship_package(spark)


def _stored(spark, folder, *names):
    return [load_stored(spark, folder, n) for n in names]


def _write_result(spark: SparkSession, job: str, result, rows_name: str = "rows") -> DataFrame:
    """Write a phase's tables, side tables, counters and rows; return the rows read back."""
    out = _run_phase(spark, job, result, rows_name)
    return spark.read.parquet(os.path.join(out, f"{rows_name}.parquet"))


def _run_phase(spark: SparkSession, job: str, result, rows_name: str = "rows") -> str:
    out = _session.new_run_folder(spark, job)
    for name, df in result.tables.items():
        save_table(df, out, name)
    for name, df in result.side.items():
        save_table(df, out, name)
    if result.counters is not None:
        save_table(result.counters, out, "counters")
    save_table(result.rows, out, rows_name)
    return out


# ---------------------------------------------------------------- CSV uploads

def csv_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return CSV.detect_delimiter(load_input(spark, folder, "csv_files"))


def csv_header_fields(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    recs = CSV.split_records(load_input(spark, folder, "csv_files"))
    return CSV.header_map_rows(CSV.header_map(recs))


def csv_company_rows(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return CSV.read_companies(load_input(spark, folder, "csv_files"))


def csv_row_issues(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    rows = IM.import_row_filter(CSV.read_companies(load_input(spark, folder, "csv_files")))
    return rows.select("file", "seq", "issue")


def _named_rows(spark, folder):
    rows = IM.import_row_filter(CSV.read_companies(load_input(spark, folder, "csv_files")))
    return rows.filter(F.col("issue").isNull() | (F.col("issue") != "no_name"))


def _incoming_companies(spark, folder):
    return _named_rows(spark, folder).select(
        F.col("file").alias("o1"), F.col("seq").alias("o2"), F.lit(0).cast("long").alias("o3"), "name", "tax_id",
        "activity_code", "municipality", "parish", "district", F.lit("csv_manual").alias("source"))


def csv_row_matches(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    (firms,) = _stored(spark, folder, "firms")
    return _resolve(firms, _named_rows(spark, folder)).select("file", "seq", "company_id", "matched_by")


def merged_companies(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    (firms,) = _stored(spark, folder, "firms")
    companies, mapping, rejects = _upsert(firms, _incoming_companies(spark, folder))
    out = _session.new_run_folder(spark, "company_upsert")
    save_table(companies, out, "firms")
    save_table(mapping.select(F.col("o1").alias("file"), F.col("o2").alias("seq"), "company_id"), out, "mapping")
    save_table(rejects.select(F.col("o1").alias("file"), F.col("o2").alias("seq"), "reason"), out, "rejects")
    return spark.read.parquet(os.path.join(out, "firms.parquet")).select(
        "id", "tax_id", "name", "activity_code", "municipality", "parish", "district", "source")


def import_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored company values that importing the CSV files would overwrite. Nothing is imported."""
    _prep(spark)
    (firms,) = _stored(spark, folder, "firms")
    incoming = _incoming_companies(spark, folder).checkpoint()
    companies, mapping, _ = _upsert(firms, incoming)
    return import_change_report(firms, incoming, companies, mapping).select(
        "company_id", "field", "old_value", "new_value", F.col("o1").alias("file"), F.col("o2").alias("seq"), "matched_by")


def csv_import(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    firms, domains, imported = _stored(spark, folder, "firms", "firm_domains", "csv_imports")
    res = IM.import_companies(load_input(spark, folder, "csv_files"), firms, domains, imported=imported)
    return _write_result(spark, "import_companies", res)


def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    (firms,) = _stored(spark, folder, "firms")
    rows = CSV.read_companies(load_input(spark, folder, "csv_files")) \
        .filter(~F.col("is_blank") & F.col("name").isNotNull())
    return _clusters(firms, rows)


# ----------------------------------------------------------- registry pages

def _pages(spark, folder):
    return load_input(spark, folder, "registry_pages")


def merged_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Import the CSV files, merge companies written differently, and write all tables, the
    mapping from old to surviving ids and the groups that were left unmerged."""
    _prep(spark)
    tables = dict(zip(("firms", *CHILD_TABLES), _stored(spark, folder, "firms", *CHILD_TABLES)))
    imported = IM.import_companies(load_input(spark, folder, "csv_files"), tables["firms"], tables["firm_domains"],
                                   imported=load_stored(spark, folder, "csv_imports"))
    tables |= {name: imported.tables[name].checkpoint() for name in ("firms", "firm_domains")}
    groups = DU.duplicate_groups(tables["firms"]).checkpoint()
    merged, mapping = DU.merge_duplicates(tables, groups)
    out = _session.new_run_folder(spark, "merge_duplicates")
    for name, df in {**merged, "mapping": mapping, "unmerged_groups": groups.filter("tax_ids > 1")}.items():
        save_table(df, out, name)
    written = {name: spark.read.parquet(os.path.join(out, f"{name}.parquet")) for name in merged}
    return DU.merged_company_rows(written, mapping)


def registry_table_profiles(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return RG.html_table_profile(_pages(spark, folder))


def registry_picked_tables(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return RG.html_pick_table(_pages(spark, folder))


def registry_records(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return RG.registry_extract(_pages(spark, folder))


def registry_next_links(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return RG.page_has_next(_pages(spark, folder))


def registry_valid_records(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return RG.registry_row_filter(RG.registry_extract(_pages(spark, folder))).select(
        "page_id", "row_no", "tax_id", "name")


def registry_scoped_records(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    pages = _pages(spark, folder)
    valid = RG.registry_row_filter(RG.registry_extract(pages))
    return RG.registry_scope(valid, pages).select("page_id", "row_no", "tax_id", "act_date")


def registry_kept_pages(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return RG.page_sequence_cutoff(_pages(spark, folder))


def registry_new_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the next registry import: companies not stored yet, by act type and municipality."""
    _prep(spark)
    (firms,) = _stored(spark, folder, "firms")
    pages = _pages(spark, folder)
    records = RG.registry_row_filter(RG.registry_extract(pages)) \
        .join(RG.page_sequence_cutoff(pages).select("page_id"), "page_id", "left_semi")
    return RG.new_company_counts(records, load_input(spark, folder, "registry_acts"), firms)


def registry_import(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    (firms,) = _stored(spark, folder, "firms")
    tz = spark.conf.get("spark.sql.session.timeZone")
    res = IM.import_registry(_pages(spark, folder), firms, session_tz=tz)
    return _write_result(spark, "import_registry", res)


def registry_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive pages partitioned by district under stable names, then read them back."""
    _prep(spark)
    tz = spark.conf.get("spark.sql.session.timeZone")
    latest = RG.latest_archived(RG.archive_names(_pages(spark, folder), tz))
    out = os.path.join(_session.new_run_folder(spark, "page_archive"), "archive")
    latest.select("archive_name", "page_id", "district", "html").write.partitionBy("district").parquet(out)
    return spark.read.parquet(out).select("archive_name", "district", "page_id")


# ---------------------------------------------------------- search results

def _responses(spark, folder):
    return load_input(spark, folder, "search_responses")


def search_results(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return DI.search_parse_results(_responses(spark, folder))


def result_domains(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    urls = DI.search_parse_results(_responses(spark, folder)).select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", normalize_domain(F.col("url")).alias("domain"))


def candidate_domains(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    res = DI.domain_candidates(DI.search_parse_results(_responses(spark, folder)))
    return res.select("company_id", "provider", "fetched_at", "rank", "domain")


def candidate_scores(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    (firms,) = _stored(spark, folder, "firms")
    res = DI.domain_candidates(DI.search_parse_results(_responses(spark, folder)))
    return DI.score_candidates(res, firms).select("company_id", "provider", "fetched_at", "rank", "score")


def best_domains(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    (firms,) = _stored(spark, folder, "firms")
    best = DI.best_domain(DI.latest_responses(_responses(spark, folder)), firms)
    return best.select("company_id", "domain", "homepage_url", "score", "validated")


def discovery_score_bands(spark: SparkSession, folder: str) -> DataFrame:
    """How the best candidate scores of all searched companies spread, per provider."""
    _prep(spark)
    (firms,) = _stored(spark, folder, "firms")
    best = DI.best_domain(DI.latest_responses(_responses(spark, folder)), firms)
    return DI.score_profile(best)


def rechecked_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Confirm rejected search candidates on their home pages, and write the new domain table."""
    _prep(spark)
    firms, domains = _stored(spark, folder, "firms", "firm_domains")
    found = RC.recheck_rejected_domains(firms, domains, _responses(spark, folder),
                                        load_input(spark, folder, "candidate_pages")).checkpoint()
    new = found.filter(F.col("domain").isNotNull()).select(
        "company_id", "domain", "homepage_url", F.col("provider").alias("method"), F.lit(None).cast("double").alias("score"),
        F.lit(True).alias("validated"))
    save_table(domain_upsert(domains, new), _session.new_run_folder(spark, "recheck_domains"), "firm_domains")
    return found.drop("provider")


def search_queries(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    firms, domains = _stored(spark, folder, "firms", "firm_domains")
    return DI.search_requests(ST.pending_discovery(firms, domains))


def domain_discovery(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    firms, domains = _stored(spark, folder, "firms", "firm_domains")
    return _write_result(spark, "discover_domains", EN.discover_domains(firms, domains, _responses(spark, folder)))


def merged_domains(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    firms, domains = _stored(spark, folder, "firms", "firm_domains")
    res = EN.discover_domains(firms, domains, _responses(spark, folder))
    out = _run_phase(spark, "domain_upsert", res)
    return spark.read.parquet(os.path.join(out, "firm_domains.parquet")).select("company_id", "domain", "homepage_url", "method", "score", "validated")


# -------------------------------------------------------------- site pages

def _site_pages(spark, folder):
    return load_input(spark, folder, "site_pages")


def successful_fetches(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return SI.fetch_ok_filter(_site_pages(spark, folder)).select("domain", "path", "status", "fetched_at")


def page_widgets(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return SI.widget_detect(_site_pages(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return SI.page_text(_site_pages(spark, folder))


def page_contact_links(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return SI.contact_link(_site_pages(spark, folder))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return SI.url_resolve(_site_pages(spark, folder))


def page_addresses(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return SI.email_extract(_site_pages(spark, folder))


def page_kept_addresses(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return SI.email_filter(SI.email_extract(_site_pages(spark, folder)))


def site_first_addresses(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return SI.email_first_seen(_site_pages(spark, folder))


def site_contact_urls(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    (domains,) = _stored(spark, folder, "firm_domains")
    return SI.contact_urls(domains)


def stale_sites(spark: SparkSession, folder: str, days: int = 180) -> DataFrame:
    """Validated sites not fetched successfully within ``days`` days of the newest fetch."""
    _prep(spark)
    firms, domains = _stored(spark, folder, "firms", "firm_domains")
    pages = _site_pages(spark, folder)
    as_of = pages.agg(F.max("fetched_at")).first()[0]
    return SI.stale_site_fetches(firms, domains, pages, as_of, days=days)


def site_widgets_and_addresses(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return SI.site_widget_contacts(_site_pages(spark, folder))


def rule_changes(spark: SparkSession, folder: str, rules: RuleLists = PROPOSED_RULES) -> DataFrame:
    """Chosen domains, addresses and widgets that would change under proposed rule lists."""
    _prep(spark)
    (firms,) = _stored(spark, folder, "firms")
    return rule_list_preview(firms, _responses(spark, folder), _site_pages(spark, folder), rules)


def email_collection(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    firms, domains, emails = _stored(spark, folder, "firms", "firm_domains", "email_candidates")
    return _write_result(spark, "collect_emails", EN.collect_emails(firms, domains, emails, _site_pages(spark, folder)))


def merged_addresses(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    firms, domains, emails = _stored(spark, folder, "firms", "firm_domains", "email_candidates")
    res = EN.collect_emails(firms, domains, emails, _site_pages(spark, folder))
    out = _run_phase(spark, "email_upsert", res)
    return spark.read.parquet(os.path.join(out, "email_candidates.parquet")).select(
        "company_id", "email", "source_path")


# ---------------------------------------------------------- classification

def _replies(spark, folder):
    return load_input(spark, folder, "model_replies")


def reply_objects(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return CL.reply_json_extract(_replies(spark, folder))


def reply_signals(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return CL.classification_normalize(_replies(spark, folder)).drop("signals_json")


def classifier_requests(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    firms, domains, analyses = _stored(spark, folder, "firms", "firm_domains", "site_analyses")
    res = EN.build_classifier_prompts(firms, domains, analyses, _site_pages(spark, folder))
    return _write_result(spark, "build_classifier_prompts", res, rows_name="requests")


def classifier_prompt_texts(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    firms, domains, analyses = _stored(spark, folder, "firms", "firm_domains", "site_analyses")
    res = EN.build_classifier_prompts(firms, domains, analyses, _site_pages(spark, folder))
    return res.rows.select("company_id", "domain", "prompt")


def site_analysis(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    firms, domains, analyses = _stored(spark, folder, "firms", "firm_domains", "site_analyses")
    res = EN.analyze_sites(firms, domains, analyses, _site_pages(spark, folder), _replies(spark, folder))
    return _write_result(spark, "analyze_sites", res)


def merged_analyses(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    firms, domains, analyses = _stored(spark, folder, "firms", "firm_domains", "site_analyses")
    res = EN.analyze_sites(firms, domains, analyses, _site_pages(spark, folder), _replies(spark, folder))
    out = _run_phase(spark, "analysis_upsert", res)
    return spark.read.parquet(os.path.join(out, "site_analyses.parquet")).select(
        "company_id", "chatbot_type", "widget", "failure_example")


# ------------------------------------------------------------- state views

def discovery_work_list(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return ST.pending_discovery(*_stored(spark, folder, "firms", "firm_domains"))


def analysis_work_list(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return ST.pending_analysis(*_stored(spark, folder, "firms", "firm_domains", "site_analyses"))


def email_work_list(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return ST.pending_emails(*_stored(spark, folder, "firms", "firm_domains", "email_candidates"))


def discovery_batch(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    _prep(spark)
    return ST.batch_limit(ST.pending_discovery(*_stored(spark, folder, "firms", "firm_domains")), n) \
        .select("id", "name")


def stored_company_count(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return ST.company_count(*_stored(spark, folder, "firms"))


def state_summary(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return ST.run_summary(*_stored(spark, folder, "firms", "firm_domains", "site_analyses", "email_candidates"))


def outreach_rows(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return ST.outreach_view(*_stored(spark, folder, "firms", "firm_domains", "site_analyses",
                                     "service_rankings", "email_sequences", "outreach"))


def shared_domains(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return ST.shared_domain_groups(*_stored(spark, folder, "firms", "firm_domains"))


def chatbot_counts(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    return ST.chatbot_prevalence(*_stored(spark, folder, "firms", "site_analyses"))


def outreach_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Companies per contact status, by municipality and chatbot type."""
    _prep(spark)
    return ST.outreach_status_funnel(*_stored(spark, folder, "firms", "site_analyses", "outreach"))


def contact_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, the stored address to write to first (own domain, earliest contact page)."""
    _prep(spark)
    return ST.contact_address_choice(*_stored(spark, folder, "firms", "firm_domains", "email_candidates"))


def domain_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Companies on a validated domain that is also validated for a different tax id."""
    _prep(spark)
    return ST.shared_domain_conflicts(*_stored(spark, folder, "firms", "firm_domains"))


def address_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose stored addresses all belong to other companies' domains."""
    _prep(spark)
    return ST.address_domain_mismatch(*_stored(spark, folder, "firms", "firm_domains", "email_candidates"))


def due_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The next outreach message due to each company."""
    _prep(spark)
    return OU.send_list(*_stored(spark, folder, "firms", "email_sequences", "outreach"))


def _written_requests(spark: SparkSession, job: str, requests: DataFrame) -> DataFrame:
    out = _session.new_run_folder(spark, job)
    save_table(requests, out, "requests")
    return spark.read.parquet(os.path.join(out, "requests.parquet"))


def ranking_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the requests that ask a model to rank the services for each analysed company."""
    _prep(spark)
    firms, domains, analyses, rankings = _stored(spark, folder, "firms", "firm_domains", "site_analyses",
                                                 "service_rankings")
    home = EN.home_pages(_site_pages(spark, folder))
    return _written_requests(spark, "ranking_requests", OU.ranking_requests(firms, domains, analyses, rankings, home))


def missing_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the list of searches, page fetches and model requests for the next collection run."""
    _prep(spark)
    stored = _stored(spark, folder, "firms", "firm_domains", "site_analyses", "email_candidates")
    inputs = (_responses(spark, folder), load_input(spark, folder, "site_pages"), _replies(spark, folder))
    return _written_requests(spark, "collection_requests", collection_requests(*stored, *inputs))


def message_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the requests that ask a model for the e-mails to each ranked company."""
    _prep(spark)
    tables = _stored(spark, folder, "firms", "site_analyses", "service_rankings", "email_sequences", "outreach")
    return _written_requests(spark, "message_requests", OU.message_requests(*tables))


def changed_site_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the requests for companies whose site changed its chat widget since the analysis."""
    _prep(spark)
    stored = _stored(spark, folder, "firms", "firm_domains", "site_analyses")
    return _written_requests(spark, "changed_sites", EN.changed_sites(*stored, _site_pages(spark, folder)))


def recovered_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing tax ids in registry records and on own pages, and write the new companies."""
    _prep(spark)
    firms, domains = _stored(spark, folder, "firms", "firm_domains")
    records = RG.registry_row_filter(RG.registry_extract(_pages(spark, folder)))
    found = UP.missing_tax_ids(firms, domains, records, _site_pages(spark, folder)).checkpoint()
    save_table(UP.with_tax_ids(firms, found), _session.new_run_folder(spark, "tax_ids"), "firms")
    return found


def refreshed_company_acts(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the companies' latest registry acts up to date, and write the new companies."""
    _prep(spark)
    firms, sequences, outreach = _stored(spark, folder, "firms", "email_sequences", "outreach")
    acts = UP.refreshed_acts(firms, load_input(spark, folder, "registry_acts"), OU.send_list(firms, sequences, outreach)).checkpoint()
    save_table(UP.with_acts(firms, acts), _session.new_run_folder(spark, "acts"), "firms")
    return acts


def stored_replies(read: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """Write a table with the usable replies that were read, and the unusable ones with their reason."""
    spark = read.sparkSession
    _prep(spark)
    read = read.checkpoint()
    out = _session.new_run_folder(spark, name)
    merged = OU.add_new(stored, read, name).checkpoint()
    save_table(merged.drop("is_new"), out, name)
    save_table(read.filter("issue IS NOT NULL").select("company_id", "issue"), out, "unusable_replies")
    return merged


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    _prep(spark)
    names = ("firms",) + CHILD_TABLES
    return _check(dict(zip(names, _stored(spark, folder, *names))))


def dissolved_company_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Remove dissolved companies (act_type 'Dissolução') and their rows everywhere."""
    _prep(spark)
    names = ("firms",) + CHILD_TABLES
    tables = dict(zip(names, _stored(spark, folder, *names)))
    ids = tables["firms"].filter(F.col("act_type") == "Dissolução").select("id")
    pruned = _cascade(tables, ids)
    out = _session.new_run_folder(spark, "cascade_delete")
    rows = []
    for name in names:
        save_table(pruned[name], out, name)
        after = spark.read.parquet(os.path.join(out, f"{name}.parquet"))
        rows.append(tables[name].agg(F.count(F.lit(1)).alias("rows_before"))
                    .crossJoin(after.agg(F.count(F.lit(1)).alias("rows_after")))
                    .select(F.lit(name).alias("table_name"), F.col("rows_before").cast("long"),
                            F.col("rows_after").cast("long")))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def typed_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Conform, save and reload firms, firm_domains and outreach with explicit schemas."""
    _prep(spark)
    out = _session.new_run_folder(spark, "table_io")
    parts = []
    for name in ("firms", "firm_domains", "outreach"):
        raw = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        save_table(conform(raw, name), out, name)
        back = spark.read.schema(STORED_SCHEMAS[name]).parquet(os.path.join(out, f"{name}.parquet"))
        parts.append(back.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ------------------------------------------------------------ whole run

def _raw_inputs(spark, folder):
    return {n: load_input(spark, folder, n) for n in ("csv_files", "search_responses", "site_pages",
                                                     "model_replies")}


def full_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Import, discover, analyse and collect in order, in a fresh resumable state folder."""
    from .plans.run import enrichment_run

    _prep(spark)
    stored = {n: load_stored(spark, folder, n) for n in STORED_SCHEMAS}
    state = _session.new_run_folder(spark, "enrichment_run")
    result, _ = enrichment_run(spark, _raw_inputs(spark, folder), stored, state)
    save_table(result, state, "result")
    return spark.read.parquet(os.path.join(state, "result.parquet"))


# ------------------------------------------------------------- streaming

def _stream_sink(spark, job):
    return _session.new_run_folder(spark, job)


def streamed_domains(spark: SparkSession, folder: str) -> DataFrame:
    from .streaming.phases import stream_discover_domains
    from .streaming.runner import table_stream
    from .tables import INPUT_SCHEMAS

    _prep(spark)
    firms, domains = _stored(spark, folder, "firms", "firm_domains")
    sink = _stream_sink(spark, "stream_discover_domains")
    stream = table_stream(spark, folder, "search_responses", INPUT_SCHEMAS["search_responses"])
    merged = stream_discover_domains(spark, stream, firms, domains, sink)
    save_table(merged, sink, "firm_domains")
    return spark.read.parquet(os.path.join(sink, "firm_domains.parquet")).select(
        "company_id", "domain", "method", "score", "validated")


def streamed_analyses(spark: SparkSession, folder: str) -> DataFrame:
    from .streaming.phases import stream_analyze_sites
    from .streaming.runner import table_stream
    from .tables import INPUT_SCHEMAS

    _prep(spark)
    firms, domains, analyses = _stored(spark, folder, "firms", "firm_domains", "site_analyses")
    sink = _stream_sink(spark, "stream_analyze_sites")
    stream = table_stream(spark, folder, "model_replies", INPUT_SCHEMAS["model_replies"])
    merged = stream_analyze_sites(spark, stream, firms, domains, analyses, _site_pages(spark, folder), sink)
    save_table(merged, sink, "site_analyses")
    return spark.read.parquet(os.path.join(sink, "site_analyses.parquet")).select(
        "company_id", "chatbot_type", "widget")


def streamed_addresses(spark: SparkSession, folder: str) -> DataFrame:
    from .streaming.phases import stream_collect_emails
    from .streaming.runner import table_stream
    from .tables import INPUT_SCHEMAS

    _prep(spark)
    firms, domains, emails = _stored(spark, folder, "firms", "firm_domains", "email_candidates")
    sink = _stream_sink(spark, "stream_collect_emails")
    stream = table_stream(spark, folder, "site_pages", INPUT_SCHEMAS["site_pages"])
    merged = stream_collect_emails(spark, stream, firms, domains, emails, sink)
    save_table(merged, sink, "email_candidates")
    return spark.read.parquet(os.path.join(sink, "email_candidates.parquet")).select(
        "company_id", "email", "source_path")


# ------------------------------------------------------------------ models

def chatbot_type_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train on analysed sites, then predict none / scripted / AI for pending sites."""
    from .operators.model import predict_chatbot, site_features, train_chatbot_model

    _prep(spark)
    firms, domains, analyses = _stored(spark, folder, "firms", "firm_domains", "site_analyses")
    pages = _site_pages(spark, folder)
    home = EN.home_pages(pages, whole_text=True).withColumnRenamed("site", "site_key")
    sites = domains.filter(F.col("validated") & F.col("domain").isNotNull()).select(
        "company_id", "domain", normalize_domain(F.col("domain")).alias("site_key"))
    feats = site_features(sites.join(home, "site_key"))
    labelled = feats.join(analyses.select("company_id", "chatbot_type"), "company_id")
    model = train_chatbot_model(labelled)
    pending = feats.join(analyses.select("company_id"), "company_id", "left_anti") \
        .join(firms.select(F.col("id").alias("company_id")), "company_id", "left_semi")
    return predict_chatbot(model, pending).select("company_id", "domain", "widget", "predicted_type",
                                                  "confidence")
