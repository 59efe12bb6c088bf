"""Whole phases on the sample tables: resumable run, idempotence, streaming = batch."""

import os
import tempfile

from pyspark.sql import functions as F

from firmgraph.plans.run import enrichment_run
from firmgraph.plans import enrich as EN
from firmgraph.tables import STORED_SCHEMAS, load_input, load_stored


def rows(df, *cols):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*cols).collect())


def test_resume_after_stop_equals_one_run(spark, sf001):
    inputs = {n: load_input(spark, sf001, n) for n in ("csv_files", "search_responses", "site_pages",
                                                      "model_replies")}
    stored = {n: load_stored(spark, sf001, n) for n in STORED_SCHEMAS}
    cols = ("id", "domain", "validated", "chatbot_type", "email_count")
    whole, _ = enrichment_run(spark, inputs, stored, tempfile.mkdtemp(prefix="run-a-"))
    folder = tempfile.mkdtemp(prefix="run-b-")
    enrichment_run(spark, inputs, stored, folder, stop_after=2)
    assert sorted(os.listdir(folder)) == ["1_import_companies", "2_discover_domains"]
    resumed, state = enrichment_run(spark, inputs, stored, folder)
    assert rows(whole, *cols) == rows(resumed, *cols)
    # running again over the same state folder changes nothing
    again, _ = enrichment_run(spark, inputs, stored, folder)
    assert rows(again, *cols) == rows(resumed, *cols)
    # a fresh pass over the finished state leaves every row of every table as it was
    _, later = enrichment_run(spark, inputs, state, tempfile.mkdtemp(prefix="run-c-"))
    for name in STORED_SCHEMAS:
        assert rows(later[name], *later[name].columns) == rows(state[name], *state[name].columns), name


def test_extract_first_path_equals_broadcast_path(spark, sf001, monkeypatch):
    """Pages restricted to pending sites before extraction (small key list) or after
    (large key list) give the same prompts, analyses and addresses."""
    from firmgraph.plans import common

    names = ("firms", "firm_domains", "site_analyses", "email_candidates")
    firms, domains, analyses, emails = (load_stored(spark, sf001, n) for n in names)
    pages = load_input(spark, sf001, "site_pages")
    replies = load_input(spark, sf001, "model_replies")

    def results():
        prompts = EN.build_classifier_prompts(firms, domains, analyses, pages).rows
        analysed = EN.analyze_sites(firms, domains, analyses, pages, replies).rows
        found = EN.collect_emails(firms, domains, emails, pages).rows
        return (rows(prompts, "company_id", "widget", "contact_url", "prompt"),
                rows(analysed, "company_id", "chatbot_type", "widget"),
                rows(found, "company_id", "email", "source_path"))

    small = results()
    monkeypatch.setattr(common, "BROADCAST_KEYS_MAX", 0)
    large = results()
    assert small == large
    assert all(len(part) > 0 for part in small)


def test_merges_are_idempotent(spark, sf001):
    """Merging the same new rows a second time changes nothing."""
    from firmgraph.operators.merge import analysis_upsert, domain_upsert, email_upsert

    now = F.lit("2026-01-01 00:00:00").cast("timestamp")
    names = ("firms", "firm_domains", "site_analyses", "email_candidates")
    firms, domains, analyses, emails = (load_stored(spark, sf001, n) for n in names)
    pages = load_input(spark, sf001, "site_pages")
    found = EN.discover_domains(firms, domains, load_input(spark, sf001, "search_responses"), now=now).rows
    new_domains = found.withColumn("created_at", now)
    once = domain_upsert(domains, new_domains, now=now)
    assert rows(once, *once.columns) == rows(domain_upsert(once, new_domains, now=now), *once.columns)
    addresses = EN.collect_emails(firms, domains, emails, pages, now=now).rows.withColumn("created_at", now)
    once = email_upsert(emails, addresses, now=now)
    assert rows(once, *once.columns) == rows(email_upsert(once, addresses, now=now), *once.columns)
    analysed = EN.analyze_sites(firms, domains, analyses, pages, load_input(spark, sf001, "model_replies"),
                                now=now).tables["site_analyses"]
    new = analysed.join(analyses.select("company_id"), "company_id", "left_anti")
    once = analysis_upsert(analyses, new, now=now)
    assert rows(once, *once.columns) == rows(analysis_upsert(once, new, now=now), *once.columns)
