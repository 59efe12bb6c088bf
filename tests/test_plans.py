"""Physical plans: every join is keyed (no nested-loop join or cartesian product),
and the page extraction never runs before the input spread."""

import pytest

from firmgraph import jobs
from firmgraph.plans import enrich as EN
from firmgraph.tables import load_input, load_stored

PURE_JOBS = [
    jobs.csv_delimiters, jobs.csv_header_fields, jobs.csv_company_rows, jobs.csv_row_issues, jobs.csv_row_matches,
    jobs.registry_table_profiles, jobs.registry_picked_tables, jobs.registry_records, jobs.registry_next_links,
    jobs.registry_valid_records, jobs.registry_scoped_records, jobs.registry_kept_pages, jobs.search_results,
    jobs.result_domains, jobs.candidate_domains, jobs.candidate_scores, jobs.best_domains, jobs.search_queries,
    jobs.successful_fetches, jobs.page_widgets, jobs.page_texts, jobs.page_contact_links, jobs.page_links,
    jobs.page_addresses, jobs.page_kept_addresses, jobs.site_first_addresses, jobs.site_contact_urls,
    jobs.site_widgets_and_addresses, jobs.reply_objects, jobs.reply_signals, jobs.classifier_prompt_texts,
    jobs.discovery_work_list, jobs.analysis_work_list, jobs.email_work_list, jobs.discovery_batch,
    jobs.stored_company_count, jobs.state_summary, jobs.outreach_rows, jobs.shared_domains, jobs.chatbot_counts,
    jobs.outreach_funnel, jobs.contact_choices, jobs.domain_conflicts, jobs.integrity_report,
    jobs.discovery_score_bands, jobs.stale_sites,
]

UNKEYED = ("NestedLoopJoin", "CartesianProduct")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_jobs_join_on_keys(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert not any(u in plan for u in UNKEYED), plan


def test_phase_tables_join_on_keys(spark, sf001):
    names = ("firms", "firm_domains", "site_analyses", "email_candidates")
    firms, domains, analyses, emails = (load_stored(spark, sf001, n) for n in names)
    pages = load_input(spark, sf001, "site_pages")
    results = [
        EN.discover_domains(firms, domains, load_input(spark, sf001, "search_responses")),
        EN.analyze_sites(firms, domains, analyses, pages, load_input(spark, sf001, "model_replies")),
        EN.collect_emails(firms, domains, emails, pages),
        EN.build_classifier_prompts(firms, domains, analyses, pages),
    ]
    for res in results:
        for df in [res.rows, *res.tables.values(), *res.side.values()]:
            plan = physical(df)
            assert not any(u in plan for u in UNKEYED), plan


def test_page_extraction_runs_after_the_spread(spark, sf001):
    """No regular-expression extraction or Python helper sits below the exchange that
    spreads the pages over the cores (it would run in the few scan tasks, and twice)."""
    for job in (jobs.page_addresses, jobs.page_links, jobs.page_texts, jobs.site_widgets_and_addresses):
        lines = physical(job(spark, sf001)).split("\n")
        assert any("REPARTITION_BY_NUM" in line for line in lines)  # the sample is spread
        for i, line in enumerate(lines):
            if "REPARTITION_BY_NUM" not in line:
                continue
            depth = len(line) - len(line.lstrip(" +-:"))
            for below in lines[i + 1:]:
                if len(below) - len(below.lstrip(" +-:")) <= depth:
                    break
                assert "regexp_extract_all" not in below and "ArrowEvalPython" not in below, below
