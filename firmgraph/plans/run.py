"""The resumable enrichment run: import, discover, analyse, collect, in order.

Each phase reads the state the previous phase wrote, writes the tables it
changes under ``<state_folder>/<n>_<phase>/`` and then a completion marker.
A restart with the same state folder skips every phase whose marker exists
and resumes at the first unfinished one; a phase interrupted before its
marker is redone from its inputs into a fresh attempt folder, so a partial
write is never read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import STORED_SCHEMAS, conform, save_table
from . import enrich as EN
from . import importing as IM

PHASES = ("import_companies", "discover_domains", "analyze_sites", "collect_emails")


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path).first()[0]


def _write_marker(spark: SparkSession, path: str, attempt: str) -> None:
    spark.createDataFrame([(attempt,)], "value string").coalesce(1).write.text(path)


def enrichment_run(spark: SparkSession, inputs: dict[str, DataFrame], stored: dict[str, DataFrame],
                   state_folder: str, *, threshold: float = 70.0, now: Column | None = None,
                   stop_after: int | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run (or resume) all phases; return (per-company result, final tables).

    ``inputs`` holds csv_files, search_responses, site_pages and
    model_replies; ``stored`` the stored tables. ``stop_after`` ends the run
    after that many phases (as an interruption would).
    """
    now = now if now is not None else F.current_timestamp()
    state = {k: conform(v, k) for k, v in stored.items()}
    counters = {}
    for i, phase in enumerate(PHASES):
        if stop_after is not None and i >= stop_after:
            break
        phase_dir = os.path.join(state_folder, f"{i + 1}_{phase}")
        marker = os.path.join(phase_dir, "_complete")
        if _exists(spark, marker):
            attempt = os.path.join(phase_dir, _read_text(spark, marker))
        else:
            attempt = os.path.join(phase_dir, f"attempt-{uuid.uuid4().hex[:10]}")
            if phase == "import_companies":
                res = IM.import_companies(inputs["csv_files"], state["firms"], state["firm_domains"],
                                          imported=state.get("csv_imports"), now=now)
            elif phase == "discover_domains":
                res = EN.discover_domains(state["firms"], state["firm_domains"], inputs["search_responses"],
                                          threshold=threshold, now=now)
            elif phase == "analyze_sites":
                res = EN.analyze_sites(state["firms"], state["firm_domains"], state["site_analyses"],
                                       inputs["site_pages"], inputs["model_replies"], now=now)
            else:
                res = EN.collect_emails(state["firms"], state["firm_domains"], state["email_candidates"],
                                        inputs["site_pages"], now=now)
            for name, df in res.tables.items():
                save_table(df, attempt, name)
            for name, df in res.side.items():
                save_table(df, attempt, name)
            if res.counters is not None:
                save_table(res.counters, attempt, "counters")
            _write_marker(spark, marker, os.path.basename(attempt))
        for name in STORED_SCHEMAS:
            path = os.path.join(attempt, f"{name}.parquet")
            if _exists(spark, path):
                state[name] = spark.read.schema(STORED_SCHEMAS[name]).parquet(path)
        counters[phase] = spark.read.parquet(os.path.join(attempt, "counters.parquet")) \
            if _exists(spark, os.path.join(attempt, "counters.parquet")) else None
    return summarize(state), state


def summarize(state: dict[str, DataFrame]) -> DataFrame:
    """Per company of the firms table: domain row, chatbot type and address count
    (NULL when addresses were never attempted)."""
    d = state["firm_domains"].select(F.col("company_id").alias("id"), "domain", "validated")
    a = state["site_analyses"].select(F.col("company_id").alias("id"), "chatbot_type")
    e = state["email_candidates"].groupBy(F.col("company_id").alias("id")).agg(
        F.count_distinct("email").cast("long").alias("email_count"))
    return (state["firms"].select("id").join(d, "id", "left").join(a, "id", "left").join(e, "id", "left")
            .select("id", "domain", "validated", "chatbot_type", "email_count"))
