"""Declared schemas of the stored tables and typed loading of every input.

Stored tables are conformed to these schemas (missing columns take their
defaults, extra columns are dropped) so later jobs can rely on names and
types. Raw input tables are read as they are, with only the needed columns
selected by the callers so Parquet scans stay pruned.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


#: Stored state: one table per entity, keyed by company id.
STORED_SCHEMAS: dict[str, T.StructType] = {
    "firms": _schema(("id", L), ("tax_id", S), ("name", S), ("activity_code", S),
                     ("municipality", S), ("parish", S), ("district", S), ("act_date", S),
                     ("act_type", S), ("status", S), ("source", S), ("source_url", S),
                     ("raw_html_path", S), ("created_at", TS), ("updated_at", TS)),
    "firm_domains": _schema(("company_id", L), ("domain", S), ("homepage_url", S), ("method", S),
                            ("score", D), ("validated", B), ("created_at", TS)),
    "site_analyses": _schema(("company_id", L), ("chatbot_type", S), ("widget", S),
                             ("failure_example", S), ("signals_json", S), ("analyzed_at", TS)),
    "email_candidates": _schema(("company_id", L), ("email", S), ("source_path", S),
                                ("created_at", TS)),
    "service_rankings": _schema(("company_id", L), ("service_order_json", S),
                                ("justifications_json", S), ("created_at", TS)),
    "email_sequences": _schema(("company_id", L), ("email_1", S), ("email_2", S), ("email_3", S),
                               ("generated_at", TS)),
    "outreach": _schema(("company_id", L), ("contact_email", S), ("decision_maker", S),
                        ("contact_status", S), ("notes", S), ("updated_at", TS)),
    # which company each imported CSV row went to (none if it was rejected)
    "csv_imports": _schema(("file", S), ("seq", L), ("content_hash", S), ("company_id", L)),
}

#: Raw inputs as the jobs receive them.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "csv_files": _schema(("file", S), ("content", S)),
    "registry_pages": _schema(("page_id", L), ("crawl_id", S), ("page_no", I), ("district", S),
                              ("url", S), ("captured_at", TS), ("html", S)),
    "search_responses": _schema(("company_id", L), ("provider", S), ("query", S), ("payload", S),
                                ("error", S), ("fetched_at", TS)),
    "site_pages": _schema(("domain", S), ("path", S), ("status", I), ("html", S), ("error", S),
                          ("fetched_at", TS), ("chat_excerpt", S)),
    "candidate_pages": _schema(("fetch_id", L), ("domain", S), ("status", I), ("html", S), ("error", S),
                               ("fetched_at", TS)),
    "registry_acts": _schema(("act_id", L), ("tax_id", S), ("act_type", S), ("act_date", S), ("published_at", TS)),
    "model_replies": _schema(("company_id", L), ("model", S), ("reply", S), ("error", S),
                             ("replied_at", TS)),
}

#: Raw inputs that carry whole documents, with the columns that identify a row.
#: Their extraction is the heavy map-side work, so their rows are spread over
#: all cores when a scan yields too few partitions (see ``spread``).
DOCUMENT_KEYS: dict[str, tuple[str, ...]] = {
    "csv_files": ("file",),
    "registry_pages": ("page_id",),
    "site_pages": ("domain", "path", "fetched_at"),
    "candidate_pages": ("fetch_id",),
}

#: Column defaults of the stored tables (everything else defaults to NULL).
DEFAULTS: dict[str, dict[str, object]] = {
    "firms": {"district": "Aveiro", "source": "csv_manual"},
    "firm_domains": {"validated": False},
    "outreach": {"contact_status": "por_contactar"},
}

#: Allowed values of the enumerated columns.
CHATBOT_TYPES = ("sem_chatbot", "chatbot_deterministico", "chatbot_ia_real")
CONTACT_STATUSES = ("por_contactar", "email_1_enviado", "email_2_enviado", "email_3_enviado",
                    "respondeu", "reuniao_marcada", "sem_interesse", "convertido")

CHILD_TABLES = ("firm_domains", "site_analyses", "email_candidates", "service_rankings",
                "email_sequences", "outreach")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(folder, name))


def conform(df: DataFrame, name: str, now: Column | None = None) -> DataFrame:
    """Cast a DataFrame to the declared schema of a stored table.

    Missing columns take the table's default (timestamps take ``now`` when
    given), extra columns are dropped and columns come in declared order.
    NULLs of columns that are present stay, so integrity checks can find them.
    """
    schema = STORED_SCHEMAS[name]
    defaults = DEFAULTS.get(name, {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name).cast(field.dataType)
        elif field.name in defaults:
            c = F.lit(defaults[field.name]).cast(field.dataType)
        elif now is not None and isinstance(field.dataType, T.TimestampType):
            c = now.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def load_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a stored table with its declared schema; a missing table loads empty."""
    path = table_path(folder, name)
    schema = STORED_SCHEMAS[name]
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # missing path: an empty table of the declared schema
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return conform(df, name)


def load_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a raw input table, keeping its declared columns (documents spread over all cores)."""
    df = spark.read.parquet(table_path(folder, name))
    schema = INPUT_SCHEMAS[name]
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spread(typed, *DOCUMENT_KEYS[name]) if name in DOCUMENT_KEYS else typed


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scan over all cores when it has fewer partitions than cores.

    Raw inputs carry whole documents, and every extraction runs map-side on
    them, so a table stored in a few large row groups would otherwise be
    processed by a few tasks. A large table already has more scan partitions
    than cores and is returned as it is (no shuffle). Hashing the key columns
    keeps the placement deterministic when a task is retried.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores * 2, F.xxhash64(*keys))


def save_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> str:
    """Write a table as ``<folder>/<name>.parquet`` and return the path."""
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


# Row counts after the typed save and reload of firms, firm_domains and outreach
# (DuckDB dialect): conforming neither adds nor drops rows.
TABLE_IO_SQL = """
SELECT 'firms' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM firms
UNION ALL SELECT 'firm_domains', CAST(count(*) AS BIGINT) FROM firm_domains
UNION ALL SELECT 'outreach', CAST(count(*) AS BIGINT) FROM outreach
"""
