"""Integrity reports and cascading deletes over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import CHATBOT_TYPES, CONTACT_STATUSES

_NUL = "\u0001"


def _report(df: DataFrame, table: str, rule: str, key) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     key.cast("string").alias("key_value"), F.lit(1).cast("long").alias("row_count"))


def _dupes(df: DataFrame, table: str, rule: str, cols, key) -> DataFrame:
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return g.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    key.cast("string").alias("key_value"), F.col("n").cast("long").alias("row_count"))


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Every NOT NULL, UNIQUE, allowed-value and foreign-key violation.

    One row per (table, rule, offending key): duplicated values carry their
    count, any other violation counts 1 per key, however many rows share it.
    """
    firms = tables["firms"]
    parts = []
    for c in ("id", "name", "district", "source"):
        parts.append(_report(firms.filter(F.col(c).isNull()), "firms", f"not_null_{c}",
                             F.coalesce(F.col("id").cast("string"), F.lit("NULL"))))
    parts.append(_dupes(firms.filter(F.col("id").isNotNull()), "firms", "unique_id", ["id"], F.col("id")))
    parts.append(_dupes(firms.filter(F.col("tax_id").isNotNull()), "firms", "unique_tax_id", ["tax_id"],
                        F.col("tax_id")))
    parts.append(_dupes(firms.filter(F.col("municipality").isNotNull() & F.col("name").isNotNull()),
                        "firms", "unique_name_municipality", ["name", "municipality"],
                        F.concat_ws("|", "name", "municipality")))
    ids = firms.select(F.col("id").alias("company_id")).filter(F.col("company_id").isNotNull())
    for name, df in tables.items():
        if name == "firms":
            continue
        if name == "email_candidates":
            parts.append(_dupes(df, name, "unique_company_email", ["company_id", "email"],
                                F.concat_ws("|", F.col("company_id").cast("string"),
                                            F.coalesce("email", F.lit("NULL")))))
        else:
            parts.append(_dupes(df.filter(F.col("company_id").isNotNull()), name, "unique_company_id",
                                ["company_id"], F.col("company_id")))
        parts.append(_report(df.filter(F.col("company_id").isNull()), name, "not_null_company_id",
                             F.lit("NULL")))
        orphans = df.filter(F.col("company_id").isNotNull()).join(ids, "company_id", "left_anti")
        parts.append(_report(orphans, name, "foreign_key_company_id", F.col("company_id")))
    if "site_analyses" in tables:
        sa = tables["site_analyses"]
        parts.append(_report(sa.filter(F.col("chatbot_type").isNull() | ~F.col("chatbot_type").isin(*CHATBOT_TYPES)),
                             "site_analyses", "allowed_chatbot_type", F.col("company_id")))
    if "outreach" in tables:
        o = tables["outreach"]
        parts.append(_report(o.filter(F.col("contact_status").isNull() | ~F.col("contact_status").isin(*CONTACT_STATUSES)),
                             "outreach", "allowed_contact_status", F.col("company_id")))
    allp = reduce(DataFrame.unionByName, parts)
    return allp.groupBy("table_name", "rule", "key_value").agg(F.max("row_count").cast("long").alias("row_count"))


def cascade_delete(tables: dict[str, DataFrame], company_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove the given companies (column ``id``) from firms and every child table."""
    ids = company_ids.select(F.col("id").alias("company_id")).distinct()
    out = {}
    for name, df in tables.items():
        if name == "firms":
            out[name] = df.join(ids.withColumnRenamed("company_id", "id"), "id", "left_anti")
        else:
            out[name] = df.join(ids, "company_id", "left_anti")
    return out


# Plain-SQL statements of the same results (DuckDB dialect), for cross-checks.

def _child_rules_sql(table: str) -> str:
    if table == "email_candidates":
        unique = (f"SELECT '{table}', 'unique_company_email', concat_ws('|', CAST(company_id AS VARCHAR), "
                  f"coalesce(email, 'NULL')), count(*) FROM {table} GROUP BY company_id, email HAVING count(*) > 1")
    else:
        unique = (f"SELECT '{table}', 'unique_company_id', CAST(company_id AS VARCHAR), count(*) FROM {table} "
                  f"WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) > 1")
    return f"""
  UNION ALL {unique}
  UNION ALL SELECT '{table}', 'not_null_company_id', 'NULL', 1 FROM {table} WHERE company_id IS NULL
  UNION ALL SELECT '{table}', 'foreign_key_company_id', CAST(company_id AS VARCHAR), 1 FROM {table}
            WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM firms WHERE id IS NOT NULL)"""


_CHILDREN = ("firm_domains", "site_analyses", "email_candidates", "service_rankings", "email_sequences", "outreach")

CONSTRAINT_CHECK_SQL = """
WITH v(table_name, rule, key_value, n) AS (
  SELECT 'firms', 'not_null_id', 'NULL', 1 FROM firms WHERE id IS NULL
  UNION ALL SELECT 'firms', 'not_null_name', coalesce(CAST(id AS VARCHAR), 'NULL'), 1 FROM firms WHERE name IS NULL
  UNION ALL SELECT 'firms', 'not_null_district', coalesce(CAST(id AS VARCHAR), 'NULL'), 1 FROM firms WHERE district IS NULL
  UNION ALL SELECT 'firms', 'not_null_source', coalesce(CAST(id AS VARCHAR), 'NULL'), 1 FROM firms WHERE source IS NULL
  UNION ALL SELECT 'firms', 'unique_id', CAST(id AS VARCHAR), count(*) FROM firms
            WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'firms', 'unique_tax_id', tax_id, count(*) FROM firms
            WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING count(*) > 1
  UNION ALL SELECT 'firms', 'unique_name_municipality', name || '|' || municipality, count(*) FROM firms
            WHERE name IS NOT NULL AND municipality IS NOT NULL GROUP BY name, municipality HAVING count(*) > 1""" \
    + "".join(_child_rules_sql(t) for t in _CHILDREN) + """
  UNION ALL SELECT 'site_analyses', 'allowed_chatbot_type', CAST(company_id AS VARCHAR), 1 FROM site_analyses
            WHERE chatbot_type IS NULL
               OR chatbot_type NOT IN ('sem_chatbot', 'chatbot_deterministico', 'chatbot_ia_real')
  UNION ALL SELECT 'outreach', 'allowed_contact_status', CAST(company_id AS VARCHAR), 1 FROM outreach
            WHERE contact_status IS NULL
               OR contact_status NOT IN ('por_contactar', 'email_1_enviado', 'email_2_enviado', 'email_3_enviado',
                                         'respondeu', 'reuniao_marcada', 'sem_interesse', 'convertido'))
SELECT table_name, rule, key_value, CAST(max(n) AS BIGINT) AS row_count FROM v GROUP BY table_name, rule, key_value
"""

# Companies removed by the dissolved-company job: those whose act_type is 'Dissolução'.
CASCADE_DELETE_SQL = """
WITH gone AS (SELECT DISTINCT id FROM firms WHERE act_type = 'Dissolução')
SELECT 'firms' AS table_name, CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) FILTER (WHERE id IS NULL OR id NOT IN (SELECT id FROM gone)) AS BIGINT) AS rows_after
FROM firms""" + "".join(f"""
UNION ALL
SELECT '{t}', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE company_id IS NULL OR company_id NOT IN (SELECT id FROM gone)) AS BIGINT)
FROM {t}""" for t in _CHILDREN) + "\n"
