"""What changed rule lists or an import would change, before a run uses them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES, RuleLists
from .discovery import best_domain, latest_responses
from .sites import site_widget_contacts

#: Fields of a stored company that an import can overwrite.
IMPORTED_FIELDS = ("tax_id", "name", "activity_code", "municipality", "parish")


def rule_list_preview(firms: DataFrame, responses: DataFrame, pages: DataFrame, new: RuleLists, *,
                      old: RuleLists = DEFAULT_RULES) -> DataFrame:
    """(kind, item, old_value, new_value): every result that differs between two sets of lists.

    ``domain`` is the domain chosen for a company, ``widget`` and ``emails`` are those of a
    site. Tables whose lists are equal are not read, and equal lists give no rows.
    """
    def domains(rules: RuleLists) -> DataFrame:
        return best_domain(latest, firms, rules=rules).select(
            F.lit("domain").alias("kind"), F.col("company_id").cast("string").alias("item"), F.col("domain").alias("value"))

    def sites(rules: RuleLists) -> DataFrame:
        both = F.explode(F.array(_value("widget"), _value("emails"))).alias("v")
        return site_widget_contacts(pages, rules=rules).select(F.col("domain").alias("item"), both).select("v.kind", "item", "v.value")

    latest = latest_responses(responses)
    out = firms.sparkSession.createDataFrame([], "kind string, item string, old_value string, new_value string")
    if old.blocked_domains != new.blocked_domains:
        out = out.unionByName(_differences(domains(old), domains(new)))
    site_lists = ("excluded_email_domains", "contact_paths", "widgets")
    if any(getattr(old, name) != getattr(new, name) for name in site_lists):
        out = out.unionByName(_differences(sites(old), sites(new)))
    return out


def _value(column: str) -> Column:
    return F.struct(F.lit(column).alias("kind"), F.col(column).alias("value"))


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    both = old.withColumnRenamed("value", "old_value").join(new.withColumnRenamed("value", "new_value"), ["kind", "item"])
    return both.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def import_change_report(firms: DataFrame, incoming: DataFrame, companies: DataFrame, mapping: DataFrame) -> DataFrame:
    """(company_id, field, old_value, new_value, o1, o2, o3, matched_by): stored values that an import overwrites.

    ``companies`` and ``mapping`` are what `company_upsert` made of ``firms`` and ``incoming``. The
    order columns name the row that set the final value: the last one that changed this field.
    ``matched_by`` is ``tax_id`` if that row found the company by the tax id which the company had
    by then, else ``name``. Values that end as they began, and new companies, give no rows.
    """
    order = ("o1", "o2", "o3")
    compared = [F.struct(F.lit(f).alias("field"), F.col(f"f.{f}").alias("old_value"), F.col(f"c.{f}").alias("new_value"))
                for f in IMPORTED_FIELDS]
    changes = firms.alias("f").join(companies.alias("c"), F.col("f.id") == F.col("c.id")) \
        .select(F.col("f.id").alias("company_id"), F.col("f.tax_id").alias("stored_tax"), F.explode(F.array(*compared)).alias("v")) \
        .select("company_id", "stored_tax", "v.*").filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).checkpoint()
    applied = incoming.withColumn("tax_id", F.nullif("tax_id", F.lit(""))).join(mapping, list(order)) \
        .join(changes.select("company_id"), "company_id", "left_semi") \
        .select("company_id", F.struct(*order).alias("at"), *IMPORTED_FIELDS).checkpoint()

    # a field got its final value from the first row that gives it after the last row that gives another one
    given = [F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in IMPORTED_FIELDS]
    values = applied.select("company_id", "at", F.col("tax_id").alias("row_tax"), F.explode(F.array(*given)).alias("v")) \
        .select("company_id", "at", "row_tax", "v.*").filter("value IS NOT NULL").join(changes, ["company_id", "field"])
    others = values.filter("value != new_value").groupBy("company_id", "field").agg(F.max("at").alias("other"))
    setters = values.filter("value = new_value").join(others, ["company_id", "field"], "left") \
        .filter("other IS NULL OR at > other").groupBy("company_id", "field", "old_value", "new_value", "stored_tax") \
        .agg(F.min(F.struct("at", "row_tax")).alias("setter")) \
        .select("company_id", "field", "old_value", "new_value", "stored_tax", "setter.*").checkpoint()

    earlier = applied.filter("tax_id IS NOT NULL").select("company_id", F.col("at").alias("before"), "tax_id")
    known = setters.select("company_id", "at").distinct().join(earlier, "company_id").filter("before < at") \
        .groupBy("company_id", "at").agg(F.max_by("tax_id", "before").alias("known_tax"))
    by_tax = F.col("row_tax") == F.coalesce("known_tax", "stored_tax")
    return setters.join(known, ["company_id", "at"], "left").select(
        "company_id", "field", "old_value", "new_value", "at.*", F.when(by_tax, "tax_id").otherwise("name").alias("matched_by"))
