"""Registry result pages -> six-field company records.

Pages are parsed once into tables (``html_tables.page_tables``); picking the
results table, numbering its rows and filtering are Spark operations on the
small per-table rows, so page HTML is never shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.html import ANCHOR, TAG, html_unescape, visible_markup
from ..plans.common import fits_broadcast

#: Substrings of a table's id/class that mark search forms, menus and radio lists.
EXCLUDED_TABLE_MARKS = ("formulario", "menu", "radiobuttonlist")
#: Substrings of a table's id/class that mark the results grid.
RESULT_TABLE_MARKS = ("grid", "result")
#: Texts of a "next page" link (after decoding, trimming and lower-casing).
NEXT_LINK_TEXTS = ("seguinte", "próximo", "proximo", ">", "»")
#: Record fields in cell order; the layout is a parameter since portals differ.
RECORD_FIELDS = ("tax_id", "name", "activity_code", "municipality", "act_date", "status")


def _marks(c: Column, marks) -> Column:
    cond = None
    for m in marks:
        cond = c.contains(m) if cond is None else (cond | c.contains(m))
    return cond


def _table_ident() -> Column:
    return F.lower(F.concat_ws(" ", F.coalesce("table_id", F.lit("")), F.coalesce("table_class", F.lit(""))))


def _pick_rule(marked: Column, largest: Column) -> Column:
    """The first marked table, else the largest (first on a tie) if it has more than one row."""
    return F.coalesce(marked, F.when(largest["n"] > 1, -largest["neg"])).cast("int")


def picked_tables(tables: DataFrame) -> DataFrame:
    """The results table of each page, chosen among that page's tables in one pass.

    The choice is a window over the page's own tables (a page has a handful),
    so the parsed tables are read once and not joined back to themselves.
    """
    ident = _table_ident()
    allowed = ~_marks(ident, EXCLUDED_TABLE_MARKS)
    page = Window.partitionBy("page_id")
    marked = F.min(F.when(allowed & _marks(ident, RESULT_TABLE_MARKS), F.col("table_index"))).over(page)
    largest = F.max(F.when(allowed, F.struct(F.size("rows").alias("n"), (-F.col("table_index")).alias("neg")))) \
        .over(page)
    return (tables.withColumn("_picked", _pick_rule(marked, largest))
            .filter(F.col("table_index") == F.col("_picked")).drop("_picked"))


def page_has_next(pages: DataFrame) -> DataFrame:
    """True when some anchor's whole text is a "next page" label."""
    anchors = F.regexp_extract_all(visible_markup(F.col("html")), F.lit(ANCHOR), 2)
    # text nodes trimmed and joined with no separator
    texts = F.transform(anchors, lambda a: F.regexp_replace(a, rf"\s*{TAG}\s*", ""))
    joined = F.array_join(texts, "\u0000")
    decoded = F.split(html_unescape(joined), "\u0000")
    hit = F.exists(decoded, lambda s: F.lower(F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
                   .isin(*NEXT_LINK_TEXTS))
    return pages.select("page_id", F.coalesce(hit, F.lit(False)).alias("has_next"))


def registry_row_filter(records: DataFrame) -> DataFrame:
    """Records with a nine-ASCII-digit tax id and a non-empty name."""
    return records.filter(F.col("tax_id").rlike("^[0-9]{9}$") & (F.col("name") != ""))


def registry_scope(records: DataFrame, pages: DataFrame, *, district: str = "Aveiro",
                   start: _dt.date | str | None = None, end: _dt.date | str | None = None,
                   run_day: _dt.date | str | None = None, days: int = 30) -> DataFrame:
    """Records of one district whose ``dd-MM-yyyy`` act date lies in the window.

    Unless both ``start`` and ``end`` are given, the window is the ``days``
    days before ``run_day`` up to that day, both ends inclusive. By default the
    run day is that of the newest page.
    """
    df = records.join(pages.select("page_id", "district"), "page_id").filter(F.col("district") == district)
    act = F.try_to_timestamp(F.col("act_date"), F.lit("dd-MM-yyyy")).cast("date")
    if start is not None and end is not None:
        lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    else:
        if run_day is None:
            run_day = pages.agg(F.to_date(F.max("captured_at"))).first()[0]
        day = F.lit(run_day).cast("date")
        lo, hi = F.date_sub(day, days), day
    strict = F.col("act_date").rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")
    return df.filter(strict & act.isNotNull() & act.between(lo, hi))


def latest_captures(pages: DataFrame) -> DataFrame:
    """One page per (crawl_id, page_no): the latest capture (higher page_id on a tie)."""
    return (pages.groupBy("crawl_id", "page_no")
            .agg(F.max(F.struct("captured_at", "page_id")).alias("m"))
            .select("crawl_id", "page_no", F.col("m.page_id").alias("page_id")))


def page_sequence_cutoff(pages: DataFrame, *, cap: int = 0) -> DataFrame:
    """Pages of each crawl up to and including the first with no next link.

    Aggregated per crawl (partial aggregation, no per-crawl sort), so a crawl
    with a huge share of the pages is not a single task.
    """
    latest = latest_captures(pages.select("crawl_id", "page_no", "page_id", "captured_at"))
    flags = page_has_next(pages.select("page_id", "html"))
    seq = latest.join(flags, "page_id")
    stop = seq.groupBy("crawl_id").agg(F.min(F.when(~F.col("has_next"), F.col("page_no"))).alias("stop"))
    kept = seq.join(stop, "crawl_id").filter(F.col("stop").isNull() | (F.col("page_no") <= F.col("stop")))
    if cap and cap > 0:
        kept = kept.filter(F.col("page_no") <= cap)
    return kept.select("crawl_id", "page_no", "page_id")


def archive_names(pages: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Stable archive file name of each page: district, 3-digit page number, UTC capture time."""
    utc = F.to_utc_timestamp(F.col("captured_at"), session_tz)
    name = F.format_string("mj_%s_pagina%03d_%s.html", F.lower(F.col("district")), F.col("page_no"),
                           F.date_format(utc, "yyyyMMdd_HHmmss"))
    return pages.withColumn("archive_name", name)


def latest_archived(named: DataFrame) -> DataFrame:
    """Pages without those whose archive name a later page (by page_id) has too.

    The few superseded pages are found from the small columns, so documents do not
    pass through the aggregation.
    """
    small = named.select("archive_name", "page_id")
    last = small.groupBy("archive_name").agg(F.max("page_id").alias("last"))
    superseded = small.join(last, "archive_name").filter("page_id < last").select("page_id")
    if fits_broadcast(superseded):
        superseded = F.broadcast(superseded)
    return named.join(superseded, "page_id", "left_anti")


def new_company_counts(records: DataFrame, acts: DataFrame, firms: DataFrame) -> DataFrame:
    """Registry records whose tax id is not stored yet, counted by act type and municipality.

    The register's list of acts gives a record's type, by tax id and act date (the highest
    ``act_id`` of several). ``name_matches`` counts companies that seem to be stored already,
    under the same name and municipality, but without this tax id.
    """
    stored_ids = firms.select("tax_id").filter(F.col("tax_id").isNotNull()).distinct()
    kinds = acts.groupBy("tax_id", "act_date").agg(F.max(F.struct("act_id", "act_type")).alias("a")) \
        .select("tax_id", "act_date", F.col("a.act_type").alias("act_type"))
    names = firms.select("name", F.col("municipality").alias("m"), F.lit(True).alias("known")).distinct()
    new = records.select("tax_id", "name", "municipality", "act_date").join(stored_ids, "tax_id", "left_anti") \
        .join(kinds, ["tax_id", "act_date"], "left").alias("r")
    new = new.join(names.alias("n"), (F.col("r.name") == F.col("n.name")) & F.col("municipality").eqNullSafe(F.col("m")), "left")
    return new.groupBy("act_type", "municipality").agg(
        F.count("*").alias("record_count"), F.count_distinct("tax_id").alias("company_count"),
        F.count_distinct(F.when(F.col("known"), F.col("tax_id"))).alias("name_matches"))
