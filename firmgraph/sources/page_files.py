"""Loose archived registry pages (one HTML file per captured page) -> a pages table.

Archived pages are named ``mj_<district>_pagina<NNN>_<yyyyMMdd_HHmmss>.html``
(lower-cased district, page number, UTC capture time). Reading a folder of
them gives the layout of the ``registry_pages`` table, so stored captures can
be imported like any other pages. Each file is one row read whole by Spark's
text source; files are spread over tasks by Spark's file splitting, never
gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Archive file name: district, page number (three or more digits), capture time.
ARCHIVE_NAME_PATTERN = r"^mj_(.+)_pagina([0-9]{3,})_([0-9]{8}_[0-9]{6})\.html$"


def _district(name_part: Column, districts: Sequence[str]) -> Column:
    """The known spelling of a lower-cased district, else the text as it is."""
    out = name_part
    for d in reversed(list(districts)):
        out = F.when(name_part == d.lower(), F.lit(d)).otherwise(out)
    return out


def _decoded(uri_part: Column) -> Column:
    """A percent-encoded path as plain text (a literal '+' stays a '+')."""
    return F.url_decode(F.regexp_replace(uri_part, r"\+", "%2B"))


def read_archived_pages(spark: SparkSession, path: str, *, districts: Sequence[str] = ("Aveiro",)) -> DataFrame:
    """Read every archived page file under ``path`` (a folder or a glob).

    Returns ``page_id`` (a stable hash of the file path), ``crawl_id`` (the
    folder holding the file: one folder per crawl), ``page_no``, ``district``
    (restored to its spelling in ``districts`` when it matches one, ignoring
    case), ``url`` (the file path), ``captured_at`` (UTC) and ``html``. A file
    whose name does not follow the archive pattern keeps NULL in the fields
    its name would give. Empty files give no row (Spark's file scan skips
    them; an empty capture holds no records).
    """
    raw = spark.read.text(path, wholetext=True).select(
        _decoded(F.col("_metadata.file_path")).alias("url"), _decoded(F.col("_metadata.file_name")).alias("_name"),
        F.col("value").alias("html"))
    parts = [F.regexp_extract(F.col("_name"), ARCHIVE_NAME_PATTERN, i) for i in (1, 2, 3)]
    matched = F.col("_name").rlike(ARCHIVE_NAME_PATTERN)
    return raw.select(
        F.xxhash64("url").alias("page_id"),
        F.regexp_extract(F.col("url"), r"^(.*)/[^/]*$", 1).alias("crawl_id"),
        F.when(matched, parts[1].cast("int")).alias("page_no"),
        F.when(matched, _district(parts[0], districts)).alias("district"),
        "url",
        F.when(matched, F.to_timestamp(F.concat(parts[2], F.lit("+0000")), "yyyyMMdd_HHmmssZ")).alias("captured_at"),
        "html")
