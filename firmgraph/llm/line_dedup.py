"""Remove boilerplate lines: lines that many sites publish.

How widely a line is spread is counted in sites, not in documents, so a site's own refrain
stays. A HyperLogLog sketch per line gives the number of its sites; sketches of parts of the
data merge, so a line on every page costs no more than a rare one. Lines whose estimate is
too close to the threshold are counted exactly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .common import corpus_table, stored

#: A line is boilerplate if it occurs on at least this many sites ...
MIN_SITES = 3
#: ... and has at least this many words; shorter ones repeat by chance.
MIN_WORDS = 3
#: Sketch size (2^10 registers, standard error 3 %) and the band that is counted exactly.
SKETCH_BITS = 10
NEAR = 0.15

LINE = ("h1", "h2")
#: Letters of scripts that set no blanks between words; this many count as a line of enough words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
UNSPACED_LETTERS = 8


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str, min_words: int) -> DataFrame:
    """(id, version, site, at, h1, h2): place and 96-bit hash of every line that is long enough.

    ``version`` is a hash of the whole text, which tells texts with one id apart.
    """
    line = F.trim(F.col("line"))
    enough = rf"^\s*(?:\S+\s+){{{min_words - 1}}}\S|(?:{UNSPACED}[^\p{{L}}]*){{{UNSPACED_LETTERS}}}"
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(site_col).alias("site"),
                       F.posexplode(F.split(F.col(text_col), "\n")).alias("at", "line")) \
        .filter(F.col("line").rlike(enough)) \
        .select("id", "version", "site", "at", F.xxhash64(line).alias("h1"), F.hash(line).alias("h2"))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(h1, h2, first): the lines on at least ``min_sites`` sites and the first place of each.

    Lines of documents without a site count for no site.
    """
    spread = lines.groupBy(*LINE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
        F.min(F.struct("id", "version", "at")).alias("first"))
    spread = stored(spread.filter(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    clear = spread.filter(F.col("sites") > min_sites * (1 + NEAR))
    close = spread.filter(F.col("sites") <= min_sites * (1 + NEAR))
    exact = lines.join(close.select(*LINE), list(LINE), "left_semi").select(*LINE, "site").distinct() \
        .groupBy(*LINE).agg(F.count("site").alias("n")).filter(F.col("n") >= min_sites)
    return clear.select(*LINE, "first").unionByName(
        close.join(exact, list(LINE), "left_semi").select(*LINE, "first"))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Each text without the lines at the given places."""
    def cut(text, places):
        if text is None:
            return None
        gone = set(places)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([cut(t, p) for t, p in zip(texts, dropped)], dtype=object)


def remove_boilerplate(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                       min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> tuple[DataFrame, DataFrame]:
    """Documents with boilerplate lines taken out of their texts, and (id, removed) for those changed.

    The first occurrence of a line, by document id and place, stays, so its content is never
    lost altogether. Lines are compared without surrounding blanks. All columns and rows are
    kept; a text may become empty. Null texts and documents without an id stay as they are.
    """
    lines = stored(_lines(docs.filter(F.col(id_col).isNotNull()), id_col, text_col, site_col, min_words), "lines")
    common = boilerplate_lines(lines, min_sites)
    places = lines.join(common, list(LINE)).filter(F.struct("id", "version", "at") != F.col("first")) \
        .groupBy("id", "version").agg(F.collect_set("at").alias("dropped"))
    places = stored(places, "dropped-lines")
    # the same join at every size: texts are shuffled once, and no list of documents is broadcast
    own = {c: F.col(f"doc.`{c}`") for c in docs.columns}
    joined = docs.alias("doc").join(places.hint("merge").alias("place"), (own[id_col] == F.col("place.id"))
                                    & (F.xxhash64(own[text_col]) == F.col("place.version")), "left")
    dropped = F.col("place.dropped")
    text = F.when(dropped.isNotNull(), _without(F.when(dropped.isNotNull(), own[text_col]),
                                                F.coalesce(dropped, F.array().cast("array<int>")))).otherwise(own[text_col])
    cleaned = joined.select(*[(text if c == text_col else own[c]).alias(c) for c in docs.columns])
    return cleaned, places.select(F.col("id").alias(id_col), F.size("dropped").alias("removed"))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without boilerplate lines, and its length."""
    cleaned, _ = remove_boilerplate(corpus_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", F.length("text").alias("n_chars"))
