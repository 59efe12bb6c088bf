"""Find benchmark passages in training documents with a positional inverted index.

The index holds a posting (row, place, term) for every place where a document uses a word of
the benchmark. A passage is looked up from its rarest words: their posting lists, each shifted
by the word's offset in the passage, must meet in one place. Only there are the other words
compared, so frequent words never drive a search. All steps are joins and aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import corpus_table, stored

#: So many consecutive words of an item make a match; a shorter item must occur whole.
WINDOW = 10
#: A key list with more rows is joined by a shuffle instead of a broadcast.
BROADCAST_ROWS = 500_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that are no part of a (lower-cased) word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> F.Column:
    """Words of a text column, A-Z lower-cased. The first and the last may be empty strings."""
    column = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(column) == F.char_length(column)
    return F.split(F.when(ascii_only, F.lower(column)).otherwise(F.translate(column, UPPER, LOWER)), BETWEEN_WORDS)


def _sized(keys: DataFrame) -> DataFrame:
    """The key list, marked for broadcast if it is small enough. It must be cheap to count."""
    return F.broadcast(keys) if keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else keys


@dataclass
class PositionalIndex:
    """``postings`` (row, place, term) and ``rows`` (row, id, n_words), both in shared storage."""

    postings: DataFrame
    rows: DataFrame


def benchmark_terms(items: DataFrame, *, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, id, offset, term, n): the words of every item in order; n is their number.

    Items without an id and items without words have no terms.
    """
    words = F.filter(_words(text_col), lambda w: w != "")
    terms = items.filter(F.col(id_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("item"), F.col(id_col).cast("string").alias("id"),
        words.alias("words")).select("item", "id", F.size("words").alias("n"),
                                     F.posexplode("words").alias("offset", "word"))
    return stored(terms.select("item", "id", "offset", F.xxhash64("word").alias("term"), "n"), "benchmark-terms")


def build_index(docs: DataFrame, terms: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> PositionalIndex:
    """Index every place in the whole texts that holds one of the given terms."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        _words(text_col).alias("words"))
    empty = F.when(F.element_at("words", 1) == "", 1).otherwise(0) \
        + F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    places = texts.select("row", "id", (F.size("words") - empty).alias("n_words"),
                          F.posexplode("words").alias("place", "word"))
    head = F.col("place") == 0
    vocabulary = terms.select("term", F.lit(True).alias("wanted")).distinct()
    written = places.select(
        "row", "place", F.xxhash64("word").alias("term"), F.when(head, F.col("id")).alias("id"),
        F.when(head, F.col("n_words")).alias("n_words")) \
        .join(_sized(vocabulary), "term", "left").filter(F.col("wanted") | (F.col("place") == 0))
    index = stored(written, "postings")
    return PositionalIndex(index.filter("wanted").select("row", "place", "term"),
                           index.filter("place = 0").select("row", "id", "n_words"))


def _rarest_pairs(index: PositionalIndex, terms: DataFrame, window: int) -> DataFrame:
    """(item, first, term, second, other): of every window its two rarest terms and their offsets.

    Windows with a term that no document has are left out: they occur nowhere.
    """
    frequency = index.postings.groupBy("term").agg(F.count("*").alias("uses"))
    starts = F.sequence(F.greatest(F.col("offset") - F.col("size") + 1, F.lit(0)),
                        F.least(F.col("offset"), F.col("n") - F.col("size")))
    in_windows = terms.withColumn("size", F.least("n", F.lit(window))) \
        .select("item", "offset", "term", "size", F.explode(starts).alias("start")) \
        .join(frequency, "term")
    rank = F.row_number().over(Window.partitionBy("item", "start").orderBy("uses", "term", "offset"))
    whole = F.count("*").over(Window.partitionBy("item", "start")) == F.col("size")
    ranked = in_windows.withColumn("whole", whole).withColumn("rank", rank).filter("whole AND rank <= 2")
    pairs = ranked.groupBy("item", "start").agg(
        F.min_by(F.struct("offset", "term"), "rank").alias("a"), F.max_by(F.struct("offset", "term"), "rank").alias("b"))
    return pairs.select("item", F.col("a.offset").alias("first"), F.col("a.term").alias("term"),
                        F.col("b.offset").alias("second"), F.col("b.term").alias("other")).distinct()


def near_phrases(index: PositionalIndex, terms: DataFrame, *, window: int = WINDOW, slack: int = 3) -> DataFrame:
    """Proximity matches (row, item, place): the two rarest terms of a window stand as far apart
    as in the item, give or take ``slack`` words; ``place`` is where the item would begin."""
    pairs = stored(_rarest_pairs(index, terms, window), "rarest-pairs")
    start = index.postings.join(_sized(pairs), "term").select(
        "row", "item", (F.col("place") - F.col("first")).alias("begin"), F.col("other").alias("term"),
        F.explode(F.sequence(F.col("place") - F.col("first") + F.col("second") - slack,
                             F.col("place") - F.col("first") + F.col("second") + slack)).alias("place"))
    other = index.postings.join(_sized(pairs.select(F.col("other").alias("term")).distinct()), "term", "left_semi")
    return start.join(other, ["row", "place", "term"], "left_semi") \
        .select("row", "item", F.col("begin").alias("place")).distinct()


def exact_phrases(index: PositionalIndex, terms: DataFrame, *, window: int = WINDOW) -> DataFrame:
    """Phrase matches (row, item, begin, end): every longest run of words, ``end`` excluded, that a
    document shares with an item and that holds at least one whole window of it."""
    found = stored(near_phrases(index, terms, window=window, slack=0), "phrase-candidates")
    rows = _sized(stored(found.select("row").distinct(), "candidate-rows"))
    expected = found.withColumnRenamed("place", "shift").join(_sized(terms.drop("id")), "item") \
        .withColumn("place", F.col("shift") + F.col("offset"))
    same = index.postings.join(rows, "row", "left_semi").join(expected, ["row", "place", "term"])
    diagonal = Window.partitionBy("row", "item", "shift").orderBy("offset")
    return same.withColumn("run", F.col("offset") - F.row_number().over(diagonal)) \
        .groupBy("row", "item", "shift", "run", "n") \
        .agg(F.min("place").alias("begin"), (F.max("place") + 1).alias("end")) \
        .filter(F.col("end") - F.col("begin") >= F.least("n", F.lit(window))) \
        .select("row", "item", "begin", "end")


def contamination(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """(id, n_words, n_hit, items) per document: how many of its words lie in a benchmark passage,
    and the sorted ids of the items that they come from.

    Null and empty texts have no words. Repeated rows and rows without an id are judged one by
    one, repeated item ids count once. An empty benchmark hits nothing.
    """
    terms = benchmark_terms(items, id_col=item_id_col, text_col=item_text_col)
    index = build_index(docs, terms, id_col=id_col, text_col=text_col)
    phrases = stored(exact_phrases(index, terms, window=window), "phrases")
    before = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    hit = phrases.select("row", "begin", "end").distinct() \
        .withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0))) \
        .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("begin", "covered"))).alias("n_hit"))
    ids = phrases.select("row", "item").distinct().join(_sized(terms.select("item", "id").distinct()), "item") \
        .groupBy("row").agg(F.sort_array(F.collect_set("id")).alias("items"))
    return index.rows.join(hit.join(ids, "row"), "row", "left").select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns."""
    hit = contamination(docs, items, id_col=id_col, **options).filter("n_hit > 0").select(id_col).distinct()
    return docs.join(stored(hit, "contaminated").hint("merge"), id_col, "left_anti").select(*docs.columns)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = contamination(*(corpus_table(spark, folder, t) for t in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
