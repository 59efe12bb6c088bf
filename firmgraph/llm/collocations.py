"""Collocations: phrases of two or three words that occur together more than by chance.

Nearly all phrases of a corpus are too rare to matter, so their texts are never shuffled. A
first pass reduces each phrase to a 64-bit number and merges sorted streams of numbers with
counts; numbers that occur often enough set a bit in a table of fixed size. A second pass
counts the texts of the phrases that the table lets through, and of all words, exactly. A
fuller table lets more rare phrases through, which costs time but changes no result.

The counts are then merge-joined in lockstep: phrases with the counts of their first parts,
in prefix order, of their last parts, in suffix order, and of the longer phrases around them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import corpus_table, stored

#: Words end at blanks; phrases end at these characters too. The first one marks an end.
PHRASE_ENDS = b".,;:!?\n\x0b\x0c\r"
_TO_END = bytes.maketrans(PHRASE_ENDS, PHRASE_ENDS[:1] * len(PHRASE_ENDS))
#: Words that a task holds before it passes their counts on, and words whose numbers it remembers.
WORDS_HELD, WORDS_REMEMBERED = 1_000_000, 500_000
#: Size of the table of frequent numbers: 2 to this power bits (16 MB).
TABLE_BITS = 27
#: Least number of ranges that the streams of numbers are merged in.
RANGES = 1024
UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
#: Parts of a language whose leaders are found apart before they are ranked together.
RANKED_PARTS = 256
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """A 64-bit number for each word; 0 for the end of a phrase."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > WORDS_REMEMBERED:
            self.clear()
        self[word] = number = xxhash.xxh3_64_intdigest(word) if word != PHRASE_ENDS[:1] else 0
        return number


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of one language at a time, in their order, with a mark where a phrase ends."""
    held: dict[str, list[bytes]] = defaultdict(list)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            marked = text.as_buffer().to_pybytes().lower().translate(_TO_END)
            held[lang] += marked.replace(b".", b" . ").split() + [b"."]
            if len(held[lang]) >= WORDS_HELD:
                yield lang, held.pop(lang)
    yield from held.items()


def _phrase_numbers(lang: str, words: list[bytes], numbers: _Numbers) -> list[np.ndarray]:
    """A number for the two and for the three words from each place on; 0 across a phrase's end only."""
    one = np.fromiter(map(numbers.__getitem__, words), dtype=np.uint64, count=len(words))
    out, longer, inside = [], one ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode())), one != 0
    for size in (1, 2):
        mixed = longer[:-1] * _MIX
        longer = ((mixed ^ (mixed >> np.uint64(29))) + one[size:]) * _MIX
        inside = inside[:-1] & (one[size:] != 0)
        out.append(np.where(inside, longer | np.uint64(1), np.uint64(0)))
    return out


def _frequent_numbers(texts: DataFrame, least: int) -> np.ndarray:
    """The table of bits, packed: set at the leading bits of all phrase numbers that occur ``least`` times."""
    ranges = max(RANGES, 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers()
        for lang, words in _word_runs(batches):
            found, counts = np.unique(np.concatenate(_phrase_numbers(lang, words, numbers)), return_counts=True)
            found, counts = found[found != 0], np.minimum(counts[found != 0], least).astype("<u4")
            part = (found >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            at = np.flatnonzero(np.diff(part, prepend=np.uint64(ranges)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[at].astype(np.int32)), _packed(found.astype("<u8"), at), _packed(counts, at)],
                names=["part", "numbers", "counts"])

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        found = np.frombuffer(b"".join(part["numbers"]), dtype="<u8")
        order = np.argsort(found)
        found, counts = found[order], np.frombuffer(b"".join(part["counts"]), dtype="<u4")[order]
        starts = np.flatnonzero(np.diff(found, prepend=found[0] + np.uint64(1)))
        often = np.add.reduceat(counts, starts, dtype=np.int64) >= least
        return pd.DataFrame({"bit": (found[starts[often]] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)})

    bit = F.col("bit") + 1  # Spark's bitmaps count from 1
    bitmaps = (texts.mapInArrow(streams, "part int, numbers binary, counts binary")
               .groupBy("part").applyInPandas(merge, "bit long")
               .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))
    table = np.zeros((1 << TABLE_BITS) // 8, dtype=np.uint8)
    for bucket, bits in bitmaps.collect():  # as large as the table at most
        table[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return table


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value per stretch of an array."""
    return pa.array([values[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(values)])], pa.binary())


def _counter(let_through: Callable[[np.ndarray], np.ndarray]) -> Callable:
    """Counts of all words and of the phrases that are let through, as (lang, phrase, words, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers()
        for lang, words in _word_runs(batches):
            counts = Counter(words)
            del counts[b"."]
            yield _rows(lang, {b"": counts.total()}, 0)
            yield _rows(lang, counts, 1)
            for size, found in enumerate(_phrase_numbers(lang, words, numbers), 2):
                places = np.flatnonzero(let_through(found) & (found != 0)).tolist()
                yield _rows(lang, Counter([b" ".join(words[i:i + size]) for i in places]), size)
    return run


def _rows(lang: str, counts: dict[bytes, int], words: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()),
         pa.array([words] * len(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())],
        names=["lang", "phrase", "words", "n"])


def phrase_counts(docs: DataFrame, least: int, *, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, words, n): all phrases of one to three words with ``least`` occurrences.

    An empty phrase of no words carries the number of all words. A-Z count as a-z. A null
    language is ``und``; null and empty texts have no words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(_frequent_numbers(texts, least))

    def let_through(found: np.ndarray) -> np.ndarray:
        bit = found >> np.uint64(64 - TABLE_BITS)
        return (table.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    return (texts.mapInArrow(_counter(let_through), "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0)))


def collocations(docs: DataFrame, *, least: int = 10, most: int = 2000, covered_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` best collocations of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase with ``a`` >= ``least`` occurrences is cut in two; with ``l`` and ``r`` occurrences of
    the parts it scores ``a * a / (l * r)`` in millionths, rounded down. The cut with the least
    score counts, on a tie the first. A phrase is left out if a longer one around it occurs at
    least ``covered_percent`` times as often. ``n`` is the number of words of the language. Equal
    scores rank by ``a`` and then by the phrase's bytes. An empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, least, text_col=text_col, lang_col=lang_col), "phrase-counts")
    parts = counts.filter("words in (1, 2)")
    word = F.split("phrase", " ")
    cuts = (counts.filter("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "words", F.col("n").alias("a"), "k",
                    F.array_join(F.slice(word, F.lit(1), F.col("k")), " ").alias("first"),
                    F.array_join(F.slice(word, F.col("k") + 1, F.col("words")), " ").alias("rest")))
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    both = cuts.join(left.hint("merge"), ["lang", "first"]).join(right.hint("merge"), ["lang", "rest"])
    product = "cast({} as decimal(15,0)) * cast({} as decimal(15,0))".format  # may need more than 64 bits
    score = F.expr(f"({product('a', 'a')} * {SCORE_SCALE}) div ({product('l', 'r')})")
    scored = (both.withColumn("score", score).groupBy("lang", "phrase", "words", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    around = (counts.filter("words = 3")
              .select("lang", "n", F.explode(F.array(F.array_join(F.slice(word, 1, 2), " "),
                                                     F.array_join(F.slice(word, 2, 2), " "))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("extended")))
    kept = scored.join(around.hint("merge"), ["lang", "phrase"], "left") \
        .filter(F.col("extended").isNull() | (F.col("extended") * 100 < F.col("a") * covered_percent))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).orderBy(*order)
    best = Window.partitionBy("lang").orderBy(*order)
    totals = counts.filter("words = 0").select("lang", "n")
    leading = kept.withColumn("place", F.row_number().over(some)).filter(F.col("place") <= most)
    return (leading.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language of ``documents``."""
    return collocations(corpus_table(spark, folder, "documents"))
