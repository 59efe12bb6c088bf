"""Near-duplicate documents by SimHash: fingerprints at most two bits apart are linked.

The 64 bits are cut into two segments. Of two differing bits, one segment at least holds
one or none, so both fingerprints share that segment once the right bit is blanked out. Each
fingerprint is indexed under all its one-blank segments; an equality join finds the
candidates, and the full distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.graph import connected_components
from .common import corpus_table, stored

MAX_BITS = 2
SEGMENT_BITS = 32
SHINGLE_WORDS = 3
HASH_SEED = 42
#: A blanked segment shared by more fingerprints than this is not expanded into pairs.
PAIRED_AT_MOST = 32


def _simhash(text: str) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half of the shingle hashes."""
    words = text.encode().lower().split()  # on bytes both touch ASCII alone
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(SHINGLE_WORDS, len(words))
    last = ends[size - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashes = np.fromiter(map(xxh64_intdigest, [joined[a:b] for a, b in zip(first, last)], repeat(HASH_SEED)),
                         dtype="<u8", count=len(last))
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every whole text, over its three-word shingles, repeats included.

    A-Z is lower-cased and words end at ASCII white space. A text of one or two words is
    one shingle; a null, empty or blank text has fingerprint 0.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "fingerprint": [_simhash(t) for t in batch["text"]]})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint long")


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _links(prints: DataFrame) -> DataFrame:
    """(rec, key) rows of distinct fingerprints: two with one key are at most two bits apart, or
    both are that close to the fingerprint that is the key."""
    blank = F.col("blank")
    low = F.lit((1 << SEGMENT_BITS) - 1).cast("long")
    segment = F.when(blank < SEGMENT_BITS, F.col("fingerprint").bitwiseAND(low)) \
        .otherwise(F.col("fingerprint").bitwiseAND(F.bitwise_not(low)))
    variants = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("blank")) \
        .select("fingerprint", blank.cast("byte").alias("blank"),
                segment.bitwiseAND(F.bitwise_not(_bit(blank))).alias("segment"))
    shared = variants.withColumn("n", F.count("*").over(Window.partitionBy("segment", "blank"))).filter("n > 1")
    shared = stored(shared, "simhash-variants")

    few = shared.filter(F.col("n") <= PAIRED_AT_MOST).drop("n")
    pairs = few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b"),
                                                          ["segment", "blank"]) \
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)) \
        .select("a", "b").distinct()
    pair_links = pairs.select(F.explode(F.array("a", "b")).alias("rec"), F.col("a").alias("key"))

    # Crowded segments: two fingerprints are within two bits exactly if some value is within
    # one bit of both. Linking through those values costs 65 rows each, however many share them.
    crowded = shared.filter(F.col("n") > PAIRED_AT_MOST).select("fingerprint").distinct()
    near = F.concat(F.array("fingerprint"), F.transform(
        F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("fingerprint").bitwiseXOR(_bit(i))))
    return pair_links.unionByName(crowded.select(F.col("fingerprint").alias("rec"), F.explode(near).alias("key")))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component) per document; linked fingerprints share a component.

    ``fingerprint`` has 16 hex digits. ``component`` is the smallest id that can be reached
    over links, the document's own included. Repeated rows stay; rows without an id are
    compared too but never name a component (it is null if no other row is linked).
    """
    prints = stored(fingerprints(docs, id_col=id_col, text_col=text_col), "simhash-prints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    labels = stored(connected_components(_links(distinct)), "simhash-labels")
    groups = distinct.join(labels.withColumnRenamed("rec", "fingerprint"), "fingerprint", "left") \
        .withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = groups.groupBy("label").agg(F.min("smallest").alias("component"))
    component = groups.join(smallest, "label").select("fingerprint", "component")
    return prints.join(component, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component")


def keep_one_per_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each component the smallest id stays.

    All columns are kept. Rows without an id stay.
    """
    surplus = near_duplicates(docs, id_col=id_col, text_col=text_col).filter(F.col(id_col) != F.col("component"))
    surplus = stored(surplus.select(id_col).distinct(), "near-duplicates")
    return docs.join(surplus.hint("merge"), id_col, "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(corpus_table(spark, folder, "documents")).withColumnRenamed("component", "component_id")
