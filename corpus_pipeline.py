"""Clean a document corpus for language-model training and turn it into token ids.

Each stage takes ``(spark, docs, sf_dir)``: the documents its predecessor kept and the
folder with the other tables. Its result is written as Parquet and read again as the next
stage's documents, so a lost executor costs one stage at most. All stages but the last
return documents with the columns that they were given. A null text counts as an empty one
and stays null; such documents are clean, have no lines or passages and encode to no ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmgraph.llm import byte_bpe, decontaminate, line_dedup, simhash, toxicity
from firmgraph.llm.common import corpus_table, fold, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic, by a model of this corpus and its labels.

    One of three folds of the labels stays unused, so that the stage can be measured on it.
    """
    labels = corpus_table(spark, sf_dir, "labels").filter(fold("doc_id", 3) != 1)
    return toxicity.without_toxic(docs, toxicity.train_toxicity(docs, labels))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that several sites publish, but for the first occurrence of each."""
    cleaned, _ = line_dedup.remove_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return decontaminate.without_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document that is left, and the digest of what they decode to."""
    coded = byte_bpe.encode(docs, byte_bpe.default_ranks(), decoded=True)
    return coded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over ``<sf_dir>/documents.parquet``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
