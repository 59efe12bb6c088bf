"""Shared pieces of the corpus operators: table access and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder, ship_package, work_root
from ..tables import read_table

#: Row hashes run over [0, HASH_RANGE); a sample keeps the rows below its share of it.
HASH_RANGE = 1 << 40


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` for a corpus job, with the package shipped to the workers."""
    work_root(spark)
    ship_package(spark)
    return read_table(spark, folder, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared working folder and read it back.

    This cuts lineage like a checkpoint, and survives lost executors because the
    rows are in shared storage.
    """
    path = f"{new_run_folder(df.sparkSession, name)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_col: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its id as text, modulo ``folds`` (a null id counts as empty)."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(df: DataFrame, id_col: str, stratum: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``stratum``, chosen by a hash of the id.

    A value with fewer rows keeps them all. The choice is the same in every run and
    needs one count per value and no shuffle of the rows themselves. ``stratum`` must
    have few distinct values, such as class labels.
    """
    counts = {r[0]: r[1] for r in df.groupBy(stratum).count().collect() if r[0] is not None}
    keep = F.lit(False)
    row_hash = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(HASH_RANGE))
    for value, n in counts.items():
        keep = keep | ((F.col(stratum) == F.lit(value)) & (row_hash < F.lit(int(HASH_RANGE * min(1.0, most / n)))))
    return df.filter(keep)
