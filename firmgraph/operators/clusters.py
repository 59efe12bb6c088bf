"""Duplicate company records across the stored table and incoming CSV rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import connected_components


def duplicate_company_clusters(firms: DataFrame, rows: DataFrame) -> DataFrame:
    """Connected components of records linked by a non-empty tax id, or by exact name
    with null-safe municipality. ``rows`` are (file, seq, name, municipality, tax_id)."""
    f = firms.select(F.concat(F.lit("f:"), F.col("id").cast("string")).alias("record"),
                     "tax_id", "name", "municipality")
    r = rows.select(F.concat(F.col("file"), F.lit("#"), F.col("seq").cast("string")).alias("record"),
                    "tax_id", "name", "municipality")
    recs = f.unionByName(r)
    tax = recs.filter(F.col("tax_id").isNotNull() & (F.col("tax_id") != "")) \
        .select(F.col("record").alias("rec"), F.concat(F.lit("T"), "tax_id").alias("key"))
    key = recs.filter(F.col("name").isNotNull()).select(
        F.col("record").alias("rec"),
        F.concat(F.lit("K"), "name", F.lit("\u0001"), F.coalesce("municipality", F.lit("\u0002"))).alias("key"))
    labels = connected_components(tax.unionByName(key))
    out = recs.select("record").join(labels.withColumnRenamed("rec", "record"), "record", "left") \
        .withColumn("cluster", F.coalesce("label", "record"))
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return out.select("record", "cluster").join(sizes, "cluster").select("record", "cluster", "cluster_size")
