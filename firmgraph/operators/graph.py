"""Connected components and dense numbering, as iterated DataFrame jobs.

Components use min-label propagation over a bipartite (record, key) edge
list: each round is two aggregations, three joins (one of them a shortcut
through each label's own label) and a reliable checkpoint into the shared
checkpoint folder to cut lineage. Keys held by a
single record are dropped first (they link nothing), so stored rows that
share no key with anything never enter the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_root


def connected_components(edges: DataFrame, *, max_rounds: int = 64) -> DataFrame:
    """(rec, key) edges -> (rec, label): label is the smallest rec of its component.

    Each round spreads the smallest label one hop (record -> key -> record)
    and then shortcuts it: a label is itself a record, so a record adopts its
    label's own label when that is smaller. Labels therefore stay inside the
    component, and a chain of n records settles in about log2(n) rounds
    rather than n. Only records with at least one shared key are returned;
    any other record is a component of its own. Not settling within
    ``max_rounds`` is an error, never a partial answer.
    """
    work_root(edges.sparkSession)
    e = edges.select("rec", "key").distinct()
    shared = e.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    e = e.join(shared, "key", "left_semi").checkpoint()
    labels = e.select("rec").distinct().withColumn("label", F.col("rec"))
    for _ in range(max_rounds):
        # each record's current label rides along, so a change shows without another join
        el = e.join(labels, "rec")
        key_label = el.groupBy("key").agg(F.min("label").alias("kl"))
        hop = el.join(key_label, "key").groupBy("rec").agg(F.min("kl").alias("hop"), F.min("label").alias("old"))
        parent = hop.select(F.col("rec").alias("hop"), F.col("hop").alias("parent_label"))
        new = (hop.join(parent, "hop", "left")
               .select("rec", F.least("hop", F.coalesce("parent_label", "hop")).alias("label"), "old")
               .checkpoint())
        labels = new.select("rec", "label")
        if new.filter(F.col("label") != F.col("old")).limit(1).count() == 0:
            return labels
    raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")


def dense_index(df: DataFrame, *order_cols: str, start: int = 1) -> DataFrame:
    """Add ``idx``: consecutive numbers from ``start`` in the given order.

    The frame is range-sorted and checkpointed; per-partition row counts (one
    small row per partition) give each partition its offset, so no single task
    ever holds all rows.
    """
    work_root(df.sparkSession)
    sorted_df = (df.orderBy(*order_cols)
                 .withColumn("_p", F.spark_partition_id())
                 .withColumn("_m", F.monotonically_increasing_id())
                 .checkpoint())
    counts = sorted_df.groupBy("_p").agg(F.count("*").alias("n")).collect()
    offsets, acc = {}, start
    for row in sorted(counts, key=lambda r: r["_p"]):
        offsets[row["_p"]] = acc
        acc += row["n"]
    if not offsets:
        return sorted_df.withColumn("idx", F.lit(None).cast("long")).drop("_p", "_m")
    offset = F.element_at(F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]),
                          F.col("_p"))
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return sorted_df.withColumn("idx", (offset + local).cast("long")).drop("_p", "_m")
