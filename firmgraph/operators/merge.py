"""Keyed merges of new results into the stored tables.

``company_upsert`` applies incoming company rows in order, each seeing the
effect of earlier ones: a match by tax id, else by exact name with null-safe
municipality (lowest id), overwrites the name, keeps district, source and
created_at and takes every other non-NULL value; no match inserts a company.
A row that would give two companies one tax id or one (name, non-NULL
municipality) is rejected.

Order only matters inside groups of records linked by a shared tax id, a
shared (name, municipality) key, or a key that a row without a municipality can
give to a company of its group. These groups are connected components, so records
that merely share a common name stay apart. A component whose records all
share one key and at most one stored company cannot rename or collide, so it
reduces to an aggregation ("last non-NULL value wins"); so does a component
whose records all carry one tax id. Only the remaining, tangled components are
replayed row by row: they are clustered by component and sorted, and one
``mapInPandas`` pass replays them batch after batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..tables import STORED_SCHEMAS, conform
from .graph import connected_components, dense_index

#: Fields that take the incoming value unless it is NULL.
UPDATABLE = ("tax_id", "activity_code", "municipality", "parish", "act_date", "act_type", "status",
             "source_url", "raw_html_path")
#: Fields set once, when the company is created.
INSERT_ONLY = ("district", "source")
ORDER = ("o1", "o2", "o3")
#: Rows that the replay turns into Python objects at a time.
ROWS_HELD = 1000
DEFAULT_DISTRICT = "Aveiro"
DEFAULT_SOURCE = "csv_manual"

_REPLAY_OUT = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("ref_stored", T.LongType())]
    + [T.StructField(f"ref_{o}", t) for o, t in zip(ORDER, (T.StringType(), T.LongType(), T.LongType()))]
    + [T.StructField(f"row_{o}", t) for o, t in zip(ORDER, (T.StringType(), T.LongType(), T.LongType()))]
    + [T.StructField("reason", T.StringType()), T.StructField("name", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in UPDATABLE + INSERT_ONLY]
    + [T.StructField("created_at", T.TimestampType())]
)


def _records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored firms (phase 0) and incoming rows (phase 1) in one frame."""
    s = stored.select(
        F.lit(0).alias("phase"), F.col("id").cast("long").alias("id"),
        F.lit(None).cast("string").alias("o1"), F.lit(None).cast("long").alias("o2"),
        F.lit(None).cast("long").alias("o3"), "name",
        *[F.col(f).cast("string").alias(f) for f in UPDATABLE + INSERT_ONLY], "created_at")
    inc_cols = set(incoming.columns)

    def opt(f):
        return F.col(f).cast("string") if f in inc_cols else F.lit(None).cast("string")

    i = incoming.select(
        F.lit(1).alias("phase"), F.lit(None).cast("long").alias("id"),
        F.col("o1").cast("string"), F.col("o2").cast("long"), F.col("o3").cast("long"), "name",
        *[(F.nullif(opt(f), F.lit("")) if f == "tax_id" else opt(f)).alias(f) for f in UPDATABLE],
        *[opt(f).alias(f) for f in INSERT_ONLY], F.lit(None).cast("timestamp").alias("created_at"))
    both = s.unionByName(i)
    rec = F.when(F.col("phase") == 0, F.concat(F.lit("a"), F.col("id").cast("string"))).otherwise(
        F.concat_ws("\u0001", F.lit("b"), F.col("o1"), F.col("o2").cast("string"), F.col("o3").cast("string")))
    return both.withColumn("rec", rec).withColumn("kkey", _key("name", "municipality"))


def _linked(recs: DataFrame) -> DataFrame:
    """Add ``label``: records with one label may meet in one company, or compete for a key.

    Records are linked by their tax id and by their key (name and municipality). An incoming
    row with a tax id but no municipality can also rename a company of its group to a key that
    no record holds: its own name with a municipality of the group. Only groups that hold such
    a key are linked in turn, so namesakes that no row can reach stay apart.
    """
    has_tax = F.coalesce("tax_id", F.lit("")) != ""
    own = recs.filter(has_tax).select("rec", F.concat(F.lit("T"), "tax_id").alias("key")) \
        .unionByName(recs.select("rec", F.concat(F.lit("K"), "kkey").alias("key")))
    placed = recs.join(connected_components(own), "rec", "left").withColumn("label", F.coalesce("label", "rec")).checkpoint()
    while True:
        renaming = placed.filter((F.col("phase") == 1) & has_tax & F.col("municipality").isNull()).select("label", "name").distinct()
        places = placed.filter(F.col("municipality").isNotNull()).select("label", "municipality").distinct()
        reached = renaming.join(places, "label").select("label", _key("name", "municipality").alias("key"))
        held = placed.select("label", F.col("kkey").alias("key")).join(reached.select("key").distinct(), "key", "left_semi")
        links = reached.unionByName(held.select("label", "key")).distinct().checkpoint()
        if links.groupBy("key").count().filter("count > 1").isEmpty():
            return placed
        joined = connected_components(links.withColumnRenamed("label", "rec")).select(F.col("rec").alias("label"), F.col("label").alias("to"))
        placed = placed.join(joined, "label", "left").withColumn("label", F.coalesce("to", "label")).drop("to").checkpoint()


def _key(name: str, municipality: str) -> Column:
    """Name and municipality as one text; no municipality is a value of its own."""
    return F.concat(F.col(name), F.lit("\u0001"), F.coalesce(F.col(municipality), F.lit("\u0002")))


class _ComponentReplay:
    """Ordered replay of one tangled component, fed one row at a time.

    Rows must arrive as the partition sort delivers them: the component's
    stored companies by id, then its incoming rows in (o1, o2, o3) order. Only
    the component's companies and their key indexes are held in memory,
    never its rows; each applied or rejected row is emitted as it is seen,
    and the touched companies when the component ends.
    """

    FIELDS = list(UPDATABLE + INSERT_ONLY)

    def __init__(self):
        self.companies, self.tax_idx, self.key_idx = {}, {}, {}
        self.touched: dict[tuple, None] = {}  # in order of their first change

    def _index(self, ref, st):
        if st["tax_id"]:
            self.tax_idx[st["tax_id"]] = ref
        self.key_idx.setdefault((st["name"], st["municipality"]), set()).add(ref)

    def _unindex(self, ref, st):
        if st["tax_id"] and self.tax_idx.get(st["tax_id"]) == ref:
            del self.tax_idx[st["tax_id"]]
        self.key_idx.get((st["name"], st["municipality"]), set()).discard(ref)

    @staticmethod
    def _order(ref):
        return (0, ref[1]) if ref[0] == "s" else (1, ref[1])

    def add(self, r: dict) -> dict | None:
        """Take the next row; return its map or reject record (None for stored rows)."""
        if r["phase"] == 0:
            ref = ("s", int(r["id"]))
            st = {"name": r["name"], "created_at": r["created_at"], **{f: r[f] for f in self.FIELDS}}
            self.companies[ref] = st
            self._index(ref, st)
            return None
        row_ord = (r["o1"], int(r["o2"]), int(r["o3"]))
        match = self.tax_idx.get(r["tax_id"]) if r["tax_id"] else None
        if match is None:
            cands = self.key_idx.get((r["name"], r["municipality"]))
            if cands:
                match = min(cands, key=self._order)
        if match is None:
            ref = ("n", row_ord)
            st = {"name": r["name"], "created_at": None, **{f: r[f] for f in UPDATABLE}}
            st["district"] = r["district"] if r["district"] is not None else DEFAULT_DISTRICT
            st["source"] = r["source"] if r["source"] is not None else DEFAULT_SOURCE
            self.companies[ref] = st
            self._index(ref, st)
            self.touched[ref] = None
            return _out_record("map", ref=ref, row=row_ord)
        old = self.companies[match]
        new = dict(old)
        new["name"] = r["name"]
        for f in UPDATABLE:
            if r[f] is not None:
                new[f] = r[f]
        if new["tax_id"] and self.tax_idx.get(new["tax_id"], match) != match:
            return _out_record("reject", row=row_ord, reason="duplicate_tax_id")
        if new["municipality"] is not None and (
                self.key_idx.get((new["name"], new["municipality"]), set()) - {match}):
            return _out_record("reject", row=row_ord, reason="duplicate_name_municipality")
        self._unindex(match, old)
        self.companies[match] = new
        self._index(match, new)
        self.touched[match] = None
        return _out_record("map", ref=match, row=row_ord)

    def finish(self) -> Iterator[dict]:
        """The final state of every company an incoming row touched."""
        return (_out_record("company", ref=ref, state=self.companies[ref]) for ref in self.touched)


def _out_record(kind, *, ref=None, row=None, reason=None, state=None) -> dict:
    rec = {"kind": kind,
           "ref_stored": ref[1] if ref and ref[0] == "s" else None,
           "ref_o1": ref[1][0] if ref and ref[0] == "n" else None,
           "ref_o2": ref[1][1] if ref and ref[0] == "n" else None,
           "ref_o3": ref[1][2] if ref and ref[0] == "n" else None,
           "row_o1": row[0] if row else None, "row_o2": row[1] if row else None,
           "row_o3": row[2] if row else None, "reason": reason,
           "name": state["name"] if state else None, "created_at": state["created_at"] if state else None}
    for f in _ComponentReplay.FIELDS:
        rec[f] = state[f] if state else None
    return rec


def _frame(rows: Sequence[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[f.name for f in _REPLAY_OUT.fields])
    for c in ("ref_stored", "ref_o2", "ref_o3", "row_o2", "row_o3"):
        frame[c] = frame[c].astype("Int64")
    return frame


def _replayed(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
    """Rows arrive clustered and sorted by component label (stored rows by id,
    then incoming rows in order); each component is replayed as its rows stream
    past, so a component may span Arrow batches without being buffered."""
    replay, label = None, None
    for batch in batches:
        for start in range(0, len(batch), ROWS_HELD):
            pdf = batch.iloc[start:start + ROWS_HELD].astype(object)
            for r in pdf.where(pd.notna(pdf), None).to_dict("records"):
                if replay is None or r["label"] != label:
                    if replay is not None:
                        yield from replay.finish()
                    replay, label = _ComponentReplay(), r["label"]
                rec = replay.add(r)
                if rec is not None:
                    yield rec
    if replay is not None:
        yield from replay.finish()


def _replay_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batched(_replayed(batches), ROWS_HELD):
        yield _frame(rows)


def _last_value(c: str) -> Column:
    """Last non-NULL value of a column in record order (stored record first)."""
    ordk = F.struct(F.col("phase"), *[F.col(o) for o in ORDER])
    return F.max(F.when(F.col(c).isNotNull(), F.struct(ordk.alias("k"), F.col(c).alias("v"))))["v"]


def company_upsert(stored: DataFrame, incoming: DataFrame, *, now: Column | None = None,
                   default_district: str = DEFAULT_DISTRICT):
    """Merge ordered incoming rows into the stored companies.

    ``incoming`` has order columns ``o1`` (string), ``o2``, ``o3`` (long) and
    any of the company fields. New companies without a district get
    ``default_district``. Returns ``(companies, mapping, rejects)``:
    the resulting table; (o1, o2, o3, company_id) per applied row; and
    (o1, o2, o3, reason) per rejected row.
    """
    now = now if now is not None else F.current_timestamp()
    stored = conform(stored, "firms")
    district = F.col("district") if "district" in incoming.columns else F.lit(None).cast("string")
    incoming = incoming.filter(F.col("name").isNotNull()) \
        .withColumn("district", F.coalesce(district, F.lit(default_district)))
    recs = _linked(_records(stored, incoming).checkpoint())
    stats = recs.groupBy("label").agg(
        F.sum(F.when(F.col("phase") == 0, 1).otherwise(0)).alias("n_stored"),
        F.sum(F.col("phase")).alias("n_incoming"),
        F.countDistinct("kkey").alias("n_keys"),
        F.countDistinct(F.coalesce("tax_id", F.lit(""))).alias("n_tax"),
        F.sum(F.when(F.coalesce("tax_id", F.lit("")) == "", 1).otherwise(0)).alias("no_tax"))
    # one key and at most one stored company, or one tax id on every record:
    # either way every row lands on the same company and nothing can collide
    active = stats.filter("n_incoming > 0").withColumn(
        "simple", ((F.col("n_keys") == 1) & (F.col("n_stored") <= 1))
        | ((F.col("n_tax") == 1) & (F.col("no_tax") == 0)))
    work = recs.join(active.select("label", "simple"), "label").checkpoint()

    # untangled components: one company each, "last non-NULL wins"
    simple = work.filter("simple")
    first_in = F.min(F.when(F.col("phase") == 1, F.struct(*[F.col(o) for o in ORDER])))
    agg = simple.groupBy("label").agg(
        F.max("id").alias("stored_id"), _last_value("name").alias("name"),
        first_in.alias("first"),
        F.max(F.when(F.col("phase") == 0, F.col("created_at"))).alias("created_at"),
        *[_last_value(f).alias(f) for f in UPDATABLE],
        *[F.min(F.when(F.col("phase") == 0, F.col(f))).alias(f"_s_{f}") for f in INSERT_ONLY],
        *[F.min_by(F.col(f), F.when(F.col("phase") == 1, F.struct(*[F.col(o) for o in ORDER])))
          .alias(f"_i_{f}") for f in INSERT_ONLY])
    defaults = {"district": DEFAULT_DISTRICT, "source": DEFAULT_SOURCE}
    simple_companies = agg.select(
        F.col("stored_id").alias("ref_stored"),
        F.when(F.col("stored_id").isNull(), F.col("first.o1")).alias("ref_o1"),
        F.when(F.col("stored_id").isNull(), F.col("first.o2")).alias("ref_o2"),
        F.when(F.col("stored_id").isNull(), F.col("first.o3")).alias("ref_o3"),
        "name", *UPDATABLE,
        *[F.when(F.col("stored_id").isNotNull(), F.col(f"_s_{f}"))
          .otherwise(F.coalesce(F.col(f"_i_{f}"), F.lit(defaults[f]))).alias(f) for f in INSERT_ONLY],
        "created_at", "label")
    simple_map = simple.filter("phase = 1").select("label", *[F.col(o).alias(f"row_{o}") for o in ORDER]) \
        .join(simple_companies.select("label", "ref_stored", "ref_o1", "ref_o2", "ref_o3"), "label") \
        .drop("label")

    # tangled components: ordered replay per component
    tangled = work.filter(~F.col("simple")).select(
        "label", "phase", "id", *ORDER, "name", *UPDATABLE, *INSERT_ONLY, "created_at")
    parts = int(tangled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = tangled.repartition(parts, "label").sortWithinPartitions("label", "phase", *ORDER, "id")
    replayed = clustered.mapInPandas(_replay_partitions, _REPLAY_OUT).checkpoint()
    t_companies = replayed.filter("kind = 'company'").select(
        "ref_stored", "ref_o1", "ref_o2", "ref_o3", "name", *UPDATABLE, *INSERT_ONLY, "created_at")
    t_map = replayed.filter("kind = 'map'").select(
        *[f"row_{o}" for o in ORDER], "ref_stored", "ref_o1", "ref_o2", "ref_o3")
    rejects = replayed.filter("kind = 'reject'").select(
        *[F.col(f"row_{o}").alias(o) for o in ORDER], "reason")

    touched = simple_companies.drop("label").unionByName(t_companies)
    max_id = stored.agg(F.max("id")).first()[0] or 0
    new = dense_index(touched.filter(F.col("ref_stored").isNull())
                      .select("ref_o1", "ref_o2", "ref_o3"), "ref_o1", "ref_o2", "ref_o3",
                      start=int(max_id) + 1)
    ids = touched.join(new, ["ref_o1", "ref_o2", "ref_o3"], "left") \
        .withColumn("id", F.coalesce(F.col("ref_stored"), F.col("idx")))
    updated = ids.select(
        "id", "name", *UPDATABLE, *INSERT_ONLY,
        F.coalesce(F.col("created_at"), now).alias("created_at"), now.alias("updated_at"))
    untouched = stored.join(updated.select("id"), "id", "left_anti")
    companies = conform(untouched.unionByName(conform(updated, "firms")), "firms")

    mapping = simple_map.unionByName(t_map).join(new, ["ref_o1", "ref_o2", "ref_o3"], "left").select(
        *[F.col(f"row_{o}").alias(o) for o in ORDER],
        F.coalesce(F.col("ref_stored"), F.col("idx")).alias("company_id"))
    return companies, mapping, rejects


def company_resolve(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Match rows to stored companies only (not to earlier rows): by non-empty tax id,
    else by exact name and null-safe municipality (lowest id). Adds company_id, matched_by."""
    firms = stored.select("id", "tax_id", "name", "municipality")
    by_tax = firms.filter(F.col("tax_id").isNotNull() & (F.col("tax_id") != "")) \
        .groupBy("tax_id").agg(F.min("id").alias("tax_match"))
    by_key = firms.groupBy("name", "municipality").agg(F.min("id").alias("key_match"))
    r = rows.join(by_tax, "tax_id", "left")
    r = r.join(by_key, (r["name"] == by_key["name"]) & r["municipality"].eqNullSafe(by_key["municipality"]),
               "left").drop(by_key["name"]).drop(by_key["municipality"])
    cid = F.coalesce(F.col("tax_match"), F.col("key_match"))
    how = F.when(F.col("tax_match").isNotNull(), F.lit("tax_id")) \
        .when(F.col("key_match").isNotNull(), F.lit("name_municipality"))
    return r.withColumn("company_id", cid).withColumn("matched_by", how).drop("tax_match", "key_match")


def domain_upsert(stored: DataFrame, new: DataFrame, *, now: Column | None = None) -> DataFrame:
    """One row per company: new rows overwrite domain, method and validated and keep
    the stored homepage_url and score where the new value is NULL."""
    now = now if now is not None else F.current_timestamp()
    s = conform(stored, "firm_domains").alias("s")
    n = conform(new, "firm_domains", now=now).alias("n")
    j = s.join(n, F.col("s.company_id") == F.col("n.company_id"), "full_outer")
    has_new = F.col("n.company_id").isNotNull()
    out = j.select(
        F.coalesce("n.company_id", "s.company_id").alias("company_id"),
        F.when(has_new, F.col("n.domain")).otherwise(F.col("s.domain")).alias("domain"),
        F.when(has_new, F.coalesce("n.homepage_url", "s.homepage_url")).otherwise(F.col("s.homepage_url")).alias("homepage_url"),
        F.when(has_new, F.col("n.method")).otherwise(F.col("s.method")).alias("method"),
        F.when(has_new, F.coalesce("n.score", "s.score")).otherwise(F.col("s.score")).alias("score"),
        F.when(has_new, F.col("n.validated")).otherwise(F.col("s.validated")).alias("validated"),
        F.coalesce("s.created_at", "n.created_at").alias("created_at"))
    return conform(out, "firm_domains")


def analysis_upsert(stored: DataFrame, new: DataFrame, *, now: Column | None = None) -> DataFrame:
    """Companies with a new analysis get it whole (NULLs included); others keep theirs."""
    now = now if now is not None else F.current_timestamp()
    n = conform(new, "site_analyses", now=now)
    kept = conform(stored, "site_analyses").join(n.select("company_id"), "company_id", "left_anti")
    return kept.unionByName(n)


def email_upsert(stored: DataFrame, new: DataFrame, *, now: Column | None = None) -> DataFrame:
    """Merge addresses: a stored (company, email) only updates source_path, new pairs are
    added, nothing is removed. A NULL email, the "none found" marker, is a value like others.

    Of stored rows that repeat a pair the latest stays, at equal times the one with the
    smallest source_path (NULL last).
    """
    now = now if now is not None else F.current_timestamp()
    latest_first = F.struct(F.col("created_at").isNull().alias("undated"), (-F.unix_micros("created_at")).alias("age"),
                            F.col("source_path").isNull().alias("no_path"), "source_path", "created_at")
    both = conform(stored, "email_candidates").withColumn("is_new", F.lit(False)).unionByName(
        conform(new, "email_candidates", now=now).withColumn("is_new", F.lit(True)))
    pairs = both.groupBy("company_id", "email").agg(
        F.min(F.when(~F.col("is_new"), latest_first)).alias("old"), F.min(F.when(F.col("is_new"), latest_first)).alias("new"))
    return conform(pairs.select(
        "company_id", "email", F.when(F.col("new").isNotNull(), F.col("new.source_path")).otherwise(F.col("old.source_path"))
        .alias("source_path"), F.when(F.col("old").isNotNull(), F.col("old.created_at")).otherwise(F.col("new.created_at"))
        .alias("created_at")), "email_candidates")
