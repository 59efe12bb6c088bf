"""Repair of conversation structure: find the cheapest edits that make roles alternate.

A repaired conversation is empty, or an optional system turn and then pairs of a user and
an assistant turn. Per turn the edits are K (keep), R (give it the role that is due) and D
(delete); I inserts an empty turn. Blank and repeated turns must go, and keeping a truncated
turn has a price. Of equally cheap edits those are taken whose letters come first in ASCII.

Hirschberg's method finds them in linear space. What a stretch of turns did to the roles
comes down to one of four states, so the cost vectors of its two halves meet in the middle,
the best crossing state is fixed, and both halves are solved alone. Long conversations
are cut into segments that Spark works on apart; the segments meet by the same vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import stored

KEEP_COST, RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1
#: What may follow in each state: at the start, after a system, a user and an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Inserts that complete a conversation which stops in each state.
CLOSING = ("", "II", "I", "")
STATES = range(4)
#: Turns of one segment are those whose sort positions agree above this many bits.
SEGMENT_BITS = 16
BLANK_CHARS = r"\x20\x09-\x0D"
#: Order of rows with one turn number: role, then text (texts that begin alike: a hash).
TIES = ("role", "begin", "hash")

Vector = list[tuple[int, int] | None]  # per state: cost of its best edits, and their place in ASCII order


@lru_cache(maxsize=None)
def _moves(initial: str, fault: str) -> list[tuple[int, str, int, int]]:
    """All (state before, edits, cost, state after) of one turn, inserts before it included."""
    moves = [(s, "D", DELETE_COST, s) for s in STATES]
    if fault in "bd":
        return moves
    price = TRUNCATED_COST if fault == "t" else 0
    for start in STATES:
        state = start
        for inserts in range(3):
            if initial in NEXT[state]:
                moves.append((start, "I" * inserts + "K", INSERT_COST * inserts + price, NEXT[state][initial]))
            due = _due(state)
            moves.append((start, "I" * inserts + "R", INSERT_COST * inserts + price + RENAME_COST, due))
            state = due
    return moves


def _due(state: int) -> int:
    """The state after the user or assistant turn that is due."""
    return 3 if state == 2 else 2


def _forward(turns: list[tuple[str, str]], start: int) -> Vector:
    """Cost and order of the best edits that lead from a state to each state.

    No edits of the same turns begin with all of another's, as each ends with the last
    turn's letter. So the order after a turn follows from the order before it.
    """
    vector: Vector = [(0, 0) if s == start else None for s in STATES]
    for turn in turns:
        best: list[tuple[int, int, str] | None] = [None] * 4
        for before, edits, cost, after in _moves(*turn):
            if (so_far := vector[before]) is not None:
                path = (so_far[0] + cost, so_far[1], edits)
                if best[after] is None or path < best[after]:
                    best[after] = path
        order = sorted(p[1:] for p in best if p)
        vector = [(p[0], order.index(p[1:])) if p else None for p in best]
    return vector


def _backward(turns: list[tuple[str, str]], end: int) -> list[float]:
    """Least cost from each state to the end state."""
    costs = [0.0 if s == end else float("inf") for s in STATES]
    for turn in reversed(turns):
        before = [float("inf")] * 4
        for start, _, cost, after in _moves(*turn):
            before[start] = min(before[start], cost + costs[after])
        costs = before
    return costs


def _solve(turns: list[tuple[str, str]], start: int, end: int) -> str:
    """The best edits of turns that lead from one state to another."""
    if len(turns) == 1:
        return min((cost, edits) for s, edits, cost, e in _moves(*turns[0]) if (s, e) == (start, end))[1]
    middle = len(turns) // 2
    to, onward = _forward(turns[:middle], start), _backward(turns[middle:], end)
    crossing = min((v[0] + onward[s], v[1], s) for s, v in enumerate(to) if v)[2]
    return _solve(turns[:middle], start, crossing) + _solve(turns[middle:], crossing, end)


@lru_cache(maxsize=50_000)
def segment_edits(initials: str, faults: str, start: int, end: int) -> str:
    """Letters of the best edits of one segment between two states."""
    return _solve(list(zip(initials, faults)), start, end)


@lru_cache(maxsize=50_000)
def segment_costs(initials: str, faults: str) -> list[int]:
    """Cost and order from every state to every state of a segment, flat; -1 where no edits lead there."""
    turns = list(zip(initials, faults))
    return [x for start in STATES for v in _forward(turns, start) for x in (v or (-1, -1))]


def join_segments(costs: list[list[int]]) -> tuple[int, list[int]]:
    """Cost of a whole conversation, and the states between which each of its segments lies."""
    vector: Vector = [(0, 0), None, None, None]
    came: list[list[int]] = []
    for table in costs:
        best: list[tuple[int, int, int, int] | None] = [None] * 4
        for start in STATES:
            for end in STATES:
                cost, order = table[start * 8 + end * 2:start * 8 + end * 2 + 2]
                if vector[start] is not None and cost >= 0:
                    path = (vector[start][0] + cost, vector[start][1], order, start)
                    best[end] = min(best[end] or path, path)
        order = sorted(p[1:3] for p in best if p)
        came.append([p[3] if p else -1 for p in best])
        vector = [(p[0], order.index(p[1:3])) if p else None for p in best]
    total, _, state = min((v[0] + INSERT_COST * len(CLOSING[s]), v[1], s) for s, v in enumerate(vector) if v)
    states = [state]
    for links in reversed(came):
        states.append(links[states[-1]])
    return total, states[::-1]


def _turns(turns: DataFrame) -> DataFrame:
    """The four columns under fixed names; a null role or text counts as one space."""
    return turns.select(F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")) \
        .withColumns({"begin": F.left("text", F.lit(64)), "hash": F.xxhash64("text")})


def _fault() -> Column:
    last = F.regexp_extract("text", rf"(?s)([^{BLANK_CHARS}])[{BLANK_CHARS}]*\z", 1)
    return F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("-")


def audit(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, nulls first, then by role and by the beginning of the text. Each turn counts for its
    first fault: ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no
    . ! ? at its end). ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours
    whose roles may not follow each other, ``cost`` the price of the edits in ``audit``. A
    null conv_id is a conversation of its own. An empty table gives no rows, and further
    columns are ignored.
    """
    numbered = _turns(turns).withColumn("copy", F.monotonically_increasing_id())  # parts even equal turns
    keys = ["conv", "turn", *TIES, "copy"]
    placed = (numbered.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("at", F.monotonically_increasing_id()))
    initial = F.substring("role", 1, 1)
    turns_only = stored(placed.select(
        "conv", "turn", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        _fault().alias("fault"), F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("same")),
        "conversation-turns")
    repeated = (turns_only.filter("fault != 'b'").groupBy("conv", "same")
                .agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    t, r = turns_only.alias("t"), repeated.alias("r")
    judged = (t.join(r, F.col("t.conv").eqNullSafe(F.col("r.conv")) & (F.col("t.same") == F.col("r.same")), "left")
              .select("t.conv", "turn", "at", "initial",
                      F.when((F.col("fault") != "b") & (F.col("at") > F.col("first")), "d")
                      .otherwise(F.col("fault")).alias("fault")))
    rows = F.array_sort(F.collect_list(F.struct("at", "initial", "fault")))
    segments = stored(
        judged.groupBy("conv", F.shiftright("at", SEGMENT_BITS).alias("part"))
        .agg(rows.alias("rows"), *[F.count_if(F.col("fault") == f).alias(n) for f, n in
                                   (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))])
        .select("conv", "part", F.array_join("rows.initial", "").alias("initials"),
                F.array_join("rows.fault", "").alias("faults"), "blank", "duplicate", "truncated"),
        "conversation-segments")
    whole = (segments.withColumn("costs", _costs("initials", "faults"))
             .groupBy("conv").agg(
                 F.array_sort(F.collect_list(F.struct(
                     "part", "costs", F.left("initials", F.lit(1)).alias("first"),
                     F.right("initials", F.lit(1)).alias("last"), _illegal("initials").alias("illegal")))).alias("parts"),
                 *[F.sum(n).alias(n) for n in ("blank", "duplicate", "truncated")])
             .withColumn("joined", _joined("parts.costs")))
    borders = F.expr("aggregate(sequence(1, size(parts) - 1, 1), 0L, (n, i) -> n + "
                     "if(concat(parts[i - 1].last, parts[i].first) in ('su', 'ua', 'au'), 0, 1))")
    illegal = F.aggregate("parts.illegal", F.lit(0).cast("long"), lambda n, x: n + x) \
        + F.when(F.size("parts") > 1, borders).otherwise(0)
    whole = stored(whole.select("conv", "blank", "duplicate", "truncated", illegal.alias("illegal"),
                                F.col("joined.cost").alias("cost"), F.col("joined.states").alias("states"),
                                F.col("parts.part").alias("order")), "conversation-costs")
    ends = whole.select("conv", F.posexplode("order").alias("i", "part"), "states").select(
        F.col("conv").alias("c"), F.col("part").alias("p"), F.get("states", F.col("i")).alias("start"),
        F.get("states", F.col("i") + 1).alias("end"))
    edits = (segments.join(ends, F.col("conv").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")))
             .select("conv", "part", _edits("initials", "faults", "start", "end").alias("edits"))
             .groupBy(F.col("conv").alias("c")).agg(F.array_sort(F.collect_list(F.struct("part", "edits"))).alias("edits")))
    numbers = (turns_only.groupBy(F.col("conv").alias("g"))
               .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")))
    closing = F.get(F.array(*map(F.lit, CLOSING)), F.element_at("states", -1))
    return (whole.join(edits, F.col("conv").eqNullSafe(F.col("c"))).join(numbers, F.col("conv").eqNullSafe(F.col("g")))
            .select(F.col("conv").alias("conv_id"), F.col("gaps").cast("long").alias("gaps"), "blank", "duplicate",
                    "truncated", "illegal", "cost", F.concat(F.array_join("edits.edits", ""), closing).alias("audit")))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _costs(initials: pd.Series, faults: pd.Series) -> pd.Series:
    return pd.Series([segment_costs(i, f) for i, f in zip(initials, faults)])


@F.pandas_udf(T.LongType())
def _illegal(initials: pd.Series) -> pd.Series:
    return initials.map(lambda row: sum(a + b not in ("su", "ua", "au") for a, b in zip(row, row[1:])))


@F.pandas_udf(T.StructType().add("cost", T.LongType()).add("states", T.ArrayType(T.IntegerType())))
def _joined(costs: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([join_segments(c) for c in costs], columns=["cost", "states"])


@F.pandas_udf(T.StringType())
def _edits(initials: pd.Series, faults: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([segment_edits(*row) for row in zip(initials, faults, start, end)], dtype=object)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Carry out the edits of `audit`: (conv_id, edit, role, text), a row per letter of the audit.

    The rows of a conversation follow each other in order within one partition, so work on a
    conversation as a whole can stream over them. Deleted turns stay, marked D. One
    task reads a conversation row by row and holds no more than its audit.
    """
    rows = _turns(turns).withColumn("is_turn", F.lit(1))
    heads = audits.select(F.col("conv_id").alias("conv"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit("").alias("begin"), F.lit(0).cast("long").alias("hash"),
                          F.lit(0).alias("is_turn"))
    ordered = (rows.unionByName(heads).repartition("conv").sortWithinPartitions("conv", "is_turn", "turn", *TIES)
               .select("conv", "is_turn", "role", "text"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_carry_out, f"conv_id {kind}, edit string, role string, text string")


def _carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, letters, last, id_type = None, iter(""), "", pa.null()
    out: list[tuple] = []

    def due() -> str:
        return "assistant" if last[:1] == "u" else "user"

    def insert_until_turn() -> str | None:
        nonlocal last
        for letter in letters:
            if letter != "I":
                return letter
            last = due()
            out.append((conv, "I", last, ""))
        return None

    for batch in batches:
        id_type = batch.schema.field(0).type
        for next_conv, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not is_turn:
                insert_until_turn()  # what the conversation before still lacks
                conv, letters, last = next_conv, iter(text), ""
                continue
            edit = insert_until_turn()
            role = due() if edit == "R" else role
            out.append((conv, edit, role, text))
            last = last if edit == "D" else role
        yield _batch(out, id_type)
        out.clear()
    insert_until_turn()
    if out:
        yield _batch(out, id_type)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_type] + [pa.string()] * 3)],
                                      names=["conv_id", "edit", "role", "text"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation that `repaired_turns` returned: its ``role:text`` lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, begun, id_type = None, None, False, pa.null()
        for batch in batches:
            done, id_type = [], batch.schema.field(0).type
            for next_conv, turns in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[0]):
                if digest is None or next_conv != conv:
                    done += [(conv, digest.hexdigest())] if digest else []
                    conv, digest, begun = next_conv, hashlib.sha256(), False
                for _, edit, role, text in turns:
                    if edit != "D":
                        digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                        begun = True
            yield _digests(done, id_type)
        if digest:
            yield _digests([(conv, digest.hexdigest())], id_type)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def _digests(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    ids, digests = list(zip(*rows)) or [(), ()]
    return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(digests, pa.string())],
                                      names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """`audit` with the digest of each repaired conversation."""
    audits = stored(audit(turns), "conversation-audits")
    digests = conversation_digests(repaired_turns(turns, audits)).withColumnRenamed("conv_id", "c")
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("c"))).drop("c")
