"""Document fingerprints that tell two versions apart: invertible Bloom lookup sketches.

A text is cut into parts of some words, and each part's digest is added to three cells of
a small table. Subtracting the tables of two versions cancels all they share. A cell left with
a single digest reveals it; taking that digest out of its other cells bares further ones, until
all differing digests are known. If some stay hidden, the table was too small for the
difference, and both versions are compared again with a larger one. Everything is built from
Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Words of one part. The first parts of a text are smaller, so that short texts have several, too:
#: so many of each size given. Where a text is cut depends on the words before, never on its length.
PART_WORDS = 16
FIRST_SIZES, FIRST_PARTS = (1, 2, 4, 8), 4
#: Cells per third of the table that a written fingerprint has.
WRITTEN_CELLS = 8
#: Cells for each expected difference, and rounds of peeling (each looks at one third of the table).
CELLS_EACH, ROUNDS = 2.4, 12
#: Each new attempt takes tables so many times as large.
ENLARGE, ATTEMPTS = 2, 10

_CHECK = 9
_NEGATIVE = -(1 << 63)


def _first_parts(words: Column) -> Column:
    """The small parts that a text begins with, from an array of its first words."""
    sizes = [size for size in FIRST_SIZES for _ in range(FIRST_PARTS)]
    parts = [F.array_join(F.slice(words, sum(sizes[:i]) + 1, size), " ") for i, size in enumerate(sizes)]
    return F.filter(F.array(*parts), lambda p: p != "")


def paragraph_digests(text: str) -> Column:
    """Distinct 64-bit digests of the parts of a text column: small ones first, then those of each paragraph (line).

    A null, empty or blank text has none.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    start = F.regexp_extract(column, rf"^(?:\s*+\S++){{0,{sum(FIRST_SIZES) * FIRST_PARTS}}}+", 0)
    words = F.array(F.regexp_extract_all(start, F.lit(r"\S++"), F.lit(0)))  # of one element, to be split once
    later = F.regexp_extract_all(F.substring(column, F.length(start) + 1, F.length(column)),
                                 F.lit(rf"\S++(?:[^\S\n]++\S++){{0,{PART_WORDS - 1}}}+"), F.lit(0))
    parts = F.concat(F.flatten(F.transform(words, _first_parts)), later)
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def fingerprint(digests: str) -> Column:
    """The sums of a small table's cells as hex digits. Texts with the same parts have the same one."""
    def cell(third: int, at: int) -> Column:
        inside = F.filter(F.col(digests), lambda d: F.pmod(F.shiftright(d, 8 * third), F.lit(WRITTEN_CELLS)) == at)
        return F.lpad(F.hex(F.aggregate(inside, F.lit(0).cast("long"), lambda total, d: total.bitwiseXOR(d))), 16, "0")

    return F.lower(F.concat(*[cell(third, at) for third in range(3) for at in range(WRITTEN_CELLS)]))


def _place(digest: Column, third: int) -> Column:
    """Cell of a digest in one third of a table whose thirds have ``width`` cells."""
    return F.col("width") * third + F.pmod(F.xxhash64(digest, F.lit(third)), F.col("width"))


def _sum_cells(entries: DataFrame) -> DataFrame:
    return entries.groupBy("pair", "width", "cell").agg(
        F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check")) \
        .filter("n != 0 OR key != 0")


def _peel(cells: DataFrame, third: int) -> DataFrame:
    """Move the digests that stand alone in a cell of this third out of the table.

    A found digest becomes a row of its own with a negative cell number. Every digest has one
    cell in each third, so none is found twice in a round.
    """
    alone = (F.col("cell") >= F.col("width") * third) & (F.col("cell") < F.col("width") * (third + 1)) \
        & (F.abs("n") == 1) & (F.xxhash64("key", F.lit(_CHECK)) == F.col("check"))

    def entry(cell: Column, n: Column) -> Column:
        return F.struct(cell.alias("cell"), n.alias("n"), F.col("key"), F.col("check"))

    taken = [entry(F.col("key").bitwiseOR(F.lit(_NEGATIVE)), F.col("n")),
             *[entry(_place(F.col("key"), t), -F.col("n")) for t in range(3) if t != third]]
    rows = F.when(alone, F.array(*taken)).otherwise(F.array(entry(F.col("cell"), F.col("n"))))
    return _sum_cells(cells.select("pair", "width", F.explode(rows).alias("e")).select("pair", "width", "e.*"))


def version_changes(pairs: DataFrame, *, expected: float = 0.5, listed: bool = True) -> DataFrame:
    """(pair, removed, added) for rows of (pair, old, new): the digests that only one version has.

    ``old`` and ``new`` are results of `paragraph_digests`. ``expected`` is the share of digests
    thought to differ and sets the size of the first tables. With ``listed`` off, only the
    numbers of digests are returned. Of rows with the same ``pair`` one is compared; null
    digests count as none.
    """
    none = F.array().cast("array<bigint>")
    versions = F.struct(F.coalesce("old", none).alias("old"), F.coalesce("new", none).alias("new"))
    todo = pairs.select("pair", versions.alias("v")) \
        .groupBy("pair").agg(F.first("v").alias("v")).select("pair", "v.*")
    done = []
    for attempt in range(ATTEMPTS):
        total = F.size("old") + F.size("new")
        width = F.ceil(total * (expected * CELLS_EACH / 3 * ENLARGE ** attempt)) + 5
        digests = todo.select("pair", width.alias("width"), F.size("old").alias("olds"),
                              F.posexplode(F.concat("old", "new")).alias("at", "key")) \
            .select("pair", "width", F.when(F.col("at") < F.col("olds"), 1).otherwise(-1).cast("long").alias("n"),
                    "key", F.xxhash64("key", F.lit(_CHECK)).alias("check"),
                    F.explode(F.array(*[_place(F.col("key"), t) for t in range(3)])).alias("cell"))
        peeled = reduce(lambda cells, r: _peel(cells, r % 3), range(ROUNDS), _sum_cells(digests))

        def side(n: int) -> Column:
            one = F.when((F.col("cell") < 0) & (F.col("n") == n), F.col("key"))
            return F.collect_list(one) if listed else F.count(one)

        result = stored(peeled.groupBy("pair").agg(side(1).alias("removed"), side(-1).alias("added"),
                                                   F.max(F.col("cell") >= 0).alias("hidden")), "version-changes")
        done.append(result.filter("NOT hidden").drop("hidden"))
        hidden = result.filter("hidden").select("pair")
        if not hidden.limit(1).count():
            break
        todo = todo.join(hidden, "pair", "left_semi")
    else:
        raise RuntimeError(f"differences stayed hidden in tables enlarged {ATTEMPTS} times")
    found = reduce(DataFrame.unionByName, done).withColumnRenamed("pair", "changed")
    nothing = none if listed else F.lit(0).cast("long")
    return pairs.select("pair").distinct().join(found, F.col("pair").eqNullSafe(F.col("changed")), "left") \
        .select("pair", F.coalesce("removed", nothing).alias("removed"), F.coalesce("added", nothing).alias("added"))


def likeness(pairs: DataFrame, *, expected: float = 0.5) -> DataFrame:
    """(pair, likeness) for rows of (pair, old, new): the share of digests that both versions have, 0 to 1.

    Two versions without digests are alike. See `version_changes` for odd rows.
    """
    sizes = pairs.groupBy("pair").agg(F.first(F.coalesce(F.size("old"), F.lit(0)) + F.coalesce(F.size("new"), F.lit(0))).alias("n"))
    changes = version_changes(pairs, expected=expected, listed=False).withColumnRenamed("pair", "changed")
    return sizes.join(changes, F.col("pair").eqNullSafe(F.col("changed"))).select(
        "pair", F.when(F.col("n") == 0, 1.0).otherwise(1 - (F.col("removed") + F.col("added")) / F.col("n")).alias("likeness"))
