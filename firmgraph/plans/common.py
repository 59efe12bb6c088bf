from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest list of pending keys (sites) that is broadcast to drop other pages
#: before extraction; a few hundred thousand short strings fit every executor.
BROADCAST_KEYS_MAX = 500_000


@dataclass
class PhaseResult:
    rows: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    side: dict[str, DataFrame] = field(default_factory=dict)
    counters: DataFrame | None = None


def fits_broadcast(keys: DataFrame, limit: int | None = None) -> bool:
    """True when ``keys`` has at most ``limit`` rows (default ``BROADCAST_KEYS_MAX``),
    counting no further than limit + 1."""
    limit = BROADCAST_KEYS_MAX if limit is None else limit
    return keys.limit(limit + 1).count() <= limit


def restrict_then_extract(pages: DataFrame, keys: DataFrame, key: str, extract, *,
                          limit: int | None = None) -> DataFrame:
    """``extract(pages)`` for the pages whose ``key`` is among ``keys`` (one column ``key``).

    Pages carry whole documents, and joining them to a key list would shuffle
    the documents. A key list of proven small size is broadcast, so other pages
    are dropped map-side before extraction. A larger list is joined after
    extraction instead: every page is extracted where it was read, and only
    the small extracted rows (which must keep a ``key`` column) are shuffled.
    """
    keys = keys.select(key).distinct()
    if fits_broadcast(keys, limit):
        return extract(pages.join(F.broadcast(keys), key, "left_semi"))
    return extract(pages).join(keys, key, "left_semi")
