"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the split pattern; each piece is then merged on its own, always the
leftmost pair of lowest rank first, as the vocabulary's trainer did. Distinct pieces of
a batch are merged together: pieces of one length form a numpy matrix with a row each,
every row does one merge per round, and the freed column is squeezed out.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table

#: The split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

#: White space and the word behind it. No piece of the pattern crosses from a word into
#: white space, so these chunks can be split, merged and remembered one by one.
CHUNK = re.compile(r"\s*\S+|\s+")
#: Chunks a worker remembers before it starts afresh, which bounds its memory.
REMEMBERED_CHUNKS = 200_000
#: Pieces with more bytes are merged one at a time (`_merge_long`).
LONG_PIECE = 512
#: Cells of one matrix.
MATRIX_CELLS = 1_000_000

NO_MERGE = np.int32(2**31 - 1)
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def default_ranks() -> dict[bytes, int]:
    """The multilingual vocabulary in the folder that ``$TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


class PairRanks:
    """Hash table from a pair of token ids to the id (and rank) of their merger."""

    def __init__(self, ranks: dict[bytes, int]):
        self.base = np.uint64(max(ranks.values()) + 2)
        found = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(found, dtype=np.uint64).reshape(-1, 3).T
        bits = max(4, int(len(found) * 3).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.uint64((1 << bits) - 1)
        self.keys = np.full(1 << bits, EMPTY)
        self.values = np.full(1 << bits, NO_MERGE)
        keys, merged = left * self.base + right, merged.astype(np.int32)
        slots = (keys * _MIX) >> self.shift
        while len(keys):
            free = self.keys[slots] == EMPTY
            _, first = np.unique(slots, return_index=True)
            placed = np.zeros(len(keys), dtype=bool)
            placed[first] = True
            placed &= free
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + np.uint64(1)) & self.mask

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merger, NO_MERGE where the vocabulary has none."""
        keys = left.astype(np.uint64) * self.base + right.astype(np.uint64)
        slots = (keys * _MIX) >> self.shift
        there = self.keys[slots]
        out = np.where(there == keys, self.values[slots], NO_MERGE)
        open_ = np.flatnonzero((there != keys) & (there != EMPTY))
        while len(open_):
            slots[open_] = (slots[open_] + np.uint64(1)) & self.mask
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (there != EMPTY)]
        return out


class ByteBpe:
    """Encoder and decoder of one vocabulary. Ids travel as little-endian unsigned 32-bit bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pairs = PairRanks(ranks)
        self.split = regex.compile(pattern)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.padding = max(ranks.values()) + 1  # merges with nothing
        self.tokens = {r: t for t, r in ranks.items()}
        self.packed = {t: r.to_bytes(4, "little") for t, r in ranks.items()}
        self.chunks: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        cut = [CHUNK.findall(t) for t in texts]
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.chunks.clear()
        self._learn(set().union(*cut) - self.chunks.keys())
        known = self.chunks.__getitem__
        return [b"".join(map(known, chunks)) for chunks in cut]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))

    def _learn(self, chunks: set[str]) -> None:
        """Remember the packed ids of new chunks."""
        pieces = [(c,) if c.removeprefix(" ").isalpha() else self.split.findall(c) for c in chunks]
        merged: dict[str, bytes] = {}
        unknown: dict[bytes, str] = {}
        for p in set(chain.from_iterable(pieces)):
            if (token := p.encode()) in self.packed:
                merged[p] = self.packed[token]
            else:
                unknown[token] = p
        for token, ids in self._merge_all(unknown):
            merged[unknown[token]] = ids
        self.chunks.update(zip(chunks, [merged[p[0]] if len(p) == 1 else b"".join([merged[x] for x in p])
                                        for p in pieces]))

    def _merge_all(self, pieces: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each piece with its packed ids; pieces of like length share padded matrices."""
        buckets: dict[int, list[bytes]] = {}
        for p in pieces:
            buckets.setdefault(-len(p) // 4 * -4 if len(p) <= 32 else 1 << len(p).bit_length(), []).append(p)
        for width, alike in buckets.items():
            if width > LONG_PIECE:
                yield from ((p, self._merge_long(p)) for p in alike)
                continue
            step = max(1, MATRIX_CELLS // width)
            for i in range(0, len(alike), step):
                yield from self._merge_matrix(alike[i:i + step], width)

    def _merge_matrix(self, pieces: list[bytes], width: int) -> Iterator[tuple[bytes, bytes]]:
        """Merge pieces of up to ``width`` bytes: a row each, one merge per row and round."""
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ids = np.full((len(pieces), width), self.padding, dtype=np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        names = np.arange(len(pieces))
        ranks = self.pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), width - 1)
        while len(ids):
            rows, width = np.arange(len(ids)), ids.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(ids), dtype=np.int64)
            low = ranks[rows, at] if width > 1 else np.full(len(ids), NO_MERGE)
            done = low == NO_MERGE
            if done.any():
                flat, row = ids[done].astype("<u4").tobytes(), width * 4
                yield from ((pieces[n], flat[i * row:i * row + size * 4]) for i, (n, size)
                            in enumerate(zip(names[done].tolist(), sizes[done].tolist())))
                ids, names, sizes, ranks, at, low = (x[~done] for x in (ids, names, sizes, ranks, at, low))
                rows = np.arange(len(ids))
                if not len(ids):
                    return
            ids[rows, at] = low
            sizes -= 1
            keep = np.ones(ids.shape, dtype=bool)
            keep[rows, at + 1] = False
            ids = ids[keep].reshape(len(ids), width - 1)
            keep = np.ones(ranks.shape, dtype=bool)
            keep[rows, at] = False
            ranks = ranks[keep].reshape(len(ids), width - 2)
            for side in (at - 1, at):  # only the merged token's two pairs change
                r = rows[(side >= 0) & (side < width - 2)]
                ranks[r, side[r]] = self.pairs(ids[r, side[r]], ids[r, side[r] + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one long piece; every round merges all places of the lowest rank, left to right."""
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self.pairs(ids[:-1], ids[1:])
        while len(ranks) and (low := ranks.min()) != NO_MERGE:
            at = np.flatnonzero(ranks == low)
            start = np.r_[True, np.diff(at) > 1]  # of neighbouring places only every second can merge
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))) % 2 == 0]
            ids[at] = low
            ids, ranks = np.delete(ids, at + 1), np.delete(ranks, at)
            new = at - np.arange(len(at))
            near = np.unique(np.r_[new - 1, new])
            near = near[(near >= 0) & (near < len(ranks))]
            ranks[near] = self.pairs(ids[near], ids[near + 1])
        return ids.astype("<u4").tobytes()


_CODERS: dict[int, ByteBpe] = {}


def _coder(ranks: dict[bytes, int], pattern: str) -> ByteBpe:
    """The worker's coder for these ranks, built once per worker process."""
    key = hash((pattern, len(ranks), hash(frozenset(ranks.items()))))
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = ByteBpe(ranks, pattern)
    return _CODERS[key]


def encode(docs: DataFrame, ranks: dict[bytes, int], *, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """Encode every whole text: (id, ids), the ids packed as little-endian unsigned 32-bit integers.

    With ``decoded``, a column of that name holds the bytes that the ids turn back into.
    Special tokens are ordinary text. A null or empty text has no ids (an empty binary).
    Repeated rows and null row ids stay as they are; other columns are not carried along.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(ranks, pattern)
        for batch in batches:
            for rows in text_blocks(batch["text"]):
                part = batch.iloc[rows]
                out = pd.DataFrame({"id": part["id"], "ids": coder.encode(part["text"].tolist())})
                yield out.assign(decoded=out["ids"].map(coder.decode)) if decoded else out

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, ids binary" + ", decoded binary" * decoded
    return rows.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def text_blocks(texts: pd.Series, chars: int = 3_000_000) -> Iterator[slice]:
    """Cut a batch into runs of rows with about ``chars`` characters, so long texts do not pile up."""
    start, held = 0, 0
    for i, n in enumerate(texts.str.len()):
        if held and held + n > chars:
            yield slice(start, i)
            start, held = i, 0
        held += n
    if start < len(texts):
        yield slice(start, len(texts))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``: the bytes that each row's packed ``ids`` stand for (UTF-8 for a whole text)."""
    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(_coder(ranks, SPLIT_PATTERN).decode)

    return encoded.withColumn("decoded", decoded("ids"))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all documents: token count and digests of ids and of decoded bytes.

    ``vocabulary`` is a rank file; by default the multilingual one in ``$TOKENIZER_DIR``.
    """
    ranks = read_ranks(vocabulary) if vocabulary else default_ranks()
    both = encode(corpus_table(spark, folder, "documents"), ranks, decoded=True)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
