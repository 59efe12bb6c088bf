"""SentencePiece encoding of whole texts, with every piece's place in the source text.

A text is normalised by the model's compiled character map: at each place the longest
prefix that has a rule is replaced. The source offset of every normalised character is
kept, so each piece can be projected back onto the bytes that it came from. Pieces are
then merged within words, best score first and leftmost on a tie, and characters that the
vocabulary lacks become byte pieces.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces

#: Piece types of the model format: text pieces, the unknown piece, control pieces and bytes.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Words a worker remembers before it starts afresh, and the longest that it remembers.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 64
#: Cuts of a text into words: letters apart from other characters, spaces before a word, none.
WORDS = (rf"{SPACE}*\p{{L}}+|{SPACE}*[^{SPACE}\p{{L}}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")
#: Characters of text whose pieces are held at a time.
BLOCK_CHARS = 2_000_000

NO_PIECE = float("inf")

codecs.register_error("one-mark-per-byte", lambda e: ("�", e.start + 1))


@dataclass
class PieceModel:
    """What encoding needs of a model file."""
    pieces: list[tuple[str, float, int]] = field(default_factory=list)  #: text, score, type; the place is the id
    rules: dict[str, str] = field(default_factory=dict)  #: replaced prefix and its replacement
    dummy_prefix: bool = True  #: put a space before the text
    trim_spaces: bool = True  #: drop outer spaces, and all but one of a run
    unknown_surface: str = " ⁇ "


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield key >> 3, message[at:at + size]
        at += size


def read_character_map(compiled: bytes) -> dict[str, str]:
    """All rules of a compiled character map: a double-array trie, then NUL-ended replacements.

    A unit of the trie holds its byte, whether a rule ends there and where its children
    start; the unit of a rule's end holds the place of the replacement.
    """
    if not compiled:
        return {}
    size = struct.unpack_from("<I", compiled)[0]
    units = np.frombuffer(compiled, dtype="<u4", count=size // 4, offset=4)
    texts = compiled[4 + size:]

    def children(places: np.ndarray) -> np.ndarray:
        return places ^ ((units[places] >> 10) << ((units[places] & 512) >> 6))

    rules: dict[str, str] = {}
    bases, prefixes = children(np.zeros(1, dtype=np.uint32)), [b""]
    labels = np.arange(1, 256, dtype=np.uint32)
    while len(bases):  # one byte deeper each time
        places = bases[:, None] ^ labels
        inside = places < len(units)
        row, label = np.nonzero(inside & (units[np.where(inside, places, 0)] & 0x800000FF == labels))
        places = places[row, label]
        prefixes = [prefixes[r] + bytes([b]) for r, b in zip(row.tolist(), labels[label].tolist())]
        bases = children(places)
        for i in np.flatnonzero(units[places] & 256).tolist():
            start = int(units[bases[i]]) & 0x7FFFFFFF
            rules[prefixes[i].decode()] = texts[start:texts.index(b"\0", start)].decode()
    return rules


def read_model(path: str) -> PieceModel:
    """Read a SentencePiece BPE model with byte pieces; other kinds raise ValueError."""
    with open(path, "rb") as file:
        return parse_model(file.read())


def parse_model(serialized: bytes) -> PieceModel:
    """The model in a serialised model file (see `read_model`)."""
    model, kind = PieceModel(), 1
    for number, value in _fields(serialized):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trained = dict(_fields(value))
            kind = trained.get(3, 1)
            model.unknown_surface = trained[44].decode() if 44 in trained else model.unknown_surface
        elif number == 3:
            spec = dict(_fields(value))
            model.rules = read_character_map(spec.get(2, b""))
            model.dummy_prefix, model.trim_spaces = bool(spec.get(3, 1)), bool(spec.get(4, 1))
    types = {t for _, _, t in model.pieces}
    if kind != 2 or BYTE not in types or types - {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError("only BPE models with byte pieces and without user-defined pieces can be read")
    return model


class PieceCoder:
    """Encoder and decoder of one model."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.costs = {p: -score for p, score, kind in model.pieces if kind == NORMAL}
        #: Id and number of characters of each piece, as two packed integers.
        self.packed = {p: struct.pack("<2i", i, len(p)) for i, (p, _, kind) in enumerate(model.pieces) if kind == NORMAL}
        self.byte_ids = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(model.pieces) if kind == BYTE}
        #: The finest cut into words that no piece crosses; each word can then be merged alone.
        self.words = next(w for w in map(regex.compile, WORDS) if all(map(w.fullmatch, self.costs)))
        self.seen: dict[str, bytes] = {}
        self.longest = max(map(len, model.rules), default=0)
        starts = "".join(sorted({re.escape(k[0]) for k in model.rules}))
        self.mapped = re.compile(f"[{starts}]") if starts else None
        self.surfaces = [{NORMAL: p.replace(SPACE, " ").encode(), BYTE: bytes([int(p[3:5], 16)]) if kind == BYTE else b"",
                          UNKNOWN: model.unknown_surface.encode(), CONTROL: b""}[kind]
                         for p, _, kind in model.pieces]

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as pieces see it, and each character's byte offset in the source.

        One offset more than characters: the last is where the source ends.
        """
        widths = _utf8_widths(text)
        source = np.concatenate([[0], np.cumsum(widths)])
        parts, starts, lengths = [], [], []  # replaced stretches; a replacement's characters share one offset
        at = 0
        if self.mapped:
            while found := self.mapped.search(text, at):
                here = found.start()
                rule = next((text[here:here + n] for n in range(self.longest, 0, -1)
                             if text[here:here + n] in self.model.rules), None)
                stop = here if rule else here + 1
                parts.append(text[at:stop])
                starts.append(np.arange(at, stop))
                at = stop
                if rule:
                    parts.append(self.model.rules[rule])
                    starts.append(np.full(len(parts[-1]), here))
                    at = here + len(rule)
        parts.append(text[at:])
        starts.append(np.arange(at, len(text)))
        out, origin = "".join(parts), source[np.concatenate(starts)]
        end = int(source[-1])
        if self.model.trim_spaces:
            chars = np.frombuffer(out.encode("utf-32-le"), dtype="<u4")
            space = chars == 32
            keep = ~(space & np.concatenate([[True], space[:-1]])) if len(out) else np.zeros(0, dtype=bool)
            solid = np.flatnonzero(~(space | (chars == ord(SPACE))))  # the mark at the end goes like a space
            stop = solid[-1] + 1 if len(solid) else 0
            if keep[stop:].any():
                end = int(origin[stop + keep[stop:].argmax()])
                keep[stop:] = False
            first = int(origin[keep][0]) if keep.any() else 0
            out, origin = chars[keep].tobytes().decode("utf-32-le"), origin[keep]
        else:
            first = 0
        if out and self.model.dummy_prefix:
            out, origin = " " + out, np.concatenate([[first], origin])
        return out.replace(" ", SPACE), np.append(origin, end)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the text's pieces, and the source bytes [start, end) of each.

        Of a character spelled in bytes the last byte piece covers it; the others are empty.
        """
        normal, origin = self.normalise(text)
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        seen = self.seen.get
        merged = b"".join([seen(w) or self._merge(w) for w in self.words.findall(normal)])
        ids, sizes = np.frombuffer(merged, dtype="<i4").reshape(-1, 2).T
        ends = np.cumsum(sizes, dtype=np.int64)
        return ids, origin[ends - sizes], origin[ends]

    def _merge(self, word: str) -> bytes:
        """A word's pieces: the id of each and the number of characters that it covers, packed."""
        parts = self._merge_short(word) if len(word) <= REMEMBERED_LENGTH else self._merge_long(word)
        out = b"".join([self.packed.get(p) or self._spelled(p) for p in parts])
        if len(word) <= REMEMBERED_LENGTH:
            self.seen[word] = out
        return out

    def _merge_short(self, word: str) -> list[str]:
        """Merge the best pair, the leftmost of equals, until none is a piece."""
        parts, cost = list(word), self.costs.get
        costs = [cost(a + b, NO_PIECE) for a, b in zip(word, word[1:])]
        while costs and (best := min(costs)) != NO_PIECE:
            i = costs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i < len(costs):
                costs[i] = cost(parts[i] + parts[i + 1], NO_PIECE)
            if i:
                costs[i - 1] = cost(parts[i - 1] + parts[i], NO_PIECE)
        return parts

    def _merge_long(self, word: str) -> list[str]:
        """The same with a queue of pairs, so that the time does not grow with the square of the length."""
        parts: list[str | None] = list(word)
        left, right = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (both := parts[a] + parts[b]) in self.costs:
                heapq.heappush(waiting, (self.costs[both], a, both))

        for i in range(len(word) - 1):
            offer(i, i + 1)
        while waiting:
            _, a, both = heapq.heappop(waiting)
            b = right[a]
            if parts[a] is None or b >= len(parts) or len(parts[a]) + len(parts[b]) != len(both):
                continue  # one of the two has merged with another since
            parts[a], parts[b], right[a] = both, None, right[b]
            if right[a] < len(parts):
                left[right[a]] = a
            offer(left[a], a)
            offer(a, right[a])
        return [p for p in parts if p is not None]

    def _spelled(self, char: str) -> bytes:
        """A character that is no piece, as byte pieces; the last one covers it."""
        *first, last = [self.byte_ids[b] for b in char.encode()]
        return b"".join([struct.pack("<2i", i, 0) for i in first]) + struct.pack("<2i", last, 1)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding put before it.

        Bytes that form no character become one replacement mark each.
        """
        joined = b"".join([self.surfaces[i] for i in ids])
        if self.model.dummy_prefix or self.model.trim_spaces:
            first = next((i for i in ids if self.model.pieces[i][2] != CONTROL), None)
            if first is not None and self.model.pieces[first][0].startswith(SPACE):
                joined = joined.lstrip(b" ") if self.model.trim_spaces else joined[1:]
        return joined.decode("utf-8", "one-mark-per-byte")


def _utf8_widths(text: str) -> np.ndarray:
    """Bytes that each character takes in UTF-8."""
    if text.isascii():
        return np.ones(len(text), dtype=np.int64)
    chars = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    return 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)


_CODERS: dict[bytes, PieceCoder] = {}


def _coder(serialized: bytes) -> PieceCoder:
    """The worker's coder of this model, built once per worker process."""
    if serialized not in _CODERS:
        _CODERS.clear()
        _CODERS[serialized] = PieceCoder(parse_model(serialized))
    return _CODERS[serialized]


def encode(docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """Encode every whole text: (id, ids, starts, ends), three arrays with an entry per piece.

    ``starts`` and ``ends`` give the bytes of the source text that a piece came from. With
    ``decoded``, a column of that name holds the text that the ids turn back into. A null or
    empty text has empty arrays. Repeated rows and null row ids stay as they are; other
    columns are not carried along.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # the size of one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            start = held = 0
            coded: list[tuple] = []
            for i, text in enumerate(texts):
                coded.append(coder.encode(text))
                held += len(text)
                if held >= BLOCK_CHARS or i == len(texts) - 1:
                    yield _rows(ids.slice(start, len(coded)), coded, coder if decoded else None)
                    start, held, coded = i + 1, 0, []

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>, starts array<int>, ends array<int>"
              + ", decoded string" * decoded)
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _rows(ids: pa.Array, coded: list[tuple], coder: PieceCoder | None) -> pa.RecordBatch:
    """One row per text, the arrays of all texts laid end to end."""
    offsets = pa.array(np.cumsum([0] + [len(c[0]) for c in coded]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([c[k] for c in coded]).astype(np.int32)))
             for k in range(3)]
    names = ["id", "ids", "starts", "ends"]
    if coder:
        lists.append(pa.array([coder.decode(c[0].tolist()) for c in coded], pa.string()))
        names.append("decoded")
    return pa.RecordBatch.from_arrays([ids, *lists], names=names)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``: the text that each row's ``ids`` stand for (null ids: an empty text)."""
    with open(model_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def text(ids):
        coder = _coder(shared.value)
        return ids.map(lambda row: "" if row is None else coder.decode(row.tolist()))

    return encoded.withColumn("decoded", text("ids"))


def piece_digests(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode all documents: piece count, digests of ids and decoded text, bytes reached.

    ``model_path`` is a model file; by default the one in ``$TOKENIZER_DIR``. ``source_end``
    is where the last piece ends in the source: the text's size in bytes, unless spaces at
    its end were trimmed.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    coded = encode(corpus_table(spark, folder, "documents"), path, decoded=True)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("source_end"))
