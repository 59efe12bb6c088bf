"""Language of whole texts, and of the stretches of a text that mixes languages.

A word's script leaves only the languages written in it; among those, the byte n-grams of the
word score each language. Viterbi's algorithm then labels the words of a text so that the sum
of their scores is highest, where every change of language costs a penalty. Single foreign or
ambiguous words so follow their surroundings, and real changes start a new span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import text_blocks
from .common import bounded_sample, corpus_table, fold

#: First code points of script ranges that hold letters, and the scripts.
SCRIPTS = ((0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
           (0x0A80, "gujarati"), (0x0B00, "other"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
           (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
           (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"),
           (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
           (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"),
           (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
           (0xFB00, "latin"), (0xFB07, "other"), (0x20000, "han"))
_STARTS = np.array([s for s, _ in SCRIPTS])
_NAMES = sorted({n for _, n in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(n) for _, n in SCRIPTS])

#: Signs such as ½ and ² that Python's word pattern takes for letters.
NUMBER_SIGNS = "".join(c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isalpha())
WORD = re.compile(rf"[^\W\d_{NUMBER_SIGNS}]+")
#: The same and number signs, found much faster.
_RUN = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Labelled documents per language to learn from; more are sampled down to about this number.
TRAINING_ROWS = 4_000
#: A language is written in a script if at least this share of its words are.
SCRIPT_SHARE = 0.01
#: Log-likelihood that a change of language must gain.
SWITCH_PENALTY = 12.0
#: Longer texts are labelled in stretches. The penalty is worth a few words, so what lies
#: beyond the overlap cannot change a label.
STRETCH, OVERLAP = 2_000, 200
REMEMBERED_WORDS = 300_000

#: n-grams of 3 and 4 bytes, with a mark at both word ends, fall into one half of the buckets each.
BUCKETS = 1 << 16
_MARK = 10


def words_of(text: str) -> list[str]:
    """All matches of ``WORD``. Only the few runs that hold a number sign are searched for it."""
    runs = _RUN.findall(text)
    if not runs or "".join(runs).isalpha():
        return runs
    return [word for run in runs for word in ((run,) if run.isalpha() else WORD.findall(run))]


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buckets, valid, first): the two n-grams that start at each byte of the marked words,
    whether they stay in their word, and the place where each word begins."""
    raw = [w.encode() for w in words]
    text = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n\n\n", dtype=np.uint8).astype(np.uint32)
    a, b, c, d = text[:-3], text[1:-2], text[2:-1], text[3:]
    three = (a << 16) | (b << 8) | c
    codes = np.column_stack([three * np.uint32(2654435761) >> 17, BUCKETS // 2 + (
        (three ^ (d * np.uint32(0x01000193))) * np.uint32(2246822519) >> 17)])
    inside = b != _MARK
    first = np.cumsum([0, *[len(w) + 1 for w in raw[:-1]]])
    end = first[-1] + len(raw[-1]) + 1
    return codes[:end], np.column_stack([inside, inside & (c != _MARK)])[:end], first


def _scripts(words: list[str]) -> np.ndarray:
    letters = np.fromiter((ord(w[0]) for w in words), dtype=np.int64, count=len(words))
    return _SCRIPT[np.searchsorted(_STARTS, letters, side="right") - 1]


class _WordIds(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


@dataclass
class LanguageModel:
    """``grams``: log-probability of each bucket by language; ``written``: scripts by language."""

    languages: list[str]
    grams: np.ndarray
    written: np.ndarray
    _ids: _WordIds = field(default_factory=_WordIds, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of each word in each language; other scripts' languages are ruled out."""
        codes, valid, first = _grams(words)
        sums = np.zeros((len(codes), len(self.languages)), dtype=np.float32)
        for n in (0, 1):
            sums += self.grams[codes[:, n]] * valid[:, n, None]
        scores = np.add.reduceat(sums, first, axis=0)
        fits = self.written[_scripts(words)]
        fits |= ~fits.any(axis=1, keepdims=True)
        return np.where(fits, scores, scores.min(axis=1, keepdims=True) - 2 * SWITCH_PENALTY)

    def label(self, texts: pd.Series) -> Iterator[tuple[str, float, list[dict]]]:
        """(language, share, spans) of each text."""
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids, self._scores = _WordIds(), None
        places, lengths = [], []
        for rows in text_blocks(texts):
            for text in texts.iloc[rows]:
                words = words_of(text.lower())
                places.append(np.fromiter(map(self._ids.__getitem__, words), dtype=np.int32, count=len(words)))
                lengths.append(np.fromiter(map(len, words), dtype=np.int32, count=len(words)))
            self._extend()
        for path, letters in zip(self._paths(places), lengths):
            yield self._summary(path, letters)

    def _extend(self) -> None:
        known = 0 if self._scores is None else len(self._scores)
        new = list(self._ids)[known:]
        parts = [] if self._scores is None else [self._scores]
        parts += [self.word_scores(new[i:i + 50_000]) for i in range(0, len(new), 50_000)]
        if parts:
            self._scores = np.concatenate(parts)

    def _paths(self, places: list[np.ndarray]) -> list[np.ndarray]:
        """Language number of every word. Long texts are cut into overlapping stretches."""
        stretches, owners = [], []
        for i, words in enumerate(places):
            for start in range(0, max(1, len(words) - OVERLAP), STRETCH - OVERLAP):
                stretches.append(words[start:start + STRETCH])
                owners.append(i)
        labels = self._viterbi(stretches)
        out: list[np.ndarray] = [np.empty(0, dtype=np.int8)] * len(places)
        for i, path in zip(owners, labels):
            # half of the overlap comes from either stretch
            out[i] = np.concatenate([out[i][:len(out[i]) - OVERLAP // 2], path[OVERLAP // 2:]]) if len(out[i]) else path
        return out

    def _viterbi(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """Best labels of all stretches at once, word by word from the first to the last."""
        sizes = np.array([len(s) for s in stretches])
        order = np.argsort(-sizes, kind="stable")
        flat = np.concatenate([stretches[i] for i in order]) if len(order) else np.empty(0, dtype=np.int32)
        ends = np.cumsum(sizes[order])
        starts = ends - sizes[order]
        active = [int(n) for n in np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")]
        best = np.zeros((len(order), len(self.languages)), dtype=np.float32)
        came = []  # per step: the label before, for each label now
        own = np.arange(len(self.languages), dtype=np.int8)
        for t, n in enumerate(active):
            before = best[:n]
            top = before.argmax(axis=1)
            switched = before[np.arange(n), top][:, None] - SWITCH_PENALTY
            came.append(np.where(before >= switched, own, top[:, None].astype(np.int8)))
            best[:n] = np.maximum(before, switched) + self._scores[flat[starts[:n] + t]]
        labels = np.empty(len(flat), dtype=np.int8)
        now = best.argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            labels[starts[:n] + t] = now[:n]
            now[:n] = came[t][np.arange(n), now[:n]]
        out: list[np.ndarray] = [labels[:0]] * len(order)
        for i, a, b in zip(order, starts, ends):
            out[i] = labels[a:b]
        return out

    def _summary(self, path: np.ndarray, letters: np.ndarray) -> tuple[str, float, list[dict]]:
        if not len(path):
            return UNKNOWN, 0.0, []
        shares = np.bincount(path, weights=letters, minlength=len(self.languages)) / letters.sum()
        cuts = np.flatnonzero(np.diff(path, prepend=-1))
        spans = [{"lang": self.languages[path[a]], "words": int(b - a)} for a, b in zip(cuts, [*cuts[1:], len(path)])]
        main = path[0] if path[0] == path[-1] else shares.argmax()
        return self.languages[main], float(shares[main]), spans


def train_language_model(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         rows_per_language: int = TRAINING_ROWS) -> LanguageModel:
    """Learn n-gram frequencies and scripts from about ``rows_per_language`` texts of each language.

    Rows without a text or a language are left out.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .filter("text IS NOT NULL AND lang IS NOT NULL")
    sample = bounded_sample(known, "id", "lang", rows_per_language).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                seen = grams.setdefault(lang, np.zeros(BUCKETS + len(_NAMES)))
                for rows in text_blocks(texts):
                    words = [w for t in texts.iloc[rows] for w in words_of(t.lower())]
                    for i in range(0, len(words), 100_000):
                        part = words[i:i + 100_000]
                        codes, valid, _ = _grams(part)
                        seen[:BUCKETS] += np.bincount(codes[valid], minlength=BUCKETS)
                        seen[BUCKETS:] += np.bincount(_scripts(part), minlength=len(_NAMES))
        if grams:
            yield pd.DataFrame({"lang": list(grams), "counts": [g.tobytes() for g in grams.values()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c) for c in parts["counts"]], axis=0)
        return pd.DataFrame({"lang": parts["lang"].iloc[:1], "counts": [total.tobytes()]})

    # the sample is bounded, so a fixed number of partial counts meets in each language's sum
    rows = sample.repartition(12).mapInPandas(count, "lang string, counts binary") \
        .groupBy("lang").applyInPandas(add, "lang string, counts binary").orderBy("lang").collect()
    counts = np.array([np.frombuffer(r["counts"]) for r in rows]).reshape(-1, BUCKETS + len(_NAMES))
    grams, scripts = counts[:, :BUCKETS] + 0.3, counts[:, BUCKETS:]
    written = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True))
    return LanguageModel([r["lang"] for r in rows],
                         np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32), written.T)


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, spans) of every whole text.

    ``spans`` lists (lang, words) in reading order. A text that begins and ends in one language
    is in that language, and what it encloses is a quotation; of any other text ``lang_pred`` is
    the language with most letters (of equals the first by name). ``score`` is the share of the
    letters in that language. A text that
    is null or has no letter is ``und`` with score 0, and so is every text if the model knows
    no language. Repeated rows stay; other columns are not read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(model.label(batch["text"])) if model.languages else [(UNKNOWN, 0.0, [])] * len(batch)
            yield pd.DataFrame({"id": batch["id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found], "spans": [f[2] for f in found]})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, " \
             "spans array<struct<lang: string, words: int>>"
    return rows.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the four folds that are not held out."""
    docs = corpus_table(spark, folder, "documents")
    model = train_language_model(docs.filter(fold("doc_id", 5) != 0))
    return identify_languages(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "spans")
