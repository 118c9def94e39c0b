"""Naming the language of a text from words it shares with labelled texts.

Each word scores every language by the logarithm of its frequency there. A
word that no language knows is cut into the longest character n-grams that
some language does know, falling back to shorter ones down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from cadence.llm.common import read_table, slices

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
# Weight of an unseen word or n-gram, in occurrences.
SMOOTHING = 0.5


def words(text: str) -> list[str]:
    """Lower-cased runs of letters; none if the text has no letter."""
    found = WORD.findall(text.lower())
    return found if any(map(str.isalpha, found)) or any(c.isalpha() for w in found for c in w) else []


def gram_hashes(found: list[str], longest: int) -> list[np.ndarray]:
    """Hashes of the n-grams of ``found``, padded as ``^word$`` and joined: one array per n from 1 to ``longest``.

    Each array has one number for every character that an n-gram begins at,
    0 where it would go beyond its word.
    """
    text = np.frombuffer("".join(f"^{w}$" for w in found).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(w) + 2 for w in found])
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(text))
    out, grams = [], np.zeros(len(text), np.uint64)
    for n in range(1, longest + 1):
        following = np.zeros(len(text), np.uint64)
        following[: max(0, len(text) - n + 1)] = text[n - 1 :]
        grams = (grams + following + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
        out.append(np.where(left >= n, grams, 0))
    return out


@dataclass
class Frequencies:
    """Log frequencies by language, one row per key; keys are 64-bit hashes in ascending order."""

    keys: np.ndarray
    scores: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, languages: np.ndarray, counts: np.ndarray, size: int) -> Frequencies:
        """From one row per key and language (its number below ``size``)."""
        known, row = np.unique(keys, return_inverse=True)
        table = np.zeros((len(known), size))
        np.add.at(table, (row, languages), counts)
        return cls(known, np.log((table + SMOOTHING) / (table.sum(axis=0) + SMOOTHING * max(1, len(known)))).astype(np.float32))

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 for unknown ones."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


@dataclass
class LanguageModel:
    """Log frequencies of words and of character n-grams, the latter by length."""

    languages: list[str]
    words: Frequencies
    grams: list[Frequencies]
    seen: dict[str, int] = field(default_factory=dict)
    # One row of scores per word in ``seen``; it grows by doubling.
    scores: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))
    # Words whose scores are remembered between texts.
    remembered: int = 200_000

    def back_off(self, found: list[str]) -> np.ndarray:
        """Scores of unseen words: from each place take the longest n-gram that is known, then go on behind it."""
        hashes = gram_hashes(found, len(self.grams))
        step = np.ones(len(hashes[0]), np.int64)
        value = np.zeros((len(step), len(self.languages)), np.float32)
        for n, (known, keys) in enumerate(zip(self.grams, hashes, strict=True), 1):
            at = known.rows(keys)
            hit = (at >= 0) & (keys != 0)
            step[hit], value[hit] = n, known.scores[at[hit]]
        ends = np.cumsum([len(w) + 2 for w in found])
        total, place, live = np.zeros((len(found), len(self.languages)), np.float32), np.append(0, ends[:-1]), np.arange(len(found))
        while len(live):
            total[live] += value[place[live]]
            place[live] += step[place[live]]
            live = live[place[live] < ends[live]]
        return total

    def _learn(self, new: list[str]) -> None:
        """Remember the scores of words not in ``seen``."""
        at = self.words.rows(_word_hashes(new))
        score = np.empty((len(new), len(self.languages)), np.float32)
        score[at >= 0] = self.words.scores[at[at >= 0]]
        if len(unknown := np.flatnonzero(at < 0)):
            score[unknown] = self.back_off([new[i] for i in unknown])
        first = len(self.seen)
        if first + len(new) > len(self.scores):
            grown = np.zeros((2 * (first + len(new)), len(self.languages)), np.float32)
            grown[: len(self.scores)] = self.scores.reshape(-1, len(self.languages))
            self.scores = grown
        self.scores[first : first + len(new)] = score
        self.seen.update(zip(new, range(first, first + len(new))))

    def predict(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability; ``und`` and 0 without any letter or language."""
        counted = [Counter(words(text or "")) if self.languages else Counter() for text in texts]
        if len(self.seen) > self.remembered:
            self.seen.clear()
        if new := list(set().union(*counted) - self.seen.keys()):
            self._learn(new)
        out = []
        for counts in counted:
            if not counts:
                out.append((UNKNOWN, 0.0))
                continue
            at = np.fromiter(map(self.seen.__getitem__, counts), np.int64, len(counts))
            total = np.fromiter(counts.values(), np.float64, len(counts)) @ self.scores[at].astype(np.float64)
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            out.append((self.languages[best], float(odds[best] / odds.sum())))
        return out


def _word_hashes(found: Iterable[str]) -> np.ndarray:
    return np.array([*map(xxh64_intdigest, found)], np.uint64)


def count_features(counts: Counter, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size (0 for whole words, else n), hash and occurrences of all words in ``counts`` and their n-grams."""
    found, n = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
    parts = [(np.zeros(len(found), np.int64), _word_hashes(found), n)]
    lengths = np.array([len(w) + 2 for w in found], np.int64)
    for size, keys in enumerate(gram_hashes(found, longest), 1):
        keys, row = np.unique(keys, return_inverse=True)
        total = np.bincount(row, np.repeat(n, lengths), len(keys)).astype(np.int64)
        parts.append((np.full(np.count_nonzero(keys), size), keys[keys != 0], total[keys != 0]))
    return tuple(np.concatenate(c) for c in zip(*parts))


def build_model(features: Iterable[tuple[str, np.ndarray, np.ndarray, np.ndarray]], longest: int) -> LanguageModel:
    """A model from each language's size, hash and occurrences of words and n-grams, as :func:`count_features` gives them."""
    features = list(features)
    languages = sorted({f[0] for f in features})
    column = np.concatenate([np.full(len(f[1]), languages.index(f[0])) for f in features] or [np.zeros(0, np.int64)])
    size, keys, n = (np.concatenate([f[i] for f in features] or [np.zeros(0, t)]) for i, t in ((1, np.int64), (2, np.uint64), (3, np.int64)))
    tables = [Frequencies.build(keys[size == s], column[size == s], n[size == s], len(languages)) for s in range(longest + 1)]
    return LanguageModel(languages, tables[0], tables[1:])


def learn_languages(labelled: DataFrame, texts_per_language: int = 2000, longest: int = 5) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), whose rows need all three.

    The model is fitted on a sample of about ``texts_per_language`` whole texts
    of each language, picked by a hash of their ids. It keeps all of their
    words and n-grams, as hashes with one number per language, so the sample
    bounds what reaches the driver.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(F.xxhash64("doc_id").alias("pick"), "text", "lang")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return build_model([], longest)
    shares = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, texts_per_language / n))])
    sample = rows.where((F.shiftrightunsigned("pick", 11) / F.lit(float(2**53))) < shares[F.col("lang")])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found[lang].update(words(text))
            for lang, counter in found.items():
                size, keys, n = count_features(counter, longest)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(size), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "size", "key", "n"])

    counts = sample.select("text", "lang").mapInArrow(count, "lang string, size bigint, key bigint, n bigint").groupBy("lang", "size", "key").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    lang = table["lang"].combine_chunks().dictionary_encode()
    size, keys, n = (table[c].to_numpy() for c in ("size", "key", "n"))
    mine = [lang.indices.to_numpy() == i for i in range(len(lang.dictionary))]
    return build_model([(name, size[m], keys[m].view(np.uint64), n[m]) for name, m in zip(lang.dictionary.to_pylist(), mine, strict=True)], longest)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to ``docs``, from the whole of each text alone.

    Existing columns of these names are replaced. A text that is null or has
    no letter gets ``und`` and 0.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = shared.value.predict(batch.column(at).to_pylist())
            lang, score = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, lang, score], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double"))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models are tested on, never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    texts = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    return predict_languages(texts, model).drop("text")


def keep_languages(docs: DataFrame, languages: Sequence[str], sure: float = 0.9) -> DataFrame:
    """Drop documents in other languages than ``languages``, and those without a letter.

    The language is predicted from the text, by a model learned from the
    labelled ones among ``docs`` (doc_id, text, lang). A document goes if the
    model gives another language a probability of ``sure`` or more; in doubt it
    stays. Where no language could be learned, all texts with a letter stay.
    All columns stay as they are.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    rest = [c for c in docs.columns if c != "text"]
    judged = predict_languages(docs.select(F.struct(*rest).alias("row"), "text"), model)
    wanted = F.when(F.col("lang_pred") == UNKNOWN, F.col("text").rlike(r"\p{L}")).otherwise(F.col("lang_pred").isin(*languages) | (F.col("score") < sure))
    return judged.where(wanted).select("row.*", "text").select(*docs.columns)


def keep_english(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: keep English documents for an English training corpus."""
    return keep_languages(docs, ["en"])
