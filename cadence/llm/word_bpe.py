"""Word-level BPE by backtracking: exact merges in time linear in a word's length.

Instead of merging symbols pair by pair, the encoder takes the longest token
that matches at each place, found by an Aho-Corasick automaton. A token may
follow another only if merging would have left the two side by side, which the
merge table tells from the pair alone. If none may, the encoder steps back and
tries a shorter token. Decoding copies token strings out of one buffer by
their offsets.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import read_table, slices
from cadence.llm.tokens import SPACE, byte_symbols, load_tokenizer, tokenizer_file

# Stands for the end-of-word suffix; no byte-level symbol is a line feed.
END = "\n"
_ODD_SPACE = re.compile("[\x1c-\x1f]")
_SPACES = re.compile(f"[{SPACE}]+")


class WordEncoder:
    """Encodes texts with the vocabulary, merges and word pattern of a tokenizers JSON file."""

    def __init__(self, path: str, entries: int = 400_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        mark = lambda t: t[: -len(suffix)] + END if t.endswith(suffix) else t
        # Tokens are numbered by age: first the symbols, then what each merge makes.
        merges = [tuple(map(mark, m)) for m in model["merges"]]
        made = dict.fromkeys(a + b for a, b in merges)
        symbols = [t for t in map(mark, model["vocab"]) if t not in made and len(t.rstrip(END)) == 1]
        names = [*symbols, *made]
        self.age = {t: i for i, t in enumerate(names)}
        self.symbols = len(symbols)
        self.merged: dict[tuple[int, int], int] = {}
        self.halves = [(i, i) for i in range(len(names))]
        for a, b in merges:
            pair, whole = (self.age[a], self.age[b]), self.age[a + b]
            self.merged.setdefault(pair, whole)
            if self.halves[whole] == (whole, whole):
                self.halves[whole] = pair
        self.names, self.fits = names, {}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.age.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        ids = {mark(t): i for t, i in model["vocab"].items()}
        self.ids = np.array([ids[t] for t in names], "<u4")
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.bytes = byte_symbols()
        # The buffer and offsets that decoding copies from; tokens are separated by spaces.
        strings = {**{i: t for t, i in model["vocab"].items()}, **{t["id"]: t["content"] for t in spec["added_tokens"]}}
        parts = [(strings.get(i, "") + " ").encode() for i in range(max(strings) + 1)]
        self.lengths = np.array([len(p) for p in parts], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.buffer = np.frombuffer(b"".join(parts), np.uint8)
        self.entries, self.recent, self.older = entries, {}, {}
        self.library = load_tokenizer(path)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        Undo the merges that made them, latest first. Whenever the symbols at
        the border could have merged before the merge just undone, they would have.
        """
        key = (left, right)
        if key in self.fits:
            return self.fits[key]
        limit, answer = len(self.names), None
        while answer is None:
            if self.merged.get((left, right), limit) < limit:
                answer = False
            elif max(left, right) < self.symbols:
                answer = True
            elif left > right:
                limit, left = left, self.halves[left][1]
            else:  # of equal merges the left one comes first, so the border's would have come before this one
                limit, right = right + 1, self.halves[right][0]
        if len(self.fits) > 1_000_000:
            self.fits.clear()
        self.fits[key] = answer
        return answer

    def shorter(self, token: int) -> int | None:
        """The longest other token that this one starts with."""
        name = self.names[token]
        return next((self.age[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.age), None)

    def encode_word(self, word: str) -> list[int]:
        """Tokens, by age, of one word in byte symbols."""
        text = word + END
        dead = {len(word)}  # places that no encoding can go on from; the suffix is no token of its own
        longest = lambda at: next(self.automaton.iter_long(text, at))[1]
        tokens, at, token = [], 0, longest(0)
        while True:
            end = at + len(self.names[token])
            if end not in dead and (not tokens or self.compatible(tokens[-1], token)):
                tokens.append(token)
                at = end
                if at == len(text):
                    return tokens
                token = longest(at)
                continue
            token = self.shorter(token)
            while token is None:
                dead.add(at)
                last = tokens.pop()
                at -= len(self.names[last])
                token = self.shorter(last)

    def _encode_run(self, run: str) -> bytes:
        """Ids of a run of text without white space."""
        out = []
        for part in self.special_pattern.split(run):
            if part in self.special:
                out.append(self.special[part])
                continue
            if not part.isascii() and any(unicodedata.category(c) == "Cn" for c in part):
                # Characters newer than Python's tables: only the library knows their case and class.
                out.append(np.array(self.library.encode(part, add_special_tokens=False).ids, "<u4").tobytes())
                continue
            plain = unicodedata.normalize("NFC", part)
            plain = plain.lower() if plain.isascii() else "".join(map(str.lower, plain))
            for word in self.word.findall(plain):
                symbols = "".join(map(self.bytes.__getitem__, word.encode()))
                out.append(self.ids[self.encode_word(symbols)].tobytes())
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        runs = _SPACES.split(text) if _ODD_SPACE.search(text) else text.split()
        new = set(runs).difference(self.recent)
        if len(self.recent) + len(new) > self.entries:
            # The words of one text are held together, even if they alone exceed the bound.
            self.older, self.recent, new = self.recent, {}, set(runs)
        for run in new:
            ids = self.older.get(run)
            self.recent[run] = self._encode_run(run) if ids is None else ids
        return b"".join(map(self.recent.__getitem__, runs))

    def decode(self, ids: bytes) -> bytes:
        """The token strings of ``ids``, separated by spaces, in UTF-8."""
        ids = np.frombuffer(ids, "<u4")
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return b""
        return self.buffer[np.repeat(self.offsets[ids] - ends + lengths, lengths) + np.arange(ends[-1])][:-1].tobytes()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker, kept between tasks."""
    return WordEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit) and decoded (UTF-8) of each row; a null text is empty."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in slices(batches):
            ids = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again: token counts and digests of the ids and the decoded text."""
    found = encode_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
