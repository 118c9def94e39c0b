"""Byte-level BPE ids of whole texts from the tokenizers library, fast on repeated words.

A byte-level pattern never joins characters across a single white-space
character that stands between two others, so a text can be cut before each of
those and every piece encoded alone. Pieces repeat a great deal: the library
encodes each new one once and a dictionary answers for the rest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from string import punctuation

from tokenizers import Tokenizer

# White space as Unicode and the tokenizers' patterns define it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}][^{SPACE}])")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, other bytes for the
    characters from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a JSON file, without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(text: str) -> list[str]:
    """Cut ``text`` before every white-space character that has other characters on both sides."""
    if "\0" not in text:
        words, cut = text.split(), text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        # Equal counts and lengths: each white-space character is a lone space or line feed.
        if len(words) == len(cut) and sum(map(len, words)) + len(cut) - 1 == len(text):
            return cut
    return _BOUNDARY.split(text)


# Texts encoded together: more share more pieces.
ENCODE_ROWS = 256


class PieceEncoder:
    """Encodes texts piece by piece, remembering up to ``2 * entries`` recent pieces, of about 200 bytes each."""

    def __init__(self, path: str, entries: int = 500_000):
        self.tokenizer, self.entries = load_tokenizer(path), entries
        self.model, self.symbols = self.tokenizer.model, dict(enumerate(byte_symbols()))
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _parts(self, piece: str) -> tuple[str, ...]:
        """Cut off a leading line feed and punctuation after the last letter, which no token joins to a word."""
        if self.special.search(piece):
            return (piece,)
        word = piece.rstrip(punctuation)
        ends = (piece[len(word) :],) if word and len(word) < len(piece) and word[-1].isalpha() else ()
        word = word if ends else piece
        return ("\n", word[1:], *ends) if word[0] == "\n" and not word[1:2].isspace() and len(word) > 1 else (word, *ends)

    def _encode_new(self, new: Iterable[str]) -> None:
        """Have the library encode pieces; a lone word needs only its merges, without the pattern that finds words."""
        others, merge, packed = [], self.model.tokenize, self.packed
        for piece in new:
            if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
                symbols = "Ġ" + piece[1:] if piece[0] == " " and piece.isascii() else piece.encode().decode("latin-1").translate(self.symbols)
                self.recent[piece] = b"".join([packed[t.id] for t in merge(symbols)])
            else:
                others.append(piece)
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.recent[piece] = b"".join([packed[i] for i in found.ids])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [pieces(t) for t in texts]
        wanted = set().union(*cut)
        if len(self.recent) + len(wanted) > self.entries:
            self.older, self.recent = self.recent, {}
        # A small dictionary of these texts' pieces stays in the processor's cache.
        known = dict(zip(wanted, map(self.recent.get, wanted)))
        known.pop("", None)
        lone, mixed = [], {}
        for piece in [p for p, ids in known.items() if ids is None]:
            if (ids := self.older.get(piece)) is not None:
                known[piece] = self.recent[piece] = ids
            elif piece[0] == " " and piece[1:].isalpha():
                lone.append(piece)
            else:
                mixed[piece] = self._parts(piece)
        self._encode_new(lone)
        self._encode_new({p for parts in mixed.values() for p in parts if p not in self.recent})
        for piece in lone:
            known[piece] = self.recent[piece]
        for piece, parts in mixed.items():
            known[piece] = self.recent[piece] = b"".join([self.recent[p] for p in parts])
        known[""] = b""
        return [b"".join(map(known.__getitem__, c)) for c in cut]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per file and Python worker, kept between tasks."""
    return PieceEncoder(path)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
