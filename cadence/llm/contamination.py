"""Finding passages of benchmark questions and answers inside training texts.

All runs of ``window`` consecutive words of the benchmark go into one
Aho-Corasick automaton, which reads every text once, word by word, and reports
each place where one of them ends. Texts and benchmark are compared by their
words in lower case, and what is found is mapped back to the original text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.llm.common import read_table, slices, stage_table

# Words are runs of ASCII letters, digits and characters beyond ASCII. Bytes of other characters become
# blanks, and A-Z its lower case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SPAN = "struct<start: int, end: int>"
NEW_COLUMNS = ["n_words", "n_hit", "spans", "items"]


def plain_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in lower case (A-Z only)."""
    return (text or "").encode().translate(_PLAIN).split()


@dataclass
class Passages:
    """The windows of some benchmark items, found in texts by one automaton."""

    items: list[tuple[str | None, str | None]]
    window: int
    vocabulary: dict[bytes, int] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"items": self.items, "window": self.window, "vocabulary": {}}

    @cached_property
    def _search(self) -> tuple[ahocorasick.Automaton | None, list[tuple[int, set[str]]]]:
        """The automaton over word numbers, and each window's length and items; built once in every worker."""
        holders: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for name, text in self.items:
            numbers = tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text))
            size = min(self.window, len(numbers))
            for start in range(len(numbers) - size + 1 if size else 0):
                holders[numbers[start : start + size]].update([] if name is None else [name])
        if not holders:
            return None, []
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for number, window in enumerate(holders):
            automaton.add_word(window, number)
        automaton.make_automaton()
        return automaton, [(len(w), names) for w, names in holders.items()]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of word numbers covered by windows, in order and apart, and the items these belong to."""
        automaton, windows = self._search
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        if automaton is None or not words:
            return ranges, items
        for last, number in automaton.iter(tuple(map(self.vocabulary.get, words, repeat(0)))):
            size, names = windows[number]
            ranges.append((last + 1 - size, last + 1))
            items |= names
        return joined(ranges), items


def joined(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as ``ranges`` cover, as ranges in order that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 2_000_000) -> DataFrame:
    """Add to ``docs`` what its texts share with ``benchmark`` (item_id, text): n_words, n_hit, spans and items.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one. ``n_hit`` of a text's ``n_words`` words lie inside a passage;
    ``spans`` gives their places as start and end characters of the original
    text, and ``items`` the ids of the items met, as text, in order. Null texts
    and items without a word match nothing; items without an id mark words but
    aren't listed. Existing columns of these names are replaced.

    The automaton is built from at most about ``block_bytes`` of the benchmark,
    some 100 times as large in memory. A larger benchmark is cut into such
    blocks, and texts are read once for each.
    """
    docs = docs.drop(*NEW_COLUMNS)
    items = stage_table(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct(), "benchmark-items")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / block_bytes))
    at = docs.columns.index("text")
    marked = docs.withColumns({"n_words": F.lit(0).cast("bigint"), "n_hit": F.lit(0).cast("bigint"), "spans": F.array().cast(f"array<{SPAN}>"), "items": F.array().cast("array<string>")})
    schema = StructType(marked.schema.fields)

    def marker(block: int):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Passages([tuple(r) for r in rows], window))

        def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                columns = [c.to_pylist() for c in batch.columns[-len(NEW_COLUMNS) :]]
                for row, text in enumerate(batch.column(at).to_pylist()):
                    words = plain_words(text)
                    columns[0][row] = len(words)
                    ranges, names = shared.value.find(words)
                    if ranges:
                        # Word numbers become places in the original text, and those of earlier blocks word numbers.
                        places = [m.span() for m in WORD.finditer(text)]
                        starts, ends = ({p[side]: i for i, p in enumerate(places)} for side in (0, 1))
                        ranges = joined([*ranges, *((starts[s["start"]], ends[s["end"]] + 1) for s in columns[2][row])])
                        columns[1][row] = sum(end - start for start, end in ranges)
                        columns[2][row] = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in ranges]
                        columns[3][row] = sorted({*columns[3][row], *names})
                new = [pa.array(c, f.type) for c, f in zip(columns, list(batch.schema)[-len(NEW_COLUMNS) :], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: -len(NEW_COLUMNS)], *new], schema.names)

        return mark

    for block in range(blocks):
        marked = marked.mapInArrow(marker(block), schema)
        if block < blocks - 1:
            marked = stage_table(marked, "marked-passages")
    return marked


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark: passages of ten words, and the items they come from."""
    found = find_passages(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    listed = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), listed.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
