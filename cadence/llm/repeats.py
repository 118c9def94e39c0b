"""Stretches of a text that repeat the same words over and over, and texts without them.

Periods up to a few words are found by comparing all words with those some
words before. Longer ones are searched scale by scale. A scale hashes every
stretch as long as its longest period and marks the smallest hash of every
window. Inside a run the windows recur one period later, so their minima do
too, and no equal stretch lies between. Every pair of neighbouring minima with
equal hashes at a distance within the scale is therefore extended, word by
word, to the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import slices

# A run repeats its period at least this often; the scales below rely on it.
REPEATS = 3
# Periods up to this many words are compared directly.
DIRECT = 16
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _joined(hashes: np.ndarray, apart: int) -> np.ndarray:
    """A hash of every two hashes that lie ``apart`` places from each other."""
    return _mix(hashes[:-apart] * np.uint64(0x9E3779B97F4A7C15) + hashes[apart:])


def _over_windows(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values, size = pick(values[:-step], values[step:]), size + step
    return values


def _minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the smallest of some window of ``width``, all places of equal minima included."""
    lowest = np.pad(_over_windows(hashes, width, np.minimum), width - 1)
    return np.flatnonzero(hashes == _over_windows(lowest, width, np.maximum))


def _equal_length(left: np.ndarray, right: np.ndarray) -> int:
    """How many first elements agree, compared in pieces of growing length."""
    at, size, most = 0, 64, min(len(left), len(right))
    while at < most:
        differ = left[at : at + size][: most - at] != right[at : at + size][: most - at]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + len(differ), 2 * size
    return most


def _primitive(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no part of ``period`` is a period of the run at ``start`` itself."""
    parts = {period // f for f in range(2, period + 1) if period % f == 0}
    return not any((words[start : start + period] == words[start + p : start + p + period]).all() for p in parts)


def find_runs(words: np.ndarray, longest_text: int, min_words: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in ``words``, in order of start and period.

    A run is a stretch of at least ``min_words`` words and three periods that
    can't be extended. ``words`` are numbers, and texts are set apart by a
    number that occurs once; ``longest_text`` is the number of words of the longest.
    """
    found = []
    for period in range(1, min(DIRECT, longest_text // REPEATS) + 1):
        # Runs lie between places where a word differs from the one a period later.
        edges = np.concatenate([[-1], np.flatnonzero(words[period:] != words[:-period]), [len(words) - period]])
        for i in np.flatnonzero(np.diff(edges) > max(min_words, REPEATS * period) - period):
            found.append((int(edges[i]) + 1, int(edges[i + 1] - edges[i]) - 1 + period, period))
    hashes, size, above = _mix(words.astype(np.uint64) + np.uint64(1)), 1, DIRECT
    while REPEATS * (above + 1) <= longest_text:
        # This scale: periods from above + 1 to top. Hashes cover top words; in a run of three periods
        # there is room for a window of them and the same window one period later.
        top = above * 3 // 2
        while 2 * size <= top:
            hashes, size = _joined(hashes, size), 2 * size
        grams = _joined(hashes, top - size) if top > size else hashes
        width = 2 * (above + 1) - top + 1
        if len(grams) >= width:
            places = _minima(grams, width)
            places = places[np.argsort(grams[places], kind="stable")]
            first, apart = places[:-1], np.diff(places)
            seeds = (grams[first] == grams[places[1:]]) & (apart > above) & (apart <= top)
            order = np.lexsort((first[seeds], apart[seeds]))
            starts, periods = first[seeds][order], apart[seeds][order]
            # Seeds that overlap belong to one run; its first is enough.
            new = np.ones(len(starts), bool)
            new[1:] = (periods[1:] != periods[:-1]) | (starts[1:] - starts[:-1] > top)
            for at, period in zip(starts[new].tolist(), periods[new].tolist(), strict=True):
                back = _equal_length(words[:at][::-1], words[: at + period][::-1])
                length = back + period + _equal_length(words[at:], words[at + period :])
                if length >= max(min_words, REPEATS * period):
                    found.append((at - back, length, period))
        above = top
    return sorted({run for run in found if _primitive(words, run[0], run[2])})


def collapse_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """Add runs and collapsed to ``docs``: where each text repeats itself, and the text with one period of each run.

    ``runs`` lists start (number of its first word), length and period in words, by
    start and period. ``collapsed`` holds the words outside of runs or within
    the first period of every run around them, joined by single spaces. Words
    are parted by ASCII white space and compared exactly. A null or blank text
    has no runs and collapses to an empty one. Existing columns of these names
    are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    at = docs.columns.index("text")
    schema = docs.withColumns({"runs": F.array().cast(f"array<{RUN}>"), "collapsed": F.lit("")}).schema

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [(t or "").encode().split() for t in batch.column(at).to_pylist()]
            sizes = np.array([len(t) for t in texts])
            starts = np.cumsum(sizes + 1) - sizes - 1
            numbers = defaultdict(count(len(texts)).__next__)
            # Each text is followed by its own number, which stands for no word.
            words = np.fromiter(chain.from_iterable((*map(numbers.__getitem__, t), i) for i, t in enumerate(texts)), np.int64, int(sizes.sum()) + len(texts))
            runs: list[list[dict]] = [[] for _ in texts]
            kept = np.ones(len(words), bool)
            for start, length, period in find_runs(words, int(sizes.max(initial=0)), min_words):
                text = int(np.searchsorted(starts, start, "right")) - 1
                runs[text].append({"start": start - int(starts[text]), "length": length, "period": period})
                kept[start + period : start + length] = False
            left = [b" ".join(compress(t, kept[s : s + len(t)].tolist()) if r else t).decode() for t, r, s in zip(texts, runs, starts, strict=True)]
            found = pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])))
            yield pa.RecordBatch.from_arrays([*batch.columns, found, pa.array(left, pa.string())], schema.names)

    return docs.mapInArrow(collapse, schema)


def describe_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): how often its text repeats itself, its strongest run, and digests.

    Returns n_runs; start, length, period and exponent_milli (a thousandth of
    periods it is long) of the run with the most periods, the first and then
    shortest of several, null without runs; runs_sha256 of a line
    ``start,length,period`` for each run; and collapsed_sha256 of the text
    with one period of each run.
    """
    found = collapse_runs(docs.select("doc_id", "text"), min_words).drop("text")
    # Runs come by start and period, so only a truly longer one replaces the first.
    longer = F.reduce("runs", F.lit(None).cast(RUN), lambda best, run: F.when(best.isNotNull() & (run["length"] * best["period"] <= best["length"] * run["period"]), best).otherwise(run))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("top", longer).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
