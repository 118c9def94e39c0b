"""Repeated runs, benchmark passages and manifest proofs against plain versions, on small odd tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm.contamination import contaminated_documents, find_passages
from cadence.llm.merkle import check_delivery, folded_root, prove_rows, row_digest
from cadence.llm.repeats import collapse_runs, describe_runs, find_runs
from tests.llm.conftest import LONG, ROWS


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """Every run, by comparing each word with those one period later, for every period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length, once = end - start + period, words[start : start + period]
            if end > start and length >= max(min_words, 3 * period) and not any(once == once[:p] * (period // p) for p in range(1, period) if period % p == 0):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_equal_a_search_of_all_periods():
    pick = random.Random(11)
    for _ in range(400):
        n, kinds = pick.choice([4, 40, 150, 400]), pick.choice([1, 2, 4, 60])
        words = [pick.randrange(kinds) for _ in range(n)]
        for _ in range(pick.randrange(3)):
            first = pick.randrange(n)
            period = 1 + pick.randrange((n - first) // 3 + 1)
            if pick.random() < 0.5:  # periods that repeat something shorter inside
                words[first : first + period - 1] = [words[first]] * (len(words[first : first + period - 1]))
            for i in range(first, pick.randrange(first, n + 1)):
                words[i] = words[first + (i - first) % period]
        for least in (3, 24):
            assert find_runs(np.array([w + 1 for w in words] + [0]), n, least) == plain_runs(words, least)


def test_runs_of_odd_texts(spark, docs):
    texts = [r[1] for r in ROWS] + ["a b c " * 9 + "a b", "x " * 23, "x " * 24, "  " * 30]
    table = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in collapse_runs(table).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 24)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert list(map(tuple, found[i].runs)) == runs
        assert found[i].collapsed == " ".join(w for n, w in enumerate(words) if n not in gone)
    assert found[len(ROWS)].collapsed == "a b c" and found[7].collapsed == LONG.strip()
    assert describe_runs(docs).count() == len(ROWS) and describe_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_is_compared_exactly(spark):
    text = " ".join(["a b c d e f g h"] * 3 + ["|"] + ["i"] * 30 + ["|"] + ["j"] * 30)
    row = describe_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 25, 30, 1, 30000)
    assert row[0].runs_sha256 == sha("0,24,8\n25,30,1\n56,30,1\n") and row[0].collapsed_sha256 == sha("a b c d e f g h | i | j")
    assert tuple(row[1]) == (2, 0, None, None, None, None, sha(""), sha(""))


BENCHMARK = [
    (1, "The quick brown FOX jumps, over the lazy-dog near the river bank!"), (2, "left alone"), (3, None), (4, "..."), (5, "left alone"),
    (None, "No id, but a text"), (10, "the river bank the quick brown fox jumps over the lazy dog"), (6, "never met anywhere at all"), (6, "never met anywhere at all"),
]
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_passages(text: str | None, window: int = 10) -> tuple[int, int, list[str]]:
    words = re.findall(WORD, (text or "").translate(LOWER))
    hit, items = set(), set()
    for item, passage in BENCHMARK:
        asked = re.findall(WORD, (passage or "").translate(LOWER))
        size = min(window, len(asked))
        for a in range(len(asked) - size + 1 if size else 0):
            for b in range(len(words) - size + 1):
                if asked[a : a + size] == words[b : b + size]:
                    hit |= set(range(b, b + size))
                    items |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("block_bytes", [1_000_000, 60])
def test_passages_equal_a_plain_search(spark, docs, block_bytes):
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    found = find_passages(docs.withColumn("spans", F.lit("mine")), benchmark, block_bytes=block_bytes).collect()
    expected = Counter((r[0], *map(str, plain_passages(r[1]))) for r in ROWS)
    assert Counter((r.doc_id, str(r.n_words), str(r.n_hit), str(r["items"])) for r in found) == expected
    for r in found:
        # The places in the original text hold just the words that were hit.
        assert sum(len(re.findall(WORD, r.text[s.start : s.end].translate(LOWER))) for s in r.spans) == r.n_hit
        assert all(re.fullmatch(r"\w.*\w", r.text[s.start : s.end], re.S) for s in r.spans)


def test_passages_of_empty_tables(spark, docs, scratch):
    none = spark.createDataFrame([], "item_id long, text string")
    assert all(r.n_hit == 0 and r.spans == [] for r in find_passages(docs, none).collect())
    none.write.parquet(f"{scratch}/no-benchmark/benchmark.parquet")
    docs.limit(0).write.parquet(f"{scratch}/no-benchmark/documents.parquet")
    assert contaminated_documents(spark, f"{scratch}/no-benchmark").count() == 0


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("height", [1, 2, 10])
def test_every_row_is_proved(spark, height):
    # Groups of 1 to 41 rows, a null and an empty group, missing and repeated keys.
    rows = [(i % 97 or None, f"t{i % 89}", g) for g, n in [("a", 41), ("é", 16), ("b", 1), (None, 5), ("", 2)] for i in range(n)] + [(3, "t3", "a")] * 3
    table = spark.createDataFrame(rows, "id long, text string, root string").repartition(5).withColumns({"proof": F.lit(1), "leaf": row_digest(["id", "text"])})
    found = prove_rows(table.withColumnRenamed("root", "part"), "part", "id", height=height).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()

    def leaf(key, text):
        return sha(("-" if key is None else f"{len(str(key))}:{key}") + f"{len(text)}:{text}")

    groups = sorted({r[2] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: plain_root([leaf(*r[:2]) for r in sorted((r for r in rows if r[2] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:2])))]) for g in groups}
    root = plain_root(list(subroots.values()))
    assert Counter((r.id, r.text, r.part) for r in found) == Counter(rows)
    assert all(r.leaf == leaf(r.id, r.text) and r.subroot == subroots[r.part] and r.root == r.folded == root for r in found)


def test_changed_rows_fail_their_proof(spark, docs):
    sent = docs.withColumn("sent", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.concat("text", F.lit("!"))))
    found = check_delivery(sent.withColumn("leaf", F.lit("mine")), ["doc_id", "source", "lang", "text"], "lang", "doc_id", {"text": "sent"})
    changed = {r[0] for r in ROWS if r[1] is not None and (r[0] is None or r[0] % 2 or r[1].lower() != r[1])}
    assert Counter((r.doc_id, r.verified) for r in found.collect()) == Counter((r[0], r[0] not in changed) for r in ROWS)
    assert check_delivery(sent.limit(0), ["doc_id"], "lang", "doc_id", {}).count() == 0
