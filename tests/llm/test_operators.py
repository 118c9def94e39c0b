"""Each operator against a plain version of what it computes, on small odd tables."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cadence.llm import language, lines, packing, shards, simhash, sketches, token_files, topk, warc, word_bpe
from cadence.llm.components import connected_components
from cadence.llm.tokens import load_tokenizer, piece_encoder, pieces, tokenizer_file
from tests.llm.conftest import LONG, ROWS

TEXTS = [(r[0], r[1] or "") for r in ROWS]
UPPER = {i: i + 32 for i in range(65, 91)}
QUERIES = [
    shards.corpus_shards, language.document_languages, lines.documents_without_repeats, packing.packed_documents,
    token_files.corpus_token_files, sketches.document_fingerprints, simhash.document_groups, word_bpe.encoded_documents,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_an_empty_table_gives_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).count() == 0


def test_shards_are_even_and_gapless(spark, folder):
    found = shards.corpus_shards(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32, r.source) for r in found) == Counter(
        (r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode()), r[3]) for r in ROWS
    )
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(8)]
    assert max(sizes) - min(sizes) <= 1


def test_every_shard_has_the_mixture(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "'t' as text", "case when id % 10 < 7 then 'big' else concat('s', id % 10) end as source")
    counts = {(r["shard"], r["source"]): r["count"] for r in shards.interleave_shards(rows, 8).groupBy("shard", "source").count().collect()}
    assert all(abs(n - (350 if source == "big" else 50)) <= 2 for (_, source), n in counts.items())
    assert len(counts) == 32


def test_archives_return_whole_payloads(spark, scratch):
    pages = [(1, "http://a/ä b", "<p>ä</p>" * 9000), (2, None, None), (3, "u", ""), (4, "u", "<p>ä</p>" * 9000), (5, "v", "0\r\n\r\nWARC/1.1\r\n"), (5, "v", "other"), (None, "w", "other")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc", segment_bytes=1000, chunk_bytes=300)
    found = warc.read_warc(spark, f"{scratch}/warc").collect()
    payload = [(p, (h or "").encode()) for p, _, h in pages]
    first = {h: min(p for p, x in payload if x == h and p is not None) for _, h in payload}
    expected = Counter((p, len(h), base64.b32encode(hashlib.sha1(h).digest()).decode(), None if p == first[h] else first[h], h if p == first[h] else None) for p, h in payload)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found) == expected
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)


def test_pages_with_one_payload_are_spread_over_tasks(spark, scratch):
    pages = spark.range(1000).selectExpr("id as page_id", "concat('u', id) as url", "if(id % 10 = 0, concat('p', id), 'same') as html")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        warc.write_warc(pages, f"{scratch}/spread")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    records = [list(warc.parse_records(f.read_bytes())) for f in Path(f"{scratch}/spread").glob("part-*")]
    assert sum(map(len, records)) == 1000 and max(map(len, records)) < 300
    assert sum(f["warc-type"] == "revisit" for part in records for f, _ in part) == 899


def test_a_huge_page_spans_files_and_returns_whole(spark, scratch):
    page = spark.range(1).selectExpr("id as page_id", "'u' as url", "repeat('<p>aä</p>', 4000000) as html")
    warc.write_warc(page, f"{scratch}/huge")
    assert len(list(Path(f"{scratch}/huge").glob("part-*"))) > 1
    found = warc.read_warc(spark, f"{scratch}/huge").select("payload_bytes", F.sha1("payload").alias("sha1")).collect()
    assert [tuple(r) for r in found] == [(40000000, hashlib.sha1("<p>aä</p>".encode() * 4000000).hexdigest())]


def test_a_missing_segment_fails(spark, scratch):
    warc.write_warc(spark.createDataFrame([(1, "u", "x" * 5000)], "page_id long, url string, html string"), f"{scratch}/cut", segment_bytes=1000)
    segments = warc.read_records(spark, f"{scratch}/cut", segmented=True)
    assert warc.reassemble(segments).count() == 1
    with pytest.raises(Exception, match="incomplete record"):
        warc.reassemble(segments.where("segment <> 3")).collect()


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.document_languages(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert len(found) > 100
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)


def test_texts_without_letters_have_no_language(spark, folder):
    found = language.document_languages(spark, folder).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {4, 5, 6, 7}
    assert all(0 <= r.score <= 1 for r in found)


def test_unseen_words_fall_back_to_letter_runs():
    counts = {"en": Counter(thing=9, nothing=5), "de": Counter(schule=9, schnee=5)}
    model = language.build_model([(lang, *language.count_features(n, 4)) for lang, n in counts.items()], longest=4)
    assert [lang for lang, _ in model.predict(["something", "schnell", "thing", "42"])] == ["en", "de", "en", "und"]


def test_unseen_words_score_by_their_longest_known_letter_runs():
    pick = np.random.default_rng(2)
    draw = lambda letters: "".join(pick.choice(list(letters), pick.integers(1, 9)))
    counts = {"a": Counter(draw("abcd") for _ in range(60)), "b": Counter(draw("cdefé") for _ in range(60))}
    model = language.build_model([(lang, *language.count_features(n, 3)) for lang, n in counts.items()], longest=3)
    grams = [{g: [sum(n * f"^{w}$"[i : i + size].__eq__(g) for w, n in counts[lang].items() for i in range(len(w) + 3 - size)) for lang in "ab"]
              for lang in "ab" for w in counts[lang] for i in range(len(w) + 3 - size) for g in [f"^{w}$"[i : i + size]]} for size in (1, 2, 3)]
    for word in [draw("abcdefég") for _ in range(50)]:
        padded, at, expected = f"^{word}$", 0, np.zeros(2)
        while at < len(padded):
            size = next((s for s in (3, 2, 1) if len(padded) >= at + s and padded[at : at + s] in grams[s - 1]), None)
            if size:
                known = grams[size - 1]
                expected += np.log((np.array(known[padded[at : at + size]]) + 0.5) / (np.sum(list(known.values()), axis=0) + 0.5 * len(known)))
            at += size or 1
        assert np.allclose(model.back_off([word, "x"])[0], expected, atol=1e-3)


def test_rare_words_are_learned_too(spark):
    # Made-up words of letters that both languages share; each text has some that occur nowhere else.
    pick = np.random.default_rng(4)
    vocabulary = ["".join(pick.choice(list("abcdefgh"), 8)) for _ in range(30_000)]
    rows = [(i, " ".join(vocabulary[i * 300 : i * 300 + 300]), "xy"[i % 2]) for i in range(100)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(model.words.keys) == len(set(vocabulary))
    assert [lang for lang, _ in model.predict(r[1][-60:] for r in rows)] == [r[2] for r in rows]


def test_embeddings_are_compared_in_whole_steps(spark, scratch):
    odd = [(20, []), (21, []), (22, None), (40, [0.5, None]), (41, [float("nan")]), (42, [float("inf"), 1.0]), (60, [0.51, -0.01]), (61, [-0.3]), (None, [1.0])]
    for name, rows in (("odd", odd), ("void", odd[:3]), ("none", [])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings-{name}/embeddings.parquet")
        whole = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
        expected = []
        for q in [i for i in whole if i % 20 == 0]:
            ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
            expected += [(q, n, i, -score) for n, (score, i) in enumerate(ranked, 1)]
        assert sorted(map(tuple, topk.nearest_embeddings(spark, f"{scratch}/embeddings-{name}").collect())) == sorted(expected)


def _expected_lines(min_docs: int = 3) -> Counter:
    def key(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(UPPER)

    holders = defaultdict(list)
    for doc_id, text in TEXTS:
        for k in {key(line) for line in text.split("\n")}:
            holders[k].append(lines.NO_ID if doc_id is None else doc_id)
    out = Counter()
    for doc_id, text in TEXTS:
        own = text.split("\n")
        kept = [x for x in own if len(key(x)) < 20 or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        out[doc_id, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    return out


def test_repeated_lines_stay_in_the_last_document(spark, folder):
    assert Counter(map(tuple, lines.documents_without_repeats(spark, folder).collect())) == _expected_lines()


def test_lines_dropped_block_by_block(docs):
    whole = lines.drop_repeated_lines(docs, min_chars=1, min_docs=2)
    parts = lines.drop_repeated_lines(docs, min_chars=1, min_docs=2, shard_lines=1, block_shards=2)
    assert Counter(map(tuple, whole.collect())) == Counter(map(tuple, parts.collect()))


def test_perfect_hash_numbers_every_key():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 20_000).astype(np.uint64))
    assert sorted(lines.PerfectHash.build(keys).numbers(keys)) == list(range(len(keys)))


@pytest.mark.parametrize("parts", [{}, {"query_rows": 7, "block_rows": 16, "part_rows": 60}])
def test_top_inner_products_match_brute_force(spark, parts):
    random = np.random.default_rng(5)
    found = {i: random.integers(-40, 40, 40) // (1 + i % 3) for i in range(300)} | {i: np.full(40, 9) for i in range(300, 330)}
    rows = [(i, v.tolist()) for i, v in found.items()] + [(7, found[7].tolist()), (None, [1] * 40), (900, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    result = defaultdict(list)
    for r in topk.top_inner_products(vectors, F.col("vec_id") % 20 == 0, 9, **parts).orderBy("query_id", "rank").collect():
        result[r.query_id].append((-r.score, r.vec_id))
    assert result == {q: sorted((-int(v @ found[q]), i) for i, v in found.items() if i != q)[:9] for q in found if q % 20 == 0}


def _token_ids(name: str, end: list[int]) -> list[tuple]:
    tokenizer = load_tokenizer(tokenizer_file(name))
    return [(doc_id, np.array(tokenizer.encode(text, add_special_tokens=False).ids + end, "<u4")) for doc_id, text in TEXTS]


def test_packed_pieces_hold_all_tokens(spark, folder):
    found = packing.packed_documents(spark, folder).collect()
    expected = Counter()
    for doc_id, ids in _token_ids("byte_bpe_50k.json", [2]):
        cuts = [0, *range(len(ids) % 1024 or min(1024, len(ids)), len(ids) + 1, 1024)]
        expected.update((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [at for at, _ in sorted(placed)] == [0, *ends[:-1]]
        assert ends[-1] <= 1024


def test_packing_wastes_little():
    lengths = -np.sort(-np.random.default_rng(1).integers(1, 1025, 8192))
    sequence, _ = packing.sum_of_squares(lengths, 1024)
    assert len(set(sequence)) <= 1.02 * lengths.sum() / 1024


def test_token_files_hold_documents_in_order(spark, folder):
    found = sorted(map(tuple, token_files.corpus_token_files(spark, folder).collect()), key=lambda r: r[1])
    assert [r[0] for r in found] == sorted((r[0] for r in ROWS), key=lambda i: (i is not None, i))
    assert [r[1] for r in found] == [0, *np.cumsum([r[2] for r in found])[:-1]]
    assert Counter((r[0], r[2], r[3]) for r in found) == Counter((i, len(ids), zlib.crc32(ids.tobytes())) for i, ids in _token_ids("byte_bpe_50k.json", [2]))


@pytest.mark.parametrize("top", [2, 300, 50_257, 2**59, 2**63])
def test_packed_words_round_trip(top):
    ids = np.random.default_rng(top % 97).integers(0, top, 3000, dtype=np.uint64)
    ids[::7] = 1
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def test_fingerprints_compare_a_text_with_its_edit_and_successor(spark, folder):
    order = sorted(TEXTS, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = []
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        changed = text[: len(text) - half] + after[:half]
        own, other, nxt = map(sketches.sketch, (text, changed, after))
        expected.append((doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), sketches.as_text(own), sketches.as_text(other), sketches.containment(own, other), sketches.containment(own, nxt)))
    assert Counter(map(tuple, sketches.document_fingerprints(spark, folder).collect())) == Counter(expected)


def test_short_texts_are_like_their_edits():
    random = np.random.default_rng(4)
    texts = ["".join(random.choice(list("abcdefgh "), n)) for n in range(60, 260)]
    for text, donor in zip(texts, texts[1:]):
        changed = sketches.edited(text, donor)
        whole, other = (np.unique(sketches.shingle_hashes(t.encode())) for t in (text, changed))
        exact = len(np.intersect1d(whole, other)) / len(whole)
        assert abs(sketches.containment(sketches.sketch(text), sketches.sketch(changed)) - exact) < 0.25


def test_merged_sketches_are_the_sketch_of_both():
    parts = [sketches.shingle_hashes(t.encode()) for t in (LONG * 2, "an entirely different text about tides and moons")]
    both = np.unique(np.concatenate(parts))
    merged = sketches.merge(*map(sketches.sketch, (LONG * 2, "an entirely different text about tides and moons")))
    below = int((both < 2**32 // sketches.KEEP_ONE_IN).sum())
    assert merged.tolist() == both[: max(below, sketches.SMALLEST)].tolist()


def test_fingerprints_are_a_tenth_of_their_texts_and_tell_halves():
    random = np.random.default_rng(8)
    words = ["".join(random.choice(list("abcdefghijklmnop"), n)) for n in random.integers(2, 9, 3000)]
    texts = [" ".join(random.choice(words, n)) for n in random.integers(350, 6000, 150)]
    texts += [(" ".join(words[i : i + 9]) + "\n") * 90 for i in range(0, 450, 9)]  # loops
    for text, donor in zip(texts, texts[1:] + texts[:1]):
        assert len(text) >= 2000 and len(sketches.as_text(sketches.sketch(text))) <= len(text) / 10
        half = sketches.containment(sketches.sketch(text), sketches.sketch(text[: len(text) // 2] + donor[: len(text) // 2][::-1]))
        assert 0.15 < half < 0.85


def _simhash(text: str) -> int:
    words = text.encode().translate(bytes(UPPER.get(i, i) for i in range(256))).split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, folder):
    prints = [(i, _simhash(t)) for i, t in TEXTS]
    groups = list(range(len(prints)))
    for _ in groups:
        groups = [min(g for (_, b), g in zip(prints, groups) if (a ^ b).bit_count() <= 4) for _, a in prints]
    smallest = {g: min((i for (i, _), h in zip(prints, groups) if h == g and i is not None), default=None) for g in groups}
    assert Counter(map(tuple, simhash.document_groups(spark, folder).collect())) == Counter((i, f"{a:016x}", smallest[g]) for (i, a), g in zip(prints, groups))


def test_unrelated_fingerprints_that_meet_grow_far_slower_than_the_table():
    prints = np.random.default_rng(5).integers(0, 2**64, 100_000, dtype=np.uint64)
    counts = simhash.bit_counts(prints)

    def met(size: int) -> float:
        """Others that a fingerprint meets in a table of ``size``, judged by the share of all pairs that do."""
        masks = np.array(simhash.cell_masks(4, simhash.agreeing_ranges(size, 4)), np.int64).view(np.uint64)
        cells = np.concatenate([np.unique(counts & mask, return_counts=True)[1] for mask in masks])
        return (cells * (cells - 1)).sum() / len(prints) ** 2 * size

    few, many, most = map(met, (100_000, 15_000_000, 500_000_000))
    assert few < 100 and many < 10 * few and most < 100 * few


def test_bit_counts_are_as_far_apart_as_their_vectors():
    a, b = np.random.default_rng(6).integers(0, 2**64, (2, 500), dtype=np.uint64)
    counts = lambda prints: np.array([[(int(p) >> 2 * i & 3).bit_count() for i in range(32)] for p in prints])
    distance = np.abs(counts(a) - counts(b)).sum(axis=1)
    assert (np.bitwise_count(simhash.bit_counts(a) ^ simhash.bit_counts(b)) == distance).all()
    assert (distance <= np.bitwise_count(a ^ b)).all()


@pytest.mark.parametrize("cell_rows", [20_000, 50])
def test_links_connect_all_close_fingerprints(spark, cell_rows):
    random = np.random.default_rng(8)
    prints = random.integers(0, 2**63, 60, dtype=np.uint64).tolist()
    for _ in range(400):  # grow groups bit by bit
        changed = int(random.choice(np.array(prints, np.uint64)))
        for bit in random.integers(0, 64, random.integers(1, 5)):
            changed ^= 1 << int(bit)
        prints.append(changed)
    found = np.unique(np.array(prints, np.uint64)).view(np.int64)
    frame = spark.createDataFrame([(int(p),) for p in found], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.close_links(frame, 4, cell_rows)).collect()}
    near = np.bitwise_count(found.view(np.uint64)[:, None] ^ found.view(np.uint64)) <= 4
    smallest = found
    while True:
        lower = np.array([smallest[n].min() for n in near])
        if (lower == smallest).all():
            break
        smallest = lower
    assert [roots.get(int(p), int(p)) for p in found] == smallest.tolist()


def test_word_ids_match_the_library(spark, folder):
    tokenizer = load_tokenizer(tokenizer_file("word_bpe_49k.json"))
    expected = Counter()
    for doc_id, ids in _token_ids("word_bpe_49k.json", []):
        text = tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        expected[doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, word_bpe.encoded_documents(spark, folder).collect())) == expected


def test_encoders_match_the_library_on_odd_text():
    random = np.random.default_rng(2)
    letters = list("aab'sStT re \t\n\r\x1c\x85\xa0 ΣσİéÉ́ß中1²½!?.—🙂‍\0") + ["<|endoftext|>"]
    texts = ["".join(random.choice(letters, random.integers(0, 30))) for _ in range(3000)]
    words, whole = word_bpe.word_encoder(tokenizer_file("word_bpe_49k.json")), piece_encoder(tokenizer_file("byte_bpe_50k.json"))
    for name, found in (("word_bpe_49k.json", map(words.encode, texts)), ("byte_bpe_50k.json", whole.encode(texts))):
        tokenizer = load_tokenizer(tokenizer_file(name))
        for text, ids in zip(texts, found, strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert "".join(pieces("a b\n c")) == "a b\n c"


def test_characters_beyond_the_tables_match_the_library():
    random = np.random.default_rng(6)
    path = tokenizer_file("word_bpe_49k.json")
    encoder, tokenizer = word_bpe.WordEncoder(path), load_tokenizer(path)
    for _ in range(4000):
        codes = random.integers(0x20, 0x20000, random.integers(1, 12))
        text = "".join(chr(c) if random.random() < 0.6 and not 0xD800 <= c < 0xE000 else "aB "[c % 3] for c in codes.tolist())
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_a_text_may_have_more_words_than_are_remembered():
    path = tokenizer_file("word_bpe_49k.json")
    encoder, tokenizer = word_bpe.WordEncoder(path, entries=4), load_tokenizer(path)
    for text in ("one two three", LONG * 2, "two three four", "river bank"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
