"""Corpus operations against brute force, the tokenizer libraries and exact round trips, on small made-up rows."""

import os
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from backoffice.llm import (exact_dedup, language_model, packing, pieces, range_coder, simhash, token_counts, token_files,
                            top_k, toxicity, url_filter)
from backoffice.llm.word_ids import tokenizer_path

LONG = "alpha beta gamma delta epsilon " * 3000
TEXTS = [None, "", " ", "Hello world, it's 2021!", "hello WORLD, it's 2021!", "a", LONG, LONG + "end", "é漢字 😀　x  y",
         "<|endoftext|> then <|endoftext|>", "tab\tand\n\nnew  lines ", "one two three four five six seven eight nine ten",
         "one two three four five six seven eight nine ten", "don't $$$ ### İΣς ﬁ", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names clash with those the operations use themselves."""
    rows = [(i, text, 7, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, word string").repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def library_ids(name, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_tokenizer(docs, none):
    path = tokenizer_path("byte_bpe_50k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, path).collect()}
    counts = [len(library_ids("byte_bpe_50k.json", t)) for t in TEXTS]
    assert got == {i: (len((t or "").encode()), n, n > 1024) for i, (t, n) in enumerate(zip(TEXTS, counts))}
    assert token_counts.count_tokens(none, path).count() == 0


def simple_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_similar_groups_equal_all_pairs(spark, docs, none):
    base = " ".join(f"w{i % 97}x{i}" for i in range(600))
    texts = [*TEXTS, base, base + " more", base.replace("w5x5 ", ""), "zero " + base]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts[len(TEXTS):])], "doc_id long, text string"))
    prints = {r.doc_id: simple_fingerprint(r.text) for r in rows.collect()}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.similar_groups(rows).collect()}
    assert got == {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    assert simhash.similar_groups(none).count() == 0


@pytest.mark.parametrize("bits", [0, 3, 4, 5])
def test_tiles_find_every_link(bits):
    rng = np.random.default_rng(bits)
    values = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([values, values ^ np.uint64(1 << 40 | 1), values ^ np.uint64(7)]))
    ones = np.bitwise_count(values)
    for a in np.unique(ones):
        for b in range(a, a + bits + 1):
            left, right = values[ones == a], values[ones == b]
            if not len(right):
                continue
            low = {x: x for x in {*left.tolist(), *right.tolist()}}
            for _ in range(len(low)):
                for x in left.tolist():
                    for y in right.tolist():
                        if (x ^ y).bit_count() <= bits:
                            low[x] = low[y] = min(low[x], low[y])
            found = {x: x for x in low}
            links = list(zip(*(s.tolist() for s in simhash.near_links(left, right, bits))))
            for _ in range(len(low)):
                for x, y in links:
                    found[x] = found[y] = min(found[x], found[y])
            assert found == low


def test_exact_owners(spark, docs, none):
    groups = Counter((t or "").encode().lower() for t in TEXTS)
    last = {(t or "").encode().lower(): i for i, t in enumerate(TEXTS)}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_owners(docs, keep="largest").collect()}
    keys = [(t or "").encode().lower() for t in TEXTS]
    assert got == {i: (last[k], groups[k], last[k] == i) for i, k in enumerate(keys)}
    assert exact_dedup.duplicate_owners(none).count() == 0


def test_trie_spills_without_losing_texts():
    rng = np.random.default_rng(1)
    texts = [bytes(rng.integers(97, 100, rng.integers(0, 12)).tolist()) for _ in range(3000)] + [b"same start " * 50 + bytes([i]) for i in range(50)]
    trie = exact_dedup.OwnerTrie(min, memory_bytes=500)
    for i, text in enumerate(texts):
        trie.add(text, i)
        if trie.full():
            trie.spill()
    assert trie.spilled
    found = list(trie.texts())
    assert {t: n for t, _, n in found} == Counter(texts) and len(found) == len(set(texts))
    assert all(owner == texts.index(t) for t, owner, _ in found)


def test_packing_keeps_every_token_in_place(docs, none):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack(docs, path, capacity=64).collect()
    want = {}
    for i, text in enumerate(TEXTS):
        ids = library_ids("word_bpe_49k.json", text) + [0]
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = ids[at:at + 64]
            want[i, piece] = (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack(none, path).count() == 0


def test_exact_fills_come_before_best_fit():
    assert packing.packing_plan({7: 2, 3: 2, 6: 1, 2: 1, 1: 2}, 10) == [((7, 3), 2), ((6, 2, 1, 1), 1)]


@pytest.mark.parametrize("size", [0, 1, 2047, 2049, 30_000])
def test_range_coder_round_trip(size):
    ids = np.random.default_rng(size).zipf(1.3, size) % 49_408
    coded = range_coder.encode(ids)
    assert (range_coder.decode(coded) == ids).all()
    if size:
        first = coded["blocks"][0]
        coded["blocks"][0] = bytes([first[0] ^ 1]) + first[1:]  # damaged on purpose
        with pytest.raises(ValueError):
            range_coder.decode(coded)


def test_range_coder_counts_ids_without_sorting_them(monkeypatch):
    """Sorting a stream of millions of ids takes longer than coding it."""
    ids = np.random.default_rng(5).zipf(1.3, 5000) % 49_408
    with monkeypatch.context() as m:
        for name in ("unique", "sort", "argsort"):
            m.delattr(np, name)
        coded = range_coder.encode(ids)
    assert (range_coder.decode(coded) == ids).all()


def test_token_files_round_trip(spark, docs, none, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{tmp_path}/ids", path, end_id=1)
    want, start = {}, 0
    for i, text in enumerate(TEXTS):
        ids = library_ids("word_bpe_49k.json", text) + [1]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, f"{tmp_path}/ids").collect()} == want
    token_files.write_token_files(none, f"{tmp_path}/none", path, end_id=1)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_pieces_equal_the_library(docs, none):
    import sentencepiece

    model = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = pieces.encode_pieces(docs, model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, model).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert pieces.encode_pieces(none, model).count() == 0


def test_top_k_equals_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 8)), 1)  # rounded, so that scores tie
    odd = [(1000, None), (1001, [1.0] * 7 + [None]), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, [1.0] * 8)]
    rows = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    scaled = np.floor(64 * vectors).astype(int)
    want = []
    for query in range(0, 300, 20):
        scores = scaled @ scaled[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        want += [(query, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, top_k.top_k(rows, F.col("vec_id") % 20 == 0, k=5).collect())) == want
    assert top_k.top_k(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_top_k_finds_every_row_of_a_repeated_id(spark):
    rows = [(0, [1.0, 0.0]), (0, [3.0, 0.0]), (1, [2.0, 0.0]), (1, [5.0, 0.0]), (2, [4.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, top_k.top_k(vectors, F.col("vec_id") == 0, k=3, scale=1.0).collect()))
    assert got == sorted([(0, 1, 1, 5), (0, 2, 2, 4), (0, 3, 0, 3), (0, 1, 1, 15), (0, 2, 2, 12), (0, 3, 1, 6)])


def test_urls_by_rule_and_by_model(spark):
    ruled = {"http://A.com/x": ("a.com", "/x", "com/", "allow"), "https://example.com/en/1?q=/": ("example.com", "/en/1", "example.com/en/", "block"),
             "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"), "ftp://b.c.net/fr/#top": ("b.c.net", "/fr/", "net/fr/", "block"),
             "http://acom/": ("acom", "/", None, None), "http://a.com": ("a.com", "", None, None), "no address": ("", "", None, None), None: ("", "", None, None)}
    many = [f"http://good{i}.com/shop/{i}" for i in range(40)] + [f"http://bad{i}.net/es/zzz{i}" for i in range(40)]
    urls = [*ruled, *many, "http://good99.org/shop/7", "http://bad99.org/es/zzz7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id]: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == len(urls)
    for url, (host, path, rule, verdict) in ruled.items():
        assert (got[url].host, got[url].path, got[url].rule) == (host, path, rule)
        assert got[url].verdict == verdict if verdict else got[url].verdict in ("allow", "block")
    assert [got[u].verdict for u in urls[-2:]] == ["allow", "block"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_language_model(spark, docs, none):
    held_out = F.col("doc_id") % 5 == 1
    rows = {r.doc_id: r for r in language_model.score_documents(docs, held_out).collect()}
    words = {i: [*(t or "").encode().lower().split(), b" "] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, ws in words.items() if i % 5 != 1 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, ws in words.items():
        row = rows[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i % 5 == 1, len(ws), sum(counts[w] > 0 for w in ws), total)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + kinds + 1)) for w in ws))
        assert row.score < 0
    assert language_model.score_documents(none, held_out).count() == 0


def test_language_model_beats_word_frequencies_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    scores = language_model.score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    model, base = scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert model > base


def test_language_model_knows_which_word_follows_which(spark):
    """Made-up words of one class that always follow each other in the same order."""
    words = [f"w{i:03}xx" for i in range(200)]
    texts = [" ".join(words[i:] + words[:i]) for i in range(0, 200, 5)] + [" ".join(words[100:140]), " ".join(words[139:99:-1])]
    rows = language_model.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") >= 40).collect()
    score = {r.doc_id: r.score for r in rows}
    assert score[40] > score[41] + 40


def test_language_model_scores_equal_plain_counts(spark):
    """Made-up texts; every n-gram is counted in dictionaries and only the class model is the library's own."""
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(["red", "blue", "green", "sand", "stone"], rng.integers(0, 9))) for _ in range(60)] + ["red unseen blue", ""]
    tokens = [[*t.split(), ""] for t in texts]
    grams = [(i, before if last else "", last, now) for i, ws in enumerate(tokens) for before, last, now in zip(["", "", *ws], ["", *ws], ws)]
    learned = [g[1:] for g in grams if g[0] < 50]
    count = lambda *at: Counter(tuple(g[i] for i in at) for g in learned)
    words = count(2)
    # The most frequent words have classes of their own, numbered by count and then by hash.
    hashed = lambda w: int(np.uint64(xxhash.xxh64_intdigest(w)).astype(np.int64))
    ranked = sorted((w for w, in words if w), key=lambda w: (-words[w,], hashed(w)))
    number = {"": 0, "unseen": language_model.letter_class("unseen")} | {w: i for i, w in enumerate(ranked, 1)}
    history = lambda before, last: number[before] * language_model.CLASSES + number[last]
    triples = Counter(history(b, l) * language_model.CLASSES + number[w] for b, l, w in learned)
    weights = language_model.train_classes(spark.createDataFrame(list(triples.items()), "triple long, n long"))
    expected = Counter()
    for i, before, last, now in grams:
        chance = language_model.class_chances(np.array([history(before, last)]), weights)[0, number[now]]
        for left, context in zip(language_model.LEFT, ([1], [0, 1])):
            of = (before, last, now)
            total = count(*context)[tuple(of[j] for j in context)]
            if total:
                chance = (1 - left) * count(*context, 2)[(*(of[j] for j in context), now)] / total + left * chance
        expected[i] += log10(chance)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in language_model.score_documents(docs, F.col("doc_id") >= 50).collect():
        assert row.score == pytest.approx(expected[row.doc_id], rel=1e-3)


def test_numbers_survive_packing():
    for values in ([], [0], [3, 0, 255], [2**63, 1, 2**64 - 1], list(range(70000))):
        assert language_model.from_bytes(language_model.to_bytes(np.array(values, np.uint64))).tolist() == values
    keys = np.array([5, 3, 5, 0, 3], np.uint64)
    for bits in (3, 64):
        distinct, places = language_model.grouped(keys, bits)
        assert distinct.tolist() == [0, 3, 5] and places.tolist() == [2, 1, 2, 0, 1]


def test_toxicity_sees_through_disguise(spark, none):
    """Made-up documents: the insult decides the label, also when it is spelled differently."""
    rng = np.random.default_rng(5)
    plain = ["table", "window", "garden", "people", "winter", "letter", "simple", "number"]
    text = lambda *more: " ".join([*rng.choice(plain, 20), *more])
    rows = [(i, text("idiot" if i % 3 == 0 else "friend"), int(i % 3 == 0)) for i in range(150)]
    tests = [(1000, text("1d10t")), (1001, text("i d i o t")), (1002, text("idiooooot")), (1003, text()), (1004, None), (1005, "")]
    docs = spark.createDataFrame([r[:2] for r in rows] + tests, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1003, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels, F.col("doc_id") >= 1000).collect()}
    assert [got[i].predicted for i in range(1000, 1006)] == [1, 1, 1, 0, 0, 0]
    assert all(got[i].predicted == y for i, _, y in rows) and got[1000].held_out
    assert toxicity.score_toxicity(none, labels).count() == 0


def test_toxicity_finds_word_ends_between_spaced_letters(spark):
    """Made-up documents: next to the spaced insult stand other single letters, or it starts with a digit."""
    rng = np.random.default_rng(6)
    plain = ["you", "are", "a", "man", "people", "winter", "letter", "simple", "number"]
    text = lambda *more: " ".join([*rng.choice(plain, 20), *more])
    rows = [(i, text("idiot" if i % 3 == 0 else "friend"), int(i % 3 == 0)) for i in range(150)]
    tests = ["you are a i d i o t man", "y o u i d i o t", "people 1 d 1 o t", "y o u f r i e n d", "letter 1 2 3 4"]
    docs = spark.createDataFrame([r[:2] for r in rows] + list(enumerate(tests, 1000)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [got[i] for i in range(1000, 1005)] == [1, 1, 1, 0, 0]


def test_toxicity_knows_words_of_documents_without_labels(spark):
    """Made-up documents: only those without a label have the harmless word that ends like the insult."""
    rng = np.random.default_rng(7)
    plain = ["table", "window", "garden", "people", "winter", "letter", "simple", "number"]
    text = lambda *more: " ".join([*rng.choice(plain, 20), *more])
    rows = [(i, text("hell" if i % 3 == 0 else "friend"), int(i % 3 == 0)) for i in range(150)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(i, text("shell")) for i in range(200, 350)]
                                 + [(1000, text("s h e l l")), (1001, text("h e l l"))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert (got[1000], got[1001]) == (0, 1)


def many_labelled(spark):
    """Made-up documents: the few insults stand in those whose ids come last by their hash."""
    ids = [r.id for r in spark.range(21_000).orderBy(F.xxhash64("id"), "id").collect()]
    toxic = set(ids[-300:])
    rows = [(i, "idiot people" if i in toxic else "friend people", int(i in toxic)) for i in range(len(ids))]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(1)


def test_toxicity_learns_from_every_label(spark):
    rows = many_labelled(spark)
    got = toxicity.score_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic")).join(rows, "doc_id")
    assert got.count() == 21_000 and got.where("predicted != toxic").count() == 0


def test_pipeline_learns_toxicity_from_every_label(spark, tmp_path):
    rows = many_labelled(spark)
    rows.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, rows.select("doc_id", "text"), str(tmp_path))
    assert kept.count() == 20_700 and kept.where("text LIKE '%idiot%'").count() == 0


def test_pipeline_judges_every_row_on_its_own(spark, tmp_path):
    """Made-up rows that repeat an id, lack one, or are the same throughout."""
    rng = np.random.default_rng(7)
    words = [f"word{i}" for i in range(500)]
    a, b, c, d = (" ".join(rng.choice(words, 80)) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, d), (None, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted([(1, b), (2, a), (3, c), (0, d)])
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        got = sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, "").collect())
        assert got == (want if stage is corpus_pipeline.drop_exact_copies else sorted([(1, b), (1, a), (3, c), (0, d)]))
    toxic = [(i, f"{x} idiot" if i % 2 else x, i % 2) for i, x in enumerate([x for x in (a, b, c, d) for _ in range(10)], 10)]
    spark.createDataFrame([(i, y) for i, _, y in toxic], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = docs.union(spark.createDataFrame([(i, x) for i, x, _ in toxic] + [(None, "idiot"), (1, "idiot")], "doc_id long, text string"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()
    assert len(kept) == len(rows) + 20 and not any("idiot" in r.text for r in kept)
