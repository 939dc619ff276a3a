"""Importance resampling against a plain computation, on small made-up rows."""

import hashlib
import re
import zlib
from collections import Counter
from math import floor, log

from backoffice.llm.resampling import resample

LONG = "Alpha beta, GAMMA-delta 42 " * 4000
TEXTS = [None, "", " \x00\x7f--", "É é İ ı ß 漢字 x1_y2", LONG, LONG, "x" * 300_000,
         *(" ".join(f"w{(i * j) % 37}" for j in range(15 + i)) for i in range(40))]
TARGET = ["w1 w2 w3 w5 w8", None, "alpha BETA é", "w1 w2 w3 w5 w8"]


def plain(rows, target, percent, min_words, max_run, buckets):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def features(text):
        found = words(text)
        return [zlib.crc32(" ".join(found[i:i + n]).encode()) % buckets for n in range(1, max_run + 1) for i in range(len(found) - n + 1)]

    have, want = (Counter(b for text in texts for b in features(text)) for texts in ([t for _, t in rows], target))
    total, target_total = sum(have.values()) + buckets, sum(want.values()) + buckets
    out = []
    for doc_id, text in rows:
        gains = [floor(1000 * log((want[b] + 1) * total / ((have[b] + 1) * target_total))) for b in features(text)]
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        out.append([doc_id, len(words(text)), len(gains), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2 ** 32))), None])
    eligible = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(eligible[:percent * len(eligible) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out), key=str)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_resampling_equals_a_plain_computation(spark):
    rows = [*enumerate(TEXTS), (9, TEXTS[9]), (10, "w1 w2 " * 30)]  # repeated rows and ids
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, rank int, features int").repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    for settings in ((10, 20, 1, 10_000), (50, 3, 3, 97)):
        percent, min_words, max_run, buckets = settings
        got = resample(docs, target, percent, min_words, max_run, buckets)
        assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
        assert rows_of(got) == plain(rows, TARGET, *settings)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "d e f")], "doc_id long, text string")
    target = spark.createDataFrame([("a b",)], "text string")
    assert resample(docs.limit(0), target).count() == 0
    assert sorted(r.rank for r in resample(docs, target.limit(0), percent=100, min_words=1).collect()) == [1, 2, 3]
