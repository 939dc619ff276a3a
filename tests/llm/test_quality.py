"""Quality scores: the vote against a plain one, accuracy on held-out labels, and odd rows made up for the test."""

import numpy as np

from backoffice.llm.quality import run_score_quality, score_quality, shape, vote
from tests.conftest import data_dir


def test_vote_equals_a_plain_one():
    rng = np.random.default_rng(3)
    rows, labelled = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rng.normal(size=(20, 8)), rng.normal(size=(50, 8))))
    labels = rng.integers(0, 2, 50).astype(float)
    for row, score in zip(rows, vote(rows, labelled, labels, 7)):
        nearest = sorted(((float(row @ other), label) for other, label in zip(labelled, labels)), reverse=True)[:7]
        assert abs(score - sum(s * x for s, x in nearest) / sum(s for s, _ in nearest)) < 1e-9


def test_shapes():
    assert [shape(w) for w in ("word", "Word.###", "ABC!!", "2021-06-15", "éÉ", "—")] == ["a", "Aa.#", "A!", "9-9-9", "aA", "—"]


def test_held_out_documents_are_told_apart(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = run_score_quality(spark, folder).join(labels, "doc_id").where("held_out AND quality IS NOT NULL").collect()
    bad, good = ([r.predicted for r in rows if r.quality == q] for q in (0, 1))
    assert len(bad) > 80 and sum(bad) <= 0.1 * len(bad)
    assert sum(good) >= 0.98 * len(good)


def test_odd_rows(spark):
    texts = [None, "", " ", "fine words here", "BAD!! BAD!!", "fine words here", "fine words " * 50_000, "x" * 500_000]
    docs = spark.createDataFrame([(i, t, 0.5, "en") for i, t in enumerate(texts)] + [(None, "fine words", 0.1, "en")],
                                 "doc_id long, text string, score double, label string")
    labels = spark.createDataFrame([(3, 1), (3, 1), (4, 0), (5, None), (6, 7), (99, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, labels, neighbours=1).collect()}
    assert len(got) == 9 and all(0 <= r.score <= 1 for r in got.values())
    assert got[3].score == got[5].score == 1 and got[4].predicted == 0 and got[None].predicted == 1
    assert {got[i].score for i in (0, 1, 2)} == {2 / 3}
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.0}
    assert score_quality(docs.limit(0), labels).count() == 0
