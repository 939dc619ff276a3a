"""Whole runs of the corpus pipeline over small documents made up for the test."""

import corpus_pipeline
from corpus_pipeline import row_key, with_row_keys


def write(spark, folder, rows, labels=()):
    spark.createDataFrame(rows, "doc_id long, text string, row_key long, key string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_a_column_named_like_the_key_decides_nothing(spark, tmp_path):
    text = lambda i: " ".join(f"word{(i + 1) * j * j % 1009}" for j in range(60))
    rows = [(i, text(i), 7, "k") for i in range(12)] + [(20, text(3), 7, "k"), (21, text(4).upper(), 7, "k"), (5, text(40), 7, "k"), (None, text(41), 7, "k")]
    packed = corpus_pipeline.run(spark, write(spark, tmp_path, rows)).collect()
    assert sorted(str(r.doc_id) for r in packed if r.piece == 0) == sorted(map(str, [0, 1, 2, *range(5, 12), 5, 20, 21, None]))


def test_keys_stay_when_files_are_split_differently(spark, tmp_path):
    folder = write(spark, tmp_path, [(i, f"text {i}", None, None) for i in range(500)])
    docs = with_row_keys(spark.read.parquet(f"{folder}/documents.parquet"))
    assert row_key(docs) == "row_key_" and with_row_keys(docs) is docs
    seen = []
    for size in ("128m", "1k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        seen.append(sorted(map(tuple, docs.select("doc_id", row_key(docs)).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert seen[0] == seen[1] and len({key for _, key in seen[0]}) == 500


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [])).count() == 0
