"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with all their columns; the last one returns the packed sequences.
Between stages the documents are written to the session's shared folder, so a
lost executor repeats part of one stage at most.

Every row has a key of its own, which the first stage gives it and the others carry
on.  Rows are kept or dropped by it, so those that repeat a ``doc_id`` or lack one are
judged one by one.  Keys depend on how Spark happens to split the files, so the keyed
rows are written before anything uses them.  The key's column is marked in the schema,
and its name is one that the documents don't have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.llm.exact_dedup import duplicate_owners
from backoffice.llm.packing import pack
from backoffice.llm.simhash import similar_groups
from backoffice.llm.toxicity import score_toxicity
from backoffice.llm.word_ids import tokenizer_path
from backoffice.session import new_run_id, shared_dir


_KEY = {"corpus_pipeline.row_key": True}  # metadata of the key's column, which files keep


def row_key(docs: DataFrame) -> str | None:
    """The name of the column that holds the keys, if the documents have them."""
    return next((f.name for f in docs.schema if f.metadata == _KEY), None)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a key for every row, written to the shared folder unless they had keys already."""
    if row_key(docs):
        return docs
    name, taken = "row_key", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    path = shared_dir(docs.sparkSession, "corpus", new_run_id())
    docs.withColumn(name, F.monotonically_increasing_id().alias(name, metadata=_KEY)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _named_by_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.col(row_key(docs)).alias("doc_id"), "text")


def _first_of_each(docs: DataFrame, groups: DataFrame, order: Column) -> DataFrame:
    """The row that comes first in every group, by ``order`` and then by key; ``groups`` has the rows' ``key`` and ``group``."""
    keys = docs.select(F.col(row_key(docs)).alias("key"), "doc_id")
    first = groups.join(keys, "key").groupBy("group").agg(F.min_by("key", F.struct(order, "key")).alias("key"))
    return docs.join(first, docs[row_key(docs)] == first["key"], "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the ``labels`` table, does not reject."""
    docs = with_row_keys(docs)
    keys = docs.select("doc_id", F.col(row_key(docs)).alias("key"))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic").join(keys, "doc_id")
    scores = score_toxicity(_named_by_key(docs), labels.select(F.col("key").alias("doc_id"), "toxic"))
    toxic = scores.where("predicted = 1").select(F.col("doc_id").alias("key"))
    return docs.join(toxic, docs[row_key(docs)] == toxic["key"], "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every text, ignoring the case of A-Z: the one with the largest id."""
    docs = with_row_keys(docs)
    groups = duplicate_owners(_named_by_key(docs)).select(F.col("doc_id").alias("key"), F.col("keep_id").alias("group"))
    return _first_of_each(docs, groups, F.struct(F.col("doc_id").isNull(), F.bitwise_not("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group linked by fingerprints that differ in at most 4 bits: the one with the smallest id."""
    docs = with_row_keys(docs)
    groups = (similar_groups(_named_by_key(docs), shingle_words=4, max_bits=4)
              .select(F.col("doc_id").alias("key"), F.col("component_id").alias("group")))
    return _first_of_each(docs, groups, F.struct(F.col("doc_id").isNull(), "doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in sequences of 2048 tokens."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    folder = shared_dir(spark, "corpus", new_run_id())
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
