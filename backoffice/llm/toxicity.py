"""Toxic documents, found in text restored from disguised spellings.

Words may be disguised by look-alike characters (``1d10t``), by repeated letters
(``looooser``) or by spaces and marks between letters (``s t u p i d``).  The
disguise is taken as a noisy channel: a lattice holds, for every character, the
letters it may stand for, and Viterbi decoding picks the likeliest word under a
character language model of the corpus.  Between characters that stand alone, a
second lattice chooses at every gap whether a word goes on or ends, by the words of
the corpus.  The restored text is then scored.

The score is a logistic regression on word beginnings, so that inflected and
compound forms count like the words they start with.  The beginnings are those
that toxic documents have most above others, so a text without any is clean.  They are
counted over all labelled documents, and Spark fits the regression to all of them; the
character model counts the letters and words of all texts.

Missing and empty texts get the score of a text without any sign of toxicity.
Every input row gives a row, repeated ones too; documents without a label, or with
a missing one, are scored but not learned from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.session import new_run_id, shared_dir

LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøœùúûüýÿß"
# What a character may stand for besides itself
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "¢": "c"}
_CODES = {letter: code for code, letter in enumerate(LETTERS, 1)}  # 0 stands for either end of a word
_SIZE = len(LETTERS) + 1
_WORD = re.compile(r"[^\W_]+")
_MARKS = "".join(re.escape(c) for c in LOOKALIKES if not c.isdigit())
_GAP = re.compile(r"[\s.\-_*]+")
_SPACED = re.compile(rf"(?<!\S)(?:[^\W_]|[{_MARKS}])(?:[\s.\-_*]+(?:[^\W_]|[{_MARKS}])(?![^\W_])){{2,}}")
_TOKEN = re.compile(rf"[\w{_MARKS}]+")
_DISGUISE = re.compile(rf"[0-9{_MARKS}]|([^\W\d_])\1\1")
_LETTER = re.compile(r"[^\W\d_]")
PREFIXES = range(3, 9)
REGULARISATION = 1e-5
ID_SLOTS = 1 << 26
LONGEST_SPACED = 24  # letters of a word with gaps in it
COUNTED_ROWS = 1_000  # texts whose words or signs are counted at once, before Spark adds the counts up


class CharacterModel:
    """Log probabilities of a letter after the two before it, interpolated with shorter contexts, and of whole words."""

    def __init__(self, counts: np.ndarray, words: dict[str, int]):
        self.all_words = log(sum(words.values()) + 1)
        self.words = {word: log(n) - self.all_words for word, n in words.items()}
        three = counts.reshape(_SIZE, _SIZE, _SIZE).astype(np.float64)
        two, one = three.sum(0), three.sum((0, 1))
        chance = (one + 1) / (one.sum() + _SIZE)
        chance = (two + 5 * chance) / (two.sum(1, keepdims=True) + 5)
        chance = (three + 5 * chance) / (three.sum(2, keepdims=True) + 5)
        self.log = np.log(chance).tolist()

    def restore(self, word: str) -> str:
        """The likeliest word behind a disguised one; unchanged if it has characters that stand for no letter."""
        lattice = []  # for every run of one character, the letter strings it may stand for, with their cost
        for character, run in groupby(word):
            length = len(list(run))
            letters = character if character in _CODES else LOOKALIKES.get(character)
            if not letters:
                return word
            lattice.append([(x * n, 0.0 if n == length else 2.0) for x in letters for n in {1, min(length, 2)}])
        best = {(0, 0): (0.0, "")}
        for choices in [*lattice, [("", 0.0)]]:
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in best.items():
                for letters, cost in choices:
                    x, y, total = a, b, score - cost
                    for code in map(_CODES.get, letters) if letters else (0,):
                        total += self.log[x][y][code]
                        x, y = y, code
                    if (x, y) not in reached or total > reached[x, y][0]:
                        reached[x, y] = (total, text + letters)
            best = reached
        return max(best.values())[1]


    def join(self, run: str) -> str:
        """The words behind single characters with gaps between them; a run without letters stays as it is."""
        if not _LETTER.search(run):
            return run
        characters, restored = _GAP.sub("", run), {}
        best = [(0.0, 0)]  # for every gap, the score up to it and where its last word starts
        for end in range(1, len(characters) + 1):
            choices = []
            for start in range(max(0, end - LONGEST_SPACED), end):
                part = characters[start:end]
                if part not in restored:
                    word = self.restore(part)
                    restored[part] = word, self.words.get(word, -self.all_words - 2.3 * len(word))  # unknown words: a tenth for each letter
                choices.append((best[start][0] + restored[part][1], start))
            best.append(max(choices))
        words, end = [], len(characters)
        while end:
            start = best[end][1]
            words.append(restored[characters[start:end]][0])
            end = start
        return " ".join(reversed(words))


def slices(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list[list]]:
    """The columns' values, for a bounded number of rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), COUNTED_ROWS):
            some = batch.slice(start, COUNTED_ROWS)
            yield [some.column(name).to_pylist() for name in columns]


def word_counts(docs: DataFrame, most: int = 50_000) -> dict[str, int]:
    """The most frequent words and how often they occur."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, in slices(batches, "text"):
            found = Counter(word for text in texts for word in _WORD.findall((text or "").lower()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Behind coalesce, tasks pick the words; without it, every partition would send that many to the driver.
    return {row["word"]: row["n"] for row in counts.orderBy(F.desc("n"), "word").limit(most).coalesce(1).collect()}


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow each other in the words of all documents; a table of fixed size."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.full(0x110000, -1, np.int32)
        codes[[ord(x) for x in LETTERS]] = range(1, _SIZE)
        codes[[ord(x) for x in " \n\t.,;:?"]] = 0
        total = np.zeros(_SIZE**3, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                if text:
                    x = codes[np.frombuffer(f" {text} ".lower().encode("utf-32-le", "replace"), np.uint32)]
                    x = x[np.concatenate([[True], (x[1:] != 0) | (x[:-1] != 0)])]  # one end between words
                    before = np.concatenate([[0], x[:-2]])
                    before[x[:-1] == 0] = 0  # nothing is known before a word's first letter
                    known = (x[1:] >= 0) & (x[:-1] >= 0) & (before >= 0)
                    total += np.bincount(((before * _SIZE + x[:-1]) * _SIZE + x[1:])[known], minlength=_SIZE**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["letters", "n"])

    counts = np.zeros(_SIZE**3, np.int64)
    for row in docs.select("text").mapInArrow(counted, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).collect():
        counts[row["letters"]] = row["n"]
    return counts


def signs(text: str | None, model: CharacterModel, known: dict[str, tuple[str, ...]], wanted: set[str] | None = None) -> set[str]:
    """The beginnings of all words of the restored text, or those of them that are wanted.

    ``known`` remembers the beginnings for each word as it was written.
    """
    text = _SPACED.sub(lambda m: model.join(m[0]), (text or "").lower())
    found: set[str] = set()
    for token in set(_TOKEN.findall(text)):
        beginnings = known.get(token)
        if beginnings is None:
            if len(known) > 50_000:
                known.clear()
            restored = model.restore(token) if _DISGUISE.search(token) and _LETTER.search(token) else token
            beginnings = tuple([word[:n] for word in ((restored,) if restored.isalnum() else _WORD.findall(restored))
                                for n in PREFIXES if len(word) >= n and (wanted is None or word[:n] in wanted)])
            known[token] = beginnings
        found.update(beginnings)
    return found


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of labelled documents, with their labels.

    A bitmap of hashed ids, 8 MB at most, leaves out nearly all other documents before
    the join, so that their rows are not exchanged.  The labels are never gathered in one
    place, however few they are, so the join works alike at every size.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS)) + 1
    bitmaps = (labels.where("doc_id IS NOT NULL").groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.expr("shiftright(byte, cast(place % 8 AS int)) & 1 = 1")
    return (docs.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmaps), "bucket")
            .select(*docs.columns, byte.alias("byte"), place.alias("place")).where(marked)
            .select(*docs.columns).join(labels.hint("merge"), "doc_id"))


def best_signs(labelled: DataFrame, toxic_rows: int, clean_rows: int, model: CharacterModel, most: int) -> list[str]:
    """The beginnings whose share among toxic documents is most above that among clean ones."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}
        for columns in slices(batches, "text", "toxic"):
            found = Counter(), Counter()
            for text, toxic in zip(*columns):
                found[toxic].update(signs(text, model, known))
            for toxic, counts in enumerate(found):
                yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([toxic] * len(counts), pa.int32()),
                                                  pa.array(list(counts.values()), pa.int64())], ["sign", "toxic", "n"])

    share = lambda toxic, rows: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0)) / max(1, rows)
    best = (labelled.select("text", "toxic").mapInArrow(counted, "sign string, toxic int, n long").groupBy("sign")
            .agg(share(1, toxic_rows).alias("in_toxic"), share(0, clean_rows).alias("in_clean"))
            .where("in_toxic > in_clean").orderBy(F.desc(F.sqrt("in_toxic") - F.sqrt("in_clean")), "sign").limit(most))
    return [row["sign"] for row in best.select("sign").collect()]


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, max_signs: int = 2_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Rows for which ``held_out``
    holds, an expression on ``doc_id``, are scored but never learned from.
    """
    held_out = F.coalesce(held_out if held_out is not None else F.lit(False), F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic IN (0, 1)").where(~held_out)
    spark, folder = docs.sparkSession, shared_dir(docs.sparkSession, "toxicity", new_run_id())
    toxic_rows, clean_rows = (n or 0 for n in with_labels(docs.select("doc_id"), labels).agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())

    model = CharacterModel(letter_counts(docs), word_counts(docs))
    wanted = best_signs(with_labels(docs, labels), toxic_rows, clean_rows, model, max_signs)

    def signs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}
        chosen = set(wanted)
        for batch in batches:
            found = [sorted(signs(text, model, known, chosen)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.string()))], ["doc_id", "signs"])

    # The signs take little room in files, and both the regression and the scores need them.
    docs.mapInArrow(signs_of, "doc_id long, signs array<string>").write.parquet(f"{folder}/signs")
    found = spark.read.parquet(f"{folder}/signs")
    if wanted and toxic_rows and clean_rows:
        vectors = CountVectorizerModel.from_vocabulary(wanted, "signs", "features")
        # Documents with the same signs and label are one row with their joint weight, which gives the same regression.
        # The fit reads them several times, so they are written first.
        with_labels(found, labels).groupBy("signs", "toxic").agg(F.count("*").alias("n")).write.parquet(f"{folder}/alike")
        alike = spark.read.parquet(f"{folder}/alike")
        weight = F.col("n") * F.when(F.col("toxic") == 1, 0.5 / toxic_rows).otherwise(0.5 / clean_rows)  # both labels weigh the same in total
        regression = LogisticRegression(labelCol="toxic", weightCol="weight", regParam=REGULARISATION, standardization=False)
        # Every step of the fit exchanges a gradient for each partition, so there are no more of them than cores.
        fitted = regression.fit(vectors.transform(alike).select("features", "toxic", weight.alias("weight"))
                                .coalesce(spark.sparkContext.defaultParallelism))
        scored = fitted.transform(vectors.transform(found)).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = found.withColumn("score", F.lit(0.5 if toxic_rows and clean_rows else 1 / (1 + exp(5))))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; a fifth of the labels, by ``doc_id`` hash, is held out."""
    return score_toxicity(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"),
                          held_out=F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
