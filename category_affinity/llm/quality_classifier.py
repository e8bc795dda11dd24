"""Quality classifier on supervised subword embeddings.

A document is the average of learned vectors of its words, its word pairs and
the character n-grams inside words, all hashed into one table, and a softmax layer on that
average gives the class.  Stochastic gradient descent in numpy trains vectors
and layer in one task, from a bounded sample of labelled documents.  Scoring
runs in Arrow tasks over every whole text and ships only the model, whose size
is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.llm.storage import read_corpus_table
from category_affinity.llm.text_bytes import SPACE, Texts, chunks, mix, prefix_hashes, span_hashes, word_spans

BUCKET_BITS = 18
GRAM_SIZES = (2, 4)
GOOD = 0.7


@dataclass(frozen=True)
class Training:
    """Size of the labelled sample and the settings of gradient descent."""

    most_documents: int = 6000
    dimensions: int = 8
    epochs: int = 6
    rate: float = 0.5
    seed: int = 5


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features in turn: their places in the texts, ascending, and their buckets."""
    shift = np.uint64(64 - BUCKET_BITS)
    starts, ends = word_spans(texts.data)
    if len(starts):
        words = span_hashes(prefix_hashes(texts.data), starts, ends)
        yield starts, (words >> shift).astype(np.int64)
        # Two words in a row, hashed by their difference: any word said twice is one and the same feature.
        text = np.searchsorted(texts.starts, starts, "right")
        same = np.flatnonzero(text[1:] == text[:-1])
        yield starts[same + 1], (mix(words[same + 1] - words[same]) >> shift).astype(np.int64)
    spaces = np.concatenate([[0], np.cumsum(SPACE[texts.data])])
    for size in GRAM_SIZES:
        n = len(texts.data) - size + 1
        if n <= 0:
            continue
        # A gram may begin or end with the white space around a word, but not run across it.
        at = np.flatnonzero(spaces[size - 1 : size - 1 + n] == spaces[1 : n + 1])
        gram = np.full(len(at), size, np.uint64)
        for i in range(size):
            gram = (gram << np.uint64(8)) | texts.data[at + i]
        yield at, ((gram * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64)


def train(texts: list[str | None], labels: list[int], how: Training = Training()) -> tuple[np.ndarray, float]:
    """Learn from labelled texts; returns each bucket's pull towards label 1 and the bias.

    The pull is the bucket's vector times the difference of the two softmax
    rows, which is all that scoring needs.
    """
    rng = np.random.default_rng(how.seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, how.dimensions)).astype(np.float32) / how.dimensions
    layer, bias = np.zeros((2, how.dimensions), np.float32), np.zeros(2, np.float32)
    documents = []
    for text in texts:
        (one,) = chunks(pa.array([text or ""]))
        found = [buckets for _, buckets in _features(one)]
        buckets, counts = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
        documents.append((buckets, (counts / max(counts.sum(), 1)).astype(np.float32)))
    steps, done = max(how.epochs * len(texts), 1), 0
    for _ in range(how.epochs):
        for i in rng.permutation(len(texts)):
            buckets, share = documents[i]
            rate = how.rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[buckets]
            odds = layer @ mean + bias
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            pull = error @ layer
            layer -= rate * np.outer(error, mean)
            bias -= rate * error * 0.1
            # A gram's share is small, so its step is scaled up to that of a whole word.
            vectors[buckets] -= rate * np.outer(np.minimum(share * 50, 1), pull)
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def score_batch(column: pa.Array, pulls: np.ndarray, bias: float) -> np.ndarray:
    """Chance of label 1 for every text of a column."""
    scores = np.zeros(len(column))
    for texts in chunks(column):
        total, count = np.zeros(len(texts.starts)), np.zeros(len(texts.starts))
        for at, buckets in _features(texts):
            running = np.concatenate([[0.0], np.cumsum(pulls[buckets], dtype=np.float64)])
            # A gram that starts with the space before a text belongs to that text.
            first, last = np.searchsorted(at, texts.starts - 1), np.searchsorted(at, texts.ends)
            total += running[last] - running[first]
            count += last - first
        odds = total / np.maximum(count, 1) + bias
        scores[texts.first_row : texts.first_row + len(odds)] = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return scores


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, fixed by their id, whose labels are never learnt."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> DataFrame:
    """Up to ``most_documents`` labelled documents outside the held-out quarter, drawn by a hash of the id."""
    known = labels.where("quality IN (0, 1)").select(F.col("doc_id").alias("_labelled"), "quality").where(
        ~held_out("_labelled")
    )
    drawn = known.orderBy(F.xxhash64("_labelled"), "_labelled", "quality").limit(how.most_documents)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_labelled"))


def trained_model(sample: DataFrame, how: Training) -> tuple[np.ndarray, float]:
    """``train`` on a bounded sample, in one task that Spark runs again if its executor is lost; zeros if it is empty."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending"), ("text", "ascending")])
        pulls, bias = train(table["text"].to_pylist(), table["quality"].to_pylist(), how)
        return pa.table({"pulls": [pulls.astype(np.float32).tobytes()], "bias": [bias]})

    rows = sample.select("doc_id", "quality", "text").groupBy().applyInArrow(fit, "pulls binary, bias double").collect()
    if not rows:
        return np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    return np.frombuffer(rows[0].pulls, np.float32), rows[0].bias


def score_quality(
    docs: DataFrame, labels: DataFrame, how: Training = Training(), column: str = "quality_score"
) -> DataFrame:
    """``docs`` with a last column ``column`` from 0 to 1, higher where label 1 is likelier.

    Scores depend on the text alone; null and empty texts get the score that
    the bias gives.  Labels other than 0 and 1 are ignored, and without any
    labels every text scores 0.5.  ``docs`` needs ``doc_id`` and ``text``; a column
    of the score's name is replaced, and rows may repeat.
    """
    docs = docs.drop(column)
    pulls, bias = trained_model(labelled_sample(docs, labels, how), how)
    model = docs.sparkSession.sparkContext.broadcast((pulls, bias))
    # Inside a struct the documents' columns may have any names.
    whole_docs = docs.select(F.struct("*").alias("doc"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_batch(batch.column(0).field("text"), *model.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc", "score"])

    scored = whole_docs.mapInArrow(score, whole_docs.withColumn("score", F.lit(0.0)).schema)
    return scored.select("doc.*", F.col("score").alias(column))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, read_corpus_table(spark, data_dir, "labels"))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD).cast("int").alias("predicted"),
    )
