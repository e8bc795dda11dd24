"""Resampling documents towards a target distribution by importance weights.

Texts are described by hashed features: every word and every pair of
neighbouring words falls into one of a fixed number of buckets.  A bucket's gain
says how much more often the target texts use it than the corpus does, and a
document's weight is the mean gain of its features.  Gumbel noise, drawn from a
hash of the document's id, turns "keep the highest scores" into a weighted draw
without replacement that any rerun repeats.

The highest scores are found without sorting all of them.  Each partition reports
the median of its scores and how many it holds; the median of these medians,
weighted by the numbers, is a cut that leaves at least a fixed fraction of all
scores on either side.  The side that cannot hold the last winner is discarded,
until the cut is the last winner itself.  Only the winners are then sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.llm.storage import read_corpus_table, shuffle_partitions, written

BUCKETS = 10_000
SHARE_PERCENT = 25
MIN_WORDS = 20
SEED = 7

# Tasks that add up the partitions' counts.
ADDING_TASKS = 8

# Digits, letters and everything beyond ASCII, in UTF-8 text already lower-cased.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# Scores are ordered from the highest, equal ones by id from the smallest.
ORDER = ["down", "id"]
_LAST = 2**63 - 1


def feature_buckets(text: bytes | None, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each word and each pair of neighbours."""
    words = WORD.findall((text or b"").lower())
    hashes = list(map(crc32, words))
    hashes += list(map(crc32, [b" " + w for w in words[1:]], hashes))
    return len(words), np.array(hashes, np.int64) % buckets


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    return (value.as_py() for value in batch.column("text").cast(pa.large_binary()))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket.

    One array of ``buckets`` numbers is kept for each partition.  A few tasks add
    these up, and the driver receives one array from each of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch):
                total += np.bincount(feature_buckets(text, buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_pydict({"counts": [total]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += counts.values.to_numpy()
        yield pa.RecordBatch.from_pydict({"counts": [total]})

    schema = "counts array<long>"
    sums = texts.select("text").mapInArrow(count, schema).repartition(ADDING_TASKS).mapInArrow(add, schema)
    return sum((np.array(row["counts"]) for row in sums.collect()), np.zeros(buckets, np.int64))


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array(
        [math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the id and the seed only."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                n_words, features = feature_buckets(text, len(gains))
                total = int(gains[features].sum())
                rows.append((n_words, len(features), total // len(features) if len(features) else 0))
            figures = [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * 3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *figures], ["doc_id", "n_words", "n_features", "weight"]
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text")
        .mapInArrow(weigh, f"doc_id {doc_id}, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    )


def _weighted_median(medians: list[tuple]) -> tuple | None:
    """The (down, id) at which half of the total size is reached; ``medians`` holds (down, id, size)."""
    half, seen = sum(m[2] for m in medians) / 2, 0
    for down, key, size in sorted(medians):
        seen += size
        if seen >= half:
            return down, key
    return None


def _median_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's weighted median and size, for the keys before and for those after the last cut."""
    medians: dict[bool, list] = {False: [], True: []}
    for batch in batches:
        after, down, ids = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        for side, found in medians.items():
            rows = np.flatnonzero(after == side)
            if len(rows):
                middle = rows[np.lexsort((ids[rows], down[rows]))[(len(rows) - 1) // 2]]
                found.append((int(down[middle]), int(ids[middle]), len(rows)))
    sides = [(side, *_weighted_median(found), sum(m[2] for m in found)) for side, found in medians.items() if found]
    if sides:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*sides)], ["after", "down", "id", "size"])


def cutoff_key(keys: DataFrame, wanted: int) -> tuple[int, int]:
    """The key (down, id) that stands at place ``wanted``, from 1, of all ``keys`` in ascending order.

    ``keys`` is a written table.  Once three quarters of what it holds are
    discarded, the rest is written anew, so all rounds together read little more
    than the first ones.
    """
    key = F.struct(*ORDER)

    def bound(cut: tuple[int, int]) -> Column:
        return F.struct(*(F.lit(v).cast("long").alias(name) for v, name in zip(cut, ORDER)))

    cut, held = (-_LAST - 1, -_LAST - 1), None
    while True:
        sides = (
            keys.where(key != bound(cut))
            .select((key > bound(cut)).alias("after"), *ORDER)
            .mapInArrow(_median_of_batches, "after boolean, down long, id long, size long")
            .collect()
        )
        sizes = {side: sum(r["size"] for r in sides if r["after"] == side) for side in (False, True)}
        equal = 0 if held is None else held - sum(sizes.values())
        held = sum(sizes.values()) if held is None else held
        if sizes[False] < wanted <= sizes[False] + equal:
            return cut
        after = wanted > sizes[False]
        wanted -= (sizes[False] + equal) if after else 0
        keys = keys.where(key > bound(cut) if after else key < bound(cut))
        if 4 * sizes[after] <= held:
            keys = written(keys, "remaining_scores")
        held = sizes[after]
        cut = _weighted_median([(r["down"], r["id"], r["size"]) for r in sides if r["after"] == after])


def _ranked(winners: DataFrame) -> DataFrame:
    """Add ``rank``, from 1, by sorting ranges side by side and counting the ranges before each."""
    ranged = written(
        winners.repartitionByRange(shuffle_partitions(winners.sparkSession), *ORDER).withColumn(
            "range", F.spark_partition_id()
        ),
        "winners",
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, whose number is the shuffle width.
    starts = (
        ranged.groupBy(F.col("range").alias("_range"))
        .agg(F.count("*").alias("_rows"))
        .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy("range").orderBy(*ORDER))
    return ranged.join(F.broadcast(starts), F.col("range") == F.col("_range")).withColumn("rank", F.col("_start") + place)


def resample(
    docs: DataFrame,
    target: DataFrame,
    share_percent: int = SHARE_PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``share_percent`` of the documents of at least ``min_words`` words so that they resemble ``target``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``target`` has
    ``text``; other columns are ignored.  Returns every document's ``doc_id,
    n_words, n_features, weight, score, rank``; rank is null for those not
    drawn.  Null and empty texts have no features and weight 0.  Repeated rows
    count each by itself, a null id ranks behind equal scores, and either table
    may be empty.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = written(score_documents(docs, gains, seed), "scored_documents")
    keyed = scored.withColumns({"down": -F.col("score"), "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))})
    enough = F.col("n_words") >= min_words
    wanted = share_percent * scored.where(enough).count() // 100
    columns = scored.columns
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    down, last_id = cutoff_key(keyed.where(enough).select(*ORDER), wanted)
    ahead = enough & ((F.col("down") < down) | ((F.col("down") == down) & (F.col("id") <= last_id)))
    # Copies of the last winner's row can be more than are wanted.
    rank = F.when(F.col("rank") <= wanted, F.col("rank").cast("long")).alias("rank")
    drawn = _ranked(keyed.where(ahead)).select(*columns, rank)
    return drawn.unionByName(keyed.where(~ahead).select(*columns, F.lit(None).cast("long").alias("rank")))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    drawn = resample(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
