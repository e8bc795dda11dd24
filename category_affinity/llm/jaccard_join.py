"""N-gram Jaccard join: groups of documents that share most of their word shingles.

The join is exact.  Two similar sets must share one of their rarest shingles,
so only those are indexed, after shingles that occur in a single set have
dropped out.  Relations between sets then save most of the comparisons:

* Index lists are cut into blocks of like set sizes, and whole blocks are
  skipped where sizes, or positions in the lists, rule a link out.
* Each block has a leader; which set leads depends on the shingle, so a set meets
  a few different ones.  Every set's overlap with its leaders is computed first.  Sets linked to one leader are in one group without being
  compared with each other, and as the Jaccard distance obeys the triangle
  inequality, two sets whose distances to a common leader differ too much
  cannot be linked.  Only what is left is compared, set by set.

Equal sets count as one set.  Sets travel as arrays of 64-bit numbers made of a
shingle's frequency and hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.llm.components import connected_components
from category_affinity.llm.storage import read_corpus_table, written
from category_affinity.llm.text_bytes import chunks, mix, prefix_hashes, span_hashes, word_spans

SHINGLE_WORDS = 5
# Documents are linked from a Jaccard similarity of 3/4: the shared part is then
# at least 3/7 of both sizes together, and sizes differ by a third at most.
LEAST, MOST = 3, 4
LEADERS = 4

# Shingles that a task holds at a time while they are counted.
BUCKET_SHINGLES = 1 << 21

# A shared shingle is one number: its frequency, up to a limit, above bits of its hash.
FREQUENCY_BITS = 16


@dataclass
class ShingleSets:
    """Sets laid end to end: set i is ``shingles[ends[i - 1]:ends[i]]``, ascending."""

    shingles: np.ndarray
    sizes: np.ndarray


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> ShingleSets:
    """Distinct word shingles of every text of a column.

    A text with fewer words than ``width`` has all of them as its one shingle.
    """
    found, sizes = [], np.zeros(len(column), np.int64)
    multipliers = [np.uint64(2 * 0x9E3779B97F4A7C15 * (k + 3) + 1 & (1 << 64) - 1) for k in range(width)]
    for texts in chunks(column):
        starts, ends = word_spans(texts.data)
        words = span_hashes(prefix_hashes(texts.data, ignore_case=True), starts, ends)
        first, last = np.searchsorted(starts, texts.starts), np.searchsorted(starts, texts.ends)
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        rolled = sum(padded[k : k + len(words)] * multipliers[k] for k in range(width)) if len(words) else words
        rolled = mix(rolled)
        for i, (a, b) in enumerate(zip(first.tolist(), last.tolist(), strict=True)):
            if b - a >= width:
                one = np.unique(rolled[a : b - width + 1])
            elif b > a:  # the number of words keeps it apart from longer texts
                one = mix(np.array([sum(int(w) * int(m) for w, m in zip(words[a:b], multipliers, strict=False)) + b - a & (1 << 64) - 1], np.uint64))
            else:
                continue
            found.append(one)
            sizes[texts.first_row + i] = len(one)
    return ShingleSets(np.concatenate(found) if found else np.zeros(0, np.uint64), sizes)


def _fingerprints(sets: ShingleSets) -> np.ndarray:
    """One 64-bit value for each set, equal for equal sets; 0 for empty ones."""
    out, filled = np.zeros(len(sets.sizes), np.uint64), np.flatnonzero(sets.sizes)
    if len(filled):
        starts = (np.cumsum(sets.sizes) - sets.sizes)[filled]
        out[filled] = mix(np.add.reduceat(mix(sets.shingles ^ np.uint64(0xA5A5A5A5)), starts) + sets.sizes[filled].astype(np.uint64))
    return out


def set_summaries(docs: DataFrame) -> DataFrame:
    """``doc_id, n, same``: set size, and a value that equal sets have in common (null for empty sets)."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1))
            same = pa.array(_fingerprints(sets).view(np.int64), mask=sets.sizes == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets.sizes), same], ["doc_id", "n", "same"])

    return docs.select("doc_id", "text").mapInArrow(summarise, "doc_id long, n long, same long")


def _packed(bucket: np.ndarray, owner: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row a bucket: its owners, how many values each has there, and those values."""
    order = np.argsort(bucket, kind="stable")
    bucket, owner, values = bucket[order], owner[order], values[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    owners, counts, packed = [], [], []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        starts = np.flatnonzero(np.diff(owner[a:b], prepend=~owner[a : a + 1]))
        owners.append(owner[a:b][starts].tobytes())
        counts.append(np.diff(starts, append=b - a).astype(np.int32).tobytes())
        packed.append(values[a:b].tobytes())
    columns = [pa.array(bucket[edges[:-1]], pa.int32()), *(pa.array(c, pa.binary()) for c in (owners, counts, packed))]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "doc_ids", "counts", "shingles"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Owner and value of everything in packed rows."""

    def column(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)

    return np.repeat(column("doc_ids", np.int64), column("counts", np.int32)), column("shingles", np.int64)


def repeated_shingles(docs: DataFrame, n_shingles: int) -> DataFrame:
    """Shingles that more than one set has: ``doc_id, shared``, one row a document.

    ``shared`` is an ascending array of numbers that sort by frequency.  Shingles
    are dealt into buckets by hash to be counted, then back into buckets of
    documents.  Both times they travel as packed arrays, one at most for each pair
    of buckets.  The number of buckets follows from ``n_shingles``, the size of all
    sets together, so more partitions do not mean more rows.  Of equal sets in one
    batch only that of the smallest doc_id is sent, so copies hardly add to a bucket.
    """
    buckets = np.uint64(-(-n_shingles // BUCKET_SHINGLES) or 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            sets = shingle_sets(batch.column(1))
            by_id = np.argsort(doc_ids, kind="stable")
            _, first = np.unique(_fingerprints(sets)[by_id], return_index=True)
            chosen = np.zeros(len(doc_ids), bool)
            chosen[by_id[first]] = True
            sent = np.repeat(chosen, sets.sizes)
            shingles = sets.shingles[sent]
            yield _packed(((shingles >> np.uint64(20)) % buckets).astype(np.int32), np.repeat(doc_ids, sets.sizes)[sent], shingles)

    def match(table: pa.Table) -> pa.Table:
        owner, shingles = _unpacked(table)
        order = np.argsort(shingles)
        starts = np.flatnonzero(np.diff(shingles[order], prepend=~shingles[order[:1]]))
        runs = np.diff(starts, append=len(order))
        frequency = np.repeat(runs, runs)
        kept = order[frequency > 1]
        frequency = frequency[frequency > 1]
        by_owner = np.argsort(owner[kept], kind="stable")
        kept, frequency = kept[by_owner], frequency[by_owner]
        hashed = shingles[kept].view(np.uint64) >> np.uint64(FREQUENCY_BITS + 1)
        common = np.minimum(frequency, (1 << FREQUENCY_BITS) - 1) << (63 - FREQUENCY_BITS) | hashed.astype(np.int64)
        home = (mix(owner[kept].view(np.uint64)) % buckets).astype(np.int32)
        return pa.Table.from_batches([_packed(home, owner[kept], common)])

    def gather(table: pa.Table) -> pa.Table:
        owner, shared = _unpacked(table)
        order = np.lexsort((shared, owner))
        owner, shared = owner[order], shared[order]
        starts = np.flatnonzero(np.diff(owner, prepend=~owner[:1]))
        offsets = pa.array(np.append(starts, len(owner)).astype(np.int32))
        return pa.table({"doc_id": owner[starts], "shared": pa.ListArray.from_arrays(offsets, pa.array(shared))})

    packed = "bucket int, doc_ids binary, counts binary, shingles binary"
    counted = docs.select("doc_id", "text").mapInArrow(deal, packed).groupBy("bucket").applyInArrow(match, packed)
    return counted.groupBy("bucket").applyInArrow(gather, "doc_id long, shared array<long>")


def _linked(shared: Column, n: Column, m: Column) -> Column:
    return shared * (LEAST + MOST) >= (n + m) * LEAST


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact overlap of every pair (a, b): ``a, b, n, m, shared``."""
    left = sets.select(F.col("doc_id").alias("_a"), "n", F.col("shingles").alias("_left"))
    right = sets.select(F.col("doc_id").alias("_b"), F.col("n").alias("m"), F.col("shingles").alias("_right"))
    return (
        pairs.join(left, F.col("a") == F.col("_a"))
        .join(right, F.col("b") == F.col("_b"))
        .select("a", "b", "n", "m", F.size(F.array_intersect("_left", "_right")).cast("long").alias("shared"))
    )


def open_pairs(placed: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in different groups that sizes, positions and leaders do not rule out.

    ``placed`` is the index with each set's leader, its distance and its group.
    """
    # Of two sets in different groups, one at least is outside the list's largest group.
    sizes = placed.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("shingle").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"), F.count("*").alias("groups")
    )
    open_lists = placed.join(largest.where("groups > 1"), "shingle")
    minor = open_lists.where("component != largest").select(
        "shingle", F.explode(F.array(F.col("block") - 1, "block", F.col("block") + 1)).alias("block"), F.struct("*").alias("x")
    )
    others = open_lists.select("shingle", "block", F.struct("*").alias("y"))
    x, y = F.col("x"), F.col("y")
    rest = F.least(x["n"] - x["position"], y["n"] - y["position"])
    possible = (
        (x["component"] != y["component"])
        & ((x["doc_id"] < y["doc_id"]) | (y["component"] == y["largest"]))
        & _linked(F.least(x["n"], y["n"]), x["n"], y["n"])
        & _linked(rest, x["n"], y["n"])
        & ((x["leader"] != y["leader"]) | (F.abs(x["distance"] - y["distance"]) <= 1 - LEAST / MOST + 1e-9))
    )
    left = minor.join(others, ["shingle", "block"]).where(possible)
    return left.select(
        F.least(x["doc_id"], y["doc_id"]).alias("a"), F.greatest(x["doc_id"], y["doc_id"]).alias("b")
    )


def linked_groups(sets: DataFrame) -> DataFrame:
    """``node, component`` of all linked sets of ``sets`` (doc_id, n, shingles).

    ``shingles`` are the shared ones, rarest first; the ``n - size(shingles)``
    others are in no other set.
    """
    own = F.col("n") - F.size("shingles")
    rarest = F.slice("shingles", 1, (F.floor(F.col("n") / MOST) + 1 - own).cast("int"))
    # Sizes within a block differ by a third at most, so links join equal or neighbouring blocks.
    block = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(MOST / LEAST)) + 1e-9).cast("int")
    index = written(
        sets.select("doc_id", "n", block.alias("block"), own.alias("own"), F.posexplode(rarest).alias("i", "shingle")).select(
            "shingle", "block", "doc_id", "n", "own", (F.col("own") + F.col("i")).alias("position")
        ),
        "jaccard_index",
    )
    # The text that others were copied from has few shingles of its own, and links to most of its copies.
    turn = F.pmod("shingle", F.lit(LEADERS))
    drawn = F.struct(F.when(turn > 0, F.col("own") / F.col("n")), F.xxhash64("doc_id", turn), "doc_id")
    leaders = index.groupBy("shingle", "block").agg(F.min(drawn)["doc_id"].alias("leader"))
    led = index.join(leaders, ["shingle", "block"])
    to_leader = led.where("doc_id != leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    known = written(_overlaps(to_leader, sets), "jaccard_leaders")
    is_link = _linked(F.col("shared"), F.col("n"), F.col("m"))
    links = known.where(is_link).select("a", "b")
    groups = written(connected_components(links), "jaccard_groups")

    distance = 1 - F.col("shared") / (F.col("n") + F.col("m") - F.col("shared"))
    far = known.select(F.col("a").alias("doc_id"), F.col("b").alias("leader"), distance.alias("distance"))
    placed = (
        led.join(far, ["doc_id", "leader"], "left")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("distance", F.coalesce("distance", F.lit(0.0)))
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    placed = written(placed, "jaccard_placed")
    pairs = open_pairs(placed).distinct()
    more = _overlaps(pairs, sets).where(is_link).select("a", "b")
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) by shared shingles: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest doc_id that links lead to.  Texts that are
    null or without words have no shingles and stay alone, equal texts are in
    one group, repeated doc_ids are one document, and an empty table gives no rows.
    """
    summaries = written(set_summaries(docs), "set_summaries")
    firsts = written(summaries.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("first"), F.min("n").alias("n")), "distinct_sets")
    n_shingles = summaries.agg(F.sum("n")).first()[0] or 0
    sets = (
        firsts.join(repeated_shingles(docs, n_shingles), F.col("first") == F.col("doc_id"))
        .where(F.size("shared") * MOST >= F.col("n") * LEAST)
        .select("doc_id", "n", F.col("shared").alias("shingles"))
    )
    groups = linked_groups(written(sets, "shared_sets"))
    named = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("same").alias("_same"), F.coalesce("component", "first").alias("component")
    )
    return summaries.join(named, F.col("same") == F.col("_same"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return similar_groups(read_corpus_table(spark, data_dir, "documents"))
