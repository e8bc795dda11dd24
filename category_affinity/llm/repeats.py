"""Removal of repeated passages by suffix arrays with common-prefix intervals.

A passage of ``LEAST`` bytes that also starts earlier in the corpus is removed.
To bring equal passages together, every text is marked at anchors: the places
whose next ``GRAM`` bytes hash lowest among those of some passage around them.
Equal passages have equal anchors, so each group of anchors is looked at alone:

* Anchors with the same surroundings as an earlier one lie in text that is
  repeated as a whole, and are settled by hash without moving any text.
* The others send their surroundings to one task a bucket.  It builds a suffix
  array over them with the common prefix of neighbours, and scans it with a
  stack for the intervals of suffixes that share at least ``LEAST`` bytes.  An
  interval whose suffixes differ in the byte before them is a maximal repeat;
  the others only repeat it, shifted, so suffixes that never differ there are
  left out before sorting.  Every occurrence but the first goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.llm.storage import read_corpus_table, shuffle_partitions, written
from category_affinity.llm.text_bytes import Texts, chunks, mix, prefix_hashes, span_hashes

LEAST = 100
GRAM = 32
BUCKETS_A_PARTITION = 4
# Bytes by which suffixes are ordered, more than an anchor's surroundings have.
DEPTH = 192
# Text marked, surroundings compared and suffixes ordered at a time: they bound a task's memory.
TEXT_BYTES_AT_ONCE = 1 << 17
PIECES_A_BUCKET = 12_000
SUFFIXES_AT_ONCE = 1 << 17

ANCHOR = np.dtype([("anchor", "<i8"), ("around", "<i8"), ("at", "<i4"), ("left", "u1"), ("right", "u1"), ("before", "<u2"), ("after", "<u2")])

# Every passage that holds an anchor holds all of this many bytes before its gram or after it.
SIDE = (LEAST - GRAM) // 2


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every ``width`` consecutive values, from running results within blocks of that width."""
    n = len(values) - width + 1
    blocks = np.resize(values, -(-len(values) // width) * width).reshape(-1, width)
    forward = best.accumulate(blocks, axis=1).ravel()
    backward = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(backward[:n], forward[width - 1 : width - 1 + n])


def find_anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of all texts in order, and how many each text has."""
    counts = np.zeros(len(texts.starts), np.int64)
    n, width = len(texts.data), LEAST - GRAM + 1
    if n < LEAST:
        return np.zeros(0, ANCHOR), counts
    prefix = prefix_hashes(texts.data)
    starts = np.arange(n - GRAM + 1)
    grams = span_hashes(prefix, starts, starts + GRAM)
    lowest = _sliding(np.minimum, grams, width)
    whole = np.zeros(len(lowest) + 1, np.int8)  # passages that lie within one text
    long = texts.ends - texts.starts >= LEAST
    np.add.at(whole, texts.starts[long], 1)
    np.add.at(whole, texts.ends[long] - LEAST + 1, -1)
    lowest[np.cumsum(whole[:-1]) == 0] = 0
    # A gram is an anchor if it is the lowest of any passage that holds it.
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, lowest, edge]), width) == grams)
    text = np.searchsorted(texts.starts, at, "right") - 1
    left = np.minimum(at - texts.starts[text], LEAST - GRAM)
    right = np.minimum(texts.ends[text] - at, LEAST)
    out = np.zeros(len(at), ANCHOR)
    out["anchor"], out["at"], out["left"], out["right"] = grams[at].view(np.int64), at - texts.starts[text], left, right
    shape = (left * 256 + right).astype(np.uint64)
    out["around"] = mix(span_hashes(prefix, at - left, at + right) + shape).view(np.int64)
    for side, long, start, end in (("before", left >= SIDE, at - SIDE, at + GRAM), ("after", right >= GRAM + SIDE, at, at + GRAM + SIDE)):
        out[side][long] = 1 + (span_hashes(prefix, start[long], end[long]) >> np.uint64(49))
    np.add.at(counts, text, 1)
    return out, counts


def _deal_anchors(docs: DataFrame) -> DataFrame:
    """Anchors that occur more than once: ``doc_id, at, left, right, anchor``.

    ``anchor`` is null where the same surroundings occur earlier.
    """
    buckets = BUCKETS_A_PARTITION * shuffle_partitions(docs.sparkSession)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = [(texts.first_row, *find_anchors(texts)) for texts in chunks(batch.column(1), TEXT_BYTES_AT_ONCE)]
            anchors = np.concatenate([a for _, a, _ in found])
            owner = np.concatenate([np.repeat(np.arange(len(c)) + row, c) for row, _, c in found])
            bucket = (anchors["anchor"].view(np.uint64) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
            parts = [order[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([int(bucket[p[0]]) for p in parts], pa.int32()),
                        pa.array([doc_ids[owner[p]].astype(np.int64).tobytes() for p in parts], pa.binary()),
                        pa.array([anchors[p].tobytes() for p in parts], pa.binary()),
                    ],
                    ["bucket", "doc_ids", "anchors"],
                )

    def match(table: pa.Table) -> pa.Table:
        doc_ids = np.frombuffer(b"".join(table.column("doc_ids").to_pylist()), np.int64)
        found = np.frombuffer(b"".join(table.column("anchors").to_pylist()), ANCHOR)
        order = np.lexsort((found["at"], doc_ids, found["around"], found["anchor"]))
        doc_ids, found = doc_ids[order], found[order]
        new_anchor = np.concatenate([[True], found["anchor"][1:] != found["anchor"][:-1]])
        first = new_anchor | np.concatenate([[True], found["around"][1:] != found["around"][:-1]])
        group = np.cumsum(new_anchor) - 1
        shared = np.zeros(len(found), bool)  # may have a passage in common with other surroundings
        for side in ("before", "after"):
            asks = np.flatnonzero(first & (found[side] > 0))
            _, kind, times = np.unique(group[asks] << 16 | found[side][asks], return_inverse=True, return_counts=True)
            shared[asks[times[kind] > 1]] = True
        kept = ~first | shared
        columns = [doc_ids, *(found[c].astype(np.int64) for c in ("at", "left", "right"))]
        return pa.table(
            [*(pa.array(c[kept]) for c in columns), pa.array(found["anchor"][kept], mask=~first[kept])],
            names=["doc_id", "at", "left", "right", "anchor"],
        )

    dealt = docs.select("doc_id", "text").mapInArrow(deal, "bucket int, doc_ids binary, anchors binary")
    return dealt.groupBy("bucket").applyInArrow(match, "doc_id long, at long, left long, right long, anchor long")


def suffix_array(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``data`` where repeats may start, with equal beginnings side by side, and neighbours' common prefixes.

    Values above 255 end a text, which has fewer than ``DEPTH`` values.  Places
    are grouped by a hash of their next ``least`` values and ordered by the
    values after these.  A group is left out if it has one member, or if the same
    value stands before all members, since then a longer repeat holds it.
    """
    letters = np.where(data > 255, 0, data + 1).astype(np.uint8)
    ends = np.append(np.flatnonzero(letters == 0), len(data))
    places = np.flatnonzero(np.repeat(ends, np.diff(ends, prepend=-1))[: len(data)] - np.arange(len(data)) >= least)
    hashes = span_hashes(prefix_hashes(letters), places, places + least)
    by_hash = np.argsort(hashes)
    places, hashes = places[by_hash], hashes[by_hash]
    same = hashes[1:] == hashes[:-1]
    group = np.concatenate([[0], np.cumsum(~same)])[: len(places)]
    before = np.where(places > 0, data[places - 1], -1)
    differ = np.bincount(group[1:][same & (before[1:] != before[:-1])], minlength=len(places)) > 0
    places, group = places[differ[group]], group[differ[group]]
    padded = np.concatenate([letters, np.zeros(DEPTH + 1, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, DEPTH - least + 1)
    common = np.zeros(max(len(places) - 1, 0), np.int64)
    # Groups are ordered apart from one another, as many at once as make up a block.
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=len(data)))
    blocks = np.searchsorted(edges, np.arange(0, len(places), SUFFIXES_AT_ONCE))
    cuts = np.unique(np.append(edges[blocks], len(places)))
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        after = windows[places[start:end] + least]
        keys = np.concatenate([group[start:end].astype(">u4").view(np.uint8).reshape(-1, 4), after], axis=1)
        order = np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")
        places[start:end], after = places[start:end][order], after[order]
        apart = (after[1:] != after[:-1]) | (after[1:] == 0)
        common[start : end - 1] = np.where(group[start + 1 : end] == group[start : end - 1], least + apart.argmax(axis=1), 0)
    return places, common


def repeat_groups(data: np.ndarray, least: int = LEAST) -> Iterator[tuple[int, np.ndarray]]:
    """Maximal repeats of at least ``least`` values: (length, all places where they occur).

    ``data`` must not run from one text into another: end each text, of fewer
    than ``DEPTH`` values, by a value above 255 that occurs once.
    """
    order, common = suffix_array(data, least)
    before = np.where(order > 0, data[order - 1], -1)
    # changes[j] - changes[i] counts the changes of the preceding value from suffix i to j.
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    deep = np.flatnonzero(common >= least)
    stack: list[tuple[int, int]] = []  # open intervals: common prefix, first suffix

    def close(down_to: int, last: int) -> Iterator[tuple[int, np.ndarray]]:
        nonlocal start
        while stack and stack[-1][0] > down_to:
            length, start = stack.pop()
            if changes[last] > changes[start]:
                yield length, order[start : last + 1]

    start, previous = 0, -2
    for i, length in zip(deep.tolist(), common[deep].tolist(), strict=True):
        if i != previous + 1:
            yield from close(0, previous + 1)
        start = i
        yield from close(length, i)
        if not stack or stack[-1][0] < length:
            stack.append((length, start))
        previous = i
    yield from close(0, previous + 1)


def _repeated_spans(table: pa.Table) -> pa.Table:
    """Parts of the surroundings in one bucket that occur earlier: ``doc_id, start, end``."""
    doc_ids, begins = (table.column(c).to_numpy() for c in ("doc_id", "begin"))
    pieces = [np.frombuffer(x, np.uint8) for x in table.column("bytes").to_pylist()]
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes + 1) - sizes - 1
    data = np.zeros(int(sizes.sum()) + len(sizes), np.int32)
    for i, (start, piece) in enumerate(zip(starts.tolist(), pieces, strict=True)):
        data[start : start + len(piece)] = piece
        data[start + len(piece)] = 256 + i  # once only
    # Order in the corpus, as document and place; one place seen from two anchors has one turn.
    ids, document = np.unique(doc_ids, return_inverse=True)
    turn = np.repeat((document << 32) + begins - starts, sizes + 1)
    turn += np.arange(len(data))
    reach = np.zeros(len(data), np.int16)
    for length, places in repeat_groups(data):
        later = places[turn[places] > turn[places].min()]
        reach[later] = np.maximum(reach[later], length)
    found = np.flatnonzero(reach)
    place = turn[found] & 0xFFFFFFFF
    return pa.table([ids[turn[found] >> 32], place, place + reach[found]], names=["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes of ``docs`` (doc_id, text) to remove: ``doc_id, start, end``, spans that may overlap."""
    docs = docs.select("doc_id", "text")
    anchors = written(_deal_anchors(docs), "repeated_anchors")
    settled = anchors.where("anchor IS NULL AND left + right >= 100").selectExpr("doc_id", "at - left AS start", "at + right AS end")
    open_anchors = anchors.where("anchor IS NOT NULL")
    asked = open_anchors.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("anchor", "at", "left", "right")).alias("asked")
    )
    text = F.encode("text", "UTF-8")
    part = F.struct(
        F.col("one.anchor").alias("anchor"),
        (F.col("one.at") - F.col("one.left")).alias("begin"),
        F.substring("utf8", (F.col("one.at") - F.col("one.left") + 1).cast("int"), (F.col("one.left") + F.col("one.right")).cast("int")).alias("bytes"),
    )
    buckets = max(BUCKETS_A_PARTITION * shuffle_partitions(docs.sparkSession), open_anchors.count() // PIECES_A_BUCKET)
    around = (
        docs.join(asked, F.col("doc_id").eqNullSafe(F.col("_id")))
        .select("doc_id", text.alias("utf8"), F.explode("asked").alias("one"))
        .select("doc_id", part.alias("part"))
        .select(F.pmod(F.xxhash64("part.anchor"), F.lit(buckets)).alias("bucket"), "doc_id", "part.begin", "part.bytes")
    )
    compared = around.groupBy("bucket").applyInArrow(_repeated_spans, "doc_id long, start long, end long")
    return settled.union(compared)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of ``docs`` (doc_id, text): ``doc_id, n_bytes, spans, kept``.

    ``spans`` are the removed (start, end) bytes, apart from one another, and
    ``kept`` is what remains, as bytes since a cut may fall within a character.
    Null counts as empty, texts of fewer than ``LEAST`` bytes stay whole, of
    equal texts the one of the smallest doc_id stays, and tables may be empty.
    Other columns are ignored; rows need distinct doc_ids.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.doc_id, batch.text, batch.spans, strict=True):
                data, merged = (text or "").encode(), []
                for span in spans if spans is not None else ():
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(dict(span))
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc_id, len(data), merged, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    # Like the join that fetches surroundings, so that both use one shuffle of the texts.
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "text", "spans")
    return joined.mapInPandas(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
