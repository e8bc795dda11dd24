"""License scan: which licenses a text names, quotes or is put under.

A list of signatures, the strongest first, is matched against the words of each
text.  A signature is tried only if all the words it cannot do without occur, so
most texts cost no more than being cut into words.  Where finds overlap, one that
lies within a find of equal or higher priority says nothing new and is dropped:
"released under the GPL, version 3" is one find, not a notice, a name and a phrase.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.llm.license_rules import Rule, license_rules
from category_affinity.llm.storage import read_corpus_table

# Digits, letters and everything beyond ASCII, in UTF-8 text already lower-cased.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

FIND = "struct<label string, kind string, first long, last long, certainty double, shown boolean>"


def without_contained(finds: list[tuple[int, int, Rule]]) -> set[int]:
    """Numbers of the finds (first word, last word, rule) that lie within no other of equal or higher priority.

    The longer of two finds of equal priority comes first, the earlier rule if
    they are equally long.  ``cover`` holds the spans kept so far that lie within
    no other, so both their starts and their ends ascend.
    """
    kept, cover = set(), []
    order = sorted(range(len(finds)), key=lambda i: (-finds[i][2].priority, finds[i][0] - finds[i][1], finds[i][0], i))
    for i in order:
        first, last, _ = finds[i]
        before = bisect_right(cover, (first, float("inf")))
        if before and cover[before - 1][1] >= last:
            continue
        kept.add(i)
        within = bisect_left(cover, (first, -1))
        end = within
        while end < len(cover) and cover[end][1] <= last:
            end += 1
        cover[within:end] = []
        insort(cover, (first, last))
    return kept


def scan_text(text: bytes | None, rules: list[Rule]) -> tuple[int, list[tuple]]:
    """Number of words, and every find as label, kind, first and last word, certainty, and whether it stands alone."""
    words = WORD.findall((text or b"").lower())
    have = set(words)
    tried = [rule for rule in rules if rule.words <= have]
    if not tried:
        return len(words), []
    line = b" " + b" ".join(words) + b" "
    places = [(match, rule) for rule in tried for match in rule.pattern.finditer(line)]
    if not places:
        return len(words), []
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    firsts = np.searchsorted(spaces, [match.start() for match, _ in places]).tolist()
    lasts = (np.searchsorted(spaces, [match.end() for match, _ in places]) - 1).tolist()
    finds = [(first, last, rule) for first, last, (_, rule) in zip(firsts, lasts, places)]
    alone = without_contained(finds)
    return len(words), [(r.label, r.kind, a, b, r.certainty, i in alone) for i, (a, b, r) in enumerate(finds)]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, finds`` of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``finds``
    holds the signatures found: label, kind, first and last word (from 0), and
    certainty.  Those with ``shown`` false lie within a stronger one; of them
    only plain phrases are listed.  Null and empty texts have no words, repeated
    rows are scanned each by itself, and the table may be empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = license_rules()
        names = ["label", "kind", "first", "last", "certainty", "shown"]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()]
        find = pa.list_(pa.struct(list(zip(names, kinds))))
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text").cast(pa.large_binary()):
                n_words, finds = scan_text(text.as_py(), rules)
                counts.append(n_words)
                found.append([dict(zip(names, f)) for f in finds if f[5] or f[1] == "phrase"])
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, find)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "finds"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {doc_id}, n_words long, finds array<{FIND}>")


def license_summary(scanned: DataFrame) -> DataFrame:
    """What the finds of ``scan_licenses`` say of each document.

    Plain phrases count wherever they stand, even within a stronger find.  The
    score is the certainty of the best find, 0 without any.
    """
    phrases = F.filter("finds", lambda f: f["kind"] == "phrase")

    def labels(finds):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f["label"]))), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda f: f["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda f: f["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("finds")).alias("labels"),
        F.coalesce(F.array_max(F.transform("finds", lambda f: f["certainty"])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of every document."""
    return license_summary(scan_licenses(read_corpus_table(spark, data_dir, "documents")))
