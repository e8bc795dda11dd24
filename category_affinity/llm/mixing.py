"""Mixing sources to target weights, in blocks of a fixed number of words.

The words of each source are laid end to end and cut into blocks.  A source's
target decides how many block slots of the mix it fills.  Every slot is drawn
into one of the output shards, which gives each shard a multinomial count of
blocks from each source; the shard's slots are then mapped through a
pseudorandom permutation of the source's block numbers and joined with the
blocks.  A source is thus gone through once before any of its blocks repeats.
The last slot of a source is cut, so that even a source of a few words gives
its target to the word.

Everything depends on hashes of ids and a seed, so reruns give the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.llm.storage import read_corpus_table, with_start, written

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """Weights given to the sources in turn, and how the mix is cut up."""

    weights: tuple[int, ...] = (5, 2, 1)
    most_repeats: int = 3
    block_words: int = 128
    output_shards: int = 64
    seed: int = 17


PLAN = MixPlan()

# Slots that one row may list, so that a large source spreads over tasks.
PIECE_SLOTS = 4096


def source_targets(sizes: DataFrame, plan: MixPlan = PLAN) -> DataFrame:
    """Words that each source should give: ``source, source_size, target``.

    ``sizes`` has one row a source.  Sources in code point order, null last, get
    the weights in turn and share the total.  No target exceeds
    ``most_repeats`` times its source's size; what is left over goes to the
    other sources by weight.  With sources ordered by size per weight, the full
    ones come first, so running totals replace repeated sharing.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*(F.lit(float(w)) for w in plan.weights))
    limited = sizes.select(
        "source",
        "source_size",
        F.element_at(weights, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(plan.weights))) + 1).alias("weight"),
        (F.col("source_size") * float(plan.most_repeats)).alias("limit"),
    )
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Words for each unit of weight if the sources before this one are full.  It
    # rises as long as they do fill up and falls afterwards, so the largest holds.
    rated = limited.withColumn("rate", left_words / left_weight)
    return rated.select(
        "source", "source_size", F.least("limit", F.col("weight") * F.max("rate").over(everything)).alias("target")
    )


def _permuted(index: Column, size: Column, salt: Column) -> Column:
    """A bijection of 0..size-1: an affine map whose factor is prime to ``size``."""
    # Large primes; no size below their product shares a factor with all of them.
    primes = F.array(*(F.lit(p) for p in (1_000_003, 1_000_033, 1_000_037, 1_000_039)))
    factor = F.element_at(F.filter(primes, lambda p: size % p != 0), 1).cast("long")
    return F.pmod(index * F.pmod(factor, size) + F.pmod(salt, size), size)


def pack_blocks(docs: DataFrame, plan: MixPlan = PLAN) -> DataFrame:
    """Where each document lies in its source's blocks: one row for each document and block.

    ``docs`` has ``doc_id, source, size``.  Returns these with ``block``, ``at``
    (where in the block the document begins), ``first`` (the document's first
    word in the block, from 0) and ``words``.
    """
    start, size = F.col("_start"), F.col("size")
    laid = with_start(docs, "source", "doc_id", F.col("size"), "_start").where(size > 0)
    blocks = F.sequence(F.floor(start / plan.block_words), F.floor((start + size - 1) / plan.block_words))
    block_start = F.col("block") * plan.block_words
    first = F.greatest(block_start - start, F.lit(0))
    after = F.least(block_start + plan.block_words - start, size)
    return laid.withColumn("block", F.explode(blocks)).select(
        "doc_id",
        "source",
        "size",
        "block",
        F.greatest(start - block_start, F.lit(0)).alias("at"),
        first.alias("first"),
        (after - first).alias("words"),
    )


def slot_pieces(rows: DataFrame, first: Column, count: Column) -> DataFrame:
    """``rows`` with ``slots``: lists of at most ``PIECE_SLOTS`` of the ``count`` numbers from ``first`` on."""
    start = F.col("piece") * PIECE_SLOTS
    listed = F.sequence(first + start, first + F.least(start + PIECE_SLOTS, count) - 1)
    pieces = F.sequence(F.lit(0).cast("long"), F.floor((count - 1) / PIECE_SLOTS))
    return rows.withColumn("piece", F.explode(pieces)).repartition(*rows.columns, "piece").withColumn("slots", listed)


def draw_blocks(targets: DataFrame, plan: MixPlan = PLAN) -> DataFrame:
    """The mix as ``shard, source, block, turn, most``, one row for each block slot.

    ``turn`` counts from 0 how often the block has been used before, and
    ``most`` is how many of the block's words the slot takes.
    """
    size, wanted, width = F.col("source_size"), F.round("target").cast("long"), plan.block_words
    turns = F.floor(wanted / size)
    sources = (
        targets.where((size > 0) & (wanted > 0))
        .withColumn("wanted", wanted)
        .withColumn("n_slots", turns * F.ceil(size / width) + F.ceil((wanted - turns * size) / width))
        .select("source", "source_size", "wanted", "n_slots")
    )
    shard = F.pmod(F.xxhash64("source", "slot", F.lit(plan.seed)), F.lit(plan.output_shards)).cast("int")
    draws = slot_pieces(sources, F.lit(0), F.col("n_slots")).withColumn("slot", F.explode("slots")).withColumn("shard", shard)
    counts = draws.groupBy("source", "source_size", "wanted", "shard").agg(F.count("*").alias("count"))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("from", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    blocks, full = F.ceil(size / width), F.floor(size / width)
    place = F.pmod("slot", blocks)
    # Full blocks come in pseudorandom order and a shorter last one after them, so
    # that the words taken before any slot are known.
    salt = F.xxhash64("source", "turn", F.lit(plan.seed))
    block = F.when(place < full, _permuted(place, F.greatest(full, F.lit(1)), salt)).otherwise(place)
    return (
        slot_pieces(counts, F.col("from"), F.col("count"))
        .withColumn("slot", F.explode("slots"))
        .withColumn("turn", F.floor(F.col("slot") / blocks).cast("int"))
        .select(
            "shard",
            "source",
            block.alias("block"),
            "turn",
            F.least(F.lit(width), F.col("wanted") - F.col("turn") * size - place * width).alias("most"),
        )
    )


def mix_documents(docs: DataFrame, plan: MixPlan = PLAN) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan the mix of ``docs`` (doc_id, source, text).

    Returns the sized documents (doc_id, source, size), the source targets, and
    the parts taken: ``doc_id, size, first, words, turn, shard, block``.
    Texts that are null or without words have size 0 and give nothing; repeated
    rows need distinct doc_ids to be told apart; empty tables give empty results.
    """
    sized = written(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
        ),
        "mix_sizes",
    )
    targets = written(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), plan), "mix_targets"
    )
    # Both sides grow with the corpus, so neither may be broadcast.
    drawn = draw_blocks(targets, plan).withColumnsRenamed({"source": "_source", "block": "_block"}).hint("merge")
    parts = pack_blocks(sized, plan)
    taken = parts.join(drawn, parts.source.eqNullSafe(drawn._source) & (parts.block == drawn._block))
    taken = taken.withColumn("words", F.least("words", F.col("most") - F.col("at"))).where("words > 0")
    return sized, targets, taken.select("doc_id", "size", "first", "words", "turn", "shard", "block")


def mixed_documents(docs: DataFrame, plan: MixPlan = PLAN) -> DataFrame:
    """The mix as documents, with the columns of ``docs`` (doc_id, text, source, n_chars and others).

    A document comes once for each turn in which the mix uses any of its blocks.
    If it uses all of them the text is unchanged; otherwise it is the words in
    the blocks used, joined by spaces.
    """
    _, _, parts = mix_documents(docs, plan)
    used = parts.groupBy("doc_id", "turn").agg(
        F.sort_array(F.collect_list(F.struct("first", "words"))).alias("spans"),
        (F.sum("words") == F.first("size")).alias("whole"),
    )
    # Inside a struct the documents' columns may have any names.
    whole_docs = docs.select(F.struct("*").alias("doc"))
    words = F.regexp_extract_all("doc.text", F.lit(WORD), F.lit(0))
    cut = F.flatten(
        F.transform("spans", lambda s: F.slice(words, (s["first"] + 1).cast("int"), s["words"].cast("int")))
    )
    mixed = whole_docs.join(used, F.col("doc.doc_id") == F.col("doc_id")).withColumn(
        "text", F.when(F.col("whole"), F.col("doc.text")).otherwise(F.array_join(cut, " "))
    )
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select(*(new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))


def mixed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words the mix takes, repeats counted."""
    sized, targets, parts = mix_documents(read_corpus_table(spark, data_dir, "documents"))
    taken = parts.groupBy(F.col("doc_id").alias("_id")).agg(F.sum("words").alias("taken")).hint("merge")
    targets = targets.withColumnRenamed("source", "_source")
    return (
        sized.join(targets, sized.source.eqNullSafe(targets._source))
        .join(taken, F.col("doc_id") == F.col("_id"), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )
