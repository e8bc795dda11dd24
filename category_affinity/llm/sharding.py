"""Sharding by a k-d tree over document metadata.

All documents start in one node that stands for every shard.  Each round splits
every node at a weighted median along the metadata dimension in which it is
widest, until each node is one shard and all shards have near-equal bytes.
Documents alike in source, language and size therefore lie in the same shards.

Only sums pass through the driver: at most ``shards * 2 ** RADIX_BITS`` a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.llm.storage import read_corpus_table, with_start, written

ROW_BYTES = 16
SHARDS = 40

# A coordinate is a metadata value of 20 bits, the leading bits of the other two
# values, and then bits that tell apart rows of equal metadata.  So a cut through a
# source still parts its languages and sizes, copies of a text with like metadata
# lie side by side, and what makes up a large part of all rows can be cut anywhere.
VALUE_BITS, OTHER_BITS, TEXT_BITS, ROW_BITS = 20, 8, 11, 16
TIE_BITS = 2 * OTHER_BITS + TEXT_BITS + ROW_BITS
RADIX_BITS = 10

# Size axis: logarithmic, so that a few very long documents do not stretch it.
LARGEST_LOG2 = 24


def _coordinates() -> list[Column]:
    """One coordinate a dimension: source, language and size."""
    top = (1 << VALUE_BITS) - 1
    named = [F.shiftright(F.crc32(F.coalesce(c, F.lit(""))), 32 - VALUE_BITS) for c in ("source", "lang")]
    by_size = F.least(F.floor(F.log2(F.col("size").cast("double")) * (top / LARGEST_LOG2)), F.lit(top))
    values = [value.cast("long") for value in (*named, by_size)]
    row = [(F.shiftrightunsigned(F.xxhash64(c), 64 - bits), bits) for c, bits in (("text", TEXT_BITS), ("doc_id", ROW_BITS))]

    def joined(value: Column, others: list[Column]) -> Column:
        for part, bits in [(F.shiftright(o, VALUE_BITS - OTHER_BITS), OTHER_BITS) for o in others] + row:
            value = F.shiftleft(value, bits).bitwiseOR(part)
        return value

    return [joined(value, values[:i] + values[i + 1 :]) for i, value in enumerate(values)]


def _lookup(values: dict, key: Column) -> Column:
    """The entry of ``values`` (one at most for each shard), or null."""
    return F.try_element_at(F.create_map(*(F.lit(x) for item in values.items() for x in item)), key)


def _widest_dimension(rows: DataFrame, n_dimensions: int) -> dict[int, int]:
    """Number, from 1, of the dimension in which each node's metadata spread widest."""
    widths = F.array(
        *(
            F.shiftright(F.max(F.col("at")[i]), TIE_BITS) - F.shiftright(F.min(F.col("at")[i]), TIE_BITS)
            for i in range(n_dimensions)
        )
    )
    found = rows.groupBy("node").agg(F.array_position(widths, F.array_max(widths)).cast("int").alias("widest"))
    return {r.node: r.widest for r in found.collect()}


def _weighted_cuts(rows: DataFrame, left_share: dict[int, float]) -> dict[int, int]:
    """For each node, the coordinate below which ``left_share`` of its bytes lie.

    A descent over the bits of the coordinate: every step sums the bytes of
    ``2 ** RADIX_BITS`` ranges and goes on in the range that holds the cut,
    until that range is a single row.
    """
    totals = {r.node: int(r.bytes) for r in rows.groupBy("node").agg(F.sum("size").alias("bytes")).collect()}
    target = {node: total * left_share[node] for node, total in totals.items()}
    low, before, cuts = dict.fromkeys(totals, 0), dict.fromkeys(totals, 0), {}
    bits = VALUE_BITS + TIE_BITS
    while len(cuts) < len(totals):
        step = max(bits - RADIX_BITS, 0)
        offset = F.col("x") - _lookup({n: v for n, v in low.items() if n not in cuts}, F.col("node"))
        inside = rows.where((offset >= 0) & (F.shiftright(offset, bits) == 0))
        sums = inside.groupBy("node", F.shiftright(offset, step).alias("range")).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")
        )
        for r in sorted(sums.collect()):
            if r.node in cuts or before[r.node] < 0:
                continue
            if before[r.node] + r.bytes < target[r.node]:
                before[r.node] += r.bytes
                continue
            low[r.node] += r.range << step
            if r.rows == 1 or step == 0:
                goes_left = 2 * (target[r.node] - before[r.node]) > r.bytes
                cuts[r.node] = low[r.node] + ((1 << step) if goes_left else 0)
            else:
                before[r.node] = -1 - before[r.node]  # done with this node until the next step
        before = {n: -1 - b if b < 0 else b for n, b in before.items()}
        bits = step
    return cuts


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text, source, lang) into a shard from 0 to ``shards - 1``.

    Returns ``doc_id, size, text_crc32, shard, slot``; ``slot`` numbers a
    shard's rows from 0 without gaps.  ``size`` is the text's UTF-8 bytes (none
    for null) and ``ROW_BYTES``.  Shards differ by about one document.  Null
    metadata counts as an empty name, repeated rows are each placed, with fewer
    rows than shards some shards stay empty, and an empty table gives no rows.
    """
    sized = docs.select(
        "doc_id",
        "text",
        "source",
        "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES)).cast("long").alias("size"),
    )
    dimensions = _coordinates()
    rows = written(
        sized.select(
            "doc_id",
            "size",
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.array(*dimensions).alias("at"),
            F.lit(0).alias("node"),
        ),
        "shard_coordinates",
    )
    leaves = {0: shards}  # node, named by its first shard: how many shards it stands for
    while any(n > 1 for n in leaves.values()):
        splits = {node: -(-n // 2) for node, n in leaves.items() if n > 1}
        divided = rows.where(F.col("node").isin(*splits))
        widest = _widest_dimension(divided, len(dimensions))
        if widest:
            along = F.element_at("at", _lookup(widest, F.col("node")))
            cuts = _weighted_cuts(
                divided.select("node", "size", along.alias("x")), {n: left / leaves[n] for n, left in splits.items()}
            )
            right = {node: node + splits[node] for node in cuts}
            goes_right = along >= _lookup(cuts, F.col("node"))
            moved = F.when(goes_right, _lookup(right, F.col("node"))).otherwise(F.col("node"))
            rows = written(rows.withColumn("node", moved), "shard_nodes")
        for node, left in splits.items():
            leaves[node + left] = leaves[node] - left
            leaves[node] = left
    return with_start(rows.drop("at"), "node", "doc_id", F.lit(1), "slot").select(
        "doc_id", "size", "text_crc32", F.col("node").alias("shard"), F.col("slot").cast("long").alias("slot")
    )


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``, in place of any of these names; rows may repeat a doc_id."""
    docs = docs.drop("shard", "slot")
    places = assign_shards(docs, shards)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES)
    # Inside a struct the documents' columns may have any names.
    keyed = docs.select(
        F.struct("*").alias("doc"),
        F.col("doc_id").alias("_id"),
        size.cast("long").alias("_bytes"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("_check"),
    )
    same = (F.col("doc_id") == F.col("_id")) & (F.col("_bytes") == F.col("size")) & (F.col("_check") == F.col("text_crc32"))
    return keyed.dropDuplicates(["_id", "_bytes", "_check"]).join(places, same).select("doc.*", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in ``SHARDS`` shards of near-equal bytes."""
    placed = assign_shards(read_corpus_table(spark, data_dir, "documents"))
    return placed.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))
