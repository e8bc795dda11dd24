import random
import zlib

from category_affinity.llm.sharding import ROW_BYTES, assign_shards, sharded_documents
from tests.llm.corpus import documents, with_clashing_names, words


def test_shards_are_near_equal_and_slots_have_no_gaps(spark):
    rng = random.Random(1)
    texts = [words(rng, rng.randrange(1, 60)) for _ in range(600)] + ["one copied text " * 5] * 300 + [None, "", "é"]
    rows = assign_shards(documents(spark, texts), shards=7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + ROW_BYTES for r in rows)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    by_shard = {s: [r for r in rows if r.shard == s] for s in range(7)}
    sizes = [sum(r.size for r in part) for part in by_shard.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard.values())


def test_shards_hold_documents_of_like_metadata(spark):
    """Twelve kinds of source and language: a shard cut by metadata holds few of them, not all."""
    rows = assign_shards(documents(spark, ["same length"] * 480), shards=8).collect()
    kinds = {s: {r.doc_id % 12 for r in rows if r.shard == s} for s in range(8)}
    assert all(len(k) <= 4 for k in kinds.values())


def test_fewer_rows_than_shards_and_no_rows(spark):
    rows = assign_shards(documents(spark, ["a", None]), shards=40).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1] and all(r.slot == 0 for r in rows)
    assert assign_shards(documents(spark, [])).count() == 0


def test_repeated_rows_are_each_placed(spark):
    docs = documents(spark, ["same"])
    rows = assign_shards(docs.unionByName(docs).unionByName(docs), shards=2).collect()
    assert len(rows) == 3 and len({(r.shard, r.slot) for r in rows}) == 3


def test_documents_keep_columns_of_any_name(spark):
    rows = sharded_documents(with_clashing_names(documents(spark, ["a", None, "b c"])), shards=2).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2]
    assert all(r["_id"] == r["_size"] == r["doc"] == "kept" and r.shard in (0, 1) for r in rows)
