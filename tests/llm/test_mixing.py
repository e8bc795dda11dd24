import random
from collections import Counter

from pyspark.sql import functions as F

from category_affinity.llm.mixing import PIECE_SLOTS, MixPlan, mix_documents, mixed_documents, slot_pieces, source_targets
from tests.llm.corpus import documents, with_clashing_names, words


def shared_out(sizes, weights, most):
    """Targets by sharing again and again what is above the limit."""
    total, full = float(sum(sizes.values())), {}
    while True:
        open_ = {s: w for s, w in weights.items() if s not in full}
        rate = (total - sum(full.values())) / sum(open_.values()) if open_ else 0
        above = {s: most * sizes[s] for s, w in open_.items() if rate * w > most * sizes[s]}
        if not above:
            return full | {s: rate * w for s, w in open_.items()}
        full |= above


def test_targets_equal_repeated_sharing(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 40, "d": 5, None: 300}, {"a": 0, "b": 7}, {"Z": 3, "a": 3}):
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        names = sorted(s for s in sizes if s is not None) + [s for s in sizes if s is None]
        weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
        found = {r.source: r.target for r in source_targets(table).collect()}
        want = shared_out(sizes, weights, 3)
        assert all(abs(found[s] - want[s]) < 1e-6 for s in sizes)


def test_sources_come_near_targets_and_blocks_repeat_evenly(spark):
    rng = random.Random(2)
    texts = [words(rng, rng.choice([0, 1, 3, 40, 90])) for _ in range(500)] + [None, words(rng, 4000)]
    docs, plan = documents(spark, texts), MixPlan(block_words=16, output_shards=4)
    sized, targets, parts = mix_documents(docs, plan)
    source = {r.doc_id: (r.source, r.size) for r in sized.collect()}
    assert all(size == len((texts[i] or "").split()) for i, (_, size) in source.items())
    taken, by_source, turns = Counter(), Counter(), {}
    rows = parts.collect()
    for r in rows:
        taken[r.doc_id] += r.words
        by_source[source[r.doc_id][0]] += r.words
        turns.setdefault((r.doc_id, r.block), []).append(r.turn)
    assert all(n <= plan.most_repeats * source[i][1] for i, n in taken.items())
    assert all(sorted(t) == list(range(len(t))) for t in turns.values())
    for t in targets.collect():
        assert abs(by_source[t.source] - t.target) <= 4 * plan.block_words
    again = mix_documents(docs.repartition(3), plan)[2].collect()
    assert sorted(rows) == sorted(again)


def test_empty_tables_and_texts_give_nothing(spark):
    for texts in ([], [None, "", " \t"]):
        assert mix_documents(documents(spark, texts))[2].count() == 0


def test_sources_of_a_few_words_give_their_targets(spark):
    rng = random.Random(5)
    sizes = {"a": 30, "b": 67, "c": 200, "d": 129, "e": 128, "f": 1}
    docs = documents(spark, [words(rng, n) for n in sizes.values()], sources=tuple(sizes))
    _, targets, parts = mix_documents(docs)
    taken = Counter()
    for r in parts.collect():
        taken[list(sizes)[r.doc_id]] += r.words
    assert all(abs(taken[t.source] - t.target) <= 0.5 for t in targets.collect())


def test_no_row_lists_all_slots_of_a_large_source(spark):
    n = 3 * PIECE_SLOTS + 5
    rows = slot_pieces(spark.createDataFrame([("a", n)], "source string, n long"), F.lit(7), F.col("n")).collect()
    assert max(len(r.slots) for r in rows) == PIECE_SLOTS
    assert sorted(x for r in rows for x in r.slots) == list(range(7, 7 + n))


def test_mixed_documents_keep_columns_of_any_name(spark):
    docs = with_clashing_names(documents(spark, ["one two three", "four", None, "five six"] * 5))
    rows = mixed_documents(docs).collect()
    assert rows and all(r["turn"] == r["_id"] == r["a.b"] == "kept" and r.n_chars == len(r.text) for r in rows)
