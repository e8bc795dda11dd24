import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from category_affinity.llm.importance import cutoff_key, document_draw, resample
from category_affinity.llm.storage import written
from tests.llm.corpus import documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    have = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    runs = have + [f"{a} {b}" for a, b in zip(have, have[1:])]
    return len(have), [crc32(run.encode()) % 10000 for run in runs]


def expected(texts, target, share=25, least=20):
    """Every score computed and sorted."""
    found = {i: features(text) for i, text in enumerate(texts)}
    s = Counter(b for _, have in found.values() for b in have)
    t = Counter(b for text in target for b in features(text)[1])
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    rows = {}
    for i, (n, have) in found.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in have]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [n, len(have), weight, score, None]
    order = sorted((i for i in rows if rows[i][0] >= least), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(order[: share * len(order) // 100], 1):
        rows[i][4] = rank
    return {i: tuple(row) for i, row in rows.items()}


def test_same_draw_as_sorting_every_score(spark):
    rng = random.Random(11)
    target = [words(rng, 40, 60) for _ in range(5)] + [None]
    texts = [words(rng, rng.randrange(0, 70), rng.choice([60, 5000])) for _ in range(300)]
    texts += [None, "", "É-a É—ß ß", "One, TWO; one_two " * 4000, texts[0].upper()]
    docs = documents(spark, texts).repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert found == expected(texts, target) and sum(r[4] is not None for r in found.values()) > 50


def test_cutoff_is_exact_with_many_equal_scores(spark):
    rng = random.Random(5)
    keys = sorted((rng.choice([-3, 0, 0, 0, rng.randrange(50)]), rng.randrange(400)) for _ in range(3000))
    table = written(spark.createDataFrame(keys, "down long, id long").repartition(7), "keys")
    for place in (1, 2, 1500, 2999, 3000):
        assert cutoff_key(table, place) == keys[place - 1]


def test_copies_of_one_row_and_empty_tables(spark):
    text = "the same twenty words " * 5
    docs = documents(spark, [text]).select("doc_id", "text")
    copies = docs.union(docs).union(docs).union(docs)
    none = docs.where("false")
    assert sorted((r["rank"] or 0) for r in resample(copies, docs).collect()) == [0, 0, 0, 1]
    assert resample(none, docs).count() == 0
    assert [r.weight for r in resample(docs, none).collect()] == [expected([text], [])[0][2]]


def test_registered_columns(spark, tmp_path):
    rng = random.Random(2)
    texts = [words(rng, 30, 90) for _ in range(40)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", texts[3])], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    draw = document_draw(spark, str(tmp_path))
    assert draw.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    assert {r.doc_id: tuple(r)[1:] for r in draw.collect()} == {i: r[1:] for i, r in expected(texts, [texts[3]]).items()}
