import random

from corpus_pipeline import STAGES, run
from tests.llm.corpus import documents, with_clashing_names, words


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    quiz = words(rng, 40)
    texts = [words(rng, rng.randrange(20, 200)) for _ in range(300)]
    junk = {i: texts[i].replace(" ", "!! ") for i in range(0, 300, 5)}
    texts = [junk.get(i, t) for i, t in enumerate(texts)]
    copies = range(300, 340)
    texts += [texts[1] + " end" for _ in copies] + [quiz, "about " + quiz, None, ""]
    documents(spark, texts).drop("size", "block", "node").write.parquet(str(tmp_path / "documents.parquet"))
    marks = [(i, int(i not in junk), 0) for i in range(200)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, quiz)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert not kept & (set(junk) | set(copies) | {340, 341, 342, 343})
    assert len(kept) > 150  # the mix leaves out parts of the sources of low weight
    assert all(r.text == texts[r.doc_id] or set(r.text.split()) <= set(texts[r.doc_id].split()) for r in rows)
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_stages_accept_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in STAGES:
        assert stage(spark, documents(spark, []), str(tmp_path)).count() == 0


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "a quiz")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = with_clashing_names(documents(spark, ["one two three four five six", "seven eight nine ten"]))
    for name, stage in STAGES:
        found = stage(spark, docs, str(tmp_path))
        assert {*docs.columns} <= {*found.columns}, name
        assert all(r["_id"] == r["turn"] == r["quality_score"] == r["a.b"] == "kept" for r in found.collect()), name
