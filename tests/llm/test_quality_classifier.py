import random
import zlib

import pyarrow as pa

from category_affinity.llm.quality_classifier import Training, score_batch, score_quality, train
from tests.llm.corpus import documents, with_clashing_names, words


def made_up(rng, good):
    text = words(rng, rng.randrange(5, 80))
    return text if good else rng.choice([text.replace(" ", "!! "), " ".join(w for w in text.split()[:5] for _ in range(9))])


def labels(spark, marks):
    return spark.createDataFrame(marks, "doc_id long, quality int, toxic int, text string")


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(4)
    marks = [(i, int(rng.random() < 0.7), 0, "") for i in range(900)]
    texts = [made_up(rng, good) for _, good, _, _ in marks]
    scored = score_quality(documents(spark, texts), labels(spark, marks[:600])).collect()
    right = [(r.quality_score >= 0.5) == bool(marks[r.doc_id][1]) for r in scored if r.doc_id >= 600]
    assert len(scored) == 900 and sum(right) / len(right) > 0.95
    assert {"lang", "source", "size", "block", "node"} <= set(scored[0].asDict())


def test_score_depends_on_the_text_alone():
    pulls, bias = train(["good words here", "bad!! bad!!"] * 20, [1, 0] * 20)
    texts = ["a", None, "", "bad!! bad!!", "good words", " \n", "é" * 3_000_000, "a", "good words"]
    together = score_batch(pa.array(texts), pulls, bias)
    alone = [score_batch(pa.array([t], pa.string()), pulls, bias)[0] for t in texts]
    assert all(abs(a - b) < 1e-9 for a, b in zip(together, alone, strict=True))
    assert score_batch(pa.array(["x", *texts]).slice(1), pulls, bias).tolist() == together.tolist()


def test_no_labels_no_documents_and_odd_labels(spark):
    docs = documents(spark, ["some text", None])
    assert {r.quality_score for r in score_quality(docs, labels(spark, [])).collect()} == {0.5}
    odd = labels(spark, [(0, None, 1, ""), (1, 7, 0, ""), (99, 1, 0, "")])
    assert score_quality(docs, odd, Training(epochs=1)).count() == 2
    assert score_quality(documents(spark, []), odd).count() == 0


def test_a_column_of_the_scores_name_is_replaced(spark):
    (row,) = score_quality(with_clashing_names(documents(spark, ["text"])), labels(spark, [])).collect()
    assert row.quality_score == 0.5 and row["a.b"] == row["spans"] == "kept"


def test_labels_of_the_held_out_quarter_have_no_influence(spark):
    rng = random.Random(9)
    docs = documents(spark, [made_up(rng, i % 2) for i in range(80)])
    held = {i for i in range(80) if zlib.crc32(str(i).encode()) % 4 == 2}
    assert 5 < len(held) < 40
    turned = [[(i, (i + (turn and i in held)) % 2, 0, "") for i in range(80)] for turn in (0, 1)]
    scores = [{r.doc_id: r.quality_score for r in score_quality(docs, labels(spark, marks)).collect()} for marks in turned]
    assert scores[0] == scores[1]
