"""Small document tables that the tests build, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, block string, node string"


def documents(spark, texts, sources=("web", "news", None, "books")):
    """Documents numbered from 0, with extra columns whose names clash with working columns."""
    rows = [
        (i, t, ("en", "de", None)[i % 3], sources[i % len(sources)], len(t or ""), "x", "y", "z")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    """Made-up text of ``n`` words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def with_clashing_names(docs):
    """``docs`` with further columns named like those that the operators add or work with."""
    names = ("_id", "spans", "asked", "quality_score", "turn", "shard", "slot", "first", "doc", "_size", "whole", "a.b")
    return docs.selectExpr("*", *(f"'kept' AS `{name}`" for name in names))
