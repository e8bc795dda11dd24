"""From raw documents to a sharded training mix.

Each stage takes (spark, docs, data_dir), with ``docs`` in the columns of the
``documents`` table, and works on all that the stage before it kept.  Empty
tables, null texts and extra columns pass through every stage; documents
without words are left out of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.llm.decontamination import contamination
from category_affinity.llm.jaccard_join import similar_groups
from category_affinity.llm.mixing import mixed_documents
from category_affinity.llm.quality_classifier import GOOD, score_quality
from category_affinity.llm.sharding import sharded_documents
from category_affinity.llm.storage import read_corpus_table, unused_name, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    score = unused_name(docs, "quality_score")
    scored = score_quality(docs, read_corpus_table(spark, data_dir, "labels"), column=score)
    return scored.where(F.col(score) >= GOOD).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near-duplicates."""
    kept = similar_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a notable part of benchmark text."""
    clean = contamination(docs, read_corpus_table(spark, data_dir, "benchmark")).where("NOT contaminated").select("doc_id")
    return docs.join(clean, "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of the mix, repeating or cutting its documents."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document of the mix its shard and its slot there."""
    return sharded_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
