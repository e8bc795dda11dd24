"""Where jobs keep intermediate tables, checkpoints and their own outputs.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it is read from the running session, never invented.  Only when the setting is
absent is a folder under the session's warehouse, which executors share too,
installed as the checkpoint directory.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or one under the warehouse if unset."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "category_affinity", job, uuid.uuid4().hex)


def checkpointed(df):
    """``df.checkpoint()`` into the shared folder, cutting lineage so a lost executor
    does not force recomputation from the source (and keeps a range assignment stable)."""
    shared_root(df.sparkSession)
    return df.checkpoint()
