"""Joining events with what was known at their time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(events: DataFrame, facts: DataFrame, key: str, time: str, columns: Sequence[str]) -> DataFrame:
    """Add to each event the ``columns`` of its key's latest fact dated at or before the event.

    Both tables have ``key`` and ``time``; ``facts`` has one row for each pair of
    them.  Events stay without a fact if none was known yet or their key is
    null.  Facts and the distinct times of events are put in order once and each
    time takes the fact before it, so no pair of rows is ever compared.  A key
    with very many events costs one row for each time at which it has any; its
    events themselves are joined by key and time.
    """
    moments = events.select(key, time).where(F.col(key).isNotNull()).distinct()
    fact = F.struct(*columns)
    unknown = F.lit(None).cast(facts.select(fact).schema[0].dataType)
    ordered = moments.select(key, time, F.lit(1).alias("_event"), unknown.alias("_fact"))
    ordered = ordered.unionByName(facts.select(key, time, F.lit(0).alias("_event"), fact.alias("_fact")))
    before = Window.partitionBy(key).orderBy(time, "_event").rowsBetween(Window.unboundedPreceding, 0)
    known = ordered.withColumn("_fact", F.last("_fact", ignorenulls=True).over(before)).where("_event = 1")
    known = known.select(F.col(key).alias("_key"), F.col(time).alias("_time"), "_fact")
    return events.join(known, (F.col(key) == F.col("_key")) & (F.col(time) == F.col("_time")), "left").select(
        *events.columns, *(F.col("_fact")[name].alias(name) for name in columns)
    )
