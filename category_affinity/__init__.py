"""Customer category affinity ("shopping mission") analytics on Spark.

From raw point-of-sale lines the library groups sub-categories into
categories, totals each customer's revenue and distinct receipts per category
and fiscal period, scores every category by its share of the customer's
spending and visits, and picks the dominant category: the shopping mission.
Around that core it offers the reporting, reconciliation, history-maintenance,
streaming and clustering jobs a retail analytics team runs on the same data.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst plans the whole job; importing the package starts
no Spark session and moves no data.

Subpackages:

* ``functions`` – column expressions: category map, fiscal period, text parsing,
  shares and metric.
* ``sources`` – declared schemas, table readers, catalog registration and the
  Parquet writers (export, partitioned append, partition overwrite).
* ``operators`` – reusable transformations: summaries, scoring, winner
  selection, de-duplication, features.
* ``plans`` – the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` – incremental jobs on Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
