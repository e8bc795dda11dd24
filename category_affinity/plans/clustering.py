"""Customer segmentation: category feature vectors and k-means clustering.

Features are the per-period category metrics (or revenue shares) of every
customer, one double column per mapped category.  Clustering uses Spark ML's
distributed k-means (k-means|| initialisation), fitted on standardised
features.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.functions.categories import feature_column_name, mapped_categories
from category_affinity.operators.features import feature_columns, standardise, wide_features
from category_affinity.plans.common import receipt_lines
from category_affinity.plans.missions import compute_missions_by_period, period_scores
from category_affinity.plans.sql_fragments import LINES_CTE, PERIOD_SCORES_CTE, PERIOD_SUMMARY_CTE, with_ctes
from category_affinity.sources.workspace import checkpointed, work_dir

KEYS = ["customer_id", "Period"]
DEFAULT_K = 6
SEED = 7


def features_frame(lines: DataFrame) -> DataFrame:
    """Per customer and period: the metric of each mapped category (0 where absent)."""
    return wide_features(period_scores(lines), "metric").select(*KEYS, *feature_columns())


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide feature row of category metrics per customer and fiscal period."""
    return features_frame(receipt_lines(spark, data_dir))


def customer_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature rows standardised per period: every column mean 0, variance 1."""
    return standardise(customer_features(spark, data_dir), feature_columns())


def customer_share_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide vector of revenue shares across the mapped categories per customer and period."""
    scores = period_scores(receipt_lines(spark, data_dir))
    return wide_features(scores, "revenue_percentage").select(*KEYS, *feature_columns())


def _vectors(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=feature_columns(), outputCol="features").transform(features)


def fit_kmeans(features: DataFrame, k: int = DEFAULT_K, seed: int = SEED) -> KMeansModel:
    """Fit k-means on standardised feature rows."""
    return KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(_vectors(features))


def mission_clustering(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Cluster label of every customer and period from standardised category features."""
    scaled = checkpointed(customer_features_scaled(spark, data_dir))
    model = fit_kmeans(scaled, k)
    return model.transform(_vectors(scaled)).select(*KEYS, F.col("cluster").cast("int").alias("cluster"))


def choose_cluster_count(spark: SparkSession, data_dir: str, k_values: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8)) -> DataFrame:
    """Fit k-means for several k and compare within-cluster cost and silhouette; mark the best k."""
    scaled = checkpointed(_vectors(customer_features_scaled(spark, data_dir)))
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster")
    results = []
    for k in k_values:
        model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(scaled)
        silhouette = evaluator.evaluate(model.transform(scaled))
        results.append((k, float(model.summary.trainingCost), float(silhouette)))
    best = max(results, key=lambda r: r[2])[0]
    rows = [(k, cost, sil, k == best) for k, cost, sil in results]
    return spark.createDataFrame(rows, "k int, within_cluster_cost double, silhouette double, chosen boolean")


def assign_clusters(model: KMeansModel, features: DataFrame) -> DataFrame:
    """Nearest stored centroid of every feature row, with the Euclidean distance to it.

    The centroids (k rows) are joined back as a broadcast table and the
    distance is computed with built-in column arithmetic.
    """
    cols = feature_columns()
    spark = features.sparkSession
    centres = spark.createDataFrame(
        [(i, *[float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        ["cluster", *[f"__c_{c}" for c in cols]],
    )
    assigned = model.transform(_vectors(features)).drop("features")
    joined = assigned.join(F.broadcast(centres), "cluster")
    sq = sum((F.col(c) - F.col(f"__c_{c}")) ** 2 for c in cols)
    return joined.select(*KEYS, F.col("cluster").cast("int").alias("cluster"), F.sqrt(sq).alias("distance"))


def cluster_assignment(spark: SparkSession, data_dir: str, train_until: int = 2024) -> DataFrame:
    """Fit a model on periods up to ``train_until``, store it, reload it and score every row."""
    scaled = checkpointed(customer_features_scaled(spark, data_dir))
    model = fit_kmeans(scaled.where(F.col("Period") <= train_until))
    path = work_dir(spark, "cluster_model")
    model.save(path)
    return assign_clusters(KMeansModel.load(path), scaled)


def cluster_profiles(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Size, average (unscaled) category features and dominant mission of each cluster."""
    lines = receipt_lines(spark, data_dir)
    raw = features_frame(lines)
    scaled = checkpointed(standardise(raw, feature_columns()))
    model = fit_kmeans(scaled, k)
    labels = model.transform(_vectors(scaled)).select(*KEYS, F.col("cluster").cast("int").alias("cluster"))
    labelled = raw.join(labels, KEYS)
    sizes = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(f"avg_{c}") for c in feature_columns()]
    )
    missions = compute_missions_by_period(lines).select(
        F.col("customer").alias("customer_id"), "Period", "shopping_mission"
    )
    counts = labelled.join(missions, KEYS).groupBy("cluster", "shopping_mission").agg(F.count(F.lit(1)).alias("n"))
    # One row per mission within a cluster: the window is bounded by the number of categories.
    w = Window.partitionBy("cluster").orderBy(F.desc("n"), F.asc_nulls_last("shopping_mission"))
    top = counts.withColumn("__pos", F.row_number().over(w)).where(F.col("__pos") == 1)
    top = top.select("cluster", F.col("shopping_mission").alias("dominant_mission"), F.col("n").alias("__n"))
    out = sizes.join(top, "cluster", "left")
    return out.select(
        "cluster",
        "rows",
        "dominant_mission",
        (F.col("__n") / F.col("rows")).alias("dominant_mission_share"),
        *[f"avg_{c}" for c in feature_columns()],
    )


# Reference results in plain SQL (DuckDB dialect), used by the tests.


def _wide_sql(value: str) -> str:
    cols = ", ".join(
        f"COALESCE(MAX(CASE WHEN grouped_category = '{c}' THEN CAST({value} AS DOUBLE) END), 0.0) "
        f"AS {feature_column_name(c)}"
        for c in mapped_categories()
    )
    return (
        with_ctes(LINES_CTE, PERIOD_SUMMARY_CTE, PERIOD_SCORES_CTE)
        + f"SELECT customer_id, Period, {cols} FROM pmetric GROUP BY customer_id, Period"
    )


CUSTOMER_FEATURES_SQL = _wide_sql("metric")
CUSTOMER_SHARE_VECTORS_SQL = _wide_sql("revenue_percentage")
_SCALED = ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER w = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER w) / stddev_pop({c}) OVER w END AS {c}"
    for c in (feature_column_name(x) for x in mapped_categories())
)
CUSTOMER_FEATURES_SCALED_SQL = (
    f"WITH f AS ({CUSTOMER_FEATURES_SQL}) SELECT customer_id, Period, {_SCALED} FROM f "
    "WINDOW w AS (PARTITION BY Period)"
)
