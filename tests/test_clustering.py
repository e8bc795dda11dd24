"""Every customer and Period gets the nearest cluster, and the summaries of clusters add up."""

import math
import os

from category_affinity.plans import approx, clustering, missions
from tests.compare import data_root

DATA = os.path.join(data_root(), "sf0.001")


def test_each_row_is_assigned_to_its_nearest_centre(spark):
    features = clustering.customer_features_scaled(spark, DATA)
    model = clustering.fit_kmeans(features)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    found = {(r.customer_id, r.Period): r for r in clustering.assign_clusters(model, features).collect()}
    rows = features.collect()
    assert len(found) == len(rows) > 0
    for row in rows:
        point = [row[c] for c in clustering.feature_columns()]
        got, nearest = found[row.customer_id, row.Period], min(math.dist(point, c) for c in centres)
        assert math.isclose(got.distance, nearest, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(math.dist(point, centres[got.cluster]), nearest, rel_tol=1e-6, abs_tol=1e-6)


def test_clusters_and_their_profiles_cover_every_row(spark):
    keys = clustering.customer_features(spark, DATA).select("customer_id", "Period").collect()
    for job in (clustering.mission_clustering, clustering.cluster_assignment):
        assert sorted(job(spark, DATA).select("customer_id", "Period").collect()) == sorted(keys)
    assert sum(r.rows for r in clustering.cluster_profiles(spark, DATA).collect()) == len(keys)


def test_the_chosen_cluster_count_fits_best(spark):
    fits = clustering.choose_cluster_count(spark, DATA).collect()
    assert [r.silhouette for r in fits if r.chosen] == [max(r.silhouette for r in fits)]


def test_sketched_missions_agree_with_exact_ones(spark):
    def picks(job):
        return {(r.customer, r.Period): r.shopping_mission for r in job(spark, DATA).collect()}

    exact, sketched = picks(missions.missions_by_period), picks(approx.approx_missions)
    assert exact.keys() == sketched.keys()
    assert sum(sketched[k] == m for k, m in exact.items()) >= 0.99 * len(exact)
