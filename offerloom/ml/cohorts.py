"""Cluster customers into cohorts with k-means and select the best offer for each cohort."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.literals import array_literal, double_array
from offerloom.ml.learners import repartition_and_sort_for_fit
from offerloom.operators.examples import LABEL
from offerloom.operators.offers import OFFER_KEY
from offerloom.session import run_concurrently

NUM_COHORTS = 8
NUM_INITS = 3
MAX_ITERATIONS = 200

Centroids = list[list[float]]


def _squared_distance(point: Column, center: Column) -> Column:
    differences = F.zip_with(point, center, lambda x, y: x - y)
    return F.aggregate(differences, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest_center(point: Column, centers: Centroids) -> Column:
    @F.arrow_udf("int")
    def find_nearest(points: pa.Array) -> pa.Array:
        columns = (
            points.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(centers[0]))
            .T
        )
        distances = np.zeros((len(centers), len(points)))
        # Sum one feature at a time so floating-point rounding is independent of batch size.
        for column, center_coords in zip(columns, np.transpose(centers)):
            distances += (column - center_coords[:, None]) ** 2
        return pa.array(distances.argmin(axis=0), pa.int32())

    return find_nearest(point)


@dataclass(frozen=True)
class Cohorts:
    """Fitted k-means clusters.

    Rows are assigned to the nearest of ``seeds``, and ``centres`` holds the mean of each cluster's
    training rows. The two are equal once k-means has converged.
    """

    features: Sequence[str]
    seeds: Centroids
    centres: Centroids
    sizes: list[int]

    @classmethod
    def around(
        cls, seeds: Centroids, train_df: DataFrame, features: Sequence[str]
    ) -> "Cohorts":
        """Build cohorts by assigning training rows to the nearest seed, dropping empty clusters."""
        nearest_seed = _nearest_center(double_array(features), seeds)
        grouped = train_df.withColumn("_seed", nearest_seed).groupBy("_seed")
        cluster_stats = sorted(
            grouped.agg(F.array(*map(F.avg, features)), F.count("*")).collect()
        )
        seed_indices, centers, sizes = zip(*cluster_stats)
        return cls(
            features, [seeds[i] for i in seed_indices], list(centers), list(sizes)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cohort`` and ``distance`` to its center. Ties go to the lowest index."""
        point = double_array(self.features)
        center = array_literal(self.centres, "array<double>")[F.col("cohort")]
        assigned_df = df.withColumn("cohort", _nearest_center(point, self.seeds))
        distances_df = assigned_df.withColumn(
            "distance", F.sqrt(_squared_distance(point, center))
        )
        return distances_df if self.seeds else distances_df.limit(0)


def fit_cohorts(
    train_df: DataFrame, features: Sequence[str], k: int = NUM_COHORTS
) -> Cohorts:
    """Run k-means from several initializations and return the ``k`` cohorts of the lowest-cost run.

    ``train_df`` should be materialized. Fewer than ``k`` cohorts are returned only if there are
    fewer than ``k`` distinct rows.
    """
    if train_df.isEmpty():
        return Cohorts(features, [], [], [])
    point = double_array(features)
    features_df = repartition_and_sort_for_fit(train_df, features).select(
        array_to_vector(point).alias("features")
    )

    def fit_kmeans(seed: int) -> tuple[float, int, Centroids]:
        model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS).fit(features_df)
        # Round the cost so it does not depend on the order in which partial sums are merged.
        cost = float(f"{model.summary.trainingCost:.9g}")
        return cost, seed, [center.tolist() for center in model.clusterCenters()]

    *_, seeds = min(
        run_concurrently(train_df.sparkSession, fit_kmeans, range(NUM_INITS))
    )
    cohorts = Cohorts.around(seeds, train_df, features)
    # MLlib does not reinitialize empty clusters, so reseed each one at the farthest point.
    while len(cohorts.seeds) < k:
        distances_df = cohorts.assign(train_df)
        max_distance, farthest_point = distances_df.agg(
            F.max(F.struct("distance", point))
        ).first()[0]
        if max_distance < 1e-9:
            break
        cohorts = _refine_until_converged(
            Cohorts.around([*cohorts.centres, farthest_point], train_df, features),
            train_df,
        )
    return cohorts


def _refine_until_converged(cohorts: Cohorts, train_df: DataFrame) -> Cohorts:
    for _ in range(MAX_ITERATIONS):
        previous = cohorts
        cohorts = Cohorts.around(cohorts.centres, train_df, cohorts.features)
        if cohorts.sizes == previous.sizes:
            break
    return cohorts


def best_offers(receipts_df: DataFrame) -> DataFrame:
    """Return the offer key with the highest completion rate per ``cohort`` of labeled receipts.

    Ties go to the key that sorts first.
    """
    rates_df = receipts_df.groupBy("cohort", OFFER_KEY).agg(F.avg(LABEL).alias("rate"))
    return rates_df.groupBy("cohort").agg(
        F.min_by(OFFER_KEY, F.struct(-F.col("rate"), OFFER_KEY)).alias(OFFER_KEY),
        F.max("rate").alias("completion_rate"),
    )
