"""Segment patients by attendance pattern using k-means."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.models.features import attendance_through
from caretrail.periods import REPORT_DATE
from caretrail.scratch import cached, materialize
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import RawSnapshot

# Maps each clustering feature to the pickup-day count it is derived from.
SHARE_COUNT_COLUMNS = {
    "late_share": "n_late",
    "gap_share": "n_gaps",
    "long_share": "n_long",
}
MIN_PICKUP_DAYS = 7
SEED = 21


def attendance_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = REPORT_DATE,
    segments: int = 4,
) -> DataFrame:
    """Segment patients by their shares of late pickups, interruptions and long supplies.

    Segments are numbered from most to least punctual. Also writes the segment centroids.
    """
    share_cols = (
        (F.col(count) / F.col("n_days")).alias(share)
        for share, count in SHARE_COUNT_COLUMNS.items()
    )
    patients_df = materialize(
        attendance_through(RawSnapshot(spark, source).pickups, [as_of])
        .filter(F.col("n_days") >= MIN_PICKUP_DAYS)
        .select("accessfilepath", "nid", *share_cols)
    )
    centroids = F.lit(fit_centroids(patients_df, segments)).cast("array<array<double>>")
    coordinates = (
        F.get("centre", index).alias(share)
        for index, share in enumerate(SHARE_COUNT_COLUMNS)
    )
    centroids_df = spark.tvf.posexplode(centroids).toDF("segment", "centre")
    Output(spark, output).write(
        "attendance_segment_centres", centroids_df.select("segment", *coordinates)
    )
    return patients_df.withColumn("segment", _nearest_centroid(centroids))


def fit_centroids(patients_df: DataFrame, segments: int) -> list[list[float]]:
    """Fit up to ``segments`` sorted centroids. Patients with equal shares form one weighted point."""
    with cached(patients_df.groupBy(*SHARE_COUNT_COLUMNS).count()) as points_df:
        sample_points = points_df.select(*SHARE_COUNT_COLUMNS).take(segments + 1)
        if len(sample_points) <= segments:
            return sorted(map(list, sample_points))
        features_df = points_df.withColumn(
            "features", array_to_vector(F.array(*SHARE_COUNT_COLUMNS))
        )
        model = KMeans(k=segments, weightCol="count", seed=SEED, tol=1e-3).fit(
            features_df
        )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _nearest_centroid(centroids: Column) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return sum(
            (F.col(share) - centroid[index]) ** 2
            for index, share in enumerate(SHARE_COUNT_COLUMNS)
        )

    distances = F.transform(centroids, squared_distance)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1
