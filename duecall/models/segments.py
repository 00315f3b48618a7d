"""Debtor segmentation for planning new campaigns."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.functions.dates import days_overdue
from duecall.models.features import phone_counts
from duecall.operators.debts import collectable_debts
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize, resolve_output_dir, create_small_dataframe
from duecall.sources.stored import StoredTable
from duecall.sources.tables import Source, Tables

FEATURE_COLUMNS = ("max_days", "entry_count", "creditor_count", "phone_count")

# K-means converges to a local optimum, so keep the best of several initialisations.
_KMEANS_RUNS = 3


class Segmentation(NamedTuple):
    """Scaling parameters and centroids for the log-transformed :data:`FEATURE_COLUMNS`."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, table: StoredTable) -> "Segmentation":
        """Load the model saved by :func:`debtor_segments`, to assign segments to new debtors."""
        return cls(*table.read().first())

    def point(self) -> list[Column]:
        """Return the log-transformed, standardised feature columns."""
        scaling = zip(FEATURE_COLUMNS, self.means, self.scales)
        return [(F.log1p(name) - mean) * scale for name, mean, scale in scaling]

    def segment(self) -> Column:
        """Return the index of each row's nearest centroid."""
        point = self.point()
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(point, centroid))
                for centroid in self.centres
            )
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def debtor_segments(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    segments: int = 6,
    seed: int = 42,
) -> DataFrame:
    """Cluster the overdue debtors by age of debt, size and dialability.

    Runs k-means on four log-transformed, standardised features. The scaling parameters and
    centroids are saved to ``debtor_segments/model``, then reloaded to assign each debtor a segment.
    """
    tables = Tables(spark, source)
    debtors = materialize(
        collectable_debts(tables.ledger, tables.persons, rules, "creditor_id")
        .groupBy("debtor_id")
        .agg(
            days_overdue(F.min("oldest_due_ts"), rules.as_of).alias("max_days"),
            F.sum("entry_count").alias("entry_count"),
            F.count("creditor_id").alias("creditor_count"),
        )
        .join(phone_counts(tables.phones), "debtor_id", "left")
        .fillna(0, "phone_count")
    )
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/debtor_segments/model"
    )
    schema = "means array<double>, scales array<double>, centres array<array<double>>"
    table.replace(
        create_small_dataframe(spark, [_fit(debtors, segments, seed)], schema)
    )
    return debtors.withColumn("segment", Segmentation.load(table).segment())


def _fit(debtors: DataFrame, num_segments: int, seed: int) -> Segmentation:
    """Fit k-means on distinct feature vectors, weighted by debtor count.

    This is equivalent to clustering every row, but cheaper.
    """
    points = materialize(
        debtors.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("debtors"))
    )

    def compute_scale(name: str) -> Column:
        return F.when(
            F.min(name) != F.max(name), 1 / F.stddev_pop(F.log1p(name))
        ).otherwise(0.0)

    means, scales = debtors.agg(
        F.array(
            *(F.coalesce(F.avg(F.log1p(name)), F.lit(0.0)) for name in FEATURE_COLUMNS)
        ),
        F.array(*map(compute_scale, FEATURE_COLUMNS)),
    ).first()
    scaler = Segmentation(means, scales, [[0.0] * len(FEATURE_COLUMNS)])
    if not any(scales):
        return scaler
    vectors = points.select(
        array_to_vector(F.array(*scaler.point())).alias("features"), "debtors"
    )
    estimator = KMeans(k=num_segments, weightCol="debtors", maxIter=40, tol=0.02)
    models = (estimator.setSeed(seed + run).fit(vectors) for run in range(_KMEANS_RUNS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return scaler._replace(
        centres=[centroid.tolist() for centroid in best_model.clusterCenters()]
    )
