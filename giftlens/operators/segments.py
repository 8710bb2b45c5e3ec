"""Segments of donors with similar giving habits: k-means over standardised profile features.

The fitted segments are a few centres and scales. Placing donors is a plain column
expression over them, so new donors are placed without any training.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.operators.imputation import training_partitions
from giftlens.plans.materialize import materialize
from giftlens.sources.storage import read_marker, write_marker

# Profile columns that describe a donor; counts and amounts spread over orders of magnitude, so their logarithm counts.
HABITS = {"freq_mean": True, "amount_median": True, "epoch_day_mean": False, "monthly_donation_mean": False, "is_weekday_ohe_1_mean": False}
# Fits that end with a segment nobody is in are tried again from other starting points.
ATTEMPTS = 10


def habits() -> Column:
    """The features of a donor's profile as an array of doubles."""
    return F.array(*[(F.ln(c) if logarithm else F.col(c)).cast("double") for c, logarithm in HABITS.items()])


def _finite(values: Column) -> Column:
    return F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


@dataclass
class DonorSegments:
    """Mean and population standard deviation of each feature, and the segments' centres in standardised features."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def standardised(self) -> Column:
        """A donor's features less their means, in standard deviations; a constant feature counts as 0."""
        values = habits()
        return F.array(*[(values[i] - m) / s if s > 0 else F.lit(0.0) for i, (m, s) in enumerate(zip(self.means, self.deviations))])

    def place(self, profiles: DataFrame) -> DataFrame:
        """``profiles`` with ``segment``, the number of the nearest centre; NULL for a donor with an infinite or missing feature."""
        own = F.col("_own")
        distances = F.array(*[sum(((own[i] - x) ** 2 for i, x in enumerate(c)), F.lit(0.0)) for c in self.centres])
        nearest = (F.array_position(distances, F.array_min(distances)) - 1).cast("int") if self.centres else F.lit(None).cast("int")
        return profiles.withColumn("_own", self.standardised()).withColumn("segment", F.when(_finite(habits()), nearest)).drop("_own")

    def save(self, spark: SparkSession, path: str) -> None:
        write_marker(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DonorSegments:
        return cls(**json.loads(read_marker(spark, path)))


def fit_segments(profiles: DataFrame, k: int = 5, seed: int = 42) -> DonorSegments:
    """Segments of the donors in ``profiles``: ``k``, or one for each distinct feature row if there are fewer.

    The same profiles and seed give the same segments, as rows are laid out by donor before the fit.
    """
    fit = profiles.where(_finite(habits())).select("donor_id", *HABITS)
    stats = fit.select(*[habits()[i].alias(f"_{i}") for i in range(len(HABITS))]).agg(
        F.count(F.lit(1)), *[f(f"_{i}") for f in (F.avg, F.stddev_pop) for i in range(len(HABITS))]).first()
    if not stats[0]:
        return DonorSegments([0.0] * len(HABITS), [0.0] * len(HABITS), [])
    segments = DonorSegments(list(stats[1 : 1 + len(HABITS)]), list(stats[1 + len(HABITS) :]), [])
    parts = training_partitions(stats[0])
    rows = materialize(fit.select("donor_id", *HABITS, array_to_vector(segments.standardised()).alias("features"))
                       .repartition(parts, "donor_id").sortWithinPartitions("donor_id"), "habits")
    wanted = min(k, rows.select("features").distinct().limit(k).count())
    for attempt in range(ATTEMPTS):
        model = KMeans(k=max(2, wanted), seed=seed + attempt, maxIter=100, tol=1e-5).fit(rows)
        segments.centres = [c.tolist() for c in model.clusterCenters()[:wanted]]
        if segments.place(rows).select("segment").distinct().count() == wanted:
            break
    return segments
