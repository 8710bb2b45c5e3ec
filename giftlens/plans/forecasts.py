"""Forecasts from a donor's gifts so far: a distributed regression forest and the codes of its categories.

The forest learns the logarithm of its target. Its mean answer is then close to the median
of the target itself, which long gaps and large gifts don't pull away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from giftlens.operators.encoders import CategoryCodes
from giftlens.operators.history import donor_order
from giftlens.operators.imputation import TREE_MIN_PARTITIONS, training_partitions
from giftlens.plans.materialize import materialize
from giftlens.sources.storage import path_exists

CATEGORIES = ("campaign_clean", "payment_clean")
# Stands for a figure that a donor does not have yet; the forest gives it a branch of its own.
UNKNOWN = -1.0
# Days between two gifts of a monthly giver.
MONTH = (26, 35)


@dataclass
class GiftForecast:
    """A fitted forest over ``inputs``, with codes for the categories it was fitted with. Without a forest every forecast is 0."""

    inputs: list[str]
    codes: CategoryCodes
    forest: PipelineModel | None

    @classmethod
    def fit(cls, rows: DataFrame, inputs: list[str], target: str, seed: int = 42, trees: int = 40, depth: int = 9) -> GiftForecast:
        """Learn ``target`` from the rows that have one. ``rows`` hold ``donor_id``, ``inputs`` and perhaps some of ``CATEGORIES``."""
        known = rows.where(F.col(target) < float("inf"))
        fitted = CategoryCodes.fit(known, [c for c in CATEGORIES if c in rows.columns], target)
        codes = CategoryCodes(materialize(fitted.table, "category_codes"))
        coded, names = cls(inputs, codes, None)._coded(known)
        n = known.count()
        if not n:
            return cls(inputs, codes, None)
        # A fixed layout of the rows makes the forest repeatable.
        train = coded.withColumn("_y", F.log1p(target)).select("donor_id", "_y", *names).repartition(
            training_partitions(n, min_partitions=TREE_MIN_PARTITIONS), "donor_id").sortWithinPartitions("donor_id", *names)
        forest = RandomForestRegressor(featuresCol="_inputs", labelCol="_y", predictionCol="_log", numTrees=trees, maxDepth=depth,
                                       minInstancesPerNode=5, seed=seed, cacheNodeIds=True)
        assembler = VectorAssembler(inputCols=names, outputCol="_inputs")
        data = assembler.transform(train).persist()
        try:
            return cls(inputs, codes, PipelineModel(stages=[assembler, forest.fit(data)]))
        finally:
            data.unpersist()

    def _coded(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """``rows`` with what the forest sees in columns of their own, and their names."""
        names = list(self.inputs)
        for c in CATEGORIES:
            if c in rows.columns:
                rows = self.codes.encode(rows, c, mean=f"_{c}_mean", median=f"_{c}_median")
                names += [f"_{c}_mean", f"_{c}_median"]
        seen = {f"_in_{n}": F.coalesce(F.least(F.col(n).cast("double"), F.lit(1e15)), F.lit(UNKNOWN)) for n in names}
        return rows.withColumns(seen), list(seen)

    def predict(self, rows: DataFrame, out: str) -> DataFrame:
        """``rows`` with the forecast ``out``: finite, never NULL, at least 0."""
        if self.forest is None:
            return rows.withColumn(out, F.lit(0.0))
        forecast = self.forest.transform(self._coded(rows)[0])
        return forecast.select(*rows.columns, F.greatest(F.expm1("_log"), F.lit(0.0)).alias(out))

    def save(self, spark: SparkSession, path: str) -> None:
        """Keep forest and codes under ``path``, which must not hold a forecast yet."""
        self.codes.save(f"{path}/codes")
        if self.forest is not None:
            self.forest.write().save(f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str, inputs: list[str]) -> GiftForecast:
        forest = PipelineModel.load(f"{path}/forest") if path_exists(spark, f"{path}/forest") else None
        return cls(inputs, CategoryCodes.load(spark, f"{path}/codes"), forest)


GAP_INPUTS = [
    "gifts", "last_gap", "gap_before", "mean_gap", "recent_gap", "gap_spread", "monthly_share", "days_known",
    "log_amount", "mean_log_amount", "month", "day", "weekday",
]


def gifts_so_far(days: DataFrame) -> DataFrame:
    """``days`` with ``GAP_INPUTS``: what a donor's gift days up to each row tell about the next one. Nothing looks ahead."""
    order = donor_order()
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    date, gap = F.col("donation_date"), F.col("last_gap")
    gaps = days.withColumns({"last_gap": F.datediff(date, F.lag(date).over(order)), "log_amount": F.log1p("amount")})
    monthly = F.when(gap.between(*MONTH), 1.0).when(gap.isNotNull(), 0.0)
    seen: dict[str, Column] = {
        "gifts": F.row_number().over(order),
        "gap_before": F.lag(gap).over(order),
        "mean_gap": F.avg(gap).over(so_far),
        "recent_gap": F.avg(gap).over(order.rowsBetween(-2, 0)),
        "gap_spread": F.stddev_pop(gap).over(so_far),
        "monthly_share": F.avg(monthly).over(so_far),
        "days_known": F.datediff(date, F.first(date).over(so_far)),
        "mean_log_amount": F.avg("log_amount").over(so_far),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "weekday": F.weekday(date),
    }
    return gaps.withColumns(seen)


YEAR_INPUTS = [
    "last_sum", "last_gifts", "last_mean", "last_share_monthly", "days_since", "mean_gap", "gifts", "mean_log_amount", "latest_log_amount",
]


def known_before_year(days: DataFrame, year: int) -> DataFrame:
    """Each donor who has a gift day before ``year``, with ``YEAR_INPUTS`` from these days alone."""
    opens = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    last_year = F.year("donation_date") == year - 1
    gap = F.datediff("donation_date", F.lag("donation_date").over(donor_order()))
    past = days.where(F.col("donation_date") < opens).withColumn("gap", gap)
    sums = past.groupBy("donor_id").agg(
        F.sum(F.when(last_year, F.col("amount"))).alias("repeated"),
        F.count_if(last_year).alias("last_gifts"),
        F.avg(F.when(last_year, F.col("amount"))).alias("last_mean"),
        F.avg(F.when(last_year, F.coalesce(F.col("gap").between(*MONTH), F.lit(False)).cast("int"))).alias("last_share_monthly"),
        F.datediff(opens, F.max("donation_date")).alias("days_since"),
        F.avg("gap").alias("mean_gap"),
        F.count(F.lit(1)).alias("gifts"),
        F.avg(F.log1p("amount")).alias("mean_log_amount"),
        F.max_by(F.log1p("amount"), "donation_date").alias("latest_log_amount"),
    )
    return sums.withColumns({"repeated": F.coalesce("repeated", F.lit(0.0)), "last_sum": F.coalesce("repeated", F.lit(0.0)), "year": F.lit(year)})


def given_in_year(days: DataFrame, year: int) -> DataFrame:
    """The sum of each donor's gift days in ``year``."""
    return days.where(F.year("donation_date") == year).groupBy("donor_id").agg(F.sum("amount").alias("given"))
