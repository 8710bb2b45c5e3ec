"""Category encoders fitted on donor-day tables.

Each encoder aggregates its statistic per category (a small table), then
attaches it back with ``attach_lookup``. Aggregating first keeps a popular
category from funnelling rows into one task, which a window by category
would do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.functions.randomness import hashed_normal
from giftlens.operators.lookup import attach_lookup
from giftlens.sources.storage import TableStore

TARGET = "next_donation_interval"
# Standard deviation of the multiplicative noise on leave-one-out codes.
LOO_NOISE_SIGMA = 0.05


def global_mean(df: DataFrame, target: str = TARGET) -> float | None:
    """Mean of the non-null target over the whole table (one scalar)."""
    return df.agg(F.avg(target)).first()[0]


def leave_one_out(
    df: DataFrame, category: str, out: str, target: str = TARGET, prior: float | None = None
) -> DataFrame:
    """Leave-one-out target code for ``category``.

    With ``s`` and ``n`` the sum and count of non-null targets in the row's
    category: ``(s - y) / (n - 1)`` when ``n >= 2`` (NULL when the row's own
    ``y`` is NULL); otherwise, or for a NULL category, ``prior`` (the global
    mean by default).
    """
    prior = global_mean(df, target) if prior is None else prior
    stats = df.groupBy(category).agg(
        F.sum(target).alias("_loo_s"), F.count(target).alias("_loo_n")
    )
    joined = attach_lookup(df, stats.where(F.col(category).isNotNull()), category)
    y = F.col(target)
    code = F.when(
        F.col("_loo_n") >= 2, (F.col("_loo_s") - y) / (F.col("_loo_n") - F.lit(1))
    ).otherwise(F.lit(prior).cast("double"))
    return joined.withColumn(out, code).drop("_loo_s", "_loo_n")


def category_statistics(df: DataFrame, category: str, target: str = TARGET) -> DataFrame:
    """Per non-null category, the sum, number and median of its non-null targets."""
    return df.where(F.col(category).isNotNull()).groupBy(category).agg(
        F.sum(target).alias("_sum"), F.count(target).alias("_n"), F.median(target).alias("_median"))


def with_target_codes(
    df: DataFrame, statistics: DataFrame, category: str, loo: str, median: str, prior: float | None, target: str = TARGET
) -> DataFrame:
    """``df`` with the codes of ``leave_one_out`` and ``median_target`` for ``category``, from its ``category_statistics``, by one join."""
    others = (F.col("_sum") - F.col(target)) / (F.col("_n") - F.lit(1))
    codes = {loo: F.when(F.col("_n") >= 2, others).otherwise(F.lit(prior).cast("double")), median: F.col("_median")}
    return attach_lookup(df, statistics, category).withColumns(codes).drop("_sum", "_n", "_median")


def noise_factor(seed: int, stream: str, *keys: str, sigma: float = LOO_NOISE_SIGMA) -> Column:
    """``1 + sigma * z`` with ``z`` standard normal, repeatable per row key."""
    return F.lit(1.0) + F.lit(sigma) * hashed_normal(seed, stream, *keys)


def with_noise(
    df: DataFrame, columns: list[str], seed: int = 42, keys: tuple[str, ...] = ("donor_id", "donation_date"),
    sigma: float = LOO_NOISE_SIGMA,
) -> DataFrame:
    """Multiply each column by its own repeatable Gaussian noise factor."""
    return df.select(
        *[
            (F.col(c) * noise_factor(seed, c, *keys, sigma=sigma)).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def median_target(df: DataFrame, category: str, out: str, target: str = TARGET) -> DataFrame:
    """Median of the non-null target per category, own row included.

    NULL for a NULL category or one without any target value. The exact
    median buffer holds one count per distinct target value (whole days).
    """
    stats = df.where(F.col(category).isNotNull()).groupBy(category).agg(F.median(target).alias(out))
    return attach_lookup(df, stats, category)


def frequency_share(df: DataFrame, category: str, out: str) -> DataFrame:
    """Share of rows with the row's category among rows with any non-null category."""
    stats = df.where(F.col(category).isNotNull()).groupBy(category).agg(F.count(F.lit(1)).alias("_fe_n"))
    total = df.where(F.col(category).isNotNull()).count()
    joined = attach_lookup(df, stats, category)
    share = F.col("_fe_n") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return joined.withColumn(out, share.cast("double")).drop("_fe_n")


def with_one_hot(df: DataFrame, column: str, out: str) -> DataFrame:
    """``df`` with ``out``, a ``map<string,int>`` with an entry for every value that ``column`` has in any row.

    1 for the row's own value, 0 for the others; a NULL value gives all
    zeros. Keys are the values exactly, sorted, so names never collide. The
    values are gathered on the cluster, by a scalar subquery; ``df`` is best a stored table, as it is read twice.
    """
    values = F.col(f"_{column}_values")
    every = df.agg(F.array_sort(F.collect_set(column))).scalar()
    flags = F.transform(values, lambda v: F.coalesce((v == F.col(column)).cast("int"), F.lit(0)))
    return df.withColumn(f"_{column}_values", every).withColumn(out, F.map_from_arrays(values, flags)).drop(f"_{column}_values")


@dataclass
class CategoryCodes:
    """Target statistics of categories, fitted on past rows and kept to encode later ones.

    ``table`` has a row per column and category with the number, mean and median of its
    non-null targets, and one row without a column for all rows together.
    """

    table: DataFrame

    @classmethod
    def fit(cls, rows: DataFrame, columns: list[str], target: str = TARGET) -> CategoryCodes:
        """Codes of the categories in ``columns``. Only small per-category aggregates are made, no window over a category."""
        stats = [F.count(target).alias("n"), F.avg(target).alias("mean"), F.median(target).cast("double").alias("median")]
        table = rows.agg(*stats).select(F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("category"), "*")
        for column in columns:
            per_category = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("category")).agg(*stats)
            table = table.unionByName(per_category.withColumn("column", F.lit(column)))
        return cls(table)

    def save(self, root: str) -> CategoryCodes:
        """Keep the codes under ``root`` as a committed version; returns them as stored."""
        store = TableStore(self.table.sparkSession, root)
        store.write(self.table.coalesce(1))
        return CategoryCodes(store.read())

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> CategoryCodes:
        """The newest codes kept under ``root``."""
        table = TableStore(spark, root).read()
        if table is None:
            raise FileNotFoundError(f"no category codes under {root}")
        return cls(table)

    def encode(self, rows: DataFrame, column: str, mean: str | None = None, median: str | None = None) -> DataFrame:
        """``rows`` with the codes of ``column``: the category's mean target as ``mean`` and its median as ``median``.

        A category with fewer than two targets, an unknown one and a missing one take the mean
        over all rows, and of the median what the category has, else NULL.
        """
        overall = self.table.where(F.col("column").isNull()).first()["mean"]
        own = self.table.where(F.col("column") == column).select(
            F.col("category").alias(column), F.col("n").alias("_n"), F.col("mean").alias("_mean"), F.col("median").alias("_median"))
        joined = attach_lookup(rows, own, column)
        codes = {}
        if mean:
            codes[mean] = F.when(F.col("_n") >= 2, F.col("_mean")).otherwise(F.lit(overall).cast("double"))
        if median:
            codes[median] = F.col("_median")
        return joined.withColumns(codes).drop("_n", "_mean", "_median")
