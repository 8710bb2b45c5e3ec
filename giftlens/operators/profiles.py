"""Per-donor giving profiles: one aggregation over donor-days.

Every statistic below is an ordinary aggregate, so Spark computes it with a
partial aggregate on each partition and one shuffle by ``donor_id``. Exact
medians keep one count per distinct value in their buffer, and modes one
count per distinct category; after the daily collapse a donor has at most
one row per calendar day, which bounds both for even the busiest donor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mode_columns() -> dict[str, Column]:
    """Most frequent campaign and payment channel; ties go to the smallest
    value (binary order, which is Unicode code-point order for UTF-8)."""
    return {
        "campaign_mode": F.mode("campaign_clean", deterministic=True),
        "payment_mode": F.mode("payment_clean", deterministic=True),
    }


def amount_columns() -> dict[str, Column]:
    """Median, mean and population standard deviation of daily amounts."""
    return {
        "amount_median": F.median("amount").cast("double"),
        "amount_mean": F.avg("amount"),
        "amount_std": F.stddev_pop("amount"),
    }


def time_columns() -> dict[str, Column]:
    """The same three statistics of the gift day (days since 1970)."""
    return {
        "epoch_day_median": F.median("epoch_day").cast("double"),
        "epoch_day_mean": F.avg("epoch_day"),
        "epoch_day_std": F.stddev_pop("epoch_day"),
    }


MEANS_OF = [
    "freq",
    "monthly_donation",
    "campaign_looe",
    "payment_looe",
    "campaign_bte",
    "payment_bte",
    "is_weekday_ohe_0",
    "is_weekday_ohe_1",
]


def mean_columns(columns: list[str] = MEANS_OF) -> dict[str, Column]:
    """Means of feature columns, skipping nulls, named ``<column>_mean``."""
    return {f"{c}_mean": F.avg(F.col(c).cast("double")) for c in columns}


PROFILE_COLUMNS = [
    "donor_id",
    "freq_mean",
    "campaign_mode",
    "payment_mode",
    "amount_median",
    "amount_mean",
    "amount_std",
    "epoch_day_median",
    "epoch_day_mean",
    "epoch_day_std",
    "monthly_donation_mean",
    "campaign_looe_mean",
    "payment_looe_mean",
    "campaign_bte_mean",
    "payment_bte_mean",
    "is_weekday_ohe_0_mean",
    "is_weekday_ohe_1_mean",
]

# Profile columns a model may use as numeric features.
NUMERIC_PROFILE_COLUMNS = [c for c in PROFILE_COLUMNS if c not in ("donor_id", "campaign_mode", "payment_mode")]


def aggregate_by_donor(days: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row per donor with the given named aggregates."""
    return days.groupBy("donor_id").agg(*[c.alias(n) for n, c in columns.items()])


def donor_profile(features: DataFrame) -> DataFrame:
    """The full profile from the donation feature table, in one aggregation."""
    cols: dict[str, Column] = {}
    cols.update(mode_columns())
    cols.update(amount_columns())
    cols.update(time_columns())
    cols.update(mean_columns())
    return aggregate_by_donor(features, cols).select(*PROFILE_COLUMNS)


def profile_is_complete() -> Column:
    """True when no profile column is null."""
    cond = F.lit(True)
    for c in PROFILE_COLUMNS[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond
