"""Donor segments: who gives alike, and what each segment prefers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.jobs.background import history_profile
from giftlens.operators.segments import HABITS, fit_segments
from giftlens.plans.materialize import materialize
from giftlens.sources.storage import work_dir, write_version


def describe_segments(placed: DataFrame) -> DataFrame:
    """One row per segment: its donors, their mean features, and the campaign and payment channel that most of them prefer."""
    return placed.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("donors"), *[F.avg(c).alias(c) for c in HABITS],
        *[F.mode(c, deterministic=True).alias(c) for c in ("campaign_mode", "payment_mode")])


def donor_segments(spark: SparkSession, data_dir: str, table_root: str | None = None, k: int = 5, seed: int = 42) -> DataFrame:
    """The segment of every donor with a giving profile.

    Written with a description of each segment (``segments``) and the centres and scales that
    place new donors (``centres.json``), which ``DonorSegments.load`` reads.
    """
    root = table_root or work_dir(spark, "donor_segments")
    profiles = materialize(history_profile(spark, data_dir), "profiles")
    segments = fit_segments(profiles, k, seed)
    segments.save(spark, f"{root}/centres.json")
    placed = segments.place(profiles)
    write_version(describe_segments(placed), f"{root}/segments")
    return write_version(placed.select("donor_id", "segment"), f"{root}/table")
