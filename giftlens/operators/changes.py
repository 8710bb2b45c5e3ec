"""Applying the donor change feed to the background.

A donor's winning change is the one with the latest ``changed_at``, then
the latest ``recorded_at``, then the largest ``update_id``: the maximum of
a struct in that field order, computed by one aggregation per donor (a
partial aggregate per partition first), so a donor with many changes never
gathers them in one place. Redelivered copies are identical rows and
cannot change a maximum, so they need no separate removal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from giftlens.functions.cleaning import first_char
from giftlens.operators.background import settle_background

VALUE_COLUMNS = ["gender_raw", "postal_code", "birth_ym"]
# What is known about a donor at some time, and the change it comes from.
LABELS = "struct<city: string, gender: string, update_id: bigint>"


def winning_change_struct() -> Column:
    return F.struct("changed_at", "recorded_at", "update_id", "op", *VALUE_COLUMNS)


def winning_changes(changes: DataFrame) -> DataFrame:
    """One row per donor: its winning change (op, values, times, id)."""
    w = changes.groupBy("donor_id").agg(F.max(winning_change_struct()).alias("_w"))
    return w.select(
        "donor_id",
        *[F.col(f"_w.{c}").alias(c) for c in ["op", *VALUE_COLUMNS, "changed_at", "recorded_at", "update_id"]],
    )


def merge_background(base: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``changes`` to ``base``; returns ``(merged, conflicts)``.

    ``merged`` has one row per surviving donor with ``last_update_id``.
    ``conflicts`` lists donors without changes whose base rows disagree.
    A winning upsert replaces the three value columns (nulls included) and
    keeps ``donor_type`` and ``created_at`` from the base row, from its
    latest-created row when base rows disagree; a winning delete removes
    the donor.
    """
    others = [c for c in base.columns if c != "donor_id"]
    row = F.struct(*others)
    b = base.groupBy("donor_id").agg(
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
        F.max(F.struct("created_at", "donor_type")).alias("_latest"),
    )
    w = winning_changes(changes)
    j = b.join(w, "donor_id", "full_outer")
    has_change = F.col("op").isNotNull()
    agrees = F.col("_lo").eqNullSafe(F.col("_hi"))
    merged = j.where(
        (has_change & (F.col("op") != F.lit("delete"))) | (~has_change & agrees)
    ).select(
        "donor_id",
        *[F.when(has_change, F.col(c)).otherwise(F.col(f"_lo.{c}")).alias(c) for c in VALUE_COLUMNS],
        F.when(has_change, F.col("_latest.donor_type")).otherwise(F.col("_lo.donor_type")).alias("donor_type"),
        F.when(has_change, F.col("_latest.created_at")).otherwise(F.col("_lo.created_at")).alias("created_at"),
        F.when(has_change, F.col("update_id")).cast("long").alias("last_update_id"),
    )
    conflicts = j.where(~has_change & F.col("_lo").isNotNull() & ~agrees).select("donor_id")
    return merged, conflicts


def labels_as_of(days: DataFrame, base: DataFrame, changes: DataFrame) -> DataFrame:
    """``days`` (``donor_id``, ``donation_date``, ``amount``) with the donor's area and gender on each gift day.

    The latest change on or before the day decides, a delete leaving no labels; without
    one the donor's ``base`` row does, unless its rows disagree. ``update_id`` names the change.

    Gift days are never paired with changes: a donor's base row, its last change of each
    day and its gift days are put in one time line, and a window carries the latest labels
    forward. That takes one shuffle by donor, and a donor brings at most two rows per calendar day.
    """
    def entry(turn: int, amount: Column, labels: Column) -> list[Column]:
        return [F.lit(turn).alias("turn"), amount.cast("double").alias("amount"), labels.cast(LABELS).alias("labels")]

    none = F.lit(None)
    settled, _ = settle_background(base)
    start = settled.select("donor_id", none.cast("date").alias("day"), *entry(
        0, none, F.struct(first_char("postal_code"), first_char("gender_raw"), none)))
    last = changes.groupBy("donor_id", F.col("changed_at").cast("date").alias("day")).agg(F.max(winning_change_struct()).alias("_w"))
    new = [F.when(F.col("_w.op") != "delete", first_char(f"_w.{c}")) for c in ("postal_code", "gender_raw")]
    changed = last.select("donor_id", "day", *entry(0, none, F.struct(*new, "_w.update_id")))
    gifts = days.select("donor_id", F.col("donation_date").alias("day"), *entry(1, F.col("amount"), none))
    so_far = Window.partitionBy("donor_id").orderBy(F.col("day").asc_nulls_first(), "turn").rowsBetween(Window.unboundedPreceding, 0)
    line = start.unionByName(changed).unionByName(gifts).withColumn("labels", F.last("labels", ignorenulls=True).over(so_far))
    return line.where("turn = 1").select("donor_id", F.col("day").alias("donation_date"), "amount", "labels.city", "labels.gender", "labels.update_id")
