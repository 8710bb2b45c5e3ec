"""Donor background: settling repeated rows and deriving labels.

The background is meant to hold one row per donor. Exact copies of a row
count once; a donor whose rows still disagree is a conflict and is kept
out of every join, since picking one of its rows would be a guess and
keeping all of them would multiply the donor's gifts downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.functions.cleaning import first_char

BACKGROUND_COLUMNS = ["donor_id", "gender_raw", "postal_code", "birth_ym", "donor_type", "created_at"]


def settle_background(background: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the background into settled donors and conflicting donor ids.

    One aggregation by donor: the smallest and largest row (as a struct over
    all columns, nulls equal) agree exactly when every row of the donor is a
    copy of one row. Returns ``(settled, conflicts)``: ``settled`` has one
    row per donor whose rows agree, ``conflicts`` the other donor ids with
    their row count.
    """
    others = [c for c in background.columns if c != "donor_id"]
    row = F.struct(*others)
    g = background.groupBy("donor_id").agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.count(F.lit(1)).alias("rows")
    )
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    settled = g.where(same).select("donor_id", *[F.col(f"_lo.{c}").alias(c) for c in others])
    conflicts = g.where(~same).select("donor_id", "rows")
    return settled, conflicts


def with_labels(background: DataFrame) -> DataFrame:
    """Add ``city`` (first postal digit) and ``gender`` (first character of
    the recorded gender), each from the trimmed text; NULL when blank."""
    return background.withColumns(
        {"city": first_char("postal_code"), "gender": first_char("gender_raw")}
    )


def key_check(background: DataFrame) -> DataFrame:
    """Donor ids on two or more rows, with their number of rows and of
    distinct rows (nulls equal, text exact) and whether they conflict.

    Two aggregations: identical rows are combined first, then counted per
    donor, so no donor's rows are ever gathered in one place.
    """
    per_row = background.groupBy(*background.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("donor_id")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("distinct_rows") > 1)
    )
