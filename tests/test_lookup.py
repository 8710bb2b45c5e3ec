"""Small per-category statistics reach large tables without moving their rows."""

from pyspark.sql import functions as F

from giftlens.operators.encoders import category_statistics, median_target, with_target_codes
from giftlens.operators.ledger import receipt_reuse


def test_large_table_is_not_shuffled_for_category_codes(spark, scratch):
    spark.range(50_000).select(
        F.col("id").alias("donor_id"), F.when(F.col("id") % 10 > 0, F.lit("common")).otherwise(F.lit("rare")).alias("campaign_clean"),
        (F.xxhash64("id") % 400).alias("next_donation_interval")).write.parquet(f"{scratch}/days")
    days = spark.read.parquet(f"{scratch}/days")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # The table is above the limit for a broadcast, its statistics are below.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    try:
        for coded in (
            with_target_codes(days, category_statistics(days, "campaign_clean"), "campaign_clean", "looe", "bte", 1.0),
            median_target(days, "campaign_clean", "bte"),
        ):
            plan = coded._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
            assert coded.where("bte IS NOT NULL").count() == 50_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_dates_are_counted_for_reused_receipts_only(spark):
    lines = [(1, "A", "109/01/01"), (1, "A", "109/01/01"), (1, "A", "109/02/01"), (1, "A", "110/01/05"), (1, "B", "109/01/01"),
             (1, "B", "109/01/01"), (2, "A", "109/01/01"), (2, "C", "109/03/01"), (2, "C", None), (None, "A", "109/04/01"), (3, None, "109/05/01")]
    found = receipt_reuse(spark.createDataFrame(lines, "donor_id long, receipt_id string, date_raw string"))
    assert [(*r[:4], str(r[4]), str(r[5])) for r in found.collect()] == [(1, "A", 3, 4, "2020-01-01", "2021-01-05")]
    # Lines meet the reused receipts before any grouping by date.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and "Aggregate" not in plan.partition("Join Inner")[2]
