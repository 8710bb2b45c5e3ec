"""Feature-table jobs: the donation feature table, its encoders and the
reports read off it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from giftlens.functions import cleaning as fx
from giftlens.jobs.ledger import read_ledger
from giftlens.jobs.sql_fragments import DAYS_CTE, HISTORY_CTE, campaign_clean, payment_clean
from giftlens.operators.encoders import CategoryCodes, global_mean, leave_one_out, median_target, with_noise
from giftlens.operators.history import donor_order
from giftlens.operators.ledger import donor_days
from giftlens.plans.features import donation_features as build_features
from giftlens.plans.features import donor_history
from giftlens.plans.materialize import materialize
from giftlens.sources.storage import TableStore, work_dir

KEY = ["donor_id", "donation_date"]


def donation_features(spark: SparkSession, data_dir: str, table_root: str | None = None, seed: int = 42) -> DataFrame:
    """Build the donation feature table and write it as a new committed version.

    A rerun after a stop writes a fresh version; readers only ever see a
    complete one. Returns the table as written.
    """
    root = table_root or work_dir(spark, "donation_features")
    features = build_features(read_ledger(spark, data_dir), seed=seed, materialize_root=f"{root}/_stage")
    store = TableStore(spark, f"{root}/table")
    store.write(features)
    return store.read()


def _encoded(spark: SparkSession, data_dir: str, noise: bool, seed: int = 42) -> DataFrame:
    history = materialize(donor_history(read_ledger(spark, data_dir)), "donor_history")
    prior = global_mean(history)
    out = leave_one_out(history.select(*KEY, "campaign_clean", "payment_clean", "next_donation_interval"),
                        "campaign_clean", "campaign_looe", prior=prior)
    out = leave_one_out(out, "payment_clean", "payment_looe", prior=prior)
    if noise:
        out = with_noise(out, ["campaign_looe", "payment_looe"], seed=seed)
    return out.select(*KEY, "campaign_looe", "payment_looe")


def leave_one_out_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out codes of campaign and payment channel, without noise."""
    return _encoded(spark, data_dir, noise=False)


LEAVE_ONE_OUT_ENCODE_SQL = f"""WITH {HISTORY_CTE},
g AS (SELECT avg(next_donation_interval) AS m FROM hist),
c AS (SELECT campaign_clean, sum(next_donation_interval) AS s, count(next_donation_interval) AS n
      FROM hist WHERE campaign_clean IS NOT NULL GROUP BY campaign_clean),
p AS (SELECT payment_clean, sum(next_donation_interval) AS s, count(next_donation_interval) AS n
      FROM hist WHERE payment_clean IS NOT NULL GROUP BY payment_clean)
SELECT h.donor_id, h.donation_date,
  CASE WHEN c.n >= 2 THEN (c.s - h.next_donation_interval) / (c.n - 1) ELSE g.m END AS campaign_looe,
  CASE WHEN p.n >= 2 THEN (p.s - h.next_donation_interval) / (p.n - 1) ELSE g.m END AS payment_looe
FROM hist h CROSS JOIN g
LEFT JOIN c ON h.campaign_clean = c.campaign_clean
LEFT JOIN p ON h.payment_clean = p.payment_clean
"""


def leave_one_out_noise(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Leave-one-out codes times repeatable Gaussian noise (mean 1, sd 0.05)."""
    return _encoded(spark, data_dir, noise=True, seed=seed)


def median_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days-to-next-gift per campaign and per payment channel."""
    history = materialize(
        donor_history(read_ledger(spark, data_dir)).select(
            *KEY, "campaign_clean", "payment_clean", "next_donation_interval"
        ),
        "donor_history",
    )
    out = median_target(history, "campaign_clean", "campaign_bte")
    out = median_target(out, "payment_clean", "payment_bte")
    return out.select(*KEY, "campaign_bte", "payment_bte")


MEDIAN_TARGET_ENCODE_SQL = f"""WITH {HISTORY_CTE},
c AS (SELECT campaign_clean, median(next_donation_interval) AS v FROM hist
      WHERE campaign_clean IS NOT NULL GROUP BY campaign_clean),
p AS (SELECT payment_clean, median(next_donation_interval) AS v FROM hist
      WHERE payment_clean IS NOT NULL GROUP BY payment_clean)
SELECT h.donor_id, h.donation_date, CAST(c.v AS DOUBLE) AS campaign_bte, CAST(p.v AS DOUBLE) AS payment_bte
FROM hist h LEFT JOIN c ON h.campaign_clean = c.campaign_clean
LEFT JOIN p ON h.payment_clean = p.payment_clean
"""


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five donation-feature rows in donor and date order.

    ``orderBy(...).limit(5)`` plans as a top-k: each partition keeps five
    rows and only those meet in one task.
    """
    features = build_features(read_ledger(spark, data_dir))
    top = features.orderBy(*KEY).limit(5)
    return top.select(
        F.row_number().over(Window.orderBy(*KEY)).cast("int").alias("rank"),
        *KEY, "row_id", "amount", "campaign_clean", "payment_clean", "freq", "curr_freq",
        "last_donation_interval", "next_donation_interval", "monthly_donation", "prev_money_avg",
        "prev_money_med", "prev_money_std", "campaign_looe", "payment_looe", "campaign_bte", "payment_bte",
    )


def next_gap_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned campaign: donor-days, donors and the typical days to the next gift."""
    h = donor_history(read_ledger(spark, data_dir))
    y = F.col("next_donation_interval")
    return h.groupBy("campaign_clean").agg(
        F.count(F.lit(1)).alias("donor_days"),
        F.countDistinct("donor_id").alias("donors"),
        F.count(y).alias("gaps"),
        F.median(y).alias("median_next_gap"),
        F.avg(y).alias("mean_next_gap"),
    )


NEXT_GAP_BY_CAMPAIGN_SQL = f"""WITH {HISTORY_CTE}
SELECT campaign_clean, count(*) AS donor_days, count(DISTINCT donor_id) AS donors,
       count(next_donation_interval) AS gaps,
       CAST(median(next_donation_interval) AS DOUBLE) AS median_next_gap,
       avg(next_donation_interval) AS mean_next_gap
FROM hist GROUP BY campaign_clean
"""


def approx_next_gap_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of days-to-next-gift per campaign.

    ``percentile_approx`` keeps a mergeable sketch per group, so a campaign
    with a third of all rows costs no more memory than a small one; its
    rank error is at most 1/``accuracy`` of the group size.
    """
    h = donor_history(read_ledger(spark, data_dir)).where(F.col("next_donation_interval").isNotNull())
    q = F.percentile_approx("next_donation_interval", [0.1, 0.5, 0.9], accuracy)
    return (
        h.groupBy("campaign_clean")
        .agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q"))
        .select(
            "campaign_clean",
            "gaps",
            F.col("_q")[0].cast("int").alias("p10"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p90"),
        )
    )


def campaign_channel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donor-days, donors and amount for each (campaign, payment channel) pair."""
    h = donor_history(read_ledger(spark, data_dir))
    return h.groupBy("campaign_clean", "payment_clean").agg(
        F.count(F.lit(1)).alias("donor_days"),
        F.countDistinct("donor_id").alias("donors"),
        F.sum("amount").alias("total_amount"),
    )


CAMPAIGN_CHANNEL_MATRIX_SQL = f"""WITH {HISTORY_CTE}
SELECT campaign_clean, payment_clean, count(*) AS donor_days, count(DISTINCT donor_id) AS donors,
       sum(amount) AS total_amount
FROM hist GROUP BY campaign_clean, payment_clean
"""


# Gift days up to this date are the past that codes are fitted on; later ones are new.
FIT_UNTIL = "2021-12-31"
CODED = {"campaign_clean": ("campaign_looe", "campaign_bte"), "payment_clean": ("payment_looe", "payment_bte")}


def past_codes(days: DataFrame, until: str = FIT_UNTIL) -> CategoryCodes:
    """Codes learned from donor-days up to ``until`` alone: a gap counts only if the gift that ends it is past too."""
    past = days.where(F.col("donation_date") <= F.lit(until).cast("date"))
    gap = F.datediff(F.lead("donation_date").over(donor_order()), F.col("donation_date"))
    return CategoryCodes.fit(past.select(*CODED, gap.alias("gap")), list(CODED), "gap")


def encode_new_gifts(
    spark: SparkSession, data_dir: str, codes_root: str | None = None, fit_until: str = FIT_UNTIL, refit: bool = True
) -> DataFrame:
    """Later donor-days with the campaign and payment codes of the past.

    The codes are fitted, kept under ``codes_root`` and read back from there; with ``refit=False``
    codes kept earlier are used as they are.
    """
    root = codes_root or work_dir(spark, "category_codes")
    days = donor_days(read_ledger(spark, data_dir), carry=("campaign", "payment")).select(
        *KEY, fx.campaign_clean("campaign").alias("campaign_clean"), fx.payment_clean("payment").alias("payment_clean"))
    if refit:
        past_codes(days, fit_until).save(root)
    codes = CategoryCodes.load(spark, root)
    out = days.where(F.col("donation_date") > F.lit(fit_until).cast("date"))
    for column, (mean, median) in CODED.items():
        out = codes.encode(out, column, mean=mean, median=median)
    return out.select(*KEY, *CODED, "campaign_looe", "payment_looe", "campaign_bte", "payment_bte")


ENCODE_NEW_GIFTS_SQL = f"""WITH {DAYS_CTE},
coded AS (SELECT donor_id, donation_date, {campaign_clean('campaign')} AS campaign_clean, {payment_clean('payment')} AS payment_clean
          FROM days),
past AS (SELECT *, lead(donation_date) OVER (PARTITION BY donor_id ORDER BY donation_date) - donation_date AS y
         FROM coded WHERE donation_date <= DATE '{FIT_UNTIL}'),
g AS (SELECT avg(y) AS m FROM past),
c AS (SELECT campaign_clean, count(y) AS n, avg(y) AS m, median(y) AS med FROM past GROUP BY campaign_clean),
p AS (SELECT payment_clean, count(y) AS n, avg(y) AS m, median(y) AS med FROM past GROUP BY payment_clean)
SELECT n.donor_id, n.donation_date, n.campaign_clean, n.payment_clean,
  CASE WHEN c.n >= 2 THEN c.m ELSE g.m END AS campaign_looe, CASE WHEN p.n >= 2 THEN p.m ELSE g.m END AS payment_looe,
  CAST(c.med AS DOUBLE) AS campaign_bte, CAST(p.med AS DOUBLE) AS payment_bte
FROM coded n CROSS JOIN g LEFT JOIN c ON n.campaign_clean = c.campaign_clean LEFT JOIN p ON n.payment_clean = p.payment_clean
WHERE n.donation_date > DATE '{FIT_UNTIL}'"""
