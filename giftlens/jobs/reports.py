"""Reports read off donor-days and their history: lapsed donors, recurring
share, retention, first-gift cohorts, top donors, gap summaries, cohort
lifetime value, campaign conversion, reactivation and payment channel
migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from giftlens.functions import cleaning as fx
from giftlens.jobs.background import settled_background
from giftlens.jobs.ledger import read_ledger
from giftlens.jobs.sql_fragments import BACKGROUND_CTE, DAYS_CTE, HISTORY_CTE
from giftlens.jobs.sql_fragments import campaign_clean as sql_campaign_clean
from giftlens.operators import history as H
from giftlens.operators.ledger import donor_days
from giftlens.plans.materialize import materialize


def lapsed_donors(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Donors whose last gift day is more than ``days`` before the ledger's last.

    One aggregation per donor; the ledger's last gift day is the maximum of
    the per-donor last days, a single value computed on the cluster.
    """
    per_donor = materialize(donor_days(read_ledger(spark, data_dir), carry=()).groupBy("donor_id").agg(
        F.max("donation_date").alias("last_donation_date"),
        F.count(F.lit(1)).alias("freq"),
        F.sum("amount").alias("total_amount"),
    ), "last_gifts")
    end = per_donor.agg(F.max("last_donation_date")).first()[0]
    if end is None:
        return per_donor.select(
            "donor_id", "last_donation_date", F.lit(None).cast("int").alias("days_since"), "freq", "total_amount"
        ).limit(0)
    since = F.datediff(F.lit(end), F.col("last_donation_date"))
    return per_donor.where(since > F.lit(days)).select(
        "donor_id", "last_donation_date", since.alias("days_since"), "freq", "total_amount"
    )


LAPSED_DONORS_SQL = f"""WITH {DAYS_CTE},
pd AS (SELECT donor_id, max(donation_date) AS last_donation_date, count(*) AS freq, sum(amount) AS total_amount
       FROM days GROUP BY donor_id),
e AS (SELECT max(donation_date) AS end_date FROM days)
SELECT donor_id, last_donation_date, CAST(e.end_date - last_donation_date AS INT) AS days_since, freq, total_amount
FROM pd CROSS JOIN e WHERE e.end_date - last_donation_date > 365"""


def monthly_recurring_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: donor-days, donors and both recurring-gift flags.

    Both flags come from one window pass over donor-days by donor, then one
    aggregation by month (partial aggregation first, so a hot month costs
    one small buffer per partition).
    """
    days = donor_days(read_ledger(spark, data_dir))
    gaps = H.month_gap_columns()
    flagged = days.select(
        "donor_id",
        F.year("donation_date").alias("year"),
        F.month("donation_date").alias("month"),
        H.monthly_flag_adjacent(H.first_in_month(), gaps["last_month_diff"], gaps["next_month_diff"]).alias("adj"),
        H.monthly_flag_calendar().alias("cal"),
    )
    return (
        flagged.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("donor_days"),
            F.countDistinct("donor_id").alias("donors"),
            F.sum("adj").cast("long").alias("flagged"),
            F.sum("cal").cast("long").alias("flagged_calendar"),
        )
        .withColumn("share", F.col("flagged") / F.col("donor_days"))
    )


MONTHLY_RECURRING_SHARE_SQL = f"""WITH {HISTORY_CTE},
f AS (SELECT donor_id, year(donation_date) AS year, month(donation_date) AS month,
  CASE WHEN month_cum = 1 AND (next_month_diff IN (0, 1) OR last_month_diff IN (-11, 0, 1)) THEN 1 ELSE 0 END AS adj,
  CASE WHEN month_cum = 1 AND prev_ym = year(donation_date) * 12 + month(donation_date) - 1 THEN 1 ELSE 0 END AS cal
  FROM hist)
SELECT year, month, count(*) AS donor_days, count(DISTINCT donor_id) AS donors,
  CAST(sum(adj) AS BIGINT) AS flagged, CAST(sum(cal) AS BIGINT) AS flagged_calendar,
  sum(adj) / count(*) AS share
FROM f GROUP BY year, month"""


def donor_retention_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: donors who gave, and how many of them gave the next year.

    Works on distinct (donor, year) pairs, a table no larger than donors
    times years; the next-year test is an equi-join on (donor, year + 1).
    """
    dy = materialize(donor_days(read_ledger(spark, data_dir), carry=()).select(
        "donor_id", F.year("donation_date").alias("year")
    ).distinct(), "donor_years")
    nxt = dy.select("donor_id", (F.col("year") - 1).alias("year"), F.lit(1).alias("_next"))
    last_year = dy.agg(F.max("year")).first()[0]
    joined = dy.join(nxt, ["donor_id", "year"], "left")
    out = joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("donors"), F.count("_next").alias("retained")
    )
    latest = F.col("year") == F.lit(last_year)
    return out.select(
        "year",
        "donors",
        F.when(latest, F.lit(None)).otherwise(F.col("retained")).cast("long").alias("retained"),
        F.when(latest, F.lit(None)).otherwise(F.col("retained") / F.col("donors")).cast("double").alias("retention"),
    )


DONOR_RETENTION_BY_YEAR_SQL = f"""WITH {DAYS_CTE},
dy AS (SELECT DISTINCT donor_id, year(donation_date) AS year FROM days),
m AS (SELECT max(year) AS y FROM dy),
r AS (SELECT a.year, count(*) AS donors, count(b.donor_id) AS retained
      FROM dy a LEFT JOIN dy b ON a.donor_id = b.donor_id AND b.year = a.year + 1 GROUP BY a.year)
SELECT r.year, r.donors,
  CASE WHEN r.year = m.y THEN NULL ELSE r.retained END AS retained,
  CASE WHEN r.year = m.y THEN NULL ELSE r.retained / r.donors END AS retention
FROM r CROSS JOIN m"""


def first_gift_cohorts(spark: SparkSession, data_dir: str, window: int = 90) -> DataFrame:
    """Donors by month of first gift, with repeat counts and the second-gift gap.

    Each donor's first donor-day carries the gap to the second one as its
    days-to-next-gift, so only first rows are kept after the donor window.
    """
    days = donor_days(read_ledger(spark, data_dir))
    nxt = H.neighbour_columns()["next_donation_interval"]
    firsts = days.select(
        "donation_date",
        F.row_number().over(H.donor_order()).alias("_pos"),
        nxt.alias("gap"),
    ).where(F.col("_pos") == 1)
    return firsts.groupBy(
        F.year("donation_date").alias("year"), F.month("donation_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("donors"),
        F.count("gap").alias("repeat"),
        F.count(F.when(F.col("gap") <= F.lit(window), F.lit(1))).alias("repeat_in_window"),
        F.median("gap").cast("double").alias("median_second_gap"),
    )


FIRST_GIFT_COHORTS_SQL = f"""WITH {HISTORY_CTE}
SELECT year(donation_date) AS year, month(donation_date) AS month, count(*) AS donors,
  count(next_donation_interval) AS repeat,
  count(CASE WHEN next_donation_interval <= 90 THEN 1 END) AS repeat_in_window,
  CAST(median(next_donation_interval) AS DOUBLE) AS median_second_gap
FROM hist WHERE curr_freq = 1 GROUP BY 1, 2"""


def top_donors_by_amount(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` donors with the largest total of daily amounts.

    ``orderBy().limit(k)`` plans as a top-k: each partition keeps its best
    ``k`` rows and only those are merged.
    """
    per_donor = donor_days(read_ledger(spark, data_dir)).groupBy("donor_id").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("donor_days")
    )
    top = per_donor.orderBy(F.col("total_amount").desc(), F.col("donor_id").asc()).limit(k)
    order = Window.orderBy(F.col("total_amount").desc(), F.col("donor_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "donor_id", "total_amount", "donor_days"
    )


TOP_DONORS_BY_AMOUNT_SQL = f"""WITH {DAYS_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, donor_id) AS INT) AS rank, donor_id, total_amount,
  donor_days
FROM (SELECT donor_id, sum(amount) AS total_amount, count(*) AS donor_days FROM days GROUP BY donor_id)
ORDER BY total_amount DESC, donor_id LIMIT 100"""


def donor_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeat donor: number, extremes, mean and median of the gaps between gift days."""
    days = donor_days(read_ledger(spark, data_dir))
    gap = H.neighbour_columns()["last_donation_interval"]
    gaps = days.select("donor_id", gap.alias("gap")).where(F.col("gap").isNotNull())
    return gaps.groupBy("donor_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        F.avg("gap").alias("mean_gap"),
        F.median("gap").cast("double").alias("median_gap"),
    )


DONOR_GAP_SUMMARY_SQL = f"""WITH {HISTORY_CTE}
SELECT donor_id, count(*) AS gaps, min(last_donation_interval) AS min_gap, max(last_donation_interval) AS max_gap,
  avg(last_donation_interval) AS mean_gap, CAST(median(last_donation_interval) AS DOUBLE) AS median_gap
FROM hist WHERE last_donation_interval IS NOT NULL GROUP BY donor_id"""


def donor_ltv_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative giving of first-gift cohorts by months since the first gift.

    A cohort is the calendar month of a donor's first gift day. For each
    cohort and month offset (0 = the first month) the report gives the
    cohort's size, the donors who gave in that offset month, the amount of
    their daily gifts, the running total up to that offset and the running
    total per cohort donor, so cohorts of different sizes can be compared.

    Donor-days are first reduced to one row per (donor, offset month), then
    aggregated by (cohort, offset) with partial aggregation, so a cohort
    holding a third of all donors costs one small buffer per partition. The
    running total is a window over the (cohort, offset) table, whose size
    is bounded by cohorts times months, not by donors.
    """
    days = donor_days(read_ledger(spark, data_dir))
    ym = F.year("donation_date") * 12 + F.month("donation_date") - 1
    per_donor = Window.partitionBy("donor_id")
    months = days.select(
        "donor_id", ym.alias("_ym"), F.min(ym).over(per_donor).alias("_cohort"), "amount"
    ).groupBy("donor_id", "_cohort", "_ym").agg(F.sum("amount").alias("amount"))
    cells = months.groupBy("_cohort", (F.col("_ym") - F.col("_cohort")).alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_donors"), F.sum("amount").alias("amount")
    )
    cohort = Window.partitionBy("_cohort")
    running = cohort.orderBy("months_since_first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Every donor gives in offset 0, so the offset-0 head count is the cohort size.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_donors"))).over(cohort)
    cumulative = F.sum("amount").over(running)
    return cells.select(
        (F.floor(F.col("_cohort") / 12)).cast("int").alias("cohort_year"),
        (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since_first").cast("int").alias("months_since_first"),
        size.alias("cohort_donors"),
        "active_donors",
        "amount",
        cumulative.alias("cumulative_amount"),
        (cumulative / size).alias("cumulative_per_donor"),
    )


DONOR_LTV_BY_COHORT_SQL = f"""WITH {DAYS_CTE},
m AS (SELECT donor_id, year(donation_date) * 12 + month(donation_date) - 1 AS ym, amount FROM days),
c AS (SELECT donor_id, min(ym) AS cohort FROM m GROUP BY donor_id),
cell AS (SELECT c.cohort, m.ym - c.cohort AS k, count(DISTINCT m.donor_id) AS active_donors, sum(m.amount) AS amount
         FROM m JOIN c USING (donor_id) GROUP BY 1, 2),
sz AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort)
SELECT CAST(cell.cohort // 12 AS INT) AS cohort_year, CAST(cell.cohort % 12 + 1 AS INT) AS cohort_month,
  CAST(cell.k AS INT) AS months_since_first, sz.n AS cohort_donors, cell.active_donors, cell.amount,
  (SELECT sum(b.amount) FROM cell b WHERE b.cohort = cell.cohort AND b.k <= cell.k) AS cumulative_amount,
  (SELECT sum(b.amount) FROM cell b WHERE b.cohort = cell.cohort AND b.k <= cell.k) / sz.n AS cumulative_per_donor
FROM cell JOIN sz USING (cohort)"""


def campaign_conversion(spark: SparkSession, data_dir: str, window: int = 365) -> DataFrame:
    """How many of a campaign's first-time donors give again within ``window`` days.

    A donor is a first-time donor of the campaign (cleaned name) on their
    first gift day; the year is that day's year. Conversion is the share of
    those donors whose next gift day follows within ``window`` days. Gifts
    after the ledger's end cannot be seen, so recent years read low.

    One window pass over donor-days by donor keeps each donor's first row
    with its days-to-next-gift; the aggregation by (campaign, year) is then
    over first rows only, one per donor.
    """
    days = donor_days(read_ledger(spark, data_dir), carry=("campaign",))
    nxt = H.neighbour_columns()["next_donation_interval"]
    firsts = days.select(
        fx.campaign_clean("campaign").alias("campaign_clean"),
        F.year("donation_date").alias("year"),
        F.row_number().over(H.donor_order()).alias("_pos"),
        nxt.alias("gap"),
    ).where(F.col("_pos") == 1)
    out = firsts.groupBy("campaign_clean", "year").agg(
        F.count(F.lit(1)).alias("first_time_donors"),
        F.count(F.when(F.col("gap") <= F.lit(window), F.lit(1))).alias("converted"),
    )
    return out.withColumn("conversion", F.col("converted") / F.col("first_time_donors"))


CAMPAIGN_CONVERSION_SQL = f"""WITH {HISTORY_CTE}
SELECT campaign_clean, year(donation_date) AS year, count(*) AS first_time_donors,
  count(CASE WHEN next_donation_interval <= 365 THEN 1 END) AS converted,
  count(CASE WHEN next_donation_interval <= 365 THEN 1 END) / count(*) AS conversion
FROM hist WHERE curr_freq = 1 GROUP BY 1, 2"""


def donor_reactivation(spark: SparkSession, data_dir: str, lapse: int = 365) -> DataFrame:
    """Returns after a lapse: gift days that follow the donor's previous one by more than ``lapse`` days.

    Per year of return: how many such returns there were, by how many
    donors, the amount given on the return days and the median and mean
    length of the lapse, to size win-back work.

    One window pass over donor-days by donor gives each day's gap to the
    previous one; the returns are then aggregated by year with partial
    aggregation, so a busy year costs one small buffer per partition.
    """
    days = donor_days(read_ledger(spark, data_dir), carry=())
    gap = H.neighbour_columns()["last_donation_interval"]
    returns = days.select("donor_id", "donation_date", "amount", gap.alias("lapse")).where(
        F.col("lapse") > F.lit(lapse)
    )
    return returns.groupBy(F.year("donation_date").alias("year")).agg(
        F.count(F.lit(1)).alias("returns"),
        F.countDistinct("donor_id").alias("donors"),
        F.sum("amount").alias("return_amount"),
        F.median("lapse").cast("double").alias("median_lapse"),
        F.avg("lapse").alias("mean_lapse"),
    )


DONOR_REACTIVATION_SQL = f"""WITH {HISTORY_CTE}
SELECT year(donation_date) AS year, count(*) AS returns, count(DISTINCT donor_id) AS donors,
  sum(amount) AS return_amount, CAST(median(last_donation_interval) AS DOUBLE) AS median_lapse,
  avg(last_donation_interval) AS mean_lapse
FROM hist WHERE last_donation_interval > 365 GROUP BY 1"""


def payment_channel_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors counted by the payment channel of their first and of their latest gift day.

    Channels are the cleaned payment values (NULL kept as its own channel).
    Donors with a single gift day count under the same channel twice, so
    the diagonal holds both loyal and one-time donors; ``repeat_donors``
    counts only those with two or more gift days.

    First and latest channels are per-donor aggregates (``min_by`` and
    ``max_by`` on the gift date, unique per donor after the daily
    collapse), so no window is needed; the final count is over channel
    pairs, a table bounded by the number of channels squared.
    """
    days = donor_days(read_ledger(spark, data_dir), carry=("payment",))
    channel = fx.payment_clean("payment")
    per_donor = days.groupBy("donor_id").agg(
        F.min_by(channel, "donation_date").alias("first_channel"),
        F.max_by(channel, "donation_date").alias("latest_channel"),
        F.count(F.lit(1)).alias("_days"),
    )
    return per_donor.groupBy("first_channel", "latest_channel").agg(
        F.count(F.lit(1)).alias("donors"),
        F.count(F.when(F.col("_days") >= 2, F.lit(1))).alias("repeat_donors"),
    )


PAYMENT_CHANNEL_MIGRATION_SQL = f"""WITH {HISTORY_CTE},
pd AS (SELECT donor_id, arg_min_null(payment_clean, donation_date) AS first_channel,
              arg_max_null(payment_clean, donation_date) AS latest_channel, count(*) AS n
       FROM hist GROUP BY donor_id)
SELECT first_channel, latest_channel, count(*) AS donors, count(CASE WHEN n >= 2 THEN 1 END) AS repeat_donors
FROM pd GROUP BY 1, 2"""


def recurring_donor_churn(spark: SparkSession, data_dir: str, months: int = 2) -> DataFrame:
    """Per calendar month: monthly givers and how many of them then go quiet.

    A monthly giver in a month is a donor flagged by the calendar rule there
    (their first gift day of the month follows a gift day in the calendar
    month before). Such a donor churns when they have no gift day in any of
    the following ``months`` calendar months, more gifts in the same month aside;
    ``churned_amount`` is what the churned donors gave on their flagged day.
    Months closer than ``months`` to the ledger's last month are left out,
    since their follow-up is not yet observed.

    The flag and the next month with a gift come from windows over
    donor-days that share one shuffle by donor; the monthly aggregation runs partially per
    partition first. The ledger's last month is taken over the month
    table, which has one row per calendar month in the ledger.
    """
    days = donor_days(read_ledger(spark, data_dir), carry=())
    d = F.col("donation_date")
    ym = F.year(d) * 12 + F.month(d)
    later_months = Window.partitionBy("donor_id").orderBy(ym).rangeBetween(1, Window.unboundedFollowing)
    marked = days.select(
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        "amount",
        H.monthly_flag_calendar().alias("flag"),
        (F.min(ym).over(later_months) - ym).alias("ahead"),
    )
    lost = (F.col("flag") == 1) & (F.col("ahead").isNull() | (F.col("ahead") > F.lit(months)))
    per_month = marked.groupBy("year", "month").agg(
        F.count(F.when(F.col("flag") == 1, F.lit(1))).alias("recurring_donors"),
        F.count(F.when(lost, F.lit(1))).alias("churned"),
        F.sum(F.when(lost, F.col("amount"))).alias("churned_amount"),
    )
    month_no = F.col("year") * 12 + F.col("month")
    last_month = F.max(month_no).over(Window.partitionBy())
    rate = F.when(F.col("recurring_donors") > 0, F.col("churned") / F.col("recurring_donors"))
    return (
        per_month.withColumn("_last", last_month)
        .where(month_no + F.lit(months) <= F.col("_last"))
        .select("year", "month", "recurring_donors", "churned", "churned_amount", rate.alias("churn_rate"))
    )


RECURRING_DONOR_CHURN_SQL = f"""WITH {HISTORY_CTE},
f AS (SELECT year(donation_date) AS year, month(donation_date) AS month, amount,
  CASE WHEN month_cum = 1 AND prev_ym = year(donation_date) * 12 + month(donation_date) - 1
       THEN 1 ELSE 0 END AS flag,
  min(year(donation_date) * 12 + month(donation_date)) OVER (
    PARTITION BY donor_id ORDER BY year(donation_date) * 12 + month(donation_date)
    RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    - (year(donation_date) * 12 + month(donation_date)) AS ahead
  FROM hist),
m AS (SELECT year, month,
  count(CASE WHEN flag = 1 THEN 1 END) AS recurring_donors,
  count(CASE WHEN flag = 1 AND (ahead IS NULL OR ahead > 2) THEN 1 END) AS churned,
  sum(CASE WHEN flag = 1 AND (ahead IS NULL OR ahead > 2) THEN amount END) AS churned_amount
  FROM f GROUP BY year, month)
SELECT year, month, recurring_donors, churned, churned_amount,
  CASE WHEN recurring_donors > 0 THEN churned / recurring_donors END AS churn_rate
FROM m WHERE year * 12 + month + 2 <= (SELECT max(year * 12 + month) FROM m)"""


def group_campaign_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and gender label, the share of its donors who supported a campaign, against donors in general.

    ``lift`` is above 1 where the group supports the campaign more often than all labelled donors do.
    Donors count once per campaign: their gift days are reduced to distinct pairs before anything is
    counted, so a frequent giver weighs no more than others and no key grows with its gifts.
    """
    supported = donor_days(read_ledger(spark, data_dir), carry=("campaign",)).select(
        "donor_id", fx.campaign_clean("campaign").alias("campaign_clean")).distinct()
    targets = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("label")) for t in ("city", "gender")]))
    labels = settled_background(spark, data_dir).select("donor_id", targets.alias("_t")).select("donor_id", "_t.*").where("label IS NOT NULL")
    pairs = materialize(supported.join(labels, "donor_id"), "campaign_supporters")
    group, within = ["target", "label"], Window.partitionBy("target")
    donors = pairs.groupBy(*group).agg(F.countDistinct("donor_id").alias("label_donors")).withColumn("_all", F.sum("label_donors").over(within))
    counts = pairs.where("campaign_clean IS NOT NULL").groupBy(*group, "campaign_clean").agg(F.count(F.lit(1)).alias("donors"))
    supporters = F.sum("donors").over(Window.partitionBy("target", "campaign_clean"))
    shares = counts.withColumn("_supporters", supporters).join(donors, group).select(
        *group, "campaign_clean", "donors", "label_donors", (F.col("donors") / F.col("label_donors")).alias("share"),
        (F.col("_supporters") / F.col("_all")).alias("overall_share"))
    return shares.withColumn("lift", F.col("share") / F.col("overall_share"))


GROUP_CAMPAIGN_PREFERENCE_SQL = f"""WITH {DAYS_CTE}, {BACKGROUND_CTE},
lab AS (SELECT donor_id, 'city' AS target, city AS label FROM bg WHERE city IS NOT NULL
        UNION ALL SELECT donor_id, 'gender', gender FROM bg WHERE gender IS NOT NULL),
g AS (SELECT l.target, l.label, d.donor_id, {sql_campaign_clean('d.campaign')} AS campaign_clean FROM days d JOIN lab l USING (donor_id)),
n AS (SELECT target, label, count(DISTINCT donor_id) AS label_donors FROM g GROUP BY ALL),
a AS (SELECT target, count(DISTINCT donor_id) AS everyone FROM g GROUP BY ALL),
o AS (SELECT target, campaign_clean, count(DISTINCT donor_id) AS supporters FROM g GROUP BY ALL),
c AS (SELECT target, label, campaign_clean, count(DISTINCT donor_id) AS donors FROM g WHERE campaign_clean IS NOT NULL GROUP BY ALL)
SELECT target, label, campaign_clean, donors, label_donors, donors / label_donors AS share, supporters / everyone AS overall_share,
       (donors / label_donors) / (supporters / everyone) AS lift
FROM c JOIN n USING (target, label) JOIN a USING (target) JOIN o USING (target, campaign_clean)"""
