"""Ledger-level jobs: parsing and cleaning each line, validation, the daily
collapse, deduplication and per-day reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.functions import cleaning as fx
from giftlens.jobs.sql_fragments import DAYS_CTE, GIFTS_CTE
from giftlens.jobs.sql_fragments import campaign_clean as sql_campaign_clean
from giftlens.jobs.sql_fragments import parse_date as sql_parse_date
from giftlens.jobs.sql_fragments import payment_clean as sql_payment_clean
from giftlens.jobs.sql_fragments import strip as sql_strip
from giftlens.operators import ledger as L
from giftlens.sources.schemas import DONATIONS_SCHEMA, DONORS_SCHEMA
from giftlens.sources.storage import work_dir, write_version
from giftlens.sources.tables import read_table


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "donations", DONATIONS_SCHEMA)


def read_background(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "donors", DONORS_SCHEMA)


def roc_date_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger date text with its ROC year made Gregorian and '/' as '-'."""
    return read_ledger(spark, data_dir).select("row_id", fx.roc_date_text("date_raw").alias("date_text"))


ROC_DATE_REWRITE_SQL = f"""
SELECT row_id,
  replace(CASE WHEN regexp_matches(t, '^[0-9]{{2,3}}/')
               THEN CAST(CAST(regexp_extract(t, '^([0-9]{{2,3}})/', 1) AS INT) + 1911 AS VARCHAR)
                    || regexp_replace(t, '^[0-9]{{2,3}}', '')
               ELSE t END, '/', '-') AS date_text
FROM (SELECT row_id, {sql_strip('date_raw')} AS t FROM donations)
"""


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger date text as a calendar date, NULL when not a valid date."""
    return read_ledger(spark, data_dir).select("row_id", fx.parse_ledger_date("date_raw").alias("donation_date"))


PARSE_DATE_SQL = f"SELECT row_id, {sql_parse_date('date_raw')} AS donation_date FROM donations"


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.with_donation_date(read_ledger(spark, data_dir)).where(F.col("donation_date").isNotNull())


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year, month and day of every line with a valid date."""
    d = F.col("donation_date")
    return _dated(spark, data_dir).select(
        "row_id", F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")
    )


DATE_PARTS_SQL = f"""
SELECT row_id, year(d) AS year, month(d) AS month, day(d) AS day
FROM (SELECT row_id, {sql_parse_date('date_raw')} AS d FROM donations) WHERE d IS NOT NULL
"""


def weekday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the gift fell Monday to Friday, else 0; no holiday calendar."""
    return _dated(spark, data_dir).select("row_id", fx.is_weekday("donation_date").alias("is_weekday"))


WEEKDAY_FLAG_SQL = f"""
SELECT row_id, CASE WHEN isodow(d) <= 5 THEN 1 ELSE 0 END AS is_weekday
FROM (SELECT row_id, {sql_parse_date('date_raw')} AS d FROM donations) WHERE d IS NOT NULL
"""


def epoch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days since 1970-01-01 of every line with a valid date."""
    return _dated(spark, data_dir).select("row_id", fx.epoch_day("donation_date").alias("epoch_day"))


EPOCH_DAYS_SQL = f"""
SELECT row_id, CAST(d - DATE '1970-01-01' AS INT) AS epoch_day
FROM (SELECT row_id, {sql_parse_date('date_raw')} AS d FROM donations) WHERE d IS NOT NULL
"""


def campaign_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign text without its leading (year) token."""
    return read_ledger(spark, data_dir).select("row_id", fx.campaign_clean("campaign").alias("campaign_clean"))


CAMPAIGN_CLEAN_SQL = f"SELECT row_id, {sql_campaign_clean('campaign')} AS campaign_clean FROM donations"


def payment_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment text reduced to its channel."""
    return read_ledger(spark, data_dir).select("row_id", fx.payment_clean("payment").alias("payment_clean"))


PAYMENT_CLEAN_SQL = f"SELECT row_id, {sql_payment_clean('payment')} AS payment_clean FROM donations"


def min_amount_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines whose amount is a real number above 10."""
    return L.min_amount_filter(read_ledger(spark, data_dir)).select("row_id", "donor_id", "amount")


MIN_AMOUNT_FILTER_SQL = """
SELECT row_id, donor_id, amount FROM donations
WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount > 10
"""


def load_inputs(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Every ledger line, typed, with its parsed date and reject reason.

    Both tables are bound to declared schemas (a missing or mistyped column
    fails here). Under ``table_root`` the lines are written once to ``ledger``,
    partitioned by whether they are ``usable``, and ``repeated_background_ids`` lists donors found on more than one background row.
    """
    root = table_root or work_dir(spark, "load_inputs")
    write_version(duplicate_background_ids(read_background(spark, data_dir)), f"{root}/repeated_background_ids")
    ledger = L.with_reject_reason(L.with_donation_date(read_ledger(spark, data_dir))).select(
        "row_id", "donor_id", "receipt_id", "date_raw", "donation_date", "amount", "campaign", "payment",
        "reject_reason",
    )
    usable = F.col("reject_reason").isNull().alias("usable")
    return write_version(ledger.select("*", usable), f"{root}/ledger", ["usable"]).drop("usable")


def duplicate_background_ids(background: DataFrame) -> DataFrame:
    """Background donor ids found on more than one row, with their row count."""
    return background.groupBy("donor_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


LOAD_INPUTS_SQL = f"""
SELECT row_id, donor_id, receipt_id, date_raw, donation_date, amount, campaign, payment,
  CASE WHEN donor_id IS NULL THEN 'no_donor'
       WHEN donation_date IS NULL THEN 'bad_date'
       WHEN amount IS NULL OR isnan(amount) THEN 'no_amount'
       WHEN amount <= 10 THEN 'small_amount' END AS reject_reason
FROM (SELECT *, {sql_parse_date('date_raw')} AS donation_date FROM donations)
"""


def daily_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each donor's surviving gifts of one day collapsed to their median."""
    return L.donor_days(read_ledger(spark, data_dir)).select("donor_id", "donation_date", "gifts", "amount")


DAILY_MEDIAN_AMOUNT_SQL = f"WITH {DAYS_CTE} SELECT donor_id, donation_date, gifts, amount FROM days"


def daily_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each donor-day, the earliest surviving ledger line in file order."""
    return L.donor_days(read_ledger(spark, data_dir)).select(
        "donor_id", "donation_date", "row_id", "receipt_id", "campaign", "payment"
    )


DAILY_FIRST_ROW_SQL = f"""WITH {DAYS_CTE}
SELECT donor_id, donation_date, row_id, receipt_id, campaign, payment FROM days"""


def ledger_dedup(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The ledger with double entries removed, keeping each gift's first line.

    Written to ``ledger`` under ``table_root``, with ``repeats`` beside it: each removed line and the one it repeats.
    """
    root = table_root or work_dir(spark, "ledger_dedup")
    ledger = read_ledger(spark, data_dir)
    columns = ["row_id", "donor_id", "receipt_id", "date_raw", "amount", "campaign", "payment", "note", "loaded_at", "copies"]
    kept = write_version(L.ledger_dedup(ledger).select(columns), f"{root}/ledger")
    write_version(L.ledger_repeats(ledger, kept), f"{root}/repeats")
    return kept


LEDGER_DEDUP_SQL = """
WITH g AS (
  SELECT min(row_id) AS row_id, count(*) AS copies
  FROM donations GROUP BY donor_id, receipt_id, date_raw, amount, campaign, payment, note
)
SELECT d.row_id, d.donor_id, d.receipt_id, d.date_raw, d.amount, d.campaign, d.payment, d.note,
       d.loaded_at, g.copies
FROM donations d JOIN g ON d.row_id = g.row_id
"""


def receipt_reuse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts that one donor used on more than one gift date."""
    return L.receipt_reuse(read_ledger(spark, data_dir)).select(
        "donor_id", "receipt_id", "dates", "lines", "first_date", "last_date"
    )


RECEIPT_REUSE_REPORT_SQL = f"""
SELECT donor_id, receipt_id, count(DISTINCT d) AS dates, count(*) AS lines,
       min(d) AS first_date, max(d) AS last_date
FROM (SELECT donor_id, receipt_id, {sql_parse_date('date_raw')} AS d FROM donations)
WHERE donor_id IS NOT NULL AND receipt_id IS NOT NULL AND d IS NOT NULL
GROUP BY donor_id, receipt_id HAVING count(DISTINCT d) >= 2
"""


def daily_gift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gift date: surviving gifts, distinct donors, amount, and the
    largest share of the day's gifts held by one donor.

    Two aggregations: per (date, donor) first, which combines a busy
    donor's lines map-side, then per date over those partial counts.
    """
    gifts = L.surviving_gifts(read_ledger(spark, data_dir))
    per_donor = gifts.groupBy("donation_date", "donor_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a")
    )
    return per_donor.groupBy("donation_date").agg(
        F.sum("n").alias("gifts"),
        F.count(F.lit(1)).alias("donors"),
        F.sum("a").alias("total_amount"),
        (F.max("n") / F.sum("n")).alias("largest_donor_share"),
    )


DAILY_GIFT_TOTALS_SQL = f"""WITH {GIFTS_CTE}
SELECT donation_date, sum(n) AS gifts, count(*) AS donors, sum(a) AS total_amount,
       max(n) / sum(n) AS largest_donor_share
FROM (SELECT donation_date, donor_id, count(*) AS n, sum(amount) AS a FROM surviving
      GROUP BY donation_date, donor_id)
GROUP BY donation_date
"""


def approx_distinct_donors_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: exact surviving gifts and an approximate count of
    distinct donors (HyperLogLog++ with relative standard deviation ``rsd``).

    A fixed-size sketch per month, merged across partitions, replaces an
    exact distinct that would shuffle every (month, donor) pair.
    """
    gifts = L.surviving_gifts(read_ledger(spark, data_dir))
    d = F.col("donation_date")
    return gifts.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("gifts"),
        F.approx_count_distinct("donor_id", rsd).alias("donors_approx"),
    )
