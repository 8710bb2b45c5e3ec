"""Per-donor history jobs over donor-days: counts, neighbours, monthly
flags, prior-amount statistics and calendar indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.functions.cleaning import is_weekday
from giftlens.jobs.ledger import read_ledger
from giftlens.jobs.sql_fragments import HISTORY_CTE
from giftlens.operators import history as H
from giftlens.operators.ledger import donor_days
from giftlens.plans.features import donor_history

KEY = ["donor_id", "donation_date"]


def _history(spark: SparkSession, data_dir: str, rule: str = "adjacent") -> DataFrame:
    return donor_history(read_ledger(spark, data_dir), rule)


def donor_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The donor's total number of gift days on each donor-day."""
    return _history(spark, data_dir).select(*KEY, "freq")


DONOR_FREQUENCY_SQL = f"WITH {HISTORY_CTE} SELECT donor_id, donation_date, freq FROM hist"


def donation_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each donor-day in the donor's history, from 1."""
    return _history(spark, data_dir).select(*KEY, "curr_freq")


DONATION_SEQUENCE_SQL = f"WITH {HISTORY_CTE} SELECT donor_id, donation_date, curr_freq FROM hist"


def previous_donation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous gift date and days since it."""
    return _history(spark, data_dir).select(*KEY, "last_donation_date", "last_donation_interval")


PREVIOUS_DONATION_SQL = f"""WITH {HISTORY_CTE}
SELECT donor_id, donation_date, last_donation_date, last_donation_interval FROM hist"""


def next_donation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next gift date and days until it (the prediction target)."""
    return _history(spark, data_dir).select(*KEY, "next_donation_date", "next_donation_interval")


NEXT_DONATION_SQL = f"""WITH {HISTORY_CTE}
SELECT donor_id, donation_date, next_donation_date, next_donation_interval FROM hist"""


def month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-number differences to the previous and next donor-day, year ignored."""
    gaps = H.month_gap_columns()
    return donor_days(read_ledger(spark, data_dir)).select(
        *KEY, gaps["last_month_diff"].alias("last_month_diff"), gaps["next_month_diff"].alias("next_month_diff")
    )


MONTH_GAPS_SQL = f"""WITH {HISTORY_CTE}
SELECT donor_id, donation_date, last_month_diff, next_month_diff FROM hist"""


def month_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each donor-day within its donor's calendar month."""
    return donor_days(read_ledger(spark, data_dir)).select(*KEY, H.month_sequence_column().alias("month_cum"))


MONTH_SEQUENCE_SQL = f"WITH {HISTORY_CTE} SELECT donor_id, donation_date, month_cum FROM hist"


def monthly_donation_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring-gift flag by the adjacent-month rule (year ignored)."""
    return _history(spark, data_dir, "adjacent").select(*KEY, "monthly_donation")


MONTHLY_DONATION_FLAG_SQL = f"""WITH {HISTORY_CTE}
SELECT donor_id, donation_date,
  CASE WHEN month_cum = 1 AND (next_month_diff IN (0, 1) OR last_month_diff IN (-11, 0, 1))
       THEN 1 ELSE 0 END AS monthly_donation
FROM hist"""


def monthly_donation_flag_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring-gift flag: first gift of the month after a gift in the calendar month before."""
    return _history(spark, data_dir, "calendar").select(*KEY, "monthly_donation")


MONTHLY_DONATION_FLAG_CALENDAR_SQL = f"""WITH {HISTORY_CTE}
SELECT donor_id, donation_date,
  CASE WHEN month_cum = 1 AND prev_ym = year(donation_date) * 12 + month(donation_date) - 1
       THEN 1 ELSE 0 END AS monthly_donation
FROM hist"""


def prior_amount_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the donor's amounts on earlier gift days."""
    return _history(spark, data_dir).select(*KEY, "prev_money_avg")


PRIOR_AMOUNT_MEAN_SQL = f"WITH {HISTORY_CTE} SELECT donor_id, donation_date, prev_money_avg FROM hist"


def prior_amount_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of the donor's amounts on earlier gift days."""
    return _history(spark, data_dir).select(*KEY, "prev_money_med")


PRIOR_AMOUNT_MEDIAN_SQL = f"WITH {HISTORY_CTE} SELECT donor_id, donation_date, prev_money_med FROM hist"


def prior_amount_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of the donor's amounts on earlier gift days."""
    return _history(spark, data_dir).select(*KEY, "prev_money_std")


PRIOR_AMOUNT_STD_SQL = f"WITH {HISTORY_CTE} SELECT donor_id, donation_date, prev_money_std FROM hist"


def weekday_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend and weekday indicator columns per donor-day, both always present."""
    wk = is_weekday("donation_date")
    return donor_days(read_ledger(spark, data_dir)).select(
        *KEY, (F.lit(1) - wk).alias("is_weekday_ohe_0"), wk.alias("is_weekday_ohe_1")
    )


WEEKDAY_ONE_HOT_SQL = f"""WITH {HISTORY_CTE}
SELECT donor_id, donation_date,
  CASE WHEN isodow(donation_date) <= 5 THEN 0 ELSE 1 END AS is_weekday_ohe_0,
  CASE WHEN isodow(donation_date) <= 5 THEN 1 ELSE 0 END AS is_weekday_ohe_1
FROM hist"""
