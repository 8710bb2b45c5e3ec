"""Statements and snapshots: each donor's year on paper, and each donor as known at a month's end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from giftlens.jobs.ledger import read_ledger
from giftlens.jobs.sql_fragments import GIFTS_CTE
from giftlens.operators.history import whole_donors
from giftlens.operators.ledger import ledger_dedup, ledger_repeats, surviving_gifts, with_donation_date
from giftlens.plans.materialize import materialize
from giftlens.sources.storage import work_dir, write_version

DAY = ["donor_id", "donation_date"]


def _left_out() -> Column:
    """Why a line is on no statement, or NULL."""
    amount = F.col("amount")
    return (
        F.when(F.col("donor_id").isNull(), F.lit("no_donor"))
        .when(F.col("donation_date").isNull(), F.lit("bad_date"))
        .when(amount.isNull() | F.isnan(amount) | (F.abs(amount) == float("inf")), F.lit("no_amount"))
    )


def statement_lines(gifts: DataFrame) -> DataFrame:
    """``gifts`` (one row each, with date and amount) numbered and summed up within each donor's year.

    A donor with many gifts is spread over its days: lines are added up within a day, days within a
    year, and both sums run in the same order, so the last line's total equals the year's exactly.
    """
    within_day = Window.partitionBy(*DAY).orderBy("row_id")
    lines = gifts.withColumns({"year": F.year("donation_date"), "_at": F.row_number().over(within_day), "_sum": F.sum("amount").over(within_day)})
    days = lines.groupBy(*DAY, "year").agg(F.max("_at").alias("_lines"), F.max_by("_sum", "_at").alias("_day_sum"))
    year = Window.partitionBy("donor_id", "year").orderBy("donation_date")
    whole = year.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = days.withColumns({"_lines_to": F.sum("_lines").over(year), "_sum_to": F.sum("_day_sum").over(year)})
    before = running.select(
        *DAY, F.lag("_lines_to", 1, 0).over(year).alias("_lines_before"), F.lag("_sum_to").over(year).alias("_sum_before"),
        F.last("_sum_to").over(whole).alias("year_total"))
    total = F.when(F.col("_sum_before").isNull(), F.col("_sum")).otherwise(F.col("_sum_before") + F.col("_sum"))
    return lines.join(before, DAY).select(
        "row_id", "donor_id", "year", (F.col("_lines_before") + F.col("_at")).alias("line_no"), "donation_date", "receipt_id", "amount",
        total.alias("total_to_date"), "year_total")


def annual_giving_statements(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """A line for every real gift or refund, with its place and running total in the donor's statement of that year.

    Lines that are on no statement are listed in ``left_out`` with the reason, double entries among them.
    """
    root = table_root or work_dir(spark, "annual_statements")
    ledger = read_ledger(spark, data_dir).drop("loaded_at")
    gifts = materialize(with_donation_date(ledger_dedup(ledger)).withColumn("reason", _left_out()), "statement_gifts")
    double = ledger_repeats(ledger, gifts).select("row_id", F.lit("double_entry").alias("reason"))
    write_version(gifts.where("reason IS NOT NULL").select("row_id", "reason").unionByName(double), f"{root}/left_out")
    return write_version(statement_lines(gifts.where("reason IS NULL")), f"{root}/table")


ANNUAL_GIVING_STATEMENTS_SQL = f"""WITH {GIFTS_CTE},
one AS (SELECT * FROM gifts QUALIFY row_number() OVER (
          PARTITION BY donor_id, receipt_id, date_raw, amount, campaign, payment, note ORDER BY row_id) = 1)
SELECT row_id, donor_id, CAST(year(donation_date) AS INT) AS year, row_number() OVER w AS line_no, donation_date, receipt_id, amount,
       sum(amount) OVER w AS total_to_date, sum(amount) OVER (PARTITION BY donor_id, year(donation_date)) AS year_total
FROM one WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL AND isfinite(amount)
WINDOW w AS (PARTITION BY donor_id, year(donation_date) ORDER BY donation_date, row_id)"""


FIRST_MONTH, LAST_MONTH = dt.date(2020, 1, 31), dt.date(2022, 12, 31)
# Days that a snapshot's yearly amount looks back on, its own day included.
YEAR_DAYS = 365


def _month(day: Column | str) -> Column:
    """Months since year 0; a month's end stands for the whole month."""
    return F.year(day) * 12 + F.month(day) - 1


def month_snapshots(ledger: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Each donor at each month's end from ``first`` to ``last``, from the lines known by then, with the days until the next gift.

    A late line gives its day a new version from the month it was recorded in. Versions that hold for the same
    months are added up before they are spread over these months, so no line is repeated for every snapshot.
    """
    start, end = (d.year * 12 + d.month - 1 for d in (first, last))
    gifts = surviving_gifts(ledger)
    known = _month(F.greatest("donation_date", F.col("loaded_at").cast("date")))
    counts = whole_donors(gifts.groupBy(*DAY, known.alias("known"), "amount").agg(F.count(F.lit(1)).alias("n")), ledger.count())
    so_far = Window.partitionBy(*DAY).orderBy("known").rangeBetween(Window.unboundedPreceding, 0)
    versions = counts.select(*DAY, "known", F.percentile("amount", F.lit(0.5), F.col("n")).over(so_far).alias("amount")).distinct()
    until = F.coalesce(F.lead("known").over(Window.partitionBy(*DAY).orderBy("known")) - 1, F.lit(end))
    # The last month's end whose year still takes in the day.
    in_year = _month(F.date_add("donation_date", YEAR_DAYS)) - 1
    spans = versions.select("donor_id", "donation_date", "amount", F.greatest("known", F.lit(start)).alias("since"), F.least(until, F.lit(end)).alias("until"),
                            in_year.alias("in_year")).where("since <= until")
    alike = spans.groupBy("donor_id", "since", "until", "in_year").agg(
        F.count(F.lit(1)).alias("n"), F.max("donation_date").alias("latest"), F.sum("amount").alias("amount"))
    spread = alike.withColumn("month", F.explode(F.sequence("since", "until")))
    snapshots = spread.groupBy("donor_id", "month").agg(
        F.sum("n").alias("freq"), F.max("latest").alias("last_donation_date"), F.sum("amount").alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("month") <= F.col("in_year"), F.col("amount"))), F.lit(0.0)).alias("year_amount"))
    firsts = counts.groupBy("donor_id", _month("donation_date").alias("month")).agg(F.min("donation_date").alias("first_day"))
    later = Window.partitionBy("donor_id").orderBy("month").rangeBetween(1, Window.unboundedFollowing)
    both = snapshots.unionByName(firsts, allowMissingColumns=True).withColumn("next_day", F.min("first_day").over(later))
    as_of = F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)))
    return both.where("freq IS NOT NULL").withColumn("as_of", as_of).select(
        "donor_id", "as_of", "freq", "last_donation_date", F.datediff("as_of", "last_donation_date").alias("days_since"), "total_amount", "year_amount",
        F.datediff("next_day", "as_of").alias("days_to_next"))


def donor_month_snapshots(
    spark: SparkSession, data_dir: str, table_root: str | None = None, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH
) -> DataFrame:
    """Training rows for forecasts that know no more than the ledger did at each month's end. Written as a table."""
    root = table_root or work_dir(spark, "month_snapshots")
    return write_version(month_snapshots(read_ledger(spark, data_dir), first, last), f"{root}/table")


DONOR_MONTH_SNAPSHOTS_SQL = f"""WITH {GIFTS_CTE},
ends AS (SELECT CAST(last_day(DATE '2020-01-01' + to_months(CAST(i AS INT))) AS DATE) AS as_of FROM range(36) r(i)),
days AS (SELECT as_of, donor_id, donation_date, median(amount) AS amount FROM surviving JOIN ends
           ON donation_date <= as_of AND CAST(loaded_at AS DATE) <= as_of GROUP BY ALL),
s AS (SELECT donor_id, as_of, count(*) AS freq, max(donation_date) AS last_donation_date, sum(amount) AS total_amount,
             coalesce(sum(amount) FILTER (donation_date > as_of - 365), 0) AS year_amount FROM days GROUP BY donor_id, as_of),
nx AS (SELECT s.donor_id, s.as_of, min(g.donation_date) AS next_day FROM s JOIN surviving g
         ON g.donor_id = s.donor_id AND g.donation_date > s.as_of GROUP BY ALL)
SELECT s.donor_id, s.as_of, freq, last_donation_date, CAST(s.as_of - last_donation_date AS INT) AS days_since, total_amount, year_amount,
       CAST(next_day - s.as_of AS INT) AS days_to_next
FROM s LEFT JOIN nx ON s.donor_id = nx.donor_id AND s.as_of = nx.as_of"""
