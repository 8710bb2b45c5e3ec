"""Per-donor history features over donor-days.

All windows partition by ``donor_id`` and order by ``donation_date``. After
the daily collapse a donor has at most one row per calendar day, so even the
busiest donor's window is bounded by the number of days in the ledger, not
by the number of gifts. Windows that share the partition and order are
evaluated in one ``Window`` operator after one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from giftlens.functions.cleaning import epoch_day, is_weekday


# Ledger lines or donor-days whose donors share a task.
ROWS_PER_TASK = 100_000


def whole_donors(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` with each donor's in one partition, in so many partitions that these don't grow with ``n_rows``.

    Windows and aggregates by donor then follow without another shuffle, also where they make
    many rows of one. Left to itself, Spark merges partitions by the size that rows have before that.
    """
    return rows.repartition(max(1, -(-n_rows // ROWS_PER_TASK)), "donor_id")


def donor_order() -> Window:
    return Window.partitionBy("donor_id").orderBy("donation_date")


def _whole_history() -> Window:
    return donor_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _prior_rows() -> Window:
    return donor_order().rowsBetween(Window.unboundedPreceding, -1)


def _year_month(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def with_calendar(days: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day``, the weekday indicators and ``epoch_day``."""
    d = F.col("donation_date")
    wk = is_weekday(d)
    return days.select(
        "*",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        (F.lit(1) - wk).alias("is_weekday_ohe_0"),
        wk.alias("is_weekday_ohe_1"),
        epoch_day(d).alias("epoch_day"),
    )


def frequency_columns() -> dict[str, Column]:
    """``freq``: donor-days of the donor; ``curr_freq``: position from 1."""
    return {
        "freq": F.count(F.lit(1)).over(_whole_history()),
        "curr_freq": F.row_number().over(donor_order()).cast("long"),
    }


def neighbour_columns() -> dict[str, Column]:
    """Previous and next gift dates and the days between."""
    d = F.col("donation_date")
    prev_d = F.lag(d).over(donor_order())
    next_d = F.lead(d).over(donor_order())
    return {
        "last_donation_date": prev_d,
        "last_donation_interval": F.datediff(d, prev_d),
        "next_donation_date": next_d,
        "next_donation_interval": F.datediff(next_d, d),
    }


def month_gap_columns() -> dict[str, Column]:
    """Month-number differences to the previous and next donor-day, year ignored."""
    m = F.month("donation_date")
    return {
        "last_month_diff": m - F.lag(m).over(donor_order()),
        "next_month_diff": F.lead(m).over(donor_order()) - m,
    }


def first_in_month() -> Column:
    """True on the donor's earliest donor-day of a calendar month.

    Dates are ordered, so a row opens its month exactly when the previous
    donor-day falls in another year-month; this avoids a second window.
    """
    ym = _year_month(F.col("donation_date"))
    prev_ym = F.lag(ym).over(donor_order())
    return prev_ym.isNull() | (prev_ym != ym)


def month_sequence_column() -> Column:
    """``month_cum``: position of the donor-day within its year and month."""
    w = Window.partitionBy("donor_id", F.year("donation_date"), F.month("donation_date")).orderBy(
        "donation_date"
    )
    return F.row_number().over(w).cast("long")


def monthly_flag_adjacent(opens_month: Column, last_diff: Column, next_diff: Column) -> Column:
    """Recurring-gift flag by the adjacent-month rule, year ignored.

    1 on the first donor-day of a month when the next donor-day's month is
    the same or the following number, or the previous one's differs by -11,
    0 or 1. A NULL difference matches nothing.
    """
    hit = opens_month & (next_diff.isin(0, 1) | last_diff.isin(-11, 0, 1))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def monthly_flag_calendar() -> Column:
    """Recurring-gift flag: first donor-day of the month, previous donor-day
    in the immediately preceding calendar month."""
    ym = _year_month(F.col("donation_date"))
    prev_ym = F.lag(ym).over(donor_order())
    hit = first_in_month() & (prev_ym == ym - 1)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def prior_amount_columns(amount: str = "amount") -> dict[str, Column]:
    """Mean, exact median and population std of the donor's earlier amounts.

    NULL on a donor's first row. The expanding median re-sorts its frame per
    row; the daily collapse bounds a donor's rows by calendar days, which
    keeps this cheap even for the busiest donor.
    """
    a = F.col(amount)
    return {
        "prev_money_avg": F.avg(a).over(_prior_rows()),
        "prev_money_med": F.percentile(a, F.lit(0.5)).over(_prior_rows()),
        "prev_money_std": F.stddev_pop(a).over(_prior_rows()),
    }


def with_history(days: DataFrame, monthly_rule: str = "adjacent") -> DataFrame:
    """All history features of one donor-day table, in one window pass.

    ``monthly_rule`` is ``adjacent`` (month numbers, year ignored) or
    ``calendar`` (the immediately preceding calendar month).
    """
    cols = {}
    cols.update(frequency_columns())
    cols.update(neighbour_columns())
    gaps = month_gap_columns()
    if monthly_rule == "adjacent":
        cols["monthly_donation"] = monthly_flag_adjacent(
            first_in_month(), gaps["last_month_diff"], gaps["next_month_diff"]
        )
    elif monthly_rule == "calendar":
        cols["monthly_donation"] = monthly_flag_calendar()
    else:
        raise ValueError(f"unknown monthly rule {monthly_rule!r}")
    cols.update(prior_amount_columns())
    return days.select("*", *[c.alias(n) for n, c in cols.items()])
