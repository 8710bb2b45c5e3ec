"""Ledger cleaning: parse, validate, deduplicate and collapse to donor-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.functions.cleaning import parse_ledger_date
from giftlens.operators.lookup import attach_lookup

# Gifts at or below this amount are tokens or test entries and are dropped.
MIN_AMOUNT = 10.0

LEDGER_COLUMNS = ["row_id", "donor_id", "receipt_id", "date_raw", "amount", "campaign", "payment"]


def with_donation_date(ledger: DataFrame) -> DataFrame:
    """Add ``donation_date`` parsed from ``date_raw`` (NULL when invalid)."""
    return ledger.withColumn("donation_date", parse_ledger_date("date_raw"))


def valid_amount(amount: str = "amount", minimum: float = MIN_AMOUNT):
    """True for a real (not NULL, not NaN) amount strictly above ``minimum``."""
    a = F.col(amount)
    return a.isNotNull() & ~F.isnan(a) & (a > F.lit(minimum))


def min_amount_filter(ledger: DataFrame, minimum: float = MIN_AMOUNT) -> DataFrame:
    """Keep ledger rows whose amount is a real number above ``minimum``."""
    return ledger.where(valid_amount("amount", minimum))


def with_reject_reason(ledger: DataFrame, minimum: float = MIN_AMOUNT) -> DataFrame:
    """Add ``reject_reason``: the first failed check, or NULL for a usable row.

    Needs ``donation_date``. Reasons, in order: no_donor, bad_date,
    no_amount (NULL or NaN), small_amount (at or below ``minimum``).
    """
    a = F.col("amount")
    reason = (
        F.when(F.col("donor_id").isNull(), F.lit("no_donor"))
        .when(F.col("donation_date").isNull(), F.lit("bad_date"))
        .when(a.isNull() | F.isnan(a), F.lit("no_amount"))
        .when(a <= F.lit(minimum), F.lit("small_amount"))
    )
    return ledger.withColumn("reject_reason", reason)


# Columns a donor-day takes from its first ledger line.
FIRST_ROW_COLUMNS = ("receipt_id", "campaign", "payment")
# Columns that number ledger lines in the order they were entered.
LINE_COLUMNS = ("row_id",)


def surviving_gifts(ledger: DataFrame, minimum: float = MIN_AMOUNT) -> DataFrame:
    """Gifts usable for features: a donor, a valid date and an amount above ``minimum``.

    Double entries are kept: each ledger line counts as a gift.
    """
    return with_donation_date(ledger).where(
        F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull() & valid_amount("amount", minimum)
    )


def daily_collapse(
    gifts: DataFrame, carry: tuple[str, ...] = FIRST_ROW_COLUMNS, line: tuple[str, ...] = LINE_COLUMNS
) -> DataFrame:
    """One row per donor and gift date (a donor-day).

    ``amount`` is the median of the day's gifts (mean of the two middle
    values for an even count), ``gifts`` their number, and ``row_id`` and
    the ``carry`` columns (by default ``receipt_id``, ``campaign`` and
    ``payment``) come from the day's line with the smallest ``row_id``. One
    aggregate, combined map-side before the shuffle; the exact median keeps
    one count per distinct amount. A job that needs fewer first-line
    columns passes a shorter ``carry``, so the others are neither read nor
    shuffled. ``line`` names the columns that order the ledger's lines, for
    a ledger that is numbered by more than a ``row_id``.
    """
    first = F.min(F.struct(*line, *carry)).alias("_first")
    return (
        gifts.groupBy("donor_id", "donation_date")
        .agg(
            F.count(F.lit(1)).alias("gifts"),
            F.median("amount").alias("amount"),
            first,
        )
        .select(
            "donor_id",
            "donation_date",
            "gifts",
            "amount",
            *[F.col(f"_first.{c}").alias(c) for c in (*line, *carry)],
        )
    )


def donor_days(
    ledger: DataFrame, minimum: float = MIN_AMOUNT, carry: tuple[str, ...] = FIRST_ROW_COLUMNS,
    line: tuple[str, ...] = LINE_COLUMNS,
) -> DataFrame:
    """Raw ledger to donor-days: parse, filter, collapse."""
    return daily_collapse(surviving_gifts(ledger, minimum), carry, line)


GIFT_IDENTITY = ["donor_id", "receipt_id", "date_raw", "amount", "campaign", "payment", "note"]


def ledger_dedup(ledger: DataFrame) -> DataFrame:
    """One row per distinct gift, keeping the line with the smallest ``row_id``.

    Two lines are the same gift when equal in donor, receipt, date text,
    amount, campaign, payment and note; NULL matches NULL and NaN matches
    NaN (Spark groups both that way). ``copies`` counts the lines.
    """
    others = [c for c in ledger.columns if c not in GIFT_IDENTITY and c != "row_id"]
    keep = F.min(F.struct("row_id", *others)).alias("_keep")
    out = ledger.groupBy(*GIFT_IDENTITY).agg(keep, F.count(F.lit(1)).alias("copies"))
    return out.select(
        F.col("_keep.row_id").alias("row_id"),
        *GIFT_IDENTITY,
        *[F.col(f"_keep.{c}").alias(c) for c in others],
        "copies",
    )


def ledger_repeats(ledger: DataFrame, kept: DataFrame) -> DataFrame:
    """The double-entered lines: each removed ``row_id`` with the ``row_id`` it repeats.

    ``kept`` is what ``ledger_dedup`` has left of ``ledger``, best as a stored table: only its gifts with two
    copies or more are joined, by a null-safe join on the gift identity, and Spark then knows that they are few enough to
    broadcast. A gift with very many copies is no trouble, as no task has to hold a whole group.
    """
    twice = kept.where(F.col("copies") > 1).select(F.col("row_id").alias("kept_row_id"), *[F.col(c).alias(f"_{c}") for c in GIFT_IDENTITY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GIFT_IDENTITY]
    return ledger.join(twice, same, "inner").where("row_id != kept_row_id").select("row_id", "kept_row_id")


def receipt_reuse(ledger: DataFrame) -> DataFrame:
    """Receipts one donor used on two or more gift dates.

    A receipt-keyed self-join would multiply such rows; this lists them with
    the number of dates and lines and the first and last date. A receipt whose
    first and last date differ is one of them, so dates are counted only for
    these few: a task never holds every receipt and date of its share at once.
    """
    receipt = ["donor_id", "receipt_id"]
    rows = with_donation_date(ledger).where(
        F.col("donor_id").isNotNull() & F.col("receipt_id").isNotNull() & F.col("donation_date").isNotNull()
    ).select(*receipt, "donation_date")
    reused = rows.groupBy(*receipt).agg(
        F.count(F.lit(1)).alias("lines"), F.min("donation_date").alias("first_date"), F.max("donation_date").alias("last_date")
    ).where("first_date < last_date")
    facts = [*receipt, "lines", "first_date", "last_date"]
    dates = attach_lookup(rows, reused, receipt, "inner").groupBy(*facts).agg(F.count_distinct("donation_date").alias("dates"))
    return dates.select(*receipt, "dates", *facts[2:])
