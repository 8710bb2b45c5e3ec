"""The donation feature table: one row per donor and gift day.

Stages, in order: parse and filter the ledger, collapse to donor-days,
clean categories, add calendar and history windows, then the category
encoders. The plan has two shuffles before the windows: the daily collapse
groups by donor and date (combining a donor's same-day gifts map-side, so a
very active donor is spread over its days), and the windows repartition the
much smaller donor-day table by donor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from giftlens.functions.cleaning import campaign_clean, payment_clean
from giftlens.operators.encoders import TARGET, category_statistics, global_mean, with_noise, with_target_codes
from giftlens.operators.history import with_calendar, with_history
from giftlens.operators.ledger import LINE_COLUMNS, MIN_AMOUNT, donor_days
from giftlens.plans.materialize import materialize

FEATURE_COLUMNS = [
    "donor_id",
    "donation_date",
    "row_id",
    "receipt_id",
    "amount",
    "campaign",
    "payment",
    "campaign_clean",
    "payment_clean",
    "year",
    "month",
    "day",
    "is_weekday_ohe_0",
    "is_weekday_ohe_1",
    "freq",
    "curr_freq",
    "epoch_day",
    "last_donation_date",
    "last_donation_interval",
    "next_donation_date",
    "next_donation_interval",
    "monthly_donation",
    "prev_money_avg",
    "prev_money_med",
    "prev_money_std",
    "campaign_looe",
    "payment_looe",
    "campaign_bte",
    "payment_bte",
]


def feature_columns(line: tuple[str, ...] = LINE_COLUMNS) -> list[str]:
    """The table's columns, for a ledger whose lines are numbered by ``line``."""
    return [n for c in FEATURE_COLUMNS for n in (line if c == "row_id" else (c,))]


def donor_history(
    ledger: DataFrame, monthly_rule: str = "adjacent", minimum: float = MIN_AMOUNT, line: tuple[str, ...] = LINE_COLUMNS
) -> DataFrame:
    """Donor-days with cleaned categories, calendar and history windows (no encoders)."""
    return history_of_days(donor_days(ledger, minimum, line=line), monthly_rule)


def history_of_days(days: DataFrame, monthly_rule: str = "adjacent") -> DataFrame:
    """The same from donor-days that are collapsed already, whole donors at a time."""
    cleaned = days.withColumns({"campaign_clean": campaign_clean("campaign"), "payment_clean": payment_clean("payment")})
    return with_history(with_calendar(cleaned), monthly_rule)


def add_encodings(history: DataFrame, seed: int = 42, noise: bool = True) -> DataFrame:
    """Leave-one-out (with repeatable noise) and median target codes for
    campaign and payment channel; the target is days until the next gift."""
    prior = global_mean(history, TARGET)
    out = history
    for name in ("campaign", "payment"):
        # Taken from the history itself, so that the first join is not repeated for the second one's statistics.
        statistics = category_statistics(history, f"{name}_clean")
        out = with_target_codes(out, statistics, f"{name}_clean", f"{name}_looe", f"{name}_bte", prior)
    return with_noise(out, ["campaign_looe", "payment_looe"], seed=seed) if noise else out


def donation_features(
    ledger: DataFrame,
    seed: int = 42,
    monthly_rule: str = "adjacent",
    noise: bool = True,
    materialize_root: str | None = None,
    line: tuple[str, ...] = LINE_COLUMNS,
) -> DataFrame:
    """The full donation feature table from a raw ledger.

    The donor-day history is materialised once on shared storage, because
    the four encoders and the final projection all read it.
    """
    history = materialize(donor_history(ledger, monthly_rule, line=line), "donor_history", materialize_root)
    return add_encodings(history, seed=seed, noise=noise).select(*feature_columns(line))


def save_donor_days(ledger: DataFrame, table: str, buckets: int) -> DataFrame:
    """Keep the ledger's donor-days as the catalog table ``table``, in ``buckets`` by donor and in date order, and return it.

    Windows, profiles and joins by donor read such a table without moving its rows: pass it to ``history_of_days``.
    A table of that name must not exist yet.
    """
    days = donor_days(ledger).repartition(buckets, "donor_id")
    days.write.bucketBy(buckets, "donor_id").sortBy("donor_id", "donation_date").saveAsTable(table, format="parquet")
    return ledger.sparkSession.table(table)
