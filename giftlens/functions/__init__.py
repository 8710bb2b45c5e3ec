"""Column expressions: pure, JVM-side building blocks with no shuffle."""

from giftlens.functions.cleaning import (
    campaign_clean,
    epoch_day,
    first_char,
    is_weekday,
    parse_ledger_date,
    payment_clean,
    roc_date_text,
    strip_ws,
)
from giftlens.functions.randomness import hashed_normal, hashed_uniform

__all__ = [
    "campaign_clean",
    "epoch_day",
    "first_char",
    "hashed_normal",
    "hashed_uniform",
    "is_weekday",
    "parse_ledger_date",
    "payment_clean",
    "roc_date_text",
    "strip_ws",
]
