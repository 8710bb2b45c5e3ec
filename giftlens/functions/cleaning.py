"""Scalar cleaning of ledger and background text.

Every function takes and returns a ``Column`` built from Spark built-ins, so
the work stays inside whole-stage codegen and is pushed to the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between a year of the Republic of China calendar and the Gregorian year.
ROC_YEAR_OFFSET = 1911

# A ledger date: year of 2 to 4 ASCII digits, month and day of 1 or 2, split by '/'.
_DATE_PATTERN = r"^([0-9]{2,4})/([0-9]{1,2})/([0-9]{1,2})$"
_ROC_PREFIX = r"^([0-9]{2,3})/"
# Characters stripped from both ends of text fields.
WHITE_SPACE = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    White space is the set of a regular expression's ``\\s``: space, tab,
    line feed, vertical tab, form feed and carriage return. A character-set
    trim is used instead of a pattern, as it is much cheaper per row.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def roc_date_text(c: Column | str) -> Column:
    """Rewrite a ledger date text to a Gregorian year joined by hyphens.

    The text is stripped; a leading 2- or 3-digit year followed by '/' gets
    1911 added; then every '/' becomes '-'. Anything else is left as it is.
    """
    t = strip_ws(c)
    roc_year = F.regexp_extract(t, _ROC_PREFIX, 1).cast("int") + F.lit(ROC_YEAR_OFFSET)
    rewritten = F.when(
        t.rlike(_ROC_PREFIX),
        F.concat(roc_year.cast("string"), F.regexp_replace(t, r"^[0-9]{2,3}", "")),
    ).otherwise(t)
    return F.translate(rewritten, "/", "-")


def parse_ledger_date(c: Column | str) -> Column:
    """Parse a ledger date text to a DATE, or NULL when it is not a real date.

    Accepts ``Y/M/D`` of ASCII digits after stripping white space. A 2- or
    3-digit year is an ROC year; a 4-digit year is Gregorian. Impossible
    dates such as 110/02/29 give NULL rather than an error.

    One pattern test checks the shape; the three parts are then cut with
    ``substring_index`` (a plain scan for '/') rather than pattern groups.
    A filter on the parsed date repeats the whole expression, so keeping it
    to one pattern test matters more than usual.
    """
    t = strip_ws(c)
    y_txt = F.substring_index(t, "/", 1)
    m_txt = F.substring_index(F.substring_index(t, "/", 2), "/", -1)
    d_txt = F.substring_index(t, "/", -1)
    year = y_txt.try_cast("int") + F.when(F.length(y_txt) <= 3, F.lit(ROC_YEAR_OFFSET)).otherwise(F.lit(0))
    iso = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), m_txt, d_txt)
    return F.when(t.rlike(_DATE_PATTERN), F.try_to_date(iso, "yyyy-M-d"))


def is_weekday(d: Column | str) -> Column:
    """1 for Monday to Friday, 0 for Saturday and Sunday; no holiday calendar."""
    return (F.weekday(_col(d)) < 5).cast("int")


def epoch_day(d: Column | str) -> Column:
    """Whole days since 1970-01-01."""
    return F.unix_date(_col(d))


def campaign_clean(c: Column | str) -> Column:
    """The campaign name without its leading token.

    With an ASCII hyphen, the text between the first and second hyphen (or
    to the end); otherwise the whole value. NULL stays NULL.
    """
    c = _col(c)
    return F.when(F.instr(c, "-") > 0, F.element_at(F.split(c, "-", -1), 2)).otherwise(c)


def payment_clean(c: Column | str) -> Column:
    """The payment channel: the text before the first ASCII hyphen."""
    return F.substring_index(_col(c), "-", 1)


def first_char(c: Column | str) -> Column:
    """First code point of the stripped text; NULL for NULL or blank text."""
    s = strip_ws(c)
    return F.when(F.length(s) > 0, F.substring(s, 1, 1))
