"""A hand-worked ledger through the recurring-donor churn report.

The rows are made up for the test: a standing order that pauses three
months, one that skips exactly two, one that stops, one across a year
boundary, a gift under the amount threshold, a missing amount and
flagged months too close to the ledger's end to judge, and a last month with two gifts.
"""

import datetime as dt

from giftlens.jobs.reports import recurring_donor_churn
from giftlens.sources.schemas import DONATIONS_SCHEMA
from giftlens.sources.tables import table_path

LEDGER = [
    (1, 1, "R01", "111/01/05", 100.0),
    (2, 1, "R02", "111/02/05", 200.0),
    (3, 1, "R03", "111/03/05", 300.0),
    (4, 1, "R04", "111/06/05", 400.0),
    (5, 2, "R05", "111/04/10", 50.0),
    (6, 2, "R06", "111/05/10", 60.0),
    (7, 2, "R07", "111/07/10", 70.0),
    (8, 2, "R08", "111/07/20", 80.0),
    (9, 3, "R09", "111/08/01", 80.0),
    (10, 3, "R10", "111/09/01", 90.0),
    (11, 4, "R11", "111/11/01", 15.0),
    (12, 4, "R12", "111/12/01", 15.0),
    (13, 5, "R13", "110/12/15", 20.0),
    (14, 5, "R14", "111/01/15", 20.0),
    (15, 6, "R15", "111/01/01", 5.0),
    (16, 6, "R16", "111/02/01", 50.0),
    (17, 7, "R17", "111/03/01", None),
    (18, 8, "R18", "111/05/02", 30.0),
    (19, 8, "R19", "111/06/02", 31.0),
    (20, 8, "R20", "111/06/20", 32.0),
]

# (year, month): (recurring donors, churned, churned amount, churn rate)
EXPECTED = {
    (2021, 12): (0, 0, None, None),
    (2022, 1): (1, 1, 20.0, 1.0),
    (2022, 2): (1, 0, None, 0.0),
    (2022, 3): (1, 1, 300.0, 1.0),
    (2022, 4): (0, 0, None, None),
    (2022, 5): (1, 0, None, 0.0),
    (2022, 6): (1, 1, 31.0, 1.0),
    (2022, 7): (0, 0, None, None),
    (2022, 8): (0, 0, None, None),
    (2022, 9): (1, 1, 90.0, 1.0),
}


def test_recurring_donor_churn(spark, scratch):
    rows = [r + ("一般", "信用卡", None, dt.datetime(2023, 1, 1)) for r in LEDGER]
    spark.createDataFrame(rows, DONATIONS_SCHEMA).write.parquet(table_path(scratch, "donations"))
    out = recurring_donor_churn(spark, scratch)
    assert out.columns == ["year", "month", "recurring_donors", "churned", "churned_amount", "churn_rate"]
    got = {(r["year"], r["month"]): tuple(r)[2:] for r in out.collect()}
    assert got == EXPECTED
