"""A hand-worked ledger through the feature plan and the profiles.

The rows are made up for the test: a same-day pair, a gift on the amount
threshold, a year boundary, out-of-order dates two years apart, a
one-time donor, a missing amount and a single-target category.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftlens.operators import profiles as P
from giftlens.plans.features import add_encodings, donor_history
from giftlens.sources.schemas import DONATIONS_SCHEMA

LEDGER = [
    (1, 1, "R01", "109/11/02", 100.0, "109-家暴", "信用卡"),
    (2, 1, "R02", "109/12/05", 200.0, "109-家暴", "公益平台-Line公益"),
    (3, 1, "R03", "109/12/05", 600.0, "一般", "信用卡"),
    (4, 1, "R04", "110/01/04", 1000.0, "110-家暴", "信用卡"),
    (5, 1, "R05", "110/01/20", 200.0, "一般", "信用卡"),
    (6, 2, "R06", "110/12/10", 10.0, "110-家暴", "信用卡"),
    (7, 2, "R07", "110/12/10", 11.0, "一般", "公益平台-Line公益"),
    (8, 2, "R08", "111/01/09", 51.0, "111-家暴-緊急", "信用卡"),
    (9, 3, "R09", "111/04/01", 500.0, "一般", "信用卡"),
    (10, 3, "R10", "109/03/01", 300.0, "一般", "信用卡"),
    (11, 4, "R11", "111/06/15", 1000.0, "111-家暴", "信用卡"),
    (12, 5, "R12", "111/07/01", None, "一般", "信用卡"),
    (13, 6, "R13", "111/08/01", 100.0, "111-專案", "劃撥"),
    (14, 6, "R14", "111/08/21", 300.0, "111-專案", "劃撥"),
]

# row_id: (epoch_day, amount, weekday, freq, curr_freq, last gap, next gap, adjacent, calendar,
#          prior mean, prior median, prior std)
HISTORY = {
    1: (18568, 100, 1, 4, 1, None, 33, 1, 0, None, None, None),
    2: (18601, 400, 0, 4, 2, 33, 30, 1, 1, 100, 100, 0),
    4: (18631, 1000, 1, 4, 3, 30, 16, 1, 1, 250, 250, 150),
    5: (18647, 200, 1, 4, 4, 16, None, 0, 0, 500, 400, 374.1657),
    7: (18971, 11, 1, 2, 1, None, 30, 0, 0, None, None, None),
    8: (19001, 51, 0, 2, 2, 30, None, 1, 1, 11, 11, 0),
    10: (18322, 300, 0, 2, 1, None, 761, 1, 0, None, None, None),
    9: (19083, 500, 1, 2, 2, 761, None, 1, 0, 300, 300, 0),
    11: (19158, 1000, 1, 1, 1, None, None, 0, 0, None, None, None),
    13: (19205, 100, 1, 2, 1, None, 20, 1, 0, None, None, None),
    14: (19225, 300, 0, 2, 2, 20, None, 0, 0, 100, 100, 0),
}

# row_id: (campaign_looe, payment_looe, campaign_bte, payment_bte)
ENCODINGS = {
    1: (23, 388.5, 30, 33), 2: (24.5, 30, 30, 30), 4: (31.5, 397, 30, 33), 5: (None, None, 395.5, 33),
    7: (761, 30, 395.5, 30), 8: (None, None, 30, 33), 10: (30, 24.5, 395.5, 33), 9: (None, None, 395.5, 33),
    11: (None, None, 30, 33), 13: (148.3333, 148.3333, 20, 20), 14: (148.3333, 148.3333, 20, 20),
}


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [r + (None, dt.datetime(2023, 1, 1)) for r in LEDGER]
    return spark.createDataFrame(rows, DONATIONS_SCHEMA)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) < 1e-3


def test_history_features(spark, ledger):
    adj = {r["row_id"]: r for r in donor_history(ledger, "adjacent").collect()}
    cal = {r["row_id"]: r for r in donor_history(ledger, "calendar").collect()}
    assert set(adj) == set(HISTORY)
    for rid, exp in HISTORY.items():
        r = adj[rid]
        got = (r.epoch_day, r.amount, r.is_weekday_ohe_1, r.freq, r.curr_freq, r.last_donation_interval,
               r.next_donation_interval, r.monthly_donation, cal[rid].monthly_donation,
               r.prev_money_avg, r.prev_money_med, r.prev_money_std)
        assert all(_close(a, b) for a, b in zip(got, exp)), (rid, got, exp)


def test_same_day_pair_keeps_first_row_categories(spark, ledger):
    r = [x for x in donor_history(ledger).collect() if x.row_id == 2][0]
    assert r.campaign_clean == "家暴" and r.payment_clean == "公益平台" and r.amount == 400


def test_encodings_without_noise(spark, ledger):
    out = {r["row_id"]: r for r in add_encodings(donor_history(ledger), noise=False).collect()}
    for rid, exp in ENCODINGS.items():
        r = out[rid]
        got = (r.campaign_looe, r.payment_looe, r.campaign_bte, r.payment_bte)
        assert all(_close(a, b) for a, b in zip(got, exp)), (rid, got, exp)


def test_noise_keeps_nulls_and_is_repeatable(spark, ledger):
    h = donor_history(ledger)
    a = add_encodings(h, seed=7).select("row_id", "campaign_looe").orderBy("row_id").collect()
    b = add_encodings(h.repartition(3), seed=7).select("row_id", "campaign_looe").orderBy("row_id").collect()
    assert a == b
    for r in a:
        exp = ENCODINGS[r.row_id][0]
        assert (r.campaign_looe is None) == (exp is None)
        if exp is not None:
            assert 0.7 < r.campaign_looe / exp < 1.3


def test_profiles(spark, ledger):
    prof = {r.donor_id: r for r in P.donor_profile(add_encodings(donor_history(ledger))).collect()}
    assert set(prof) == {1, 2, 3, 4, 6}
    d1, d2 = prof[1], prof[2]
    assert (d1.campaign_mode, d1.payment_mode) == ("家暴", "信用卡")
    assert (d2.campaign_mode, d2.payment_mode) == ("一般", "信用卡")
    assert _close(d1.amount_median, 300) and _close(d1.amount_mean, 425) and _close(d1.amount_std, 349.106)
    assert _close(d1.epoch_day_median, 18616) and _close(d1.epoch_day_std, 30.1776)
    assert _close(d1.monthly_donation_mean, 0.75) and _close(d1.is_weekday_ohe_1_mean, 0.75)
    assert _close(prof[3].monthly_donation_mean, 1.0) and _close(prof[4].amount_std, 0.0)


def test_input_order_and_partitioning_do_not_matter(spark, ledger):
    cols = ["donor_id", "donation_date", "freq", "curr_freq", "next_donation_interval", "prev_money_med",
            "monthly_donation"]
    a = donor_history(ledger).select(*cols)
    b = donor_history(ledger.orderBy(F.desc("row_id")).repartition(5)).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
