"""Approximate figures beside exact ones, previews and indicators, and the laws of the enriched table."""

import math
from statistics import median

import pytest
from pyspark.sql import functions as F

from giftlens.jobs import features, ledger
from giftlens.operators.ledger import surviving_gifts


def test_distinct_donors_are_close_to_the_exact_count(spark, sf001):
    day = F.col("donation_date")
    exact = surviving_gifts(ledger.read_ledger(spark, sf001)).groupBy(F.year(day), F.month(day)).agg(F.count("*"), F.countDistinct("donor_id")).collect()
    got = {(r.year, r.month): (r.gifts, r.donors_approx) for r in ledger.approx_distinct_donors_by_month(spark, sf001).collect()}
    assert len(got) == len(exact) and all(got[y, m][0] == n and abs(got[y, m][1] - d) <= 0.05 * d for y, m, n, d in exact)


def test_approximate_quantiles_are_values_of_the_right_rank(spark, sf001):
    gaps = {}
    for campaign, gap in features.donor_history(ledger.read_ledger(spark, sf001)).select("campaign_clean", "next_donation_interval").collect():
        if gap is not None:
            gaps.setdefault(campaign, []).append(gap)
    got = features.approx_next_gap_quantiles(spark, sf001).collect()
    assert len(got) == len(gaps)
    for r in got:
        own = sorted(gaps[r.campaign_clean])
        assert r.gaps == len(own)
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            at = max(0, math.ceil(share * len(own)) - 1)
            assert own[max(0, at - 1)] <= value <= own[min(len(own) - 1, at + 1)]


def test_preview_is_the_start_of_the_features(spark, sf001):
    got = features.feature_preview(spark, sf001)
    columns = [c for c in got.columns if c != "rank"]
    whole = features.donation_features(spark, sf001).orderBy("donor_id", "donation_date").select(columns).limit(5).collect()
    rows = got.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5] and all(
        a == b or abs(a - b) < 1e-6 for r, w in zip(rows, whole) for a, b in ((r[c], w[c]) for c in columns))
