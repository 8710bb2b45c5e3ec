"""Jobs that learn from the ledger: forecasts, segments, kept codes and kept models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftlens.jobs import changes, features, forecasts, segments, statements
from giftlens.jobs.ledger import read_ledger
from giftlens.operators import history
from giftlens.operators.changes import labels_as_of
from giftlens.operators.segments import HABITS, DonorSegments, fit_segments
from giftlens.plans.forecasts import GAP_INPUTS, GiftForecast
from giftlens.sources.schemas import DONATIONS_SCHEMA, DONOR_UPDATES_SCHEMA, DONORS_SCHEMA
from giftlens.sources.storage import TableStore


@pytest.fixture(scope="module")
def next_gift(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("forecast"))
    return root, forecasts.forecast_next_donation(spark, sf001, root)


def test_next_gift_forecast_beats_the_median_on_unseen_donors(spark, next_gift):
    root, out = next_gift
    assert out.where("predicted_interval IS NULL OR isnan(predicted_interval) OR predicted_interval < 0 OR predicted_interval > 1e6").isEmpty()
    donors = out.groupBy("donor_id").agg(F.min("in_test").alias("a"), F.max("in_test").alias("b"))
    n, split, share = donors.agg(F.count("*"), F.count_if(F.col("a") != F.col("b")), F.avg(F.col("a").cast("int"))).first()
    assert split == 0 and abs(share - 0.3) <= 3 * (0.21 / n) ** 0.5
    error = TableStore(spark, f"{root}/holdout_error").read().first()
    assert error.rows >= 2000 and error.model < 0.97 * error.median


def test_kept_forecast_answers_as_before_and_never_looks_ahead(spark, sf001, next_gift):
    root, out = next_gift
    cut = dt.date(2021, 6, 30)
    past = read_ledger(spark, sf001).where(F.regexp_extract("date_raw", r"^\s*(\d+)/", 1) == "109")  # only gifts of 2020
    rows = forecasts.next_gap_rows(past).where(F.col("donation_date") < cut)
    again = GiftForecast.load(spark, f"{root}/model", GAP_INPUTS).predict(rows, "again").select("donor_id", "donation_date", "amount", "again", "gifts")
    firsts = again.where("gifts = 1").join(out, ["donor_id", "donation_date"])
    # A donor's first day may have other gifts under another spelling of the date; nearly all have none.
    same = firsts.agg(F.avg((F.abs(F.col("again") - F.col("predicted_interval")) < 1e-6).cast("int")), F.count("*")).first()
    assert same[1] > 300 and same[0] > 0.7


def test_forecast_without_anything_to_learn(spark):
    # One made-up gift: no donor has a next one.
    ledger = spark.createDataFrame([(1, 1, None, "110/01/01", 50.0, None, None, None, dt.datetime(2021, 1, 2))], DONATIONS_SCHEMA)
    rows = forecasts.next_gap_rows(ledger)
    model = GiftForecast.fit(rows, GAP_INPUTS, "next_donation_interval")
    assert [r.days for r in model.predict(rows, "days").collect()] == [0.0]


def test_segments_gather_the_nearest_donors_and_repeat(spark, sf001, scratch):
    out = segments.donor_segments(spark, sf001, scratch)
    profiles = segments.history_profile(spark, sf001).cache()
    assert out.count() == profiles.count() and {r.segment for r in out.select("segment").distinct().collect()} == set(range(5))
    kept = DonorSegments.load(spark, f"{scratch}/centres.json")
    rows = profiles.withColumn("x", kept.standardised()).join(out, "donor_id").select("donor_id", "x", "segment").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.segment, []).append(r.x)
    centres = {s: [sum(c) / len(xs) for c in zip(*xs)] for s, xs in groups.items()}
    near = lambda x: min(centres, key=lambda s: sum((a - b) ** 2 for a, b in zip(x, centres[s])))
    assert sum(near(r.x) == r.segment for r in rows) >= 0.99 * len(rows)
    assert fit_segments(profiles).place(profiles).select("donor_id", "segment").exceptAll(out).isEmpty()
    about = TableStore(spark, f"{scratch}/segments").read().collect()
    assert {r.segment: r.donors for r in about} == {s: len(xs) for s, xs in groups.items()} and all(r.campaign_mode is not None for r in about)


def test_few_equal_and_infinite_donors(spark):
    rows = [(i, 1.0 + (i > 5), 50.0, 18000.0, 0.0, 1.0) for i in range(10)] + [(99, 2.0, float("inf"), 18000.0, 0.0, 1.0)]
    profiles = spark.createDataFrame(rows, ["donor_id", *HABITS])
    placed = {r.donor_id: r.segment for r in fit_segments(profiles).place(profiles).collect()}
    assert placed[99] is None and len({placed[i] for i in range(6)}) == len({placed[i] for i in range(6, 10)}) == 1 and placed[0] != placed[9]
    assert fit_segments(profiles.limit(0)).place(profiles).where("segment IS NOT NULL").isEmpty()


def test_new_gifts_never_change_kept_codes(spark, sf001, scratch):
    first = features.encode_new_gifts(spark, sf001, scratch)
    days = features.donor_days(read_ledger(spark, sf001), carry=("campaign", "payment")).select(
        "donor_id", "donation_date", F.col("campaign").alias("campaign_clean"), F.col("payment").alias("payment_clean"))
    past = days.where("donation_date <= '2021-12-31'")
    key = ["column", "category"]
    assert sorted(map(str, features.past_codes(days).table.orderBy(*key).collect())) == sorted(map(str, features.past_codes(past).table.orderBy(*key).collect()))
    again = features.encode_new_gifts(spark, sf001, scratch, fit_until="2022-06-30", refit=False)
    assert again.count() > 0 and again.exceptAll(first).isEmpty()
    with pytest.raises(FileNotFoundError):
        features.encode_new_gifts(spark, sf001, f"{scratch}/none", refit=False)


def test_background_follows_changes_in_order(spark):
    t = lambda *a: dt.datetime(*a)
    # Donors and changes made up for the test: 2 has no background row, 3 has two that differ.
    base = spark.createDataFrame([(1, "F", "100", None, "p", t(2022, 1, 1)), (3, "F", "100", None, "p", t(2020, 1, 1)), (3, "M", "100", None, "p", t(2020, 1, 1))],
                                 DONORS_SCHEMA)
    feed = [(5, 1, "upsert", "M", " 242", None, t(2021, 5, 5, 23), t(2022, 1, 1)), (6, 1, "delete", None, None, None, t(2021, 7, 1), t(2021, 7, 1)),
            (7, 1, "upsert", None, "300", None, t(2021, 7, 1), t(2021, 7, 2)), (8, 2, "upsert", "F", "", None, t(2021, 1, 1), t(2021, 1, 1)),
            (9, 3, "delete", None, None, None, t(2021, 6, 1), t(2021, 6, 1))]
    days = spark.createDataFrame([(d, dt.date(2021, m, day), 20.0) for d in (1, 2, 3, 4) for m, day in ((5, 4), (5, 5), (6, 30), (7, 1))],
                                 "donor_id long, donation_date date, amount double")
    got = lambda changes: {(r.donor_id, r.donation_date.month, r.donation_date.day): (r.city, r.gender, r.update_id)
                           for r in labels_as_of(days, base, spark.createDataFrame(changes, DONOR_UPDATES_SCHEMA)).collect()}
    out = got(feed + feed[:2])
    assert len(out) == 16 and out == got(feed[::-1])
    assert [out[1, *d] for d in ((5, 4), (5, 5), (6, 30), (7, 1))] == [("1", "F", None), ("2", "M", 5), ("2", "M", 5), ("3", None, 7)]
    assert out[2, 5, 4] == (None, "F", 8) and out[3, 5, 4] == (None, None, None) and out[3, 6, 30] == (None, None, 9) and out[4, 7, 1] == (None, None, None)


def test_yearly_forecast_beats_repeating_the_year_before(spark, sf001, scratch):
    out = forecasts.forecast_yearly_amount(spark, sf001, scratch)
    assert out.groupBy("donor_id", "year").count().where("count > 1").isEmpty()
    assert out.where("predicted_amount IS NULL OR isnan(predicted_amount) OR predicted_amount < 0 OR predicted_amount > 1e15").isEmpty()
    assert out.where("(year = 2022) = (given_amount IS NULL)").isEmpty()
    error = TableStore(spark, f"{scratch}/test_error").read().first()
    assert error.rows >= 2000 and error.model < 0.95 * error.repeated_year


def test_yearly_forecast_uses_the_past_alone(spark, sf001):
    days = features.donor_days(read_ledger(spark, sf001), carry=())
    past = days.where("donation_date < '2021-01-01'")
    a, b = (forecasts.known_before_year(d, 2021) for d in (days, past))
    assert a.exceptAll(b).isEmpty() and a.count() == past.select("donor_id").distinct().count()


def test_campaign_choices_hit_more_often_than_the_most_frequent(spark, sf001, scratch):
    out = forecasts.next_campaign_choices(spark, sf001, scratch).cache()
    hits = TableStore(spark, f"{scratch}/hit_share").read().first()
    assert hits.rows >= 2000 and hits.choices > 1.5 * hits.most_frequent
    assert out.where("size(campaigns) != 3 OR size(array_distinct(campaigns)) != 3 OR held_out = (actual_campaign IS NULL)").isEmpty()


def test_choices_with_few_campaigns(spark):
    # Donors made up for the test; an empty text is a campaign as well.
    days = spark.createDataFrame([(1, dt.date(2021, 1, 1), "a"), (1, dt.date(2021, 2, 1), ""), (2, dt.date(2021, 2, 1), "a")],
                                 "donor_id long, donation_date date, campaign_clean string")
    got = {r.donor_id: r.campaigns for r in forecasts.likely_campaigns(days).collect()}
    assert {d: sorted(c) for d, c in got.items()} == {1: ["", "a"], 2: ["", "a"]}
    assert forecasts.likely_campaigns(days.limit(0)).isEmpty()


def test_statement_totals_end_at_the_year_total(spark, sf001, scratch):
    out = statements.annual_giving_statements(spark, sf001, scratch).cache()
    last = out.groupBy("donor_id", "year").agg(F.max_by("total_to_date", "line_no").alias("t"), F.max("year_total").alias("y"), F.max("line_no").alias("n"), F.count("*").alias("c"))
    assert last.where("t != y OR n != c").isEmpty()
    left = TableStore(spark, f"{scratch}/left_out").read()
    assert left.count() + out.count() == read_ledger(spark, sf001).count() and {r[0] for r in left.select("reason").distinct().collect()} == {
        "double_entry", "no_donor", "bad_date", "no_amount"}


def test_lines_recorded_later_leave_snapshots_alone(spark, sf001):
    ledger = read_ledger(spark, sf001)
    known = ledger.where("loaded_at < '2021-07-01'")
    shots = [statements.month_snapshots(x).where("as_of <= '2021-06-30'").drop("days_to_next") for x in (ledger, known)]
    key = lambda df: sorted(tuple(round(x, 4) if isinstance(x, float) else x for x in r) for r in df.collect())
    assert key(shots[0]) == key(shots[1])


def test_tasks_of_snapshots_never_grow_with_the_ledger(spark, sf001, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 1000)
    ledger = read_ledger(spark, sf001)
    assert statements.month_snapshots(ledger).rdd.getNumPartitions() == -(-ledger.count() // 1000)


def test_tasks_of_choices_never_grow_with_the_days(spark, sf001, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 1000)
    days = features.donor_days(read_ledger(spark, sf001), carry=("campaign",)).select("donor_id", "donation_date", F.col("campaign").alias("campaign_clean")).dropna().cache()
    assert forecasts.likely_campaigns(days).rdd.getNumPartitions() >= days.count() // 1000
