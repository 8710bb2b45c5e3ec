"""Scalar cleaning functions on edge-case values."""

import datetime as dt

from pyspark.sql import functions as F

from giftlens.functions import cleaning as fx


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


def test_parse_date_roc_gregorian_and_invalid(spark):
    got = _one(
        spark,
        ["109/02/29", "112/1/5", "99/12/31", "2021/03/04", " 110/3/7 ", "110/02/29", "110/13/01",
         "junk", "１１０/01/01", "110-01-01", None, "98/05/01"],
        fx.parse_ledger_date,
    )
    assert got == [
        dt.date(2020, 2, 29), dt.date(2023, 1, 5), dt.date(2010, 12, 31), dt.date(2021, 3, 4),
        dt.date(2021, 3, 7), None, None, None, None, None, None, dt.date(2009, 5, 1),
    ]


def test_roc_date_text(spark):
    got = _one(spark, ["109/2/29", "99/12/31", "2021/03/04", "待補", None, " 110/03/07 "], fx.roc_date_text)
    assert got == ["2020-2-29", "2010-12-31", "2021-03-04", "待補", None, "2021-03-07"]


def test_campaign_and_payment_clean(spark):
    vals = ["a", "1-a-b", "1-", "-x", None, "", "110－家暴", "General "]
    assert _one(spark, vals, fx.campaign_clean) == ["a", "a", "", "x", None, "", "110－家暴", "General "]
    assert _one(spark, vals, fx.payment_clean) == ["a", "1", "1", "", None, "", "110－家暴", "General "]


def test_first_char(spark):
    got = _one(spark, ["106.0", "nonbinary", "", "  ", None, " 女", "Female"], fx.first_char)
    assert got == ["1", "n", None, None, None, "女", "F"]


def test_weekday_and_epoch(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1),), (dt.date(2020, 1, 4),), (dt.date(2020, 1, 5),)], "d date")
    rows = df.select(fx.is_weekday("d"), fx.epoch_day("d")).collect()
    assert [tuple(r) for r in rows] == [(1, 18262), (0, 18265), (0, 18266)]


def test_hashed_normal_is_repeatable_and_standard(spark):
    from giftlens.functions.randomness import hashed_normal

    df = spark.range(20000)
    a = df.select(hashed_normal(42, "x", "id").alias("z"))
    b = df.repartition(7).select(hashed_normal(42, "x", "id").alias("z"))
    stats = a.agg(F.avg("z"), F.stddev("z")).first()
    assert abs(stats[0]) < 0.03 and abs(stats[1] - 1) < 0.03
    assert a.exceptAll(b).count() == 0
