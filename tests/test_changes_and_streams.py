"""Change-feed merge, streaming state and exactly-once sinks on small rows
made up for the test: late changes, redelivered copies, deletes, new
donors and conflicting background rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftlens.operators.changes import merge_background
from giftlens.sources.schemas import DONOR_UPDATES_SCHEMA, DONORS_SCHEMA
from giftlens.jobs.ledger import read_ledger
from giftlens.operators.ledger import donor_days
from giftlens.plans.features import donation_features

T = dt.datetime


def _updates(spark, rows):
    return spark.createDataFrame(rows, DONOR_UPDATES_SCHEMA)


UPDATES = [
    # update_id, donor, op, gender, postal, birth, changed_at, recorded_at
    (1, 1, "upsert", "F", "100", None, T(2021, 1, 1), T(2021, 1, 2)),
    (2, 1, "upsert", "M", "200", None, T(2021, 3, 1), T(2021, 3, 1)),
    (3, 1, "upsert", "X", "300", None, T(2021, 2, 1), T(2021, 9, 1)),  # late, older change
    (3, 1, "upsert", "X", "300", None, T(2021, 2, 1), T(2021, 9, 1)),  # redelivered copy
    (4, 2, "delete", None, None, None, T(2021, 5, 1), T(2021, 5, 1)),
    (5, 2, "upsert", "F", "400", None, T(2021, 4, 1), T(2021, 6, 1)),  # late upsert before the delete
    (6, 9, "upsert", "M", "500", "1990/01", T(2021, 1, 1), T(2021, 1, 1)),  # new donor
    (7, 3, "upsert", None, "600", None, T(2021, 1, 1), T(2021, 1, 1)),
]

BASE = [
    (1, "女", "106", None, "個人", T(2019, 1, 1)),
    (2, "男", "220", None, "個人", T(2019, 1, 1)),
    (3, "男", "300", None, "個人", T(2019, 1, 1)),
    (3, "男", "301", None, "企業", T(2019, 6, 1)),  # conflict settled by a change
    (4, "女", "400", None, "個人", T(2019, 1, 1)),
    (4, "女", "400", None, "個人", T(2019, 1, 1)),  # exact copy
    (5, "女", "500", None, "個人", T(2019, 1, 1)),
    (5, "女", "501", None, "個人", T(2019, 1, 1)),  # conflict without a change
]


def test_merge_background(spark):
    merged, conflicts = merge_background(spark.createDataFrame(BASE, DONORS_SCHEMA), _updates(spark, UPDATES))
    got = {r.donor_id: r for r in merged.collect()}
    assert set(got) == {1, 3, 4, 9}
    assert (got[1].gender_raw, got[1].postal_code, got[1].last_update_id) == ("M", "200", 2)
    assert (got[3].gender_raw, got[3].donor_type, got[3].created_at) == (None, "企業", T(2019, 6, 1))
    assert got[4].last_update_id is None and got[4].postal_code == "400"
    assert got[9].donor_type is None and got[9].birth_ym == "1990/01"
    assert [r.donor_id for r in conflicts.collect()] == [5]
    again, _ = merge_background(spark.createDataFrame(BASE, DONORS_SCHEMA), _updates(spark, UPDATES + UPDATES))
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


@pytest.fixture(scope="module")
def some_lines(spark, sf001):
    return read_ledger(spark, sf001).where("row_id % 5 = 0").cache()
