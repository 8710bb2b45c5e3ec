"""Tables that jobs write beside their result, and vocabularies of any size. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from giftlens.jobs.changes import merge_feed
from giftlens.jobs.ledger import ledger_dedup, load_inputs
from giftlens.sources.schemas import DONOR_UPDATES_SCHEMA, DONORS_SCHEMA
from giftlens.sources.storage import TableStore, shared_root, write_marker


def test_load_inputs_writes_usable_and_rejected_lines(spark, sf001, scratch):
    rows = load_inputs(spark, sf001, scratch)
    ledger = TableStore(spark, f"{scratch}/ledger").read()
    usable, rejected = (ledger.filter(F.col("usable").cast("boolean") == u) for u in (True, False))
    assert usable.filter("reject_reason is not null").count() == 0 and rejected.filter("reject_reason is null").count() == 0
    assert usable.count() + rejected.count() == rows.count() and rejected.count() > 0
    repeated = TableStore(spark, f"{scratch}/repeated_background_ids").read()
    donors = spark.read.parquet(f"{sf001}/donors.parquet")
    assert repeated.agg(F.sum(F.col("rows") - 1)).first()[0] == donors.count() - donors.select("donor_id").distinct().count()


def test_ledger_dedup_lists_what_it_removed(spark, sf001, scratch):
    kept = ledger_dedup(spark, sf001, scratch)
    repeats = TableStore(spark, f"{scratch}/repeats").read()
    lines = spark.read.parquet(f"{sf001}/donations.parquet")
    assert kept.select("row_id").union(repeats.select("row_id")).exceptAll(lines.select("row_id")).count() == 0
    assert kept.count() + repeats.count() == lines.count()
    assert repeats.join(kept, repeats["kept_row_id"] == kept["row_id"], "left_anti").count() == 0


def test_feeds_merge_one_after_the_other(spark, scratch):
    day = lambda n: dt.datetime(2023, 1, n)
    base = spark.createDataFrame([(i, "F", "100", None, "個人", day(1)) for i in (1, 2, 3)], DONORS_SCHEMA)
    feed = lambda *rows: spark.createDataFrame([(u, d, op, g, "200", None, day(at), day(at)) for u, d, op, g, at in rows], DONOR_UPDATES_SCHEMA)
    now = lambda table: {r.donor_id: (r.gender_raw, r.last_update_id) for r in table.collect()}
    first, second = feed((1, 1, "upsert", "M", 5), (2, 2, "delete", None, 6)), feed((3, 3, "upsert", "M", 7), (4, 1, "upsert", "X", 4), (5, 2, "upsert", "M", 5))
    assert now(merge_feed(spark, base, first, scratch)) == {1: ("M", 1), 3: ("F", None)}
    after = {1: ("M", 1), 3: ("M", 3)}
    assert now(merge_feed(spark, base, second, scratch)) == after
    assert now(merge_feed(spark, base, second, scratch)) == after == now(merge_feed(spark, base, first, scratch))


def test_versions_are_whole_or_absent(spark, scratch):
    store = TableStore(spark, f"{scratch}/t")
    store.write(spark.range(3), tag="7")
    spark.range(9).write.parquet(f"{scratch}/t/v000002-left-by-a-stopped-job")
    assert store.read().count() == 3 and store.tag() == "7"
    store.write(spark.range(4), tag="8")
    assert store.read().count() == 4 and store.versions() == [1, 2]
    with pytest.raises(FileExistsError):
        write_marker(spark, f"{scratch}/t/_commits/000002", "again")


def test_a_cluster_needs_a_shared_folder():
    class Session:
        """A session on a cluster that names no shared folder."""

        class conf:
            get = staticmethod(lambda key, default=None: "file:/home/spark-warehouse" if "warehouse" in key else default)

        class sparkContext:
            master = "spark://host:7077"

            class _jsc:
                sc = staticmethod(lambda: type("C", (), {"getCheckpointDir": lambda self: type("O", (), {"isDefined": lambda self: False})()})())

    with pytest.raises(ValueError, match="checkpoint"):
        shared_root(Session)


def test_stored_donor_days_need_no_shuffle_by_donor(spark, sf001):
    import uuid

    from giftlens.jobs.ledger import read_ledger
    from giftlens.operators.profiles import aggregate_by_donor, amount_columns
    from giftlens.plans.features import donor_history, history_of_days, save_donor_days

    ledger = read_ledger(spark, sf001)
    days = save_donor_days(ledger, f"days_{uuid.uuid4().hex[:8]}", 4)
    stored, direct = history_of_days(days), donor_history(ledger)
    for plan in (stored, aggregate_by_donor(stored, amount_columns())):
        assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    columns = [c for c in direct.columns if not c.startswith("prev_money")]
    assert stored.select(columns).exceptAll(direct.select(columns)).isEmpty() and stored.count() == direct.count()
