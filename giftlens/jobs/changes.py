"""Change-feed jobs: merging donor updates into the background table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftlens.jobs.ledger import read_background, read_ledger
from giftlens.jobs.sql_fragments import BACKGROUND_CTE, DAYS_CTE, first_char
from giftlens.operators.background import settle_background
from giftlens.operators.changes import labels_as_of, merge_background, winning_changes
from giftlens.operators.ledger import donor_days
from giftlens.sources.schemas import DONOR_UPDATES_SCHEMA
from giftlens.sources.storage import TableStore, work_dir, write_version
from giftlens.sources.tables import read_table


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "donor_updates", DONOR_UPDATES_SCHEMA)


def merge_feed(spark: SparkSession, background: DataFrame, updates: DataFrame, table_root: str) -> DataFrame:
    """Merge ``updates`` into the background table under ``table_root`` and return it.

    The change that decided about each donor so far, deletes included, is kept beside
    the table and competes with new ones. So feeds may come one after the other,
    overlap or be replayed, and late changes never undo newer ones. Donors whose
    base rows conflict and who have no change are listed in ``conflicts``.
    """
    applied = TableStore(spark, f"{table_root}/applied_changes")
    earlier = applied.read()
    applied.write(winning_changes(updates if earlier is None else updates.select(earlier.columns).unionByName(earlier)))
    merged, conflicts = merge_background(background, applied.read())
    write_version(conflicts, f"{table_root}/conflicts")
    return write_version(merged, f"{table_root}/table")


def background_merge(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The background with the change feed merged into it."""
    root = table_root or work_dir(spark, "background_merge")
    return merge_feed(spark, read_background(spark, data_dir), read_updates(spark, data_dir), root)


BACKGROUND_MERGE_SQL = """
WITH base AS (SELECT DISTINCT * FROM donors),
bcount AS (SELECT donor_id, count(*) AS n FROM base GROUP BY donor_id),
latest AS (SELECT donor_id, arg_max(donor_type, (created_at, donor_type)) AS donor_type,
                  max(created_at) AS created_at FROM base GROUP BY donor_id),
ch AS (SELECT DISTINCT * FROM donor_updates),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY donor_id
          ORDER BY changed_at DESC, recorded_at DESC, update_id DESC) AS r FROM ch) WHERE r = 1)
SELECT w.donor_id, w.gender_raw, w.postal_code, w.birth_ym, l.donor_type, l.created_at, w.update_id AS last_update_id
FROM win w LEFT JOIN latest l ON w.donor_id = l.donor_id WHERE w.op <> 'delete'
UNION ALL
SELECT b.donor_id, b.gender_raw, b.postal_code, b.birth_ym, b.donor_type, b.created_at, CAST(NULL AS BIGINT)
FROM base b JOIN bcount c ON b.donor_id = c.donor_id
WHERE c.n = 1 AND b.donor_id NOT IN (SELECT donor_id FROM win)
"""


def gift_background_as_of(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Every donor-day with the donor's area and gender as they stood on that day.

    Later moves and corrections leave earlier gifts as they were, so reports by area or gender don't change
    in hindsight. Donors whose background rows disagree are listed in ``conflicts``.
    """
    root = table_root or work_dir(spark, "gift_background")
    background = read_background(spark, data_dir)
    write_version(settle_background(background)[1], f"{root}/conflicts")
    days = donor_days(read_ledger(spark, data_dir), carry=()).select("donor_id", "donation_date", "amount")
    return write_version(labels_as_of(days, background, read_updates(spark, data_dir)), f"{root}/table")


GIFT_BACKGROUND_AS_OF_SQL = f"""WITH {DAYS_CTE}, {BACKGROUND_CTE},
ch AS (SELECT DISTINCT * FROM donor_updates),
applied AS (
  SELECT d.donor_id, d.donation_date, c.op, c.postal_code, c.gender_raw, c.update_id,
         row_number() OVER (PARTITION BY d.donor_id, d.donation_date
                            ORDER BY c.changed_at DESC, c.recorded_at DESC, c.update_id DESC) AS r
  FROM days d JOIN ch c ON d.donor_id = c.donor_id AND CAST(c.changed_at AS DATE) <= d.donation_date)
SELECT d.donor_id, d.donation_date, d.amount,
  CASE WHEN a.op IS NULL THEN b.city WHEN a.op <> 'delete' THEN {first_char('a.postal_code')} END AS city,
  CASE WHEN a.op IS NULL THEN b.gender WHEN a.op <> 'delete' THEN {first_char('a.gender_raw')} END AS gender,
  a.update_id
FROM days d LEFT JOIN bg b ON d.donor_id = b.donor_id
LEFT JOIN (SELECT * FROM applied WHERE r = 1) a ON d.donor_id = a.donor_id AND d.donation_date = a.donation_date"""
