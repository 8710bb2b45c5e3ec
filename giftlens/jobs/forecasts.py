"""Forecasts of donors' behaviour, each tested on gifts that its model has not seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from giftlens.functions.cleaning import campaign_clean, payment_clean
from giftlens.jobs.ledger import read_ledger
from giftlens.operators.history import donor_order, whole_donors
from giftlens.operators.imputation import holdout_flag
from giftlens.operators.ledger import donor_days
from giftlens.operators.lookup import attach_lookup
from giftlens.plans.forecasts import GAP_INPUTS, YEAR_INPUTS, GiftForecast, gifts_so_far, given_in_year, known_before_year
from giftlens.plans.materialize import materialize
from giftlens.sources.storage import work_dir, write_version


def mean_error(rows: DataFrame, actual: str, **forecasts: Column) -> DataFrame:
    """One row with the number of ``rows`` and the mean absolute error of each named forecast."""
    return rows.agg(F.count(F.lit(1)).alias("rows"), *[F.avg(F.abs(F.col(actual) - f)).alias(name) for name, f in forecasts.items()])


def next_gap_rows(ledger: DataFrame, seed: int = 42) -> DataFrame:
    """Donor-days with the days until the next one, what is known of the donor by then, and whether the donor is held out."""
    days = donor_days(ledger, carry=("campaign", "payment"))
    next_day = F.lead("donation_date").over(donor_order())
    rows = gifts_so_far(days.select(
        "donor_id", "donation_date", "amount", campaign_clean("campaign").alias("campaign_clean"), payment_clean("payment").alias("payment_clean"),
    )).withColumn("next_donation_interval", F.datediff(next_day, F.col("donation_date")))
    return rows.withColumn("in_test", holdout_flag(seed, "next_gift"))


def forecast_next_donation(spark: SparkSession, data_dir: str, table_root: str | None = None, seed: int = 42) -> DataFrame:
    """For every donor and gift day, the expected number of days until the donor gives again.

    The model learns from 70% of the donors. Its error on the others is written beside that of always
    answering the median (``holdout_error``), and the model itself to ``model``, from where ``GiftForecast.load``
    takes it to forecast new gifts.
    """
    root = table_root or work_dir(spark, "forecast_next_donation")
    rows = materialize(next_gap_rows(read_ledger(spark, data_dir), seed), "gifts_so_far")
    known = rows.where(~F.col("in_test"))
    forecast = GiftForecast.fit(known, GAP_INPUTS, "next_donation_interval", seed)
    forecast.save(spark, f"{root}/model")
    out = write_version(forecast.predict(rows, "predicted_interval").select(
        "donor_id", "donation_date", "next_donation_interval", "in_test", "predicted_interval"), f"{root}/table")
    median = known.agg(F.median("next_donation_interval")).first()[0]
    judged = out.where(F.col("in_test") & F.col("next_donation_interval").isNotNull())
    write_version(mean_error(judged, "next_donation_interval", model=F.col("predicted_interval"), median=F.lit(median).cast("double")),
                  f"{root}/holdout_error")
    return out


TEST_YEAR = 2022


def forecast_yearly_amount(
    spark: SparkSession, data_dir: str, table_root: str | None = None, test_year: int = TEST_YEAR, seed: int = 42
) -> DataFrame:
    """What each donor is expected to give in ``test_year`` and in the year after it.

    Each year has a model of its own, learned from what donors gave in the year before it and what was known
    of them when that year began. The error in ``test_year`` is written beside that of
    repeating each donor's sum of the year before (``test_error``), and the models to ``model/<year>``.
    """
    root = table_root or work_dir(spark, "forecast_yearly_amount")
    days = materialize(donor_days(read_ledger(spark, data_dir), carry=()).select("donor_id", "donation_date", "amount"), "donor_days")
    given = lambda rows, year: rows.join(given_in_year(days, year), "donor_id", "left").withColumn("given", F.coalesce("given", F.lit(0.0)))
    forecasts = []
    for year in (test_year, test_year + 1):
        model = GiftForecast.fit(given(known_before_year(days, year - 1), year - 1), YEAR_INPUTS, "given", seed)
        model.save(spark, f"{root}/model/{year}")
        forecasts.append(model.predict(known_before_year(days, year), "predicted_amount"))
    tested = given(forecasts[0], test_year).withColumnRenamed("given", "given_amount")
    rows = materialize(tested.unionByName(forecasts[1], allowMissingColumns=True), "yearly_forecasts")
    judged = rows.where((F.col("year") == test_year) & (F.col("given_amount") < float("inf")) & (F.col("repeated") < float("inf")))
    write_version(mean_error(judged, "given_amount", model=F.col("predicted_amount"), repeated_year=F.col("repeated")), f"{root}/test_error")
    return write_version(rows.select("donor_id", "year", "given_amount", "predicted_amount"), f"{root}/table")


CHOICES = 3
# A donor's own gifts outweigh what donors in general do next once there are more than this many.
OWN_WEIGHT = 2.0


def likely_campaigns(days: DataFrame, choices: int = CHOICES) -> DataFrame:
    """For each donor in ``days`` (``donor_id``, ``donation_date``, ``campaign_clean``), the campaigns likeliest for the next gift day.

    A campaign is scored by its share of the donor's own days, mixed with how often donors go on to it from the
    donor's latest campaign and, to break ties, how popular it is. The best of each of these three
    lists are the candidates, so no donor is paired with all campaigns. ``days`` is best a stored table, as it is counted first.
    """
    campaign, donor = F.col("campaign_clean"), Window.partitionBy("donor_id")
    top = lambda part: F.row_number().over(Window.partitionBy(part).orderBy(F.desc("n"), "next"))
    days = whole_donors(days, days.count())
    moves = days.select(campaign.alias("latest"), F.lead(campaign).over(donor_order()).alias("next")).where("next IS NOT NULL")
    after = moves.groupBy("latest", "next").agg(F.count(F.lit(1)).alias("n"))
    after = after.withColumns({"share": F.col("n") / F.sum("n").over(Window.partitionBy("latest")), "place": top("latest")}).where(F.col("place") <= choices)
    popular = days.groupBy(campaign.alias("next")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "next").limit(choices)
    own = days.groupBy("donor_id", campaign.alias("next")).agg(F.count(F.lit(1)).alias("n"), F.max("donation_date").alias("last"))
    own = own.withColumns({"days": F.sum("n").over(donor), "latest": F.max_by("next", "last").over(donor)})
    donors = own.where("next = latest").select("donor_id", "latest", "days")
    scored = own.select("donor_id", "next", (F.col("n") / (F.col("days") + OWN_WEIGHT)).alias("score"))
    moved = attach_lookup(donors, after.select("latest", "next", "share"), "latest", "inner").select(
        "donor_id", "next", (F.col("share") * OWN_WEIGHT / (F.col("days") + OWN_WEIGHT)).alias("score"))
    few = popular.agg(F.collect_list(F.struct("next", (F.col("n") * 1e-12).alias("score")))).scalar()
    common = donors.select("donor_id", F.explode(few).alias("_c")).select("donor_id", "_c.next", "_c.score")
    total = scored.unionByName(moved).unionByName(common).groupBy("donor_id", "next").agg(F.sum("score").alias("score"))
    best = total.withColumn("place", F.row_number().over(donor.orderBy(F.desc("score"), "next"))).where(F.col("place") <= choices)
    lists = best.groupBy("donor_id").agg(F.array_sort(F.collect_list(F.struct("place", "next"))).alias("_best"))
    return lists.select("donor_id", F.col("_best.next").alias("campaigns"))


def next_campaign_choices(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The three campaigns each donor is likeliest to support next, and the same for the latest gift day as if it were still to come.

    The share of latest gifts that their list names is written beside that of always naming the most frequent campaigns (``hit_share``).
    """
    root = table_root or work_dir(spark, "next_campaigns")
    named = donor_days(read_ledger(spark, data_dir), carry=("campaign",)).select(
        "donor_id", "donation_date", campaign_clean("campaign").alias("campaign_clean")).where("campaign_clean IS NOT NULL")
    everyone = Window.partitionBy("donor_id")
    latest = (F.max("donation_date").over(everyone) == F.col("donation_date")) & (F.count(F.lit(1)).over(everyone) > 1)
    days = materialize(named.withColumn("held_out", latest), "campaign_days")
    held = days.where("held_out").select("donor_id", F.col("campaign_clean").alias("actual_campaign"))
    earlier = days.where("NOT held_out")
    tested = held.join(likely_campaigns(earlier), "donor_id").withColumn("held_out", F.lit(True))
    coming = likely_campaigns(days).withColumns({"held_out": F.lit(False), "actual_campaign": F.lit(None).cast("string")})
    out = write_version(tested.unionByName(coming).select("donor_id", "held_out", "actual_campaign", "campaigns"), f"{root}/table")
    frequent = [r[0] for r in earlier.groupBy("campaign_clean").count().orderBy(F.desc("count"), "campaign_clean").limit(CHOICES).collect()]
    hit = lambda found: F.avg(found.cast("int"))
    write_version(out.where("held_out").agg(
        F.count(F.lit(1)).alias("rows"), hit(F.array_contains("campaigns", F.col("actual_campaign"))).alias("choices"),
        hit(F.col("actual_campaign").isin(frequent)).alias("most_frequent")), f"{root}/hit_share")
    return out
