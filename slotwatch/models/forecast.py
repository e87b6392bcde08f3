"""Daily price forecast per course for upcoming service dates.

Target: a course's mean listed price of a service date (all channels, every
sighting), the same quantity as the price history. As of a cutoff day, only
sightings scraped on or before it are known. The forecast for an upcoming
date combines

* the course's weekday profile: mean daily price of past service dates on
  the same weekday (falling back to the course mean), and
* the lead-time curve: where early sightings of the upcoming date already
  exist, those of each lead day are moved by the course's past ratio between
  a date's mean price and the prices seen at that lead day.

A course without past service dates is forecast from its early sightings
alone; dates that have none get the mean of those that do.

Both parts are aggregates over the history; the upcoming dates form a short
date spine per course. Actual prices, when the data holds them, are attached
for held-out evaluation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwatch.functions import columns as C
from slotwatch.operators.lifecycle import ntz_midnight


def price_forecast(obs: DataFrame, cutoff: dt.date, horizon_days: int = 14) -> DataFrame:
    """Forecast per (course, upcoming service date) from sightings scraped up
    to ``cutoff``; ``obs`` holds canonical courses.

    The sightings are scanned once into price sums per (course, service
    date, lead days, known by the cutoff). That aggregate is small (bounded
    by courses x dates x lead days), is checkpointed to cut its lineage, and
    feeds every part of the forecast.
    """
    base = obs.filter(
        F.col("course_name").isNotNull() & F.col("tee_date").isNotNull() & F.col("price").isNotNull()
    )
    known_flag = F.col("scrape_timestamp").isNotNull() & (
        F.col("scrape_timestamp") < ntz_midnight(cutoff + dt.timedelta(days=1))
    )
    sums = (
        base.groupBy(
            "course_name",
            "tee_date",
            F.datediff("tee_date", F.to_date("scrape_timestamp")).alias("lead_days"),
            F.coalesce(known_flag, F.lit(False)).alias("known"),
        )
        .agg(F.sum("price").alias("p_sum"), F.count(F.lit(1)).alias("p_n"))
        .checkpoint()
    )
    known = sums.filter(F.col("known"))
    past = known.filter(F.col("tee_date") <= F.lit(cutoff))
    daily = past.groupBy("course_name", "tee_date").agg(
        (F.sum("p_sum") / F.sum("p_n")).alias("day_price")
    )
    profile = daily.groupBy("course_name", C.iso_weekday("tee_date").alias("weekday")).agg(
        F.avg("day_price").alias("weekday_price")
    )
    course_mean = daily.groupBy("course_name").agg(
        F.avg("day_price").alias("course_price"), F.count(F.lit(1)).alias("history_dates")
    )
    # lead-time curve: how a date's mean price compares with what each lead day showed
    curve = (
        past.join(daily, ["course_name", "tee_date"])
        .groupBy("course_name", "lead_days")
        .agg(C.safe_div(F.sum(F.col("day_price") * F.col("p_n")), F.sum("p_sum")).alias("lead_factor"))
    )
    # early sightings of upcoming dates, each lead day moved by its own factor
    moved = F.col("p_sum") * F.coalesce(F.col("lead_factor"), F.lit(1.0))
    upcoming_seen = (
        known.filter(F.col("tee_date") > F.lit(cutoff))
        .join(curve, ["course_name", "lead_days"], "left")
        .groupBy("course_name", "tee_date")
        .agg((F.sum(moved) / F.sum("p_n")).alias("early_price"))
    )
    newcomers = upcoming_seen.groupBy("course_name").agg(F.avg("early_price").alias("seen_price"))
    spine = course_mean.join(newcomers, "course_name", "full").select(
        "course_name",
        F.coalesce("course_price", "seen_price").alias("course_price"),
        F.coalesce("history_dates", F.lit(0)).alias("history_dates"),
        F.explode(
            F.sequence(F.lit(cutoff + dt.timedelta(days=1)), F.lit(cutoff + dt.timedelta(days=horizon_days)))
        ).alias("tee_date"),
    ).withColumn("weekday", C.iso_weekday("tee_date"))
    with_early = (
        spine.join(profile, ["course_name", "weekday"], "left")
        .join(upcoming_seen, ["course_name", "tee_date"], "left")
    )
    profile_price = F.coalesce(F.col("weekday_price"), F.col("course_price"))
    early = F.col("early_price")
    is_new = F.col("history_dates") == 0
    forecast = (
        F.when(is_new, F.coalesce(early, "course_price"))
        .when(early.isNotNull(), (early + profile_price) / 2)
        .otherwise(profile_price)
    )
    actual = sums.groupBy("course_name", "tee_date").agg(
        (F.sum("p_sum") / F.sum("p_n")).alias("actual_price")
    )
    out = with_early.join(actual, ["course_name", "tee_date"], "left")
    return out.select(
        "course_name",
        "tee_date",
        F.lit(cutoff).alias("as_of_date"),
        forecast.alias("forecast_price"),
        F.when(is_new, F.lit("early_sightings"))
        .when(early.isNotNull(), F.lit("profile_and_lead_curve"))
        .when(F.col("weekday_price").isNotNull(), F.lit("weekday_profile"))
        .otherwise(F.lit("course_mean"))
        .alias("basis"),
        "history_dates",
        "actual_price",
        F.abs(C.safe_div(forecast - F.col("actual_price"), F.col("actual_price"))).alias("abs_pct_error"),
    )
