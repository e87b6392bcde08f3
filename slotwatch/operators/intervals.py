"""Histories over time: when a tee time was listed at which price, and how a
service date filled up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import columns as C
from slotwatch.operators.lifecycle import (
    ASOF_DAY_KEY,
    ASOF_SLOT_KEY,
    DAY_KEY,
    SLOT_KEY,
    drop_null_keys,
    series_together,
    with_as_of_date,
)
from slotwatch.operators.scrapes import number_scrapes

OPEN, PRICE, GONE = "OPEN", "PRICE", "GONE"


def listing_intervals(obs: DataFrame) -> DataFrame:
    """One row per slot and unbroken run of scrapes at one price.

    ``ended_by`` is OPEN where the run reaches the last scrape of its (course,
    channel, service date), PRICE where the slot stays listed at another price,
    else GONE. A slot that returns starts a new run. Its price at a scrape is the
    highest one listed there; a missing price equals only a missing price.

    The sightings move once: a series' scrapes are numbered where its rows lie,
    and a run goes on while its numbers follow each other.
    """
    base = drop_null_keys(obs, [*DAY_KEY, "scrape_timestamp"])
    listed = series_together(base).groupBy(*SLOT_KEY, "scrape_timestamp").agg(F.max("price").alias("price"))
    listed = number_scrapes(listed)

    slot = Window.partitionBy(*SLOT_KEY).orderBy("_idx")
    follows = F.lag("_idx").over(slot).eqNullSafe(F.col("_idx") - 1)
    goes_on = follows & F.lag("price").over(slot).eqNullSafe(F.col("price"))
    end = (
        F.when(F.col("_idx") == F.col("_n"), OPEN)
        .when(F.lead("_idx").over(slot) == F.col("_idx") + 1, PRICE)
        .otherwise(GONE)
    )
    marked = listed.withColumns({"_starts": F.when(goes_on, 0).otherwise(1), "_end": end})
    runs = marked.withColumn("_run", F.sum("_starts").over(slot))
    return (
        runs.groupBy(*SLOT_KEY, "_run")
        .agg(
            F.min("scrape_timestamp").alias("valid_from"),
            F.max("scrape_timestamp").alias("valid_to"),
            F.max("price").alias("price"),
            F.count(F.lit(1)).alias("scrapes"),
            F.max_by("_end", "scrape_timestamp").alias("ended_by"),
        )
        .drop("_run")
    )


def booking_pace(obs: DataFrame) -> DataFrame:
    """Tee times listed and sold by the end of every day on which a (course,
    channel, service date) was scraped.

    A slot is unsold at the end of a day exactly if that day's last scrape lists
    it; how many were ever listed is a running sum of first appearances. So
    every past day's state follows from one row per slot and day.
    """
    base = drop_null_keys(with_as_of_date(obs), ASOF_DAY_KEY)
    seen = base.groupBy(*ASOF_SLOT_KEY).agg(F.max("scrape_timestamp").alias("last"))
    first_day = F.min("as_of_date").over(Window.partitionBy(*SLOT_KEY))
    seen = seen.withColumn("_new", F.col("as_of_date") == first_day)
    seen = seen.withColumn("_open", F.col("last") == F.max("last").over(Window.partitionBy(*ASOF_DAY_KEY)))
    days = seen.groupBy(*ASOF_DAY_KEY).agg(C.count_where(F.col("_new")).alias("_new"), C.count_where(F.col("_open")).alias("_open"))
    order = Window.partitionBy(*DAY_KEY).orderBy("as_of_date")
    days = days.withColumn("slots_listed", F.sum("_new").over(order))
    days = days.withColumn("slots_sold", F.col("slots_listed") - F.col("_open"))
    return days.select(
        *DAY_KEY,
        "as_of_date",
        F.datediff("tee_date", "as_of_date").alias("lead_days"),
        "slots_listed",
        "slots_sold",
        C.percent("slots_sold", "slots_listed", 2).alias("occupancy_percent"),
        (F.col("slots_sold") - F.coalesce(F.lag("slots_sold").over(order), F.lit(0))).alias("newly_sold"),
    )
