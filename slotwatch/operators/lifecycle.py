"""Slot lifecycles: how long each tee time stayed on the market.

A *slot* is one tee time of one course on one channel for one service date.
It shows up in a run of consecutive scrapes and vanishes when sold (or
delisted). Its last sighting compared with the last scrape of its (course,
channel, service date) tells whether it sold.

Plan shape: sightings are reduced to one row per slot by a hash aggregate
(partial aggregation before the shuffle), and the day's first/last scrape is
a window over the slot rows rather than a second aggregate joined back. A
group's last scrape is the latest of its slots' last sightings, so the
window needs no extra scan, and it only ever sees slot rows, whose number per
(course, channel, date) is bounded by the tee sheet, however hot the course.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import columns as C

DAY_KEY = ["course_name", "source_channel", "tee_date"]
SLOT_KEY = [*DAY_KEY, "tee_time"]
ASOF_DAY_KEY = ["course_name", "source_channel", "as_of_date", "tee_date"]
ASOF_SLOT_KEY = [*ASOF_DAY_KEY, "tee_time"]


def service_from(obs: DataFrame, start: dt.date | None) -> DataFrame:
    """Service dates on or after ``start`` (pushed to the scan)."""
    if start is None:
        return obs
    return obs.filter(F.col("tee_date") >= F.lit(start))


def drop_null_keys(obs: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return obs.filter(cond)


def series_together(obs: DataFrame) -> DataFrame:
    """Bring the sightings of each (course, channel, service date) into one task.

    Aggregates and windows by these columns and more then need no further
    exchange. A scrape's rows stay side by side, so they also compress far
    better on the way than rows dealt out by tee time.
    """
    return dealt_out(obs, DAY_KEY)


def dealt_out(obs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with the same keys in one of the session's shuffle partitions.

    The number is given because partitions would else be merged by their
    compressed size, which says little about the memory their rows need.
    """
    return obs.repartition(int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def with_as_of_date(obs: DataFrame) -> DataFrame:
    """Snapshot day = calendar date of the (UTC wall-clock) scrape time."""
    return obs.withColumn("as_of_date", F.to_date("scrape_timestamp"))


def scrape_day_between(start: dt.date, end: dt.date) -> Column:
    """Scrapes taken on a day in [start, end], as a timestamp range so it
    reaches the Parquet scan."""
    ts = F.col("scrape_timestamp")
    return (ts >= ntz_midnight(start)) & (ts < ntz_midnight(end + dt.timedelta(days=1)))


def ntz_midnight(day: dt.date) -> Column:
    """Midnight of ``day`` as a timestamp without zone, built from text so it
    does not depend on any session or process time zone."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def _price_aggs() -> list[Column]:
    return [
        F.avg("price").alias("avg_slot_price"),
        F.min("price").alias("min_slot_price"),
        F.max("price").alias("max_slot_price"),
    ]


def slots_with_current_price(obs: DataFrame) -> DataFrame:
    """One row per slot: first and last sighting and the current price, the
    price of its latest priced sighting with ties in that scrape going to the
    highest price.

    The sightings of a (course, channel, service date) are brought together
    once; the (slot, scrape) aggregate and the slot aggregate then run in the
    same tasks with no further exchange, and both are hash aggregates over
    fixed-width buffers (a max_by over a (scrape, price) struct would force a
    sort-based aggregate).
    """
    per_scrape = (
        series_together(obs)
        .groupBy(*SLOT_KEY, "scrape_timestamp")
        .agg(F.max("price").alias("_scrape_price"))
    )
    priced = F.col("_scrape_price").isNotNull()
    return per_scrape.groupBy(*SLOT_KEY).agg(
        F.min("scrape_timestamp").alias("first_seen_at"),
        F.max("scrape_timestamp").alias("last_seen_at"),
        F.coalesce(
            # latest timed priced scrape
            F.max_by(F.col("_scrape_price"), F.when(priced, F.col("scrape_timestamp"))),
            # only untimed priced rows: their highest price
            F.max(F.when(F.col("scrape_timestamp").isNull(), F.col("_scrape_price"))),
        ).alias("current_price"),
    )


def scrape_rows(obs: DataFrame) -> DataFrame:
    """Per (slot, scrape): number of sightings and a summary of their prices."""
    return obs.groupBy(*SLOT_KEY, "scrape_timestamp").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("price").alias("_p_sum"),
        F.count("price").alias("_p_n"),
        F.min("price").alias("_p_min"),
        F.max("price").alias("_p_max"),
    )


def slots_from_scrapes(per_scrape: DataFrame) -> DataFrame:
    """Per slot: first/last sighting, distinct scrapes, sightings and price summary."""
    return per_scrape.groupBy(*SLOT_KEY).agg(
        F.min("scrape_timestamp").alias("first_seen_at"),
        F.max("scrape_timestamp").alias("last_seen_at"),
        F.count("scrape_timestamp").alias("scrape_count"),
        F.sum("_rows").alias("sighting_count"),
        C.safe_div(F.sum("_p_sum"), F.sum("_p_n")).alias("avg_slot_price"),
        F.min("_p_min").alias("min_slot_price"),
        F.max("_p_max").alias("max_slot_price"),
    )


def _slot_rollup(obs: DataFrame) -> DataFrame:
    """Slots with their exact number of distinct scrapes.

    Sightings are hash-partitioned by slot once; the (slot, scrape) and slot
    aggregates then run in the same tasks, so the exact distinct scrape count
    costs no second exchange. A slot has at most one row per scrape plus rare
    repeats, so no partition grows with a course's share of the data.
    """
    return slots_from_scrapes(scrape_rows(obs.repartition(*SLOT_KEY)))


def slot_lifecycle(obs: DataFrame) -> DataFrame:
    """One row per slot, null key values forming their own groups: first and
    last sighting, number of distinct scrapes, price summary and whole
    minutes on the market."""
    return _slot_rollup(obs).select(
        *SLOT_KEY,
        "first_seen_at",
        "last_seen_at",
        "scrape_count",
        "avg_slot_price",
        "min_slot_price",
        "max_slot_price",
        C.minutes_between("first_seen_at", "last_seen_at").alias("minutes_available"),
    )


def slot_lifecycle_counts(obs: DataFrame) -> DataFrame:
    """Slot lifecycle with the number of sightings (repeats included)
    instead of minutes on the market, as kept by the streaming job."""
    return lifecycle_counts(_slot_rollup(obs))


def lifecycle_counts(slots: DataFrame) -> DataFrame:
    return slots.select(
        *SLOT_KEY,
        "first_seen_at",
        "last_seen_at",
        "scrape_count",
        "sighting_count",
        "avg_slot_price",
        "min_slot_price",
        "max_slot_price",
    )


def day_bounds(obs: DataFrame) -> DataFrame:
    """First and last scrape per (course, channel, service date), with the
    number of distinct scrapes and of distinct tee times (null counts as one)."""
    return obs.groupBy(*DAY_KEY).agg(
        F.min("scrape_timestamp").alias("first_scrape"),
        F.max("scrape_timestamp").alias("last_scrape"),
        F.count_distinct("scrape_timestamp").alias("scrapes"),
        (
            F.count_distinct("tee_time")
            + F.max(F.when(F.col("tee_time").isNull(), 1).otherwise(0))
        )
        .cast("long")
        .alias("slots"),
    )


def _slots(obs: DataFrame, slot_key: list[str], *aggs: Column) -> DataFrame:
    return obs.groupBy(*slot_key).agg(
        F.min("scrape_timestamp").alias("first_seen_at"),
        F.max("scrape_timestamp").alias("last_seen_at"),
        *aggs,
    )


def _with_day_max(slots: DataFrame, day_key: list[str]) -> DataFrame:
    day = Window.partitionBy(*day_key)
    return slots.withColumn("last_scrape_of_day", F.max("last_seen_at").over(day))


def occupancy_labeled(obs: DataFrame) -> DataFrame:
    """Label each slot OCCUPIED when its last sighting precedes the last
    scrape of its (course, channel, service date) over every scrape day,
    else STILL_AVAILABLE.

    Expects canonical courses; rows with a null course, channel or date are
    dropped (null tee_time is one slot).
    """
    base = drop_null_keys(obs, DAY_KEY)
    return label_occupancy(_slots(base, SLOT_KEY, *_price_aggs()))


def label_occupancy(slots: DataFrame) -> DataFrame:
    """Occupancy of slot rows that hold all slots of their (course, channel, service date)."""
    return _with_day_max(slots, DAY_KEY).select(
        *SLOT_KEY,
        "first_seen_at",
        "last_seen_at",
        "last_scrape_of_day",
        C.occupancy_status("last_seen_at", "last_scrape_of_day").alias("occupancy_status"),
        C.minutes_between("first_seen_at", "last_seen_at").alias("minutes_available"),
        "avg_slot_price",
        "min_slot_price",
        "max_slot_price",
    )


def slot_lifecycle_status(obs: DataFrame) -> DataFrame:
    """Four-state lifecycle per slot on each channel against the day's first
    and last scrape, with the slot's current price."""
    slots = slots_with_current_price(drop_null_keys(obs, DAY_KEY))
    day = Window.partitionBy(*DAY_KEY)
    slots = slots.withColumn("first_scrape", F.min("first_seen_at").over(day)).withColumn(
        "last_scrape", F.max("last_seen_at").over(day)
    )
    return slots.select(
        *SLOT_KEY,
        "first_seen_at",
        "last_seen_at",
        "first_scrape",
        "last_scrape",
        C.lifecycle_status("first_seen_at", "last_seen_at", "first_scrape", "last_scrape").alias(
            "lifecycle_status"
        ),
        "current_price",
    )


def benchmark_slot_occupancy(obs: DataFrame) -> DataFrame:
    """Slot occupancy judged within each snapshot day.

    A slot seen on two scrape days yields two rows, each compared with the
    last scrape of its own (course, channel, as-of day, service date).
    """
    base = drop_null_keys(with_as_of_date(obs), ASOF_DAY_KEY)
    return flag_occupancy_by_day(_slots(base, ASOF_SLOT_KEY, F.avg("price").alias("avg_slot_price")))


def flag_occupancy_by_day(slots: DataFrame) -> DataFrame:
    """The same from slot rows by snapshot day."""
    return _with_day_max(slots, ASOF_DAY_KEY).select(
        *ASOF_SLOT_KEY,
        "first_seen_at",
        "last_seen_at",
        "last_scrape_of_day",
        F.when(F.col("last_seen_at") < F.col("last_scrape_of_day"), 1)
        .otherwise(0)
        .cast("int")
        .alias("occupied_flag"),
        "avg_slot_price",
    )
