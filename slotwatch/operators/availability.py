"""Cross-channel availability of each tee time.

Per channel a slot is STILL_AVAILABLE, SOLD_OUT, ADDED_LATER or
ADDED_AND_SOLD against that channel's first and last scrape of the day, or
NEVER_LISTED when the channel never showed it. The per-channel rows are
pivoted on the configured channel list (explicit values, so the schema is
fixed and no extra job is needed to discover them).

Plan shape: the per-channel slot rows are hash-partitioned by (course,
service date) once. That partitioning satisfies the day window (course,
channel, date), the pivot aggregate (course, date, tee time) and the row
number window (course, date), so the three share one exchange. A (course,
date) holds at most channels x tee sheet rows, however often it is scraped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import columns as C
from slotwatch.operators.lifecycle import DAY_KEY, SLOT_KEY, drop_null_keys, slots_with_current_price

PIVOT_KEY = ["course_name", "tee_date", "tee_time"]


def channel_slot_status(slots: DataFrame) -> DataFrame:
    """Per-channel slot rows with lifecycle status and current price,
    clustered by (course, service date) for the pivot that follows."""
    slots = slots.repartition("course_name", "tee_date")
    day = Window.partitionBy(*DAY_KEY)
    return slots.select(
        *SLOT_KEY,
        "current_price",
        C.lifecycle_status(
            "first_seen_at",
            "last_seen_at",
            F.min("first_seen_at").over(day),
            F.max("last_seen_at").over(day),
        ).alias("lifecycle_status"),
    )


def channel_availability(obs: DataFrame, channels: tuple[str, ...], preferred: str) -> DataFrame:
    """One row per (course, service date, tee time) seen on any channel:
    each listed channel's current price and status, the overall status and
    the row's position by tee time within its course and date."""
    return availability_of_slots(slots_with_current_price(drop_null_keys(obs, DAY_KEY)), channels, preferred)


def availability_of_slots(slots: DataFrame, channels: tuple[str, ...], preferred: str) -> DataFrame:
    """The same from each slot's first and last sighting and current price."""
    status = channel_slot_status(slots)
    aggs = []
    # statuses travel through the pivot as small integer codes, so the
    # aggregate buffers stay fixed-width (hash aggregation)
    code = F.col("_status_code")
    status = status.withColumn("_status_code", _status_code(F.col("lifecycle_status")))
    for ch in channels:
        on = F.col("source_channel") == F.lit(ch)
        aggs.append(F.max(F.when(on, F.col("current_price"))).alias(f"{ch}_current_price"))
        aggs.append(F.max(F.when(on, code)).alias(f"_{ch}_code"))
    wide = status.groupBy(*PIVOT_KEY).agg(*aggs)
    statuses = {ch: _status_name(F.col(f"_{ch}_code")) for ch in channels}
    others = [statuses[ch] for ch in channels if ch != preferred]
    brand = statuses.get(preferred, F.lit(C.NEVER_LISTED))
    position = Window.partitionBy("course_name", "tee_date").orderBy(F.col("tee_time").asc_nulls_first())
    return wide.select(
        F.row_number().over(position).alias("Row"),
        *PIVOT_KEY,
        *[F.col(f"{ch}_current_price") for ch in channels],
        *[statuses[ch].alias(f"{ch}_availability_status") for ch in channels],
        C.overall_availability(brand, others).alias("overall_availability_status"),
    )


LIFECYCLE_CODES = [C.STILL_AVAILABLE, C.SOLD_OUT, C.ADDED_LATER, C.ADDED_AND_SOLD]


def _status_code(status):
    out = None
    for i, name in enumerate(LIFECYCLE_CODES, start=1):
        out = F.when(status == F.lit(name), F.lit(i)) if out is None else out.when(status == F.lit(name), F.lit(i))
    return out


def _status_name(code):
    """Status text of a code; a channel without a status never listed it."""
    out = None
    for i, name in enumerate(LIFECYCLE_CODES, start=1):
        out = F.when(code == F.lit(i), F.lit(name)) if out is None else out.when(code == F.lit(i), F.lit(name))
    return out.otherwise(F.lit(C.NEVER_LISTED))


def availability_summary(avail: DataFrame, preferred: str) -> DataFrame:
    """Per (course, service date): tee times and how many fall in each
    overall availability status; how many the preferred channel lists."""
    status = F.col("overall_availability_status")
    return avail.groupBy("course_name", "tee_date").agg(
        F.count(F.lit(1)).alias("slots"),
        C.count_where(status == F.lit(C.BRAND_AND_OTA)).alias("brand_and_ota"),
        C.count_where(status == F.lit(C.BRAND_ONLY)).alias("brand_only"),
        C.count_where(status == F.lit(C.OTA_ONLY)).alias("ota_only"),
        C.count_where(status == F.lit(C.SOLD_OUT_EVERYWHERE)).alias("sold_out_everywhere"),
        C.count_where(status == F.lit(C.NOT_AVAILABLE_ANYWHERE)).alias("not_available_anywhere"),
        C.count_where(F.col(f"{preferred}_availability_status") != F.lit(C.NEVER_LISTED)).alias(
            "brand_listed"
        ),
    )


def channel_price_spread(avail: DataFrame, channels: tuple[str, ...], preferred: str) -> DataFrame:
    """Rate parity: the preferred channel's current price against the lowest
    current price elsewhere (ties to the first channel in display order)."""
    others = [ch for ch in channels if ch != preferred]
    prices = [F.col(f"{ch}_current_price") for ch in others]
    lowest = F.least(*prices) if len(prices) > 1 else prices[0]
    holder = None
    for ch, p in zip(others, prices):
        cond = p == F.col("lowest_other_price")
        holder = F.when(cond, F.lit(ch)) if holder is None else holder.when(cond, F.lit(ch))
    brand = F.col(f"{preferred}_current_price")
    with_low = avail.filter(brand.isNotNull()).withColumn("lowest_other_price", lowest)
    return with_low.filter(F.col("lowest_other_price").isNotNull()).select(
        "course_name",
        "tee_date",
        "tee_time",
        brand.alias("brand_price"),
        "lowest_other_price",
        holder.alias("lowest_other_channel"),
        (brand - F.col("lowest_other_price")).alias("spread"),
        C.safe_div(
            (brand - F.col("lowest_other_price")) * F.lit(100.0), F.col("lowest_other_price")
        ).alias("spread_percent"),
        (brand <= F.col("lowest_other_price")).alias("brand_is_lowest"),
    )


def rate_parity_daily(spread: DataFrame) -> DataFrame:
    """Per (course, service date): tee times priced on the preferred channel
    and elsewhere, how many the preferred channel sells at or below the
    lowest other price, that share in percent (2 dp) and the mean spread."""
    return spread.groupBy("course_name", "tee_date").agg(
        F.count(F.lit(1)).alias("tee_times_compared"),
        C.count_where(F.col("brand_is_lowest")).alias("brand_at_or_below"),
        F.avg("spread").alias("avg_spread"),
        F.avg("spread_percent").alias("avg_spread_percent"),
    ).withColumn(
        "brand_at_or_below_percent", C.percent("brand_at_or_below", "tee_times_compared", 2)
    ).select(
        "course_name",
        "tee_date",
        "tee_times_compared",
        "brand_at_or_below",
        "brand_at_or_below_percent",
        "avg_spread",
        "avg_spread_percent",
    )


def channel_first_listing(obs: DataFrame, channels: tuple[str, ...]) -> DataFrame:
    """Per (course, service date, tee time) listed on a monitored channel:
    the channel that showed it first (ties in display order), when, on how
    many channels it was listed, and whole minutes until the next channel
    listed it (null when only one did). The ranking window sees at most one
    row per channel."""
    base = drop_null_keys(obs, DAY_KEY).filter(
        F.col("source_channel").isin(list(channels)) & F.col("scrape_timestamp").isNotNull()
    )
    firsts = base.groupBy(*SLOT_KEY).agg(F.min("scrape_timestamp").alias("first_seen_at"))
    display = F.array_position(F.array(*[F.lit(c) for c in channels]), F.col("source_channel"))
    tee = Window.partitionBy(*PIVOT_KEY)
    ordered = tee.orderBy("first_seen_at", display)
    ranked = firsts.select(
        *SLOT_KEY,
        "first_seen_at",
        F.row_number().over(ordered).alias("_rank"),
        F.lead("first_seen_at").over(ordered).alias("_next"),
        F.count(F.lit(1)).over(tee).alias("channels_listed"),
    )
    return ranked.filter(F.col("_rank") == 1).select(
        *PIVOT_KEY,
        F.col("source_channel").alias("first_channel"),
        F.col("first_seen_at").alias("first_listed_at"),
        "channels_listed",
        C.minutes_between("first_seen_at", "_next").alias("lead_minutes"),
    )


def slot_table(avail: DataFrame, channels: tuple[str, ...], mode: str) -> DataFrame:
    """Display table of tee times: ``mode='available'`` keeps slots not sold
    out everywhere (never-listed slots included), ``'occupied'`` only those
    sold out everywhere, ``'all'`` keeps every slot."""
    status = F.col("overall_availability_status")
    if mode == "available":
        avail = avail.filter(status != F.lit(C.SOLD_OUT_EVERYWHERE))
    elif mode == "occupied":
        avail = avail.filter(status == F.lit(C.SOLD_OUT_EVERYWHERE))
    elif mode != "all":
        raise ValueError(f"unknown slot filter {mode!r}")
    cols = []
    for ch in channels:
        cols.append(C.format_price(F.col(f"{ch}_current_price")).alias(f"{ch}_price"))
        cols.append(F.col(f"{ch}_availability_status").alias(f"{ch}_status"))
    return avail.select(
        "course_name", "tee_date", "tee_time", *cols, status.alias("overall_status")
    )
