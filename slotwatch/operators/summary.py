"""Daily summaries per course and channel, market ranges and benchmarks.

Three different price averages are deliberate and kept apart:

* daily market report: mean of slot mean prices per (course, channel, date),
  2 decimals; the market averages those rounded values, one vote per
  (course, channel);
* benchmark: channels blended, every (channel, slot) weighing one, 0 decimals;
* price history: mean of raw sightings (see :mod:`slotwatch.operators.history`).

Market values are windows over the daily rows partitioned by date, not an
aggregate joined back: a join would need the daily rows on both sides, and
since each side prunes different columns the two sub-plans differ and the
sightings would be scanned twice. The window only moves daily rows (one per
course, channel and date), never sightings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import columns as C
from slotwatch.operators.lifecycle import DAY_KEY

DAILY_SUMMARY_COLUMNS = [
    "course_name",
    "source_channel",
    "tee_date",
    "total_slots",
    "occupied_slots",
    "occupancy_percent",
    "avg_minutes_available",
    "average_price",
    "min_price",
    "max_price",
]

MARKET_REPORT_COLUMNS = [
    *DAILY_SUMMARY_COLUMNS,
    "market_min_price",
    "market_avg_price",
    "market_max_price",
    "price_gap_percent",
    "price_position_flag",
    "demand_pressure",
    "revenue_efficiency_score",
]

BENCHMARK_COLUMNS = [
    "as_of_date",
    "tee_date",
    "course_name",
    "avg_price",
    "occ_percent",
    "market_avg",
    "market_min",
    "market_max",
]


def daily_course_summary(labeled: DataFrame) -> DataFrame:
    """Per (course, channel, service date): slots, occupied slots, occupancy
    percent (2 dp), mean whole minutes on the market (1 dp), mean of slot mean
    prices (2 dp), lowest and highest raw price."""
    return labeled.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("total_slots"),
        C.count_where(F.col("occupancy_status") == F.lit(C.OCCUPIED)).alias("occupied_slots"),
        C.round_half_away(F.avg("minutes_available"), 1).alias("avg_minutes_available"),
        C.round_half_away(F.avg("avg_slot_price"), 2).alias("average_price"),
        F.min("min_slot_price").alias("min_price"),
        F.max("max_slot_price").alias("max_price"),
    ).select(
        *DAY_KEY,
        "total_slots",
        "occupied_slots",
        C.percent("occupied_slots", "total_slots", 2).alias("occupancy_percent"),
        "avg_minutes_available",
        "average_price",
        "min_price",
        "max_price",
    )


def market_summary(daily: DataFrame, keys: tuple[str, ...] = ("tee_date",)) -> DataFrame:
    """Market min / mean / max per date over the (rounded) daily average
    prices, each (course, channel) voting once; the mean stays unrounded."""
    return daily.groupBy(*keys).agg(
        F.min("average_price").alias("market_min_price"),
        F.avg("average_price").alias("market_avg_price"),
        F.max("average_price").alias("market_max_price"),
        F.count("average_price").alias("participants"),
    )


def market_report(daily: DataFrame, high_at: float = 90.0, medium_at: float = 60.0) -> DataFrame:
    """Daily rows with their date's market range (a window over the date's
    daily rows), price gap, position flag, demand band and revenue score."""
    market = Window.partitionBy("tee_date")
    joined = daily.select(
        *DAILY_SUMMARY_COLUMNS,
        F.min("average_price").over(market).alias("market_min_price"),
        F.avg("average_price").over(market).alias("_market_avg_raw"),
        F.max("average_price").over(market).alias("market_max_price"),
    )
    gap = C.safe_div(
        (F.col("average_price") - F.col("_market_avg_raw")) * F.lit(100.0), F.col("_market_avg_raw")
    )
    return joined.select(
        *DAILY_SUMMARY_COLUMNS,
        "market_min_price",
        C.round_half_away("_market_avg_raw", 2).alias("market_avg_price"),
        "market_max_price",
        C.round_half_away(gap, 2).alias("price_gap_percent"),
        C.price_position(
            "average_price", "market_min_price", "_market_avg_raw", "market_max_price"
        ).alias("price_position_flag"),
        C.demand_pressure("occupancy_percent", high_at, medium_at).alias("demand_pressure"),
        C.round_half_away(C.safe_div("occupancy_percent", "average_price"), 4).alias(
            "revenue_efficiency_score"
        ),
    )


def benchmark_daily_summary(slot_rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (as-of day, service date, course), channels blended: mean of slot
    prices and occupancy percent, both rounded to whole units."""
    keys = [*extra_keys, "as_of_date", "tee_date", "course_name"]
    return slot_rows.groupBy(*keys).agg(
        C.round_half_away(F.avg("avg_slot_price"), 0).alias("avg_price"),
        C.round_half_away(
            C.safe_div(F.sum("occupied_flag") * F.lit(100.0), F.count(F.lit(1))), 0
        ).alias("occ_percent"),
    )


def benchmark_market_summary(daily: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Market range per (as-of day, service date) over the courses' rounded
    prices; the mean is rounded to whole units."""
    keys = [*extra_keys, "as_of_date", "tee_date"]
    return daily.groupBy(*keys).agg(
        F.min("avg_price").alias("market_min"),
        C.round_half_away(F.avg("avg_price"), 0).alias("market_avg"),
        F.max("avg_price").alias("market_max"),
        F.count("avg_price").alias("courses"),
    )


def benchmark_report(slot_rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Each course's blended daily benchmark with its market range."""
    return benchmark_with_market(benchmark_daily_summary(slot_rows, extra_keys), extra_keys)


def benchmark_with_market(daily: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Add the market range to daily rows that hold all courses of their days."""
    market = Window.partitionBy(*extra_keys, "as_of_date", "tee_date")
    return daily.select(
        *extra_keys,
        "as_of_date",
        "tee_date",
        "course_name",
        "avg_price",
        "occ_percent",
        C.round_half_away(F.avg("avg_price").over(market), 0).alias("market_avg"),
        F.min("avg_price").over(market).alias("market_min"),
        F.max("avg_price").over(market).alias("market_max"),
    )
