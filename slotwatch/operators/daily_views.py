"""Views over the daily market report: one row per course and date for the
calendar, day detail and KPIs, plus monthly and weekday roll-ups.

The preferred-channel pick orders a (course, date)'s channel rows: the
preferred channel first, then the cheapest average price (nulls last), then
the channel name. Two modes exist:

* ``coalesce``: each column takes its first non-null value in that order, so a
  row may combine values of different channels (what the calendar shows);
* ``row``: the single first row, unchanged.

Both are windows over at most one row per channel, never a sort of the
whole report.
"""

from __future__ import annotations

import calendar as _calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwatch.functions import columns as C
from slotwatch.operators.summary import MARKET_REPORT_COLUMNS

PREFERRED_VALUE_COLUMNS = [c for c in MARKET_REPORT_COLUMNS if c not in ("course_name", "tee_date")]


def _preference(preferred: str, keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(
        F.when(F.col("source_channel") == F.lit(preferred), 0).otherwise(1),
        F.col("average_price").asc_nulls_last(),
        F.col("source_channel").asc_nulls_last(),
    )


def preferred_channel(report: DataFrame, preferred: str, mode: str = "coalesce") -> DataFrame:
    """One row per (course, service date) from its channel rows."""
    keys = ["course_name", "tee_date"]
    order = _preference(preferred, keys)
    ranked = report.withColumn("_pick", F.row_number().over(order))
    if mode == "row":
        picked = ranked.filter(F.col("_pick") == 1)
        return picked.select(*keys, *PREFERRED_VALUE_COLUMNS)
    if mode != "coalesce":
        raise ValueError(f"unknown preferred-channel mode {mode!r}")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = ranked.select(
        *keys,
        "_pick",
        *[F.first(c, ignorenulls=True).over(whole).alias(c) for c in PREFERRED_VALUE_COLUMNS],
    )
    return filled.filter(F.col("_pick") == 1).select(*keys, *PREFERRED_VALUE_COLUMNS)


def day_kpis(report: DataFrame, preferred: str) -> DataFrame:
    """Headline figures from each (course, date)'s preferred channel row."""
    row = preferred_channel(report, preferred, mode="row")
    return row.select(
        "course_name",
        "tee_date",
        "source_channel",
        F.col("average_price").alias("my_price"),
        "total_slots",
        "occupied_slots",
        (F.col("total_slots") - F.col("occupied_slots")).alias("available_slots"),
    )


def day_detail(preferred_rows: DataFrame) -> DataFrame:
    """Own price, gap, occupancy, the date's market range and an insight."""
    gap = F.col("price_gap_percent")
    return preferred_rows.select(
        "course_name",
        "tee_date",
        F.col("average_price").alias("my_price"),
        "price_gap_percent",
        "occupancy_percent",
        "market_min_price",
        "market_avg_price",
        "market_max_price",
        C.gap_class(gap).alias("gap_class"),
        C.pricing_insight(gap).alias("pricing_insight"),
        F.abs(gap).alias("gap_size"),
    )


def competitor_table(report: DataFrame, monitored: str) -> DataFrame:
    """Every other course's rows on every channel, cheapest first per date."""
    return (
        report.filter(~F.col("course_name").eqNullSafe(F.lit(monitored)))
        .select(
            "tee_date",
            "course_name",
            "source_channel",
            "average_price",
            "occupancy_percent",
            "price_position_flag",
        )
        .orderBy("tee_date", F.col("average_price").asc_nulls_last(), "course_name", "source_channel")
    )


def day_bands(report: DataFrame) -> DataFrame:
    """Display bands of each report row."""
    return report.select(
        "course_name",
        "source_channel",
        "tee_date",
        C.demand_intensity("occupancy_percent").alias("demand_intensity"),
        C.sell_speed("avg_minutes_available").alias("sell_speed"),
        C.gap_class("price_gap_percent").alias("gap_class"),
    )


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    last = _calendar.monthrange(year, month)[1]
    return dt.date(year, month, 1), dt.date(year, month, last)


def calendar_month(spark: SparkSession, preferred_rows: DataFrame, year: int, month: int) -> DataFrame:
    """One row per day of the month, data or not, with its Monday-first
    grid row, weekday and the preferred-channel figures of that day.

    ``preferred_rows`` holds one row per tee_date (a single course).
    """
    first, last = month_bounds(year, month)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    )
    # Monday-first offset of the 1st: 0 for Monday ... 6 for Sunday
    lead = first.weekday()
    rows = preferred_rows.filter(F.col("tee_date").between(F.lit(first), F.lit(last))).select(
        F.col("tee_date").alias("day"),
        F.lit(True).alias("_has"),
        "average_price",
        "price_gap_percent",
        "occupancy_percent",
        "avg_minutes_available",
        "market_avg_price",
        "price_position_flag",
    )
    joined = days.join(rows, "day", "left")
    has = F.col("_has").isNotNull()
    return joined.select(
        "day",
        ((F.dayofmonth("day") - 1 + F.lit(lead)) / 7).cast("int").alias("week_of_month"),
        F.date_format("day", "E").alias("weekday"),
        has.alias("has_data"),
        "average_price",
        "price_gap_percent",
        "occupancy_percent",
        "avg_minutes_available",
        "market_avg_price",
        "price_position_flag",
        F.when(has, C.sell_speed("avg_minutes_available")).alias("sell_speed"),
        F.when(has, C.gap_class("price_gap_percent")).alias("gap_class"),
    ).orderBy("day")


def month_summary(report: DataFrame) -> DataFrame:
    """Monthly roll-up per course and channel."""
    flag = F.col("price_position_flag")
    return report.groupBy(
        "course_name", "source_channel", F.trunc("tee_date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("occupancy_percent").alias("avg_occupancy_percent"),
        F.avg("average_price").alias("avg_price"),
        C.count_where(flag == F.lit(C.HIGHEST_IN_MARKET)).alias("highest_days"),
        C.count_where(flag == F.lit(C.LOWEST_IN_MARKET)).alias("lowest_days"),
        C.count_where(F.col("demand_pressure") == F.lit(C.HIGH_DEMAND)).alias("high_demand_days"),
    )


def weekday_demand_profile(report: DataFrame) -> DataFrame:
    """Per course and weekday of the service date (1 = Monday)."""
    return report.groupBy("course_name", C.iso_weekday("tee_date").alias("weekday")).agg(
        F.count_distinct("tee_date").alias("service_dates"),
        F.count(F.lit(1)).alias("report_rows"),
        F.avg("occupancy_percent").alias("avg_occupancy_percent"),
        F.avg("average_price").alias("avg_price"),
    )


def occupancy_by_tee_hour(labeled: DataFrame) -> DataFrame:
    """Occupancy per course and hour of the tee time over all channels and
    dates; malformed tee times are left out."""
    with_hour = labeled.withColumn("tee_hour", C.tee_hour("tee_time")).filter(
        F.col("tee_hour").isNotNull()
    )
    return (
        with_hour.groupBy("course_name", "tee_hour")
        .agg(
            F.count(F.lit(1)).alias("slots"),
            C.count_where(F.col("occupancy_status") == F.lit(C.OCCUPIED)).alias("occupied"),
        )
        .withColumn("occupancy_percent", C.percent("occupied", "slots", 2))
    )


def filter_options(report: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Selector lists: courses (by name), snapshot days (newest first) and
    benchmark service dates (oldest first), each with a 1-based position.

    The benchmark is read once for both of its lists; every list is
    deduplicated (partial aggregation) and numbered by one window
    partitioned by list, so no window runs over unpartitioned data.
    """
    courses = report.select(
        F.lit("course").alias("kind"),
        F.col("course_name").alias("value"),
        F.lit(0).alias("_day"),
    ).filter(F.col("value").isNotNull())
    days = benchmark.select(
        F.explode(
            F.array(
                F.struct(F.lit("as_of_date").alias("kind"), F.col("as_of_date").alias("d")),
                F.struct(F.lit("tee_date").alias("kind"), F.col("tee_date").alias("d")),
            )
        ).alias("e")
    ).filter(F.col("e.d").isNotNull())
    day_rows = days.select(
        F.col("e.kind").alias("kind"),
        F.date_format("e.d", "yyyy-MM-dd").alias("value"),
        # newest first for snapshot days, oldest first for service dates
        F.when(F.col("e.kind") == "as_of_date", -F.unix_date("e.d"))
        .otherwise(F.unix_date("e.d"))
        .alias("_day"),
    )
    values = courses.unionByName(day_rows).distinct()
    order = Window.partitionBy("kind").orderBy("_day", "value")
    return values.select("kind", "value", F.row_number().over(order).alias("position"))


def time_to_sellout(labeled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long sold slots stayed listed, per course, channel and weekday of
    the service date: count, mean and approximate median / 90th percentile
    of whole minutes from first to last sighting (GK summaries, merged
    map-side)."""
    sold = labeled.filter(
        (F.col("occupancy_status") == F.lit(C.OCCUPIED)) & F.col("minutes_available").isNotNull()
    )
    q = F.percentile_approx("minutes_available", [0.5, 0.9], accuracy)
    return (
        sold.groupBy("course_name", "source_channel", C.iso_weekday("tee_date").alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("sold_slots"),
            F.avg("minutes_available").alias("avg_minutes"),
            q.alias("_q"),
        )
        .select(
            "course_name",
            "source_channel",
            "weekday",
            "sold_slots",
            "avg_minutes",
            F.col("_q")[0].alias("p50_minutes"),
            F.col("_q")[1].alias("p90_minutes"),
        )
    )


def monthly_bulletin(preferred_rows: DataFrame) -> DataFrame:
    """Each course's month as text: one line per service date with its price, gap
    to the market, occupancy and price position; ``-`` stands for a missing value."""
    values = [
        F.concat(F.lit("$"), C.whole("average_price")),
        C.format_gap("price_gap_percent"),
        F.concat(C.whole("occupancy_percent"), F.lit("%")),
        F.col("price_position_flag"),
    ]
    text = F.concat_ws(", ", *[F.coalesce(v, F.lit("-")) for v in values])
    line = F.concat(C.long_date_label("tee_date"), F.lit(": "), text)
    months = preferred_rows.groupBy("course_name", C.month_label("tee_date").alias("month_label")).agg(
        F.array_sort(F.collect_list(F.struct("tee_date", line.alias("line")))).alias("lines")
    )
    return months.select("course_name", "month_label", C.course_label("course_name").alias("course_label"), F.col("lines.line").alias("lines"))
