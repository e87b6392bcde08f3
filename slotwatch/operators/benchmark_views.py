"""Views over the benchmark report: grid cells, rank counts, trend series and
the course-by-date matrix of the benchmarking page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import columns as C


def benchmark_cells(bench: DataFrame, monitored: str) -> DataFrame:
    """The monitored course's price against the market average per
    (as-of day, service date), classed good, bad or neutral."""
    return bench.filter(F.col("course_name") == F.lit(monitored)).select(
        "as_of_date",
        "tee_date",
        F.col("avg_price").alias("self_price"),
        F.col("market_avg").alias("market_price"),
        C.cell_class("avg_price", "market_avg").alias("cell_class"),
    )


def rank_counts_all_courses(bench: DataFrame) -> DataFrame:
    """Per (as-of day, course): service dates on which the course is the
    most expensive and the cheapest (ties all count), and dates it has a
    price. Rank 1 from high equals the date's maximum, so a max/min window
    over the courses of a date is enough; no sort is needed."""
    day = Window.partitionBy("as_of_date", "tee_date")
    price = F.col("avg_price")
    ranked = bench.select(
        "as_of_date",
        "course_name",
        price,
        (price == F.max(price).over(day)).alias("_high"),
        (price == F.min(price).over(day)).alias("_low"),
    )
    return ranked.groupBy("as_of_date", "course_name").agg(
        C.count_where(F.col("_high")).alias("high_count"),
        C.count_where(F.col("_low")).alias("low_count"),
        F.count(price).alias("priced_dates"),
    )


def rank_counts(bench: DataFrame, monitored: str) -> DataFrame:
    """The monitored course's rank-1 counts per as-of day."""
    return (
        rank_counts_all_courses(bench)
        .filter(F.col("course_name") == F.lit(monitored))
        .select("as_of_date", "high_count", "low_count")
    )


def price_trend(bench: DataFrame, monitored: str) -> DataFrame:
    """The monitored course's price with the market min, mean and max."""
    return bench.filter(F.col("course_name") == F.lit(monitored)).select(
        "as_of_date", "tee_date", "avg_price", "market_min", "market_avg", "market_max"
    )


def matrix_courses(roster: tuple[str, ...], monitored: str) -> list[str]:
    """Row order of the matrix: the monitored course, then the roster."""
    return [monitored, *[c for c in roster if c != monitored]]


def competitor_matrix(daily: DataFrame, roster: tuple[str, ...], monitored: str) -> DataFrame:
    """Course x service-date prices per as-of day over the roster.

    A date belongs to an as-of day's matrix when some course has a price on
    it. Each (as-of day, date) becomes one row holding every roster course's
    price (one aggregate, fixed roster columns), which is then unfolded to
    one row per roster course, so missing courses stay as null rows and
    non-roster courses drop out, without joining the report to itself.
    """
    courses = matrix_courses(roster, monitored)
    price = F.col("avg_price")
    aggs = [
        F.max(F.when(F.col("course_name") == F.lit(c), price)).alias(f"_p{i}")
        for i, c in enumerate(courses)
    ]
    wide = daily.groupBy("as_of_date", "tee_date").agg(
        F.max(price.isNotNull()).alias("_has_price"), *aggs
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("course_name"),
                F.lit(i + 1).alias("row_order"),
                F.col(f"_p{i}").alias("avg_price"),
            )
            for i, c in enumerate(courses)
        ]
    )
    return (
        wide.filter(F.col("_has_price"))
        .select("as_of_date", "tee_date", F.inline(cells))
        .select(
            "as_of_date",
            "course_name",
            "tee_date",
            "avg_price",
            "row_order",
            C.short_date_label("tee_date").alias("date_label"),
        )
    )
