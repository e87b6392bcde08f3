"""Validation of the raw sightings: null, malformed and repeated values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwatch.functions import columns as C
from slotwatch.operators.lifecycle import dealt_out, series_together
from slotwatch.sources.observations import OBSERVATION_COLUMNS


def quality_checks(channels: tuple[str, ...]) -> list[tuple[str, "F.Column"]]:
    """(check name, predicate on one raw row) for every row-level check."""
    course = F.col("course_name")
    channel = F.col("source_channel")
    tee_time = F.col("tee_time")
    price = F.col("price")
    checks = [(f"null_{c}", F.col(c).isNull()) for c in OBSERVATION_COLUMNS]
    checks += [
        ("zero_price", price == 0),
        ("negative_price", price < 0),
        ("channel_outside_list", channel.isNotNull() & ~channel.isin(list(channels))),
        ("tee_time_malformed", tee_time.isNotNull() & ~tee_time.rlike(C.PADDED_TIME_PATTERN)),
        (
            "course_name_untidy",
            course.isNotNull() & (course.rlike(r"(?U)^\s|\s$") | (course != F.lower(course))),
        ),
        (
            "scrape_after_service",
            F.to_date("scrape_timestamp") > F.col("tee_date"),
        ),
    ]
    return checks


def data_quality_report(obs: DataFrame, channels: tuple[str, ...]) -> DataFrame:
    """One row per check: failing rows and the table's total rows.

    Repeated rows need identical rows brought together, so the sightings are
    grouped by all six columns once; every other check is a function of the
    row and is summed over those groups weighted by their copy count. One
    scan, one shuffle. Rows are dealt out before they are grouped: few are
    copies, so grouping a large file's rows first would only fill memory.
    """
    grouped = dealt_out(obs, OBSERVATION_COLUMNS).groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    checks = quality_checks(channels)
    totals = grouped.agg(
        F.sum(copies).alias("_total"),
        F.sum(copies - 1).alias("_repeated"),
        *[F.sum(F.when(pred, copies).otherwise(0)).alias(f"_c{i}") for i, (_, pred) in enumerate(checks)],
    )
    names = [name for name, _ in checks] + ["repeated_rows"]
    values = [f"_c{i}" for i in range(len(checks))] + ["_repeated"]
    order = [
        "null_course_name",
        "null_source_channel",
        "null_scrape_timestamp",
        "null_tee_date",
        "null_tee_time",
        "null_price",
        "zero_price",
        "negative_price",
        "channel_outside_list",
        "tee_time_malformed",
        "course_name_untidy",
        "repeated_rows",
        "scrape_after_service",
    ]
    by_name = dict(zip(names, values))
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("check"),
                F.coalesce(F.col(by_name[n]), F.lit(0)).cast("long").alias("failing"),
                F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias("total"),
            )
            for n in order
        ]
    )
    return totals.select(F.inline(rows))


def duplicate_sightings(obs: DataFrame) -> DataFrame:
    """Slots reported more than once within one scrape (raw names, null
    equal to null), as exact copies or with conflicting prices."""
    key = ["course_name", "source_channel", "tee_date", "tee_time", "scrape_timestamp"]
    groups = (
        series_together(obs.filter(F.col("scrape_timestamp").isNotNull()))
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("price").alias("distinct_prices"),
            F.count("price").alias("_priced"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter(F.col("copies") > 1)
    )
    same = (F.col("_priced") == 0) | (
        (F.col("_priced") == F.col("copies")) & (F.col("distinct_prices") == 1)
    )
    return groups.select(
        *key,
        "copies",
        "distinct_prices",
        "min_price",
        "max_price",
        F.when(same, F.lit("EXACT")).otherwise(F.lit("CONFLICT")).alias("kind"),
    )
