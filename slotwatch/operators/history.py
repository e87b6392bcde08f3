"""Price history: mean listed price per course and service date.

Unlike the daily report, every raw sighting counts, so often-scraped slots
and repeated rows weigh more; a null course is kept as its own group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import columns as C
from slotwatch.operators.canonical import canonicalize
from slotwatch.sources.dimensions import AliasMap

SELF_LABEL = "self"


def price_history(obs: DataFrame, aliases: AliasMap, start: dt.date, end: dt.date) -> DataFrame:
    """Mean of non-null prices per (course, service date) in [start, end]."""
    scoped = obs.filter(F.col("tee_date").between(F.lit(start), F.lit(end)))
    return (
        canonicalize(scoped, aliases)
        .groupBy("course_name", "tee_date")
        .agg(F.avg("price").alias("avg_price"))
    )


def history_long(history: DataFrame, courses: tuple[str, ...], monitored: str) -> DataFrame:
    """History rows of the selected courses, the monitored one labelled
    'self', with a weekday date label. An empty selection gives no rows."""
    kept = history.filter(F.col("course_name").isin(list(courses))) if courses else history.limit(0)
    return kept.select(
        "course_name",
        "tee_date",
        "avg_price",
        F.when(F.col("course_name") == F.lit(monitored), F.lit(SELF_LABEL))
        .otherwise(F.col("course_name"))
        .alias("course_label"),
        C.weekday_label("tee_date").alias("date_label"),
    )


def label_columns(courses: tuple[str, ...], monitored: str) -> list[str]:
    """Wide-table course columns: 'self' first, then the others by name."""
    others = sorted(c for c in courses if c != monitored)
    return ([SELF_LABEL] if monitored in courses else []) + others


def history_wide(long: DataFrame, courses: tuple[str, ...], monitored: str) -> DataFrame:
    """One row per service date, newest first, one price column per course.

    The column set is the selected course list, fixed before the plan runs;
    each (date, label) pair occurs at most once in the input.
    """
    labels = label_columns(courses, monitored)
    aggs = [
        F.max(F.when(F.col("course_label") == F.lit(lbl), F.col("avg_price"))).alias(lbl)
        for lbl in labels
    ]
    return (
        long.groupBy("tee_date", "date_label")
        .agg(*aggs)
        .orderBy(F.col("tee_date").desc())
    )


def history_with_tooltip(long: DataFrame, courses: tuple[str, ...], monitored: str) -> DataFrame:
    """Each long row carrying every selected course's price that date.

    A window over the date replaces joining the wide table back: the long
    rows are read once and each date partition holds one row per course.
    """
    labels = label_columns(courses, monitored)
    same_date = Window.partitionBy("tee_date")
    return long.select(
        "course_name",
        "tee_date",
        "avg_price",
        "course_label",
        "date_label",
        *[
            F.max(F.when(F.col("course_label") == F.lit(lbl), F.col("avg_price")))
            .over(same_date)
            .alias(lbl)
            for lbl in labels
        ],
    )
