"""How often and how wide the sightings move between tasks. The rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotwatch.models.pricing import price_recommendation, priced_slots
from slotwatch.operators import clean, quality
from slotwatch.sources.observations import OBSERVATION_SCHEMA

EXCHANGE = "Exchange hashpartitioning"


def sightings(spark):
    seen = dt.datetime(2026, 3, 8, 1)
    return spark.createDataFrame([("a", "brand", seen, dt.date(2026, 3, 10), "07:00", 50.0)] * 2, OBSERVATION_SCHEMA)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_checks_group_rows_after_they_are_dealt_out(spark):
    before_exchange = plan_of(quality.data_quality_report(sightings(spark), ("brand",))).rpartition(EXCHANGE)[2]
    assert "HashAggregate" not in before_exchange


def test_white_space_of_every_kind_is_trimmed_without_patterns(spark):
    kinds = [chr(i) for i in range(1, 0x3100) if i not in (0x1C, 0x1D, 0x1E, 0x1F) and chr(i).isspace()]
    texts = spark.createDataFrame([(f"{c}{c}a{c}b{c}", f"a{c}b") for c in kinds] + [("\u200ba\x1c", "\u200ba\x1c")], "text string, tidy string")
    assert texts.where(clean.trimmed("text") != F.col("tidy")).count() == 0
    assert "regexp_replace" not in plan_of(clean.judged_sightings(sightings(spark)))


def test_price_model_learns_from_stored_slots(spark):
    days = [dt.date(2026, 3, d) for d in range(1, 9)]
    rows = [
        (course, "brand", dt.datetime(2026, 2, 20, hour), day, f"{tee:02}:00", 40.0 + 3 * tee)
        for course in "ab" for day in days for tee in range(7, 12) for hour in range(1, 2 + tee % 2)
    ]
    slots = priced_slots(spark.createDataFrame(rows, OBSERVATION_SCHEMA), None)
    advice = price_recommendation(slots, (days[0], days[5]), days[6])
    assert advice.count() == 2 * 2 * 5
    assert advice.inputFiles() and all("priced-slots" in f for f in advice.inputFiles())
