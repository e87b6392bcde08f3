"""Physical-plan properties that matter at scale."""

import datetime as dt
import re

import pytest

from slotwatch.plans import jobs
from slotwatch.sources.dimensions import read_alias_map
from slotwatch.operators.canonical import course_is
from slotwatch.sources.observations import read_sightings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
SINGLE_SCAN = [
    "daily_market_report",
    "benchmark_report_all",
    "benchmark_report_by_channel",
    "channel_availability",
    "price_history",
    "preferred_channel_daily",
    "scrape_deltas",
    "slot_price_changes",
    "data_quality_report",
    "competitor_matrix",
    "history_with_tooltip",
]


def physical(df) -> str:
    """The formatted physical plan, scan details included."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", SINGLE_SCAN)
def test_one_scan_no_python(spark, sf001, name):
    plan = physical(getattr(jobs, name)(spark, sf001))
    assert len(re.findall(r"^Location: .*tee_sightings", plan, flags=re.M)) == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_filters_reach_the_scan(spark, sf001):
    plan = physical(jobs.daily_market_report(spark, sf001))
    assert "GreaterThanOrEqual(tee_date,2026-02-03)" in plan
    bench = physical(jobs.benchmark_report_all(spark, sf001))
    assert "GreaterThanOrEqual(scrape_timestamp" in bench and "LessThanOrEqual(tee_date,2026-02-24)" in bench


def test_course_filter_is_pushed(spark, sf001):
    aliases = read_alias_map(spark, sf001)
    df = read_sightings(spark, sf001).filter(course_is(aliases, "marrowby_golf_club_east"))
    assert "In(course_name" in physical(df)


def test_availability_of_one_course_and_date_filters_the_scan(spark, sf001):
    day, course = dt.date(2026, 3, 1), "marrowby_golf_club_east"
    own = jobs.channel_availability(spark, sf001, tee_date=day, course=course)
    plan = physical(own)
    assert "In(course_name" in plan and "EqualTo(tee_date,2026-03-01)" in plan
    everything = jobs.channel_availability(spark, sf001)
    same = everything.filter((everything.tee_date == day) & (everything.course_name == course))
    assert sorted(map(tuple, own.collect()), key=str) == sorted(map(tuple, same.collect()), key=str)


def test_no_unpartitioned_window(spark, sf001):
    for name in ["channel_availability", "filter_options", "benchmark_rank_counts_all_courses"]:
        plan = physical(getattr(jobs, name)(spark, sf001))
        assert "SinglePartition" not in plan, name


def test_scan_prunes_columns(spark, sf001):
    plan = physical(jobs.price_history(spark, sf001))
    assert "ReadSchema: struct<course_name:string,tee_date:date,price:double>" in plan


@pytest.mark.parametrize("name", ["channel_availability", "slot_lifecycle_status", "slot_lifecycle", "daily_market_report"])
def test_slot_jobs_use_hash_aggregation(spark, sf001, name):
    plan = physical(getattr(jobs, name)(spark, sf001))
    assert "SortAggregate" not in plan
