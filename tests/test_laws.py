"""Laws that must hold between queries on the real tables."""

import pytest
from pyspark.sql import functions as F

from slotwatch.config import DEFAULT_SETTINGS as S
from slotwatch.plans import jobs


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_canonical_mapping_is_idempotent(spark, base):
    names = jobs.canonical_course_names(spark, base)
    mapping = {r.raw_name: r.canonical_name for r in names.collect()}
    for canonical in {c for c in mapping.values() if c is not None}:
        assert mapping.get(canonical, canonical) == canonical


def test_day_kpis_and_occupancy_laws(spark, base):
    kpis = jobs.day_kpis(spark, base)
    assert kpis.filter(F.col("available_slots") < 1).count() == 0
    assert kpis.filter(F.col("occupied_slots") + F.col("available_slots") != F.col("total_slots")).count() == 0
    labeled = jobs.occupancy_labeled(spark, base)
    per_day = labeled.groupBy("course_name", "source_channel", "tee_date").agg(
        F.sum(F.when(F.col("occupancy_status") == "STILL_AVAILABLE", 1).otherwise(0)).alias("still")
    )
    assert per_day.filter(F.col("still") < 1).count() == 0
    report = jobs.daily_market_report(spark, base)
    assert report.filter(F.col("occupied_slots") >= F.col("total_slots")).count() == 0
    assert report.filter(
        (F.col("market_min_price") > F.col("market_avg_price") + 0.005)
        | (F.col("market_avg_price") > F.col("market_max_price") + 0.005)
    ).count() == 0


def test_slot_tables_partition_availability(spark, base):
    avail = jobs.channel_availability(spark, base).count()
    assert jobs.slot_table_available(spark, base).count() + jobs.slot_table_occupied(spark, base).count() == avail
    summary = jobs.channel_availability_summary(spark, base)
    parts = ["brand_and_ota", "brand_only", "ota_only", "sold_out_everywhere", "not_available_anywhere"]
    assert summary.filter(sum(F.col(c) for c in parts) != F.col("slots")).count() == 0
    assert summary.agg(F.sum("slots")).first()[0] == avail


def test_all_choice_equals_blended_benchmark(spark, base):
    by_channel = jobs.benchmark_report_by_channel(spark, base)
    a0, a1 = S.as_of_range
    d0, d1 = S.benchmark_service_range
    in_range = by_channel.filter(
        (F.col("channel_choice") == "ALL")
        & F.col("as_of_date").between(F.lit(a0), F.lit(a1))
        & F.col("tee_date").between(F.lit(d0), F.lit(d1))
    ).drop("channel_choice")
    blended = jobs.benchmark_report_all(spark, base)
    assert in_range.exceptAll(blended).count() == 0 and blended.exceptAll(in_range).count() == 0


def test_preferred_views_agree(spark, base):
    all_courses = jobs.preferred_channel_all_courses(spark, base)
    own = all_courses.filter(F.col("course_name") == S.monitored_course).drop("course_name")
    daily = jobs.preferred_channel_daily(spark, base)
    assert own.exceptAll(daily).count() == 0 and daily.exceptAll(own).count() == 0
    rank_all = jobs.benchmark_rank_counts_all_courses(spark, base).filter(F.col("course_name") == S.monitored_course)
    rank_self = jobs.benchmark_rank_counts(spark, base)
    assert rank_all.select("as_of_date", "high_count", "low_count").exceptAll(rank_self).count() == 0


def test_course_extract_covers_every_spelling(spark, base):
    extract = jobs.course_sightings(spark, base)
    names = jobs.canonical_course_names(spark, base).filter(F.col("canonical_name") == S.audit_course)
    assert extract.count() == (names.agg(F.sum("sightings")).first()[0] or 0)
    assert extract.filter(F.col("course_name") != S.audit_course).count() == 0
