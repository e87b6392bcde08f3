"""Approximate aggregates against exact brute-force answers."""

import math

import pytest
from pyspark.sql import functions as F

from slotwatch.plans import jobs
from slotwatch.sources.observations import read_sightings


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    approx = jobs.approx_distinct_slots(spark, base)
    exact = (
        jobs.slot_lifecycle(spark, base)  # canonical slots, null values as their own keys
        .filter(F.col("course_name").isNotNull() & F.col("tee_date").isNotNull())
        .groupBy("course_name", "tee_date")
        .agg(F.count(F.lit(1)).alias("slots"))
    )
    scrapes = (
        jobs.day_bounds(spark, base)
        .filter(F.col("course_name").isNotNull() & F.col("tee_date").isNotNull())
        .select("course_name", "tee_date")
        .distinct()
    )
    rows = approx.join(exact, ["course_name", "tee_date"], "full").collect()
    assert rows and len(rows) == approx.count() == scrapes.count()
    for r in rows:
        assert r.slots is not None and r.approx_slots is not None
        assert abs(r.approx_slots - r.slots) <= 0.05 * r.slots
        assert r.approx_scrapes >= 0


def test_approx_scrapes_against_exact(spark, sf001):
    from slotwatch.operators.canonical import canonicalize
    from slotwatch.sources.dimensions import read_alias_map

    canon = canonicalize(read_sightings(spark, sf001), read_alias_map(spark, sf001))
    exact = (
        canon.filter(F.col("course_name").isNotNull() & F.col("tee_date").isNotNull())
        .groupBy("course_name", "tee_date")
        .agg(F.count_distinct("scrape_timestamp").alias("scrapes"), F.count(F.lit(1)).alias("n"))
    )
    joined = jobs.approx_distinct_slots(spark, sf001).join(exact, ["course_name", "tee_date"])
    for r in joined.collect():
        assert r.sightings == r.n
        if r.scrapes == 0:
            assert r.approx_scrapes == 0
        else:
            assert abs(r.approx_scrapes - r.scrapes) <= 0.05 * r.scrapes


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_quantiles_rank_error(spark, request, dataset):
    base = request.getfixturevalue(dataset)
    from slotwatch.operators.canonical import canonicalize
    from slotwatch.sources.dimensions import read_alias_map

    canon = canonicalize(read_sightings(spark, base), read_alias_map(spark, base))
    prices = (
        canon.filter(F.col("course_name").isNotNull() & F.col("tee_date").isNotNull() & F.col("price").isNotNull())
        .groupBy("course_name", "tee_date")
        .agg(F.sort_array(F.collect_list("price")).alias("sorted"))
    )
    got = jobs.approx_price_quantiles(spark, base).join(prices, ["course_name", "tee_date"], "full").collect()
    assert got
    for r in got:
        values = r.sorted
        n = len(values)
        assert r.prices == n
        assert r.min_price == values[0] and r.max_price == values[-1]
        assert r.min_price <= r.p50 <= r.p90 <= r.max_price
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "estimate must be one of the group's prices"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_time_to_sellout_quantiles(spark, sf001):
    labeled = jobs.occupancy_labeled(spark, sf001).filter(
        (F.col("occupancy_status") == "OCCUPIED") & F.col("minutes_available").isNotNull()
    )
    from slotwatch.functions.columns import iso_weekday

    exact = labeled.groupBy("course_name", "source_channel", iso_weekday("tee_date").alias("weekday")).agg(
        F.sort_array(F.collect_list("minutes_available")).alias("sorted")
    )
    rows = jobs.time_to_sellout(spark, sf001).join(exact, ["course_name", "source_channel", "weekday"], "full").collect()
    assert rows
    for r in rows:
        values = r.sorted
        n = len(values)
        assert r.sold_slots == n
        assert abs(r.avg_minutes - sum(values) / n) < 1e-6
        for q, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
