"""The composite reports, each a function of the sightings DataFrame.

Every function takes raw sightings (already scanned with the fixed schema),
an :class:`~slotwatch.sources.dimensions.AliasMap` and settings, and returns
a lazy DataFrame. Nothing is collected; filters are written on raw columns
first so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwatch.config import DEFAULT_SETTINGS, MarketSettings
from slotwatch.operators import lifecycle as L
from slotwatch.operators import summary as S
from slotwatch.operators.canonical import canonicalize
from slotwatch.sources.dimensions import AliasMap


def labeled_slots(obs: DataFrame, aliases: AliasMap, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Occupancy-labelled slots of the market report's service dates."""
    scoped = L.service_from(obs, settings.service_start)
    return L.occupancy_labeled(canonicalize(scoped, aliases))


def daily_course_summary(obs: DataFrame, aliases: AliasMap, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return S.daily_course_summary(labeled_slots(obs, aliases, settings))


def market_summary(obs: DataFrame, aliases: AliasMap, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return S.market_summary(daily_course_summary(obs, aliases, settings))


def daily_market_report(obs: DataFrame, aliases: AliasMap, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per course, channel and service date: slots, occupancy, minutes on
    the market, price summary, market range, gap, position, demand band and
    revenue score."""
    daily = daily_course_summary(obs, aliases, settings)
    return S.market_report(daily, settings.high_demand_at, settings.medium_demand_at)


def benchmark_slots(
    obs: DataFrame,
    aliases: AliasMap,
    as_of_range: tuple[dt.date, dt.date] | None = None,
    service_range: tuple[dt.date, dt.date] | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Slots judged per snapshot day, optionally limited to as-of days,
    service dates and one channel (exact text)."""
    scoped = obs
    if as_of_range is not None:
        scoped = scoped.filter(L.scrape_day_between(*as_of_range))
    if service_range is not None:
        scoped = scoped.filter(F.col("tee_date").between(F.lit(service_range[0]), F.lit(service_range[1])))
    if channel is not None:
        scoped = scoped.filter(F.col("source_channel") == F.lit(channel))
    return L.benchmark_slot_occupancy(canonicalize(scoped, aliases))


def benchmark_report(
    obs: DataFrame,
    aliases: AliasMap,
    settings: MarketSettings = DEFAULT_SETTINGS,
    channel: str = "ALL",
) -> DataFrame:
    """Benchmark of every course against its market per snapshot day and
    service date; ``channel='ALL'`` blends every channel."""
    slots = benchmark_slots(
        obs,
        aliases,
        settings.as_of_range,
        settings.benchmark_service_range,
        None if channel == "ALL" else channel,
    )
    return S.benchmark_report(slots)


def benchmark_report_by_channel(obs: DataFrame, aliases: AliasMap) -> DataFrame:
    """The benchmark for every channel choice at once: 'ALL' and each
    distinct channel.

    Slot rows do not depend on the choice (a slot already belongs to one
    channel), so they are computed once and only the slot rows, not the
    sightings, are doubled, one copy for 'ALL' and one for their own channel.
    """
    return S.benchmark_report(for_each_choice(benchmark_slots(obs, aliases)), extra_keys=("channel_choice",))


def for_each_choice(slots: DataFrame) -> DataFrame:
    """Slot rows once for all channels together and once for their own."""
    return slots.withColumn("channel_choice", F.explode(F.array(F.lit("ALL"), F.col("source_channel"))))


def benchmark_daily_summary(obs: DataFrame, aliases: AliasMap) -> DataFrame:
    return S.benchmark_daily_summary(benchmark_slots(obs, aliases))


def benchmark_market_summary(obs: DataFrame, aliases: AliasMap) -> DataFrame:
    return S.benchmark_market_summary(benchmark_daily_summary(obs, aliases))
