"""Jobs over a folder of Parquet tables.

Each job takes a session and the folder holding ``tee_sightings``,
``course_aliases``, ``course_roster`` and ``sales_channels`` and returns the
result as a lazy DataFrame. Parameters come from
:class:`~slotwatch.config.MarketSettings`.
"""

from __future__ import annotations

import datetime as dt
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.config import DEFAULT_SETTINGS, MarketSettings
from slotwatch.operators import approx as AP
from slotwatch.operators import availability as AV
from slotwatch.operators import benchmark_views as BV
from slotwatch.operators import canonical as CN
from slotwatch.operators import daily_views as DV
from slotwatch.operators import history as H
from slotwatch.operators import intervals as IV
from slotwatch.operators import lifecycle as L
from slotwatch.operators import peers as PE
from slotwatch.operators import quality as Q
from slotwatch.operators import scrapes as SC
from slotwatch.operators import summary as S
from slotwatch.operators.canonical import canonicalize
from slotwatch.operators.clean import store_clean_sightings
from slotwatch.plans import reports as R
from slotwatch.plans.publish import contents, publish
from slotwatch.sources.dimensions import read_alias_map, read_channels, read_roster
from slotwatch.session import checkpoint_root, scratch_path
from slotwatch.sources.ingest import ingest_observations as _ingest
from slotwatch.sources.observations import read_sightings, table_path
from slotwatch.sources.snapshots import SnapshotStore


def _inputs(spark: SparkSession, base_dir: str, settings: MarketSettings):
    return read_sightings(spark, base_dir), read_alias_map(spark, base_dir)


def daily_market_report(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return R.daily_market_report(obs, aliases, settings)


def daily_course_summary(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return R.daily_course_summary(obs, aliases, settings)


def market_summary(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return R.market_summary(obs, aliases, settings)


def occupancy_labeled(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return R.labeled_slots(obs, aliases, settings).drop("min_slot_price", "max_slot_price")


def slot_lifecycle(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return L.slot_lifecycle(canonicalize(obs, aliases))


def day_bounds(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return L.day_bounds(canonicalize(obs, aliases))


def slot_lifecycle_status(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return L.slot_lifecycle_status(canonicalize(obs, aliases))


def benchmark_slot_occupancy(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return R.benchmark_slots(obs, aliases)


def benchmark_daily_summary(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return R.benchmark_daily_summary(obs, aliases)


def benchmark_market_summary(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return R.benchmark_market_summary(obs, aliases)


def benchmark_report_all(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return R.benchmark_report(obs, aliases, settings, "ALL")


def benchmark_report_brand(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return R.benchmark_report(obs, aliases, settings, settings.preferred_channel)


def benchmark_report_by_channel(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return R.benchmark_report_by_channel(obs, aliases)


# --- cross-channel availability -------------------------------------------


def _availability(
    spark: SparkSession,
    base_dir: str,
    settings: MarketSettings,
    tee_date: dt.date | None = None,
    course: str | None = None,
):
    obs, aliases = _inputs(spark, base_dir, settings)
    channels = read_channels(spark, base_dir)
    if tee_date is not None:
        obs = obs.filter(F.col("tee_date") == F.lit(tee_date))
    named = canonicalize(obs, aliases) if course is None else CN.select_course(obs, aliases, course)
    return AV.channel_availability(named, channels.names, channels.preferred), channels


def channel_availability(
    spark: SparkSession,
    base_dir: str,
    settings: MarketSettings = DEFAULT_SETTINGS,
    tee_date: dt.date | None = None,
    course: str | None = None,
) -> DataFrame:
    """Where each tee time can be booked; for one service date or one course if given.

    Both choices are filters on the stored columns, so only their rows are read.
    """
    return _availability(spark, base_dir, settings, tee_date, course)[0]


def tile_availability(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The monitored course's tee times on one service date, on every channel."""
    return channel_availability(spark, base_dir, settings, settings.tile_date, settings.monitored_course)


def channel_availability_summary(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    avail, channels = _availability(spark, base_dir, settings)
    return AV.availability_summary(avail, channels.preferred)


def channel_price_spread(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    avail, channels = _availability(spark, base_dir, settings)
    return AV.channel_price_spread(avail, channels.names, channels.preferred)


def slot_table_available(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    avail, channels = _availability(spark, base_dir, settings)
    return AV.slot_table(avail, channels.names, "available")


def slot_table_occupied(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    avail, channels = _availability(spark, base_dir, settings)
    return AV.slot_table(avail, channels.names, "occupied")


def rate_parity_daily(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    avail, channels = _availability(spark, base_dir, settings)
    return AV.rate_parity_daily(AV.channel_price_spread(avail, channels.names, channels.preferred))


def channel_first_listing(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    channels = read_channels(spark, base_dir)
    return AV.channel_first_listing(canonicalize(obs, aliases), channels.names)


# --- price history ----------------------------------------------------------


def price_history(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return H.price_history(obs, aliases, *settings.history_range)


def _history_long(spark: SparkSession, base_dir: str, settings: MarketSettings):
    roster = read_roster(spark, base_dir)
    long = H.history_long(price_history(spark, base_dir, settings), roster.courses, settings.monitored_course)
    return long, roster


def history_long(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _history_long(spark, base_dir, settings)[0]


def history_wide(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    long, roster = _history_long(spark, base_dir, settings)
    return H.history_wide(long, roster.courses, settings.monitored_course)


def history_with_tooltip(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    long, roster = _history_long(spark, base_dir, settings)
    return H.history_with_tooltip(long, roster.courses, settings.monitored_course)


# --- views of the daily market report ---------------------------------------


def _preferred(spark: SparkSession, base_dir: str, settings: MarketSettings, mode: str) -> DataFrame:
    return DV.preferred_channel(daily_market_report(spark, base_dir, settings), settings.preferred_channel, mode)


def preferred_channel_all_courses(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _preferred(spark, base_dir, settings, "coalesce")


def preferred_channel_row_mode(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _preferred(spark, base_dir, settings, "row")


def preferred_channel_daily(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The monitored course's preferred-channel row per service date.

    The market of a date needs every course, so only the course filter is
    applied after the report; the pick itself runs on that course's rows.
    """
    report = daily_market_report(spark, base_dir, settings)
    own = report.filter(F.col("course_name") == F.lit(settings.monitored_course))
    return DV.preferred_channel(own, settings.preferred_channel, "coalesce").drop("course_name")


def day_kpis(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return DV.day_kpis(daily_market_report(spark, base_dir, settings), settings.preferred_channel)


def day_detail(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return DV.day_detail(preferred_channel_all_courses(spark, base_dir, settings))


def competitor_table(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return DV.competitor_table(daily_market_report(spark, base_dir, settings), settings.monitored_course)


def day_bands(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return DV.day_bands(daily_market_report(spark, base_dir, settings))


def month_summary(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return DV.month_summary(daily_market_report(spark, base_dir, settings))


def weekday_demand_profile(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return DV.weekday_demand_profile(daily_market_report(spark, base_dir, settings))


def occupancy_by_tee_hour(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return DV.occupancy_by_tee_hour(R.labeled_slots(obs, aliases, settings))


def time_to_sellout(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return DV.time_to_sellout(R.labeled_slots(obs, aliases, settings))


def calendar_month(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Month grid of the monitored course. Every value of a service date
    depends only on that date's rows, so the scan is limited to the month."""
    first, last = DV.month_bounds(settings.calendar_year, settings.calendar_month)
    obs, aliases = _inputs(spark, base_dir, settings)
    month_obs = obs.filter(F.col("tee_date").between(F.lit(first), F.lit(last)))
    report = R.daily_market_report(month_obs, aliases, settings)
    own = report.filter(F.col("course_name") == F.lit(settings.monitored_course))
    preferred = DV.preferred_channel(own, settings.preferred_channel, "coalesce")
    return DV.calendar_month(spark, preferred, settings.calendar_year, settings.calendar_month)


def monthly_bulletin(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return DV.monthly_bulletin(preferred_channel_all_courses(spark, base_dir, settings))


def filter_options(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return DV.filter_options(
        daily_market_report(spark, base_dir, settings), benchmark_report_all(spark, base_dir, settings)
    )


# --- views of the benchmark --------------------------------------------------


def benchmark_cells(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return BV.benchmark_cells(benchmark_report_all(spark, base_dir, settings), settings.monitored_course)


def benchmark_rank_counts(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return BV.rank_counts(benchmark_report_all(spark, base_dir, settings), settings.monitored_course)


def benchmark_rank_counts_all_courses(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return BV.rank_counts_all_courses(benchmark_report_all(spark, base_dir, settings))


def price_trend(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return BV.price_trend(benchmark_report_all(spark, base_dir, settings), settings.monitored_course)


def competitor_matrix(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    roster = read_roster(spark, base_dir)
    slots = R.benchmark_slots(obs, aliases, settings.as_of_range, settings.benchmark_service_range)
    return BV.competitor_matrix(S.benchmark_daily_summary(slots), roster.courses, settings.monitored_course)


def benchmark_standings(
    spark: SparkSession,
    base_dir: str,
    settings: MarketSettings = DEFAULT_SETTINGS,
    channel: str | None = None,
    as_of_range: tuple[dt.date, dt.date] | None = None,
    service_range: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Every course's rank from both ends; for one channel choice and within date ranges if given.

    Snapshot days before the range still count as the previous price.
    """
    bench = benchmark_report_by_channel(spark, base_dir, settings)
    if channel is not None:
        bench = bench.filter(F.col("channel_choice") == F.lit(channel))
    if service_range is not None:
        bench = bench.filter(F.col("tee_date").between(*map(F.lit, service_range)))
    standings = PE.benchmark_standings(bench)
    if as_of_range is not None:
        standings = standings.filter(F.col("as_of_date").between(*map(F.lit, as_of_range)))
    return standings


def peer_courses(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return PE.peer_courses(preferred_channel_all_courses(spark, base_dir, settings))


def price_gap_stretches(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return PE.price_gap_stretches(preferred_channel_all_courses(spark, base_dir, settings))


# --- histories ------------------------------------------------------------------


def listing_intervals(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return IV.listing_intervals(canonicalize(obs, aliases))


def booking_pace(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return IV.booking_pace(canonicalize(obs, aliases))


# --- names, quality and scrape views -----------------------------------------


def canonical_course_names(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return CN.canonical_course_names(obs, aliases)


def alias_candidates(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs = read_sightings(spark, base_dir)
    aliases = spark.read.parquet(table_path(base_dir, "course_aliases"))
    roster = spark.read.parquet(table_path(base_dir, "course_roster"))
    return CN.alias_candidates(obs, aliases, roster)


def course_sightings(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return CN.course_sightings(obs, aliases, settings.audit_course)


def data_quality_report(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    channels = read_channels(spark, base_dir)
    return Q.data_quality_report(read_sightings(spark, base_dir), channels.names)


def duplicate_sightings(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return Q.duplicate_sightings(read_sightings(spark, base_dir))


def scrape_coverage(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return SC.scrape_coverage(canonicalize(obs, aliases))


def scrape_deltas(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return SC.scrape_deltas(canonicalize(obs, aliases))


def slot_price_changes(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return SC.slot_price_changes(canonicalize(obs, aliases))


def lead_time_price_curve(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return SC.lead_time_price_curve(canonicalize(obs, aliases))


def approx_distinct_slots(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return AP.approx_distinct_slots(canonicalize(obs, aliases))


def approx_price_quantiles(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    obs, aliases = _inputs(spark, base_dir, settings)
    return AP.approx_price_quantiles(canonicalize(obs, aliases))


# --- stored tables -------------------------------------------------------------


def ingest_observations(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Store the sightings as the observation table, with its check report beside it.

    The table lies below the session's shared checkpoint root, in a folder of
    its own for each input, so that running again replaces it.
    """
    channels = read_channels(spark, base_dir)
    root = f"{checkpoint_root(spark)}/observation-table-{crc32(base_dir.encode()):08x}"
    return _ingest(
        spark, table_path(base_dir, "tee_sightings"), f"{root}/observations", f"{root}/checks", channels.names
    )


def clean_sightings(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Store the clean observation table in a new folder, with the rows left out of it beside it."""
    obs, aliases = _inputs(spark, base_dir, settings)
    root = scratch_path(spark, "clean-sightings")
    return store_clean_sightings(obs, aliases, f"{root}/sightings", f"{root}/rejected")


def publish_reports(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Store the reports behind the dashboard, each service date in display order; returns what is stored.

    They lie below the session's shared checkpoint root, in a folder of their own
    for each input, so that running again replaces them.
    """
    reports = {
        "daily_market_report": (daily_market_report, ("course_name",)),
        "benchmark_report_by_channel": (benchmark_report_by_channel, ("channel_choice", "as_of_date", "avg_price")),
        "channel_availability": (channel_availability, ("course_name", "tee_time")),
        "price_history": (price_history, ("course_name",)),
    }
    store = SnapshotStore(spark, f"{checkpoint_root(spark)}/published-{crc32(base_dir.encode()):08x}")
    rows = {name: (job(spark, base_dir, settings), order) for name, (job, order) in reports.items()}
    return contents(publish(store, rows))


# --- models ----------------------------------------------------------------------


def sellout_classifier(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sell-out probability of every slot of the scored service dates."""
    from slotwatch.models.sellout import slot_examples, sellout_scores

    obs, aliases = _inputs(spark, base_dir, settings)
    examples = slot_examples(canonicalize(obs, aliases), settings.service_start)
    scores, _ = sellout_scores(
        examples, settings.model_train_range, settings.model_score_from, settings.model_seed
    )
    return scores


def price_recommendation(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The price with the highest expected fee for every slot of the scored service dates."""
    from slotwatch.models.pricing import priced_slots, price_recommendation as advise

    obs, aliases = _inputs(spark, base_dir, settings)
    slots = priced_slots(canonicalize(obs, aliases), settings.service_start)
    return advise(slots, settings.model_train_range, settings.model_score_from)


def market_price_forecast(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily price forecast per course for the two weeks after the cutoff."""
    from slotwatch.models.forecast import price_forecast

    obs, aliases = _inputs(spark, base_dir, settings)
    return price_forecast(canonicalize(obs, aliases), settings.model_train_range[1])


def sellout_by_price_band(spark: SparkSession, base_dir: str, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Occupancy by relative first price band, per course."""
    from slotwatch.models.sellout import sellout_by_price_band as by_band, slot_examples

    obs, aliases = _inputs(spark, base_dir, settings)
    return by_band(slot_examples(canonicalize(obs, aliases), settings.service_start))
