"""Settings shared by every job.

The alias map, the roster and the channel list live in small configuration
tables (see :mod:`slotwatch.sources.dimensions`); the values here are the
report parameters a user picks: where the service-date window starts, which
course is "self" on the dashboards, the demand thresholds and the benchmark
date ranges.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The four monitored sales channels in display order; `brand` is the course's
# own site and is preferred when one row per day has to be chosen.
DEFAULT_CHANNELS = ("brand", "golfnow", "teeoff", "supremegolf")


@dataclass(frozen=True)
class MarketSettings:
    """Parameters of the market reports.

    Every date is inclusive. ``None`` for a range bound means unbounded.
    """

    # daily market report: service dates from this day on
    service_start: dt.date = dt.date(2026, 2, 3)
    # the course the dashboards are built for ("self")
    monitored_course: str = "cobalt_mesa_golf_club"
    preferred_channel: str = "brand"
    channels: tuple[str, ...] = DEFAULT_CHANNELS
    # demand pressure bands on occupancy percent: HIGH at or above the first,
    # MEDIUM at or above the second, LOW below
    high_demand_at: float = 90.0
    medium_demand_at: float = 60.0
    # benchmark ranges: snapshot (as-of) days and service dates
    as_of_range: tuple[dt.date, dt.date] = (dt.date(2026, 2, 10), dt.date(2026, 2, 16))
    benchmark_service_range: tuple[dt.date, dt.date] = (
        dt.date(2026, 2, 10),
        dt.date(2026, 2, 24),
    )
    # price history window of the dashboard
    history_range: tuple[dt.date, dt.date] = (dt.date(2026, 2, 3), dt.date(2026, 3, 20))
    # calendar month shown on the dashboard
    calendar_year: int = 2026
    calendar_month: int = 3
    # service date whose tee times a click on the calendar shows
    tile_date: dt.date = dt.date(2026, 3, 14)
    # course exported by the audit extract
    audit_course: str = "marrowby_golf_club_east"
    # training / scoring split of the sell-out model
    model_train_range: tuple[dt.date, dt.date] = (dt.date(2026, 2, 3), dt.date(2026, 3, 15))
    model_score_from: dt.date = dt.date(2026, 3, 16)
    model_seed: int = 42
    extra: dict = field(default_factory=dict)


DEFAULT_SETTINGS = MarketSettings()
