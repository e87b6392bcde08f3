"""Scalar building blocks as Spark Column expressions.

Everything here is a built-in expression, so it stays inside whole-stage
codegen; there is no Python UDF anywhere in the engine.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Slot occupancy labels.
OCCUPIED = "OCCUPIED"
STILL_AVAILABLE = "STILL_AVAILABLE"

# Lifecycle of a slot on one channel against the day's first and last scrape.
SOLD_OUT = "SOLD_OUT"
ADDED_LATER = "ADDED_LATER"
ADDED_AND_SOLD = "ADDED_AND_SOLD"
NEVER_LISTED = "NEVER_LISTED"

# Overall availability of a slot across the channels.
NOT_AVAILABLE_ANYWHERE = "NOT_AVAILABLE_ANYWHERE"
SOLD_OUT_EVERYWHERE = "SOLD_OUT_EVERYWHERE"
BRAND_AND_OTA = "BRAND_AND_OTA"
BRAND_ONLY = "BRAND_ONLY"
OTA_ONLY = "OTA_ONLY"

# Price position of a course's daily price within its market.
HIGHEST_IN_MARKET = "HIGHEST_IN_MARKET"
LOWEST_IN_MARKET = "LOWEST_IN_MARKET"
BELOW_AVERAGE = "BELOW_AVERAGE"
MARKET_AVERAGE = "MARKET_AVERAGE"
ABOVE_AVERAGE = "ABOVE_AVERAGE"

# Demand pressure bands.
HIGH_DEMAND = "HIGH_DEMAND"
MEDIUM_DEMAND = "MEDIUM_DEMAND"
LOW_DEMAND = "LOW_DEMAND"

# Decimal precision used to compare and round doubles without last-bit noise.
EXACT_DECIMAL = "decimal(38,9)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero.

    The value first passes through a 9-digit decimal, so a sum-order artefact
    such as 0.14999999999999997 rounds like the 0.15 it stands for.
    """
    return F.round(col_of(x).cast(EXACT_DECIMAL), digits).cast("double")


def exact(x: Column | str) -> Column:
    """A double as a 9-digit decimal, for equality tests that must not
    depend on summation order."""
    return col_of(x).cast(EXACT_DECIMAL)


def safe_div(a: Column | str, b: Column | str) -> Column:
    """a / b, null when b is zero or null."""
    return F.try_divide(col_of(a), col_of(b))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes elapsed from start to end, truncated (10:00:59 to 10:02:00 is 1)."""
    # between timestamps without zone, so no session time zone takes part
    elapsed = col_of(end) - col_of(start)
    days, hours, minutes = (F.extract(F.lit(unit), elapsed) for unit in ("DAY", "HOUR", "MINUTE"))
    return (days.cast("long") * 1440 + hours * 60 + minutes).cast("long")


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its clock hour, still without zone."""
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def percent(part: Column | str, whole: Column | str, digits: int) -> Column:
    """100 * part / whole, rounded; null on a zero or null whole."""
    return round_half_away(safe_div(col_of(part) * F.lit(100.0), col_of(whole)), digits)


def count_where(predicate: Column) -> Column:
    """Number of rows of a group where ``predicate`` is true."""
    return F.sum(F.when(predicate, 1).otherwise(0)).cast("long")


def occupancy_status(last_seen: Column | str, last_scrape: Column | str) -> Column:
    """OCCUPIED when the slot's last sighting precedes the group's last scrape."""
    return F.when(col_of(last_seen) < col_of(last_scrape), F.lit(OCCUPIED)).otherwise(
        F.lit(STILL_AVAILABLE)
    )


def lifecycle_status(
    first_seen: Column | str,
    last_seen: Column | str,
    first_scrape: Column | str,
    last_scrape: Column | str,
) -> Column:
    """Four-state lifecycle of a slot; null when a timestamp is null."""
    fs, ls, f0, l0 = map(col_of, (first_seen, last_seen, first_scrape, last_scrape))
    return (
        F.when((fs == f0) & (ls == l0), F.lit(STILL_AVAILABLE))
        .when((fs == f0) & (ls < l0), F.lit(SOLD_OUT))
        .when((fs > f0) & (ls == l0), F.lit(ADDED_LATER))
        .when((fs > f0) & (ls < l0), F.lit(ADDED_AND_SOLD))
    )


def is_live(status: Column | str) -> Column:
    """A channel still sells the slot at its last scrape."""
    return col_of(status).isin(STILL_AVAILABLE, ADDED_LATER)


def overall_availability(brand_status: Column, other_statuses: Iterable[Column]) -> Column:
    """Availability of a slot across the preferred channel and the others.

    First match wins: never listed anywhere; sold out everywhere; brand and
    another channel live; brand only; other channels only.
    """
    others = list(other_statuses)
    everything = [brand_status, *others]
    all_never = _all([s == F.lit(NEVER_LISTED) for s in everything])
    none_live = _all([~is_live(s) for s in everything])
    other_live = _any([is_live(s) for s in others])
    return (
        F.when(all_never, F.lit(NOT_AVAILABLE_ANYWHERE))
        .when(none_live, F.lit(SOLD_OUT_EVERYWHERE))
        .when(is_live(brand_status) & other_live, F.lit(BRAND_AND_OTA))
        .when(is_live(brand_status), F.lit(BRAND_ONLY))
        .when(other_live, F.lit(OTA_ONLY))
        .otherwise(F.lit(NOT_AVAILABLE_ANYWHERE))
    )


def _all(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def _any(cols: list[Column]) -> Column:
    if not cols:
        return F.lit(False)
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def price_position(
    price: Column | str, market_min: Column | str, market_avg: Column | str, market_max: Column | str
) -> Column:
    """Position of a price in its market; the first true clause wins.

    A lone participant is both min and max and reads HIGHEST. A null price
    falls through every comparison to ABOVE_AVERAGE. Equality with the
    average is judged on 9-digit decimals.
    """
    p = col_of(price)
    return (
        F.when(p >= col_of(market_max), F.lit(HIGHEST_IN_MARKET))
        .when(p <= col_of(market_min), F.lit(LOWEST_IN_MARKET))
        .when(exact(p) < exact(market_avg), F.lit(BELOW_AVERAGE))
        .when(exact(p) == exact(market_avg), F.lit(MARKET_AVERAGE))
        .otherwise(F.lit(ABOVE_AVERAGE))
    )


def position_severity(flag: Column | str) -> Column:
    """1 for the lowest price position to 5 for the highest, 0 for any other text or null."""
    out = F.lit(0)
    order = (LOWEST_IN_MARKET, BELOW_AVERAGE, MARKET_AVERAGE, ABOVE_AVERAGE, HIGHEST_IN_MARKET)
    for severity, name in enumerate(order, start=1):
        out = F.when(col_of(flag) == name, severity).otherwise(out)
    return out


def demand_pressure(occupancy_pct: Column | str, high_at: float = 90.0, medium_at: float = 60.0) -> Column:
    o = col_of(occupancy_pct)
    return (
        F.when(o >= high_at, F.lit(HIGH_DEMAND))
        .when(o >= medium_at, F.lit(MEDIUM_DEMAND))
        .otherwise(F.lit(LOW_DEMAND))
    )


def demand_intensity(occupancy_pct: Column | str) -> Column:
    """Display intensity from occupancy: 90/70/50/30 -> 1.0/.85/.7/.55, else .4."""
    o = col_of(occupancy_pct)
    return (
        F.when(o >= 90, F.lit(1.0))
        .when(o >= 70, F.lit(0.85))
        .when(o >= 50, F.lit(0.7))
        .when(o >= 30, F.lit(0.55))
        .otherwise(F.lit(0.4))
    )


def sell_speed(avg_minutes: Column | str) -> Column:
    """How fast slots sell: null or negative cold, >=240 slow, >=60 fast, else hot."""
    m = col_of(avg_minutes)
    return (
        F.when(m.isNull() | (m < 0), F.lit("cold"))
        .when(m >= 240, F.lit("slow"))
        .when(m >= 60, F.lit("fast"))
        .otherwise(F.lit("hot"))
    )


def gap_class(gap_pct: Column | str) -> Column:
    """'good' below the market average, otherwise 'high' (null gap included)."""
    return F.when(col_of(gap_pct) < 0, F.lit("good")).otherwise(F.lit("high"))


def pricing_insight(gap_pct: Column | str) -> Column:
    g = col_of(gap_pct)
    return (
        F.when(g < 0, F.lit("UNDERPRICED"))
        .when(g < 5, F.lit("COMPETITIVE"))
        .otherwise(F.lit("REDUCE_PRICE"))
    )


def cell_class(self_price: Column | str, market_price: Column | str) -> Column:
    s, m = col_of(self_price), col_of(market_price)
    both = s.isNotNull() & m.isNotNull()
    return (
        F.when(both & (s <= m), F.lit("good"))
        .when(both & (s > m), F.lit("bad"))
        .otherwise(F.lit("neutral"))
    )


def format_price(x: Column | str) -> Column:
    """'$49.50' style text, '-' for null.

    The null test comes first: the formatter would print a null as text.
    """
    c = col_of(x)
    return F.when(c.isNull(), F.lit("-")).otherwise(F.format_string("$%.2f", round_half_away(c, 2)))


def course_label(name: Column | str) -> Column:
    """Display label: underscores as spaces, each run of letters with its first in
    upper case; ``marrowby_g.c.`` as ``Marrowby G.C.``."""
    runs = F.regexp_extract_all(F.regexp_replace(col_of(name), "_", " "), F.lit(r"\p{L}+|\P{L}+"), F.lit(0))
    return F.array_join(F.transform(runs, lambda r: F.concat(F.upper(F.left(r, F.lit(1))), F.lower(F.substr(r, F.lit(2))))), "")


def whole(x: Column | str) -> Column:
    """A number rounded to a whole one, as text; null for null."""
    return F.round(exact(x), 0).cast("decimal(38,0)").cast("string")


def format_gap(x: Column | str) -> Column:
    """``-3.2%`` or ``+0.0%``; null for null."""
    rounded = F.round(exact(x), 1).cast("decimal(38,1)")
    return F.concat(F.when(rounded >= 0, "+").otherwise(""), rounded.cast("string"), F.lit("%"))


def month_label(d: Column | str) -> Column:
    """'March 2026'."""
    return F.date_format(col_of(d), "MMMM yyyy")


def long_date_label(d: Column | str) -> Column:
    """'March 04, 2026'."""
    return F.date_format(col_of(d), "MMMM dd, yyyy")


def weekday_label(d: Column | str) -> Column:
    """'Tuesday Mar 03'."""
    return F.date_format(col_of(d), "EEEE MMM dd")


def short_date_label(d: Column | str) -> Column:
    """'03/14'."""
    return F.date_format(col_of(d), "MM/dd")


def iso_weekday(d: Column | str) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(col_of(d)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


# A tee time of one or two hour digits, a colon and two minute digits.
LOOSE_TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})$"
# Zero-padded HH:mm with a valid hour and minute.
PADDED_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def tee_hour(tee_time: Column | str) -> Column:
    """Hour of a 'H:mm' or 'HH:mm' tee time, null when malformed or out of range."""
    t = col_of(tee_time)
    hour = F.regexp_extract(t, LOOSE_TIME_PATTERN, 1)
    minute = F.regexp_extract(t, LOOSE_TIME_PATTERN, 2)
    ok = t.rlike(LOOSE_TIME_PATTERN)
    h = F.when(ok, hour.cast("int"))
    m = F.when(ok, minute.cast("int"))
    return F.when((h >= 0) & (h <= 23) & (m >= 0) & (m <= 59), h)
