"""How courses stand towards each other: standings, peers and stretches below the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.functions import columns as C

PEERS = 6


def benchmark_standings(bench: DataFrame) -> DataFrame:
    """Ranks of each course by price from both ends, and its change since the
    last earlier snapshot day on which it had a price for the same service date.

    Equal prices share the better rank and use up the next ones; courses without
    a price have no rank.
    """
    market = Window.partitionBy("channel_choice", "as_of_date", "tee_date")
    price = F.col("avg_price")
    rank = lambda order: F.when(price.isNotNull(), F.rank().over(market.orderBy(order)))
    past = Window.partitionBy("channel_choice", "tee_date", "course_name").orderBy("as_of_date")
    past = past.rowsBetween(Window.unboundedPreceding, -1)
    priced = F.when(price.isNotNull(), F.struct("as_of_date", "avg_price"))
    standing = bench.select(
        "channel_choice",
        "as_of_date",
        "tee_date",
        "course_name",
        "avg_price",
        rank(price.desc_nulls_last()).alias("rank_high"),
        rank(price.asc_nulls_last()).alias("rank_low"),
        F.count(price).over(market).alias("ranked_courses"),
        F.last(priced, ignorenulls=True).over(past).alias("_before"),
    )
    return standing.select(
        *standing.columns[:-1],
        F.col("_before.as_of_date").alias("previous_as_of_date"),
        (price - F.col("_before.avg_price")).alias("price_change"),
    )


def peer_courses(preferred_rows: DataFrame, peers: int = PEERS) -> DataFrame:
    """For every course the others closest to it in typical price, its mean daily price.

    Courses stand on a line by price in whole cents. The nearest ones are among
    the nearest distinct prices on either side, and of each price the first names
    are enough, so no course is compared with all others. Distinct prices are few
    however many courses there are.
    """
    price = C.round_half_away(F.avg("average_price"), 2)
    typical = preferred_rows.groupBy("course_name").agg(price.alias("typical_price")).where("typical_price is not null")
    cents = F.round(F.col("typical_price") * 100).cast("long")
    typical = typical.where("course_name is not null").withColumn("cents", cents)

    by_name = Window.partitionBy("cents").orderBy("course_name")
    first = typical.withColumn("_place", F.row_number().over(by_name)).where(F.col("_place") <= peers + 1)
    points = first.groupBy("cents").agg(F.collect_list(F.struct("cents", "course_name", "typical_price")).alias("here"))
    line = Window.orderBy("cents").rowsBetween(-peers, peers)
    points = points.select("cents", F.flatten(F.collect_list("here").over(line)).alias("near"))

    other = F.filter("near", lambda c: c["course_name"] != F.col("course_name"))
    distance = lambda c: F.struct(
        F.abs(c["cents"] - F.col("cents")).alias("away"), c["course_name"].alias("peer"), c["typical_price"].alias("price")
    )
    nearest = F.slice(F.array_sort(F.transform(other, distance)), 1, peers)
    found = typical.join(points, "cents").select("course_name", "typical_price", F.posexplode(nearest).alias("at", "p"))
    return found.select(
        "course_name",
        (F.col("at") + 1).alias("peer_rank"),
        F.col("p.peer").alias("peer_course"),
        "typical_price",
        F.col("p.price").alias("peer_typical_price"),
        (F.col("p.away") / 100).alias("price_distance"),
    )


def price_gap_stretches(preferred_rows: DataFrame) -> DataFrame:
    """Runs of successive service dates on which a course is priced below the
    market (``good``) or not (``high``), with the most severe position reached.

    ``preferred_rows`` has one row per course and date; a missing date ends a run.
    """
    own = Window.partitionBy("course_name", "gap_class").orderBy("tee_date")
    rows = preferred_rows.withColumn("gap_class", C.gap_class("price_gap_percent"))
    # successive dates less their numbers are one and the same date
    rows = rows.withColumn("_run", F.date_sub("tee_date", F.row_number().over(own)))
    return (
        rows.groupBy("course_name", "gap_class", "_run")
        .agg(
            F.min("tee_date").alias("first_date"),
            F.max("tee_date").alias("last_date"),
            F.count(F.lit(1)).alias("days"),
            C.round_half_away(F.avg("price_gap_percent"), 2).alias("avg_gap_percent"),
            F.max(C.position_severity("price_position_flag")).alias("worst_severity"),
        )
        .select("course_name", "first_date", "last_date", "gap_class", "days", "avg_gap_percent", "worst_severity")
    )
