"""The clean observation table: tidy texts, one row per sighting, unusable rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwatch.operators.canonical import canonicalize
from slotwatch.operators.lifecycle import SLOT_KEY, series_together
from slotwatch.sources.dimensions import AliasMap
from slotwatch.sources.observations import OBSERVATION_COLUMNS

SIGHTING_KEY = [*SLOT_KEY, "scrape_timestamp"]
#: Every character that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$"


def trimmed(text: Column | str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def padded_time(tee_time: Column) -> Column:
    """``7:05`` as ``07:05``; null if it is no time of day."""
    return F.when(tee_time.rlike(TIME_PATTERN), F.lpad(tee_time, 5, "0"))


def judged_sightings(obs: DataFrame) -> DataFrame:
    """The sightings with tidy texts as ``tidy`` and, for unusable ones, a ``reason``."""
    tidy = F.struct(
        F.lower(trimmed("course_name")).alias("course_name"),
        F.lower(trimmed("source_channel")).alias("source_channel"),
        "tee_date",
        padded_time(trimmed("tee_time")).alias("tee_time"),
        "scrape_timestamp",
        "price",
    )
    missing = [F.when(F.col(f"tidy.{c}").isNull(), f"{c} is missing") for c in ("tee_date", "scrape_timestamp")]
    missing += [
        F.when(F.coalesce(trimmed(c), F.lit("")) == "", f"{c} is missing")
        for c in ("course_name", "source_channel", "tee_time")
    ]
    malformed = F.when(F.col("tidy.tee_time").isNull(), "tee_time is no time of day")
    return obs.withColumn("tidy", tidy).withColumn("reason", F.coalesce(*missing, malformed))


def clean_rows(judged: DataFrame, aliases: AliasMap) -> DataFrame:
    """One row per (course, channel, service date, tee time, scrape): its highest
    price and how many sightings were merged."""
    named = series_together(canonicalize(judged.where("reason is null").select("tidy.*"), aliases))
    return named.groupBy(*SIGHTING_KEY).agg(F.max("price").alias("price"), F.count(F.lit(1)).alias("sightings"))


def store_clean_sightings(obs: DataFrame, aliases: AliasMap, target: str, rejected: str) -> DataFrame:
    """Write the clean table to ``target`` and unusable rows, unchanged, to
    ``rejected`` with a reason each; returns the clean table.

    Both are new folders. Every sighting is either merged into a clean row or
    stands among the rejected ones.
    """
    judged = judged_sightings(obs)
    judged.where("reason is not null").select(*OBSERVATION_COLUMNS, "reason").write.parquet(rejected)
    rows = clean_rows(judged, aliases)
    rows.write.parquet(target)
    return obs.sparkSession.read.schema(rows.schema).parquet(target)
