"""Course-name canonicalisation and the filters built on it.

Channels spell a course in several ways; the alias table maps each known
spelling to one canonical name by exact match (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwatch.sources.dimensions import AliasMap
from slotwatch.sources.observations import OBSERVATION_COLUMNS


def canonicalize(obs: DataFrame, aliases: AliasMap, keep_raw: str | None = None) -> DataFrame:
    """Replace ``course_name`` by its canonical name.

    The alias table is left-joined on the raw name; adaptive execution then
    picks a broadcast by measured size or splits a skewed hot name.
    """
    if keep_raw:
        obs = obs.withColumn(keep_raw, F.col("course_name"))
    table = aliases.frame(obs.sparkSession).select(
        F.col("raw_name").alias("_alias_raw"), F.col("canonical_name").alias("_alias_canonical")
    )
    name = F.coalesce(F.col("_alias_canonical"), F.col("course_name")).alias("course_name")
    joined = obs.join(table, F.col("course_name") == F.col("_alias_raw"), "left")
    return joined.select(*[name if c == "course_name" else F.col(c) for c in obs.columns])


def course_is(aliases: AliasMap, canonical: str) -> Column:
    """Predicate on the *raw* course column equivalent to
    ``canonical(course_name) == canonical``.

    Written as ``course_name IN (spellings)`` it reaches the Parquet scan as a
    pushed ``In`` filter, which a test on the computed name cannot.
    """
    return F.col("course_name").isin(aliases.spellings_of(canonical))


def select_course(obs: DataFrame, aliases: AliasMap, canonical: str) -> DataFrame:
    """Sightings of one canonical course under any of its spellings."""
    return obs.filter(course_is(aliases, canonical)).withColumn("course_name", F.lit(canonical))


def course_sightings(obs: DataFrame, aliases: AliasMap, canonical: str) -> DataFrame:
    """Every sighting of one canonical course, raw spelling kept for audit."""
    picked = select_course(obs.withColumn("raw_course_name", F.col("course_name")), aliases, canonical)
    return picked.select("raw_course_name", *OBSERVATION_COLUMNS)


def canonical_course_names(obs: DataFrame, aliases: AliasMap) -> DataFrame:
    """One row per raw spelling (null included) with its canonical name,
    whether an alias entry matched and how many sightings use it."""
    counted = obs.groupBy(F.col("course_name").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("sightings")
    )
    table = aliases.frame(obs.sparkSession).select(
        F.col("raw_name").alias("_alias_raw"), F.col("canonical_name").alias("_alias_canonical")
    )
    joined = counted.join(table, counted["raw_name"] == table["_alias_raw"], "left")
    return joined.select(
        "raw_name",
        F.coalesce("_alias_canonical", "raw_name").alias("canonical_name"),
        F.col("_alias_raw").isNotNull().alias("is_alias"),
        "sightings",
    )


def alias_candidates(obs: DataFrame, aliases_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Raw spellings that no alias covers but that equal a known name after
    trimming surrounding white space and lower-casing.

    Known names are every alias spelling (target: its canonical name) and
    every roster course (target: itself). The distinct spellings are reduced
    first, so the join only sees one row per spelling.
    """
    known = aliases_df.select(
        F.col("raw_name").alias("known"), F.col("canonical_name").alias("target")
    ).unionByName(
        roster_df.select(F.col("course_name").alias("known"), F.col("course_name").alias("target"))
    )
    known = known.filter(F.col("known").isNotNull()).withColumn("fold", _fold(F.col("known")))
    spellings = (
        obs.filter(F.col("course_name").isNotNull())
        .groupBy(F.col("course_name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("sightings"))
    )
    unknown = spellings.join(
        known.select(F.col("known").alias("raw_name")).distinct(), "raw_name", "left_anti"
    ).withColumn("fold", _fold(F.col("raw_name")))
    matches = unknown.join(known.select("fold", "target"), "fold", "inner")
    return matches.groupBy("raw_name", "sightings").agg(
        F.min("target").alias("suggested_canonical"),
        (F.count_distinct("target") > 1).alias("ambiguous"),
    ).select("raw_name", "suggested_canonical", "ambiguous", "sightings")


def _fold(c: Column) -> Column:
    # trim every kind of surrounding white space, then lower-case
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
