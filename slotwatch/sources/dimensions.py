"""Configuration tables: course aliases, the monitored roster and the sales channels.

The alias table is joined to the sightings whatever its size; adaptive
execution broadcasts it when it is small. To pick one course, only that
course's spellings are read, so that they reach the scan as a filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.config import DEFAULT_SETTINGS
from slotwatch.sources.observations import table_path


@dataclass(frozen=True)
class AliasMap:
    """Raw course spelling -> canonical course name, matched exactly.

    Names not listed are their own canonical name; null stays null. The
    entries are either a ``table`` (raw_name, canonical_name) or ``pairs``
    that the caller spells out.
    """

    pairs: tuple[tuple[str, str], ...] = ()
    table: DataFrame | None = None

    def frame(self, spark: SparkSession) -> DataFrame:
        if self.table is not None:
            return self.table
        return spark.createDataFrame(list(self.pairs), "raw_name string, canonical_name string")

    def spellings_of(self, canonical: str) -> list[str]:
        """Every raw spelling whose canonical name is ``canonical``.

        The name itself belongs to the set unless the map sends it to
        another course.
        """
        pairs = self.pairs
        if self.table is not None:
            own = (F.col("canonical_name") == canonical) | (F.col("raw_name") == canonical)
            pairs = [tuple(r) for r in self.table.where(own).select("raw_name", "canonical_name").collect()]
        names = sorted(raw for raw, canon in pairs if canon == canonical)
        if canonical not in dict(pairs):
            names.append(canonical)
        return names


def read_alias_map(spark: SparkSession, base_dir: str) -> AliasMap:
    return alias_map_from(spark.read.parquet(table_path(base_dir, "course_aliases")))


def alias_map_from(aliases: DataFrame) -> AliasMap:
    """The first canonical name by alphabet counts for a spelling listed twice."""
    known = aliases.where("raw_name is not null and canonical_name is not null")
    first = F.array_min(F.collect_set("canonical_name"))
    return AliasMap(table=known.groupBy("raw_name").agg(first.alias("canonical_name")))


@dataclass(frozen=True)
class Roster:
    """Monitored courses in display order (1 first)."""

    courses: tuple[str, ...]

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(c, i + 1) for i, c in enumerate(self.courses)],
            "course_name string, roster_order int",
        )


def read_roster(spark: SparkSession, base_dir: str) -> Roster:
    """The roster as a list, for reports that have a column or a row for each course on it."""
    rows = roster_table(spark, base_dir).orderBy("roster_order", "course_name").collect()
    return Roster(courses=tuple(r["course_name"] for r in rows))


def roster_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "course_roster")).select("course_name", "roster_order")


@dataclass(frozen=True)
class Channels:
    """Sales channels in display order and the preferred one."""

    names: tuple[str, ...]
    preferred: str


def read_channels(spark: SparkSession, base_dir: str) -> Channels:
    """The channels as a list: availability reports have columns for each of them."""
    rows = (
        spark.read.parquet(table_path(base_dir, "sales_channels"))
        .select("channel", "channel_order", "is_preferred")
        .orderBy("channel_order", "channel")
        .collect()
    )
    preferred = [r["channel"] for r in rows if r["is_preferred"]]
    return Channels(
        names=tuple(r["channel"] for r in rows),
        preferred=preferred[0] if preferred else DEFAULT_SETTINGS.preferred_channel,
    )
