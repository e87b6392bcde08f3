"""Fixity audit of replicated WARC files with hash trees.

Each replica's records are hashed once. A file's tree has the records as
leaves; above them stand ranges of offsets, each hashed over what it holds in
order, up to one root for the whole file. Replicas with equal roots are equal. Where
roots differ, the audit goes down only into the ranges whose hashes differ and
ends at the damaged records.

Defined cases: a null record counts as empty; a file or record that one replica
lacks is reported as missing there; repeated rows are reported once; rows
without a file name or offset can't be placed and are ignored; empty replicas
are equal. Other columns play no part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.llm.storage import stored

#: The lowest ranges hold 2**20 bytes of a file, each higher one 256 ranges; the
#: root spans 2**44 bytes.
RANGE_BITS, STEP_BITS, LEVELS = 20, 8, 3


@dataclass(frozen=True)
class HashTree:
    """``levels[0]`` has the records (file, offset, length, hash), the others ranges (file, node, hash)."""

    levels: list[DataFrame]


def hash_records(records: DataFrame) -> DataFrame:
    """Length and SHA-256 of records (file, offset, record); the payloads go no further."""
    data = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    return records.where("file is not null and offset is not null").select(
        "file",
        F.col("offset").cast("long").alias("offset"),
        F.octet_length(data).cast("long").alias("length"),
        F.sha2(data, 256).alias("hash"),
    )


def build_tree(hashed: DataFrame) -> HashTree:
    leaves = stored(hashed.distinct(), "record-hashes")
    node = F.shiftright("offset", RANGE_BITS)
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "hash")))
    levels = [leaves]
    level = leaves.groupBy("file", node.alias("node")).agg(F.sha2(F.to_json(ordered), 256).alias("hash"))
    levels.append(stored(level, "range-hashes"))
    for _ in range(LEVELS):
        ordered = F.array_sort(F.collect_list(F.struct("node", "hash")))
        parent = F.shiftright("node", STEP_BITS).alias("parent")
        level = levels[-1].groupBy("file", parent).agg(F.sha2(F.to_json(ordered), 256).alias("hash"))
        levels.append(level.withColumnRenamed("parent", "node"))
    return HashTree(levels)


def differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Nodes whose hashes differ or that one side lacks."""
    both = left.withColumnRenamed("hash", "left_hash").join(
        right.withColumnRenamed("hash", "right_hash"), keys, "full"
    )
    return both.where(~F.col("left_hash").eqNullSafe(F.col("right_hash")))


def only_here(records: DataFrame, other: DataFrame) -> DataFrame:
    """Records that the other replica lacks, numbered within their offset.

    Several may share an offset, of which some can be intact.
    """
    lacking = records.join(other, ["file", "offset", "length", "hash"], "left_anti")
    place = Window.partitionBy("file", "offset").orderBy("length", "hash")
    return lacking.withColumn("number", F.row_number().over(place))


def audit(left: HashTree, right: HashTree) -> DataFrame:
    """The records that differ between two replicas.

    Rows (file, offset, status, left_length, right_length, left_hash,
    right_hash); status is ``changed``, ``missing left`` or ``missing right``.
    """
    bad = differing(left.levels[-1], right.levels[-1], ["file", "node"]).select("file", "node")
    for level in range(len(left.levels) - 2, 0, -1):
        parents = bad.withColumnRenamed("node", "parent")
        below = [
            tree.levels[level]
            .withColumn("parent", F.shiftright("node", STEP_BITS))
            .join(parents, ["file", "parent"], "left_semi")
            .select("file", "node", "hash")
            for tree in (left, right)
        ]
        bad = differing(*below, ["file", "node"]).select("file", "node")
    bad = stored(bad, "damaged-ranges")
    held = [
        tree.levels[0]
        .withColumn("node", F.shiftright("offset", RANGE_BITS))
        .join(bad, ["file", "node"], "left_semi")
        .select("file", "offset", "length", "hash")
        for tree in (left, right)
    ]
    sides = [
        only_here(held[0], held[1]).withColumnRenamed("length", "left_length"),
        only_here(held[1], held[0]).withColumnRenamed("length", "right_length"),
    ]
    status = (
        F.when(F.col("left_hash").isNull(), "missing left")
        .when(F.col("right_hash").isNull(), "missing right")
        .otherwise("changed")
    )
    return differing(*sides, ["file", "offset", "number"]).select(
        "file", "offset", status.alias("status"), "left_length", "right_length", "left_hash", "right_hash"
    )
