"""A manifest that proves what a dataset's rows were.

Every row is hashed to a leaf. The leaves of each group, in the order of their
ids, form a tree in which every eight consecutive nodes are hashed into one; the
groups' roots, in the order of the groups, form a tree of the same kind. Its root
stands for the whole dataset. A row is proved by its siblings on the way up: its
hash and theirs give the root again, unless something changed.

Trees are stored as blocks, aligned subtrees of four node levels, in a van Emde
Boas layout: a subtree is cut at half its height, the upper half is stored first
and then each lower one, cut in the same way. So a row's siblings lie close
together at every height, and their places follow from arithmetic alone. The
roots of blocks are the leaves of the next layer of blocks.

Defined cases: a null group comes first and is a group of its own; null ids come
first; rows with equal ids stand in the order of their hashes and each have a
proof; without rows there are no proofs. Columns of the leaves other than the
group, the id and the hash are kept as they are; they must not be named ``tree``,
``at``, ``up``, ``block``, ``part`` or ``row``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.llm.storage import in_small_batches, stored

FAN_OUT = 8
#: Steps up within a block, from its leaves to its root.
STEPS = 3
BLOCK = FAN_OUT**STEPS
DIGEST = 32


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 over the columns' texts, each with its length in bytes; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(s, F.lit("-")) for s in sized]), 256)


@cache
def places(levels: int) -> list[np.ndarray]:
    """For each level below the root, the stored place of each of its nodes."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = levels // 2
    upper, lower = places(top), places(levels - top)
    held = [sum(map(len, part)) for part in (upper, lower)]
    roots = held[0] + held[1] * np.arange(FAN_OUT**top)
    return upper + [(roots[:, None] + level).ravel() for level in lower]


def digest(hashes: list[str]) -> str:
    return sha256("".join(hashes).encode()).hexdigest()


class Block:
    """The nodes of one aligned subtree, ``steps`` levels of edges high."""

    def __init__(self, steps: int, data: bytes) -> None:
        self.places = places(steps + 1)
        self.data = data
        self.runs: dict[tuple[int, int], list[str]] = {}

    @classmethod
    def over(cls, steps: int, leaves: list[str]) -> Block:
        levels = places(steps + 1)
        data = bytearray(DIGEST * sum(map(len, levels)))
        nodes = leaves
        for at in reversed(levels):
            for place, node in zip(at.tolist(), nodes, strict=False):
                data[place * DIGEST : (place + 1) * DIGEST] = bytes.fromhex(node)
            nodes = [digest(nodes[i : i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)]
        return cls(steps, bytes(data))

    def run(self, level: int, first: int) -> list[str]:
        """The nodes of a level that are hashed together, from number ``first`` on."""
        if (level, first) not in self.runs:
            starts = DIGEST * self.places[level][first : first + FAN_OUT]
            nodes = [self.data[a : a + DIGEST] for a in starts.tolist()]
            self.runs[level, first] = [n.hex() for n in nodes if any(n)]
        return self.runs[level, first]

    def siblings(self, leaf: int) -> list[str]:
        """Two texts for each step up: the siblings before and after."""
        out = []
        for level in range(len(self.places) - 1, 0, -1):
            leaf, own = divmod(leaf, FAN_OUT)
            run = self.run(level, leaf * FAN_OUT)
            out += "".join(run[:own]), "".join(run[own + 1 :])
        return out


def folded(leaf: str, siblings: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in zip(siblings[::2], siblings[1::2], strict=True):
        leaf = digest([before, leaf, after])
    return leaf


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``at``, each row's place from 0 in its tree, and ``up``, the tree's height.

    Rows are dealt out by ranges of the order, so that a large tree is counted
    in many tasks; only the counts of the ranges are added up.
    """
    number = F.monotonically_increasing_id()
    dealt = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    dealt = stored(dealt.withColumns({"part": F.shiftright(number, 33), "row": number}), "ordered-leaves")
    counts = dealt.groupBy(tree, "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    own = Window.partitionBy(tree)
    before = F.sum("n").over(own.orderBy("part")) - F.col("n")
    starts = counts.select(tree, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(own).alias("size"))
    height = sum(F.when(F.col("size") > FAN_OUT**k, 1).otherwise(0) for k in range(20))
    placed = dealt.join(starts, [tree, "part"])
    return placed.withColumns({"at": F.col("row") + F.col("shift"), "up": height}).drop("part", "row", "shift", "size")


def build_blocks(nodes: DataFrame) -> DataFrame:
    """The blocks over nodes (tree, at, up, hash), each with its root as ``hash``."""

    def build(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        up = int(own["up"].iloc[0])
        block = Block.over(min(STEPS, up), own.sort_values("at")["hash"].tolist())
        return pd.DataFrame([(*key, up, block.data, block.run(0, 0)[0])])

    block = F.shiftright("at", BLOCK.bit_length() - 1).alias("block")
    grouped = nodes.where("up > 0").withColumn("block", block).groupBy("tree", "block")
    return grouped.applyInPandas(build, "tree string, at long, up int, nodes binary, hash string")


@dataclass(frozen=True)
class Forest:
    """Trees over placed leaves: layers of blocks from the leaves up, and the roots (tree, hash)."""

    leaves: DataFrame
    layers: list[DataFrame]
    roots: DataFrame


def forest_over(leaves: DataFrame, hash_col: str) -> Forest:
    nodes = leaves.select("tree", "at", "up", F.col(hash_col).alias("hash"))
    layers, roots = [], nodes.where("up = 0").select("tree", "hash")
    height = nodes.agg(F.max("up")).first()[0] or 0
    for _ in range(0, height, STEPS):
        layers.append(stored(build_blocks(nodes), "manifest-blocks"))
        nodes = layers[-1].select("tree", "at", F.greatest(F.col("up") - STEPS, F.lit(0)).alias("up"), "hash")
        roots = roots.union(nodes.where("up = 0").select("tree", "hash"))
    return Forest(leaves, layers, roots)


@dataclass(frozen=True)
class Manifest:
    """The trees of all groups, and the one over their roots."""

    groups: Forest
    top: Forest


def build_manifest(leaves: DataFrame, group: str, id_col: str, hash_col: str = "leaf") -> Manifest:
    """The manifest over leaves (group, id, hash, ...)."""
    # a text that orders like the group, null first
    key = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    leaves = stored(leaves.withColumn("tree", key), "leaves")
    groups = forest_over(numbered(leaves, "tree", [id_col, hash_col]), hash_col)
    roots = stored(groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash"), "group-roots")
    return Manifest(groups, forest_over(numbered(roots, "tree", ["group"]), "hash"))


def open_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What stands above each leaf of blocks for which it is known what stands above them."""
    for batch in batches:
        rows = []
        for tree, at, up, nodes, above, subroot, root in batch.itertuples(index=False):
            block = Block(min(STEPS, up), nodes)
            for first in range(0, FAN_OUT ** min(STEPS, up), FAN_OUT):
                for i in range(first, first + len(block.run(-1, first))):
                    rows.append((tree, at * BLOCK + i, [*block.siblings(i), *above], subroot, root))
        yield pd.DataFrame(rows, columns=["tree", "at", "above", "subroot", "root"])


Answer = Callable[[pd.DataFrame, list[list[str]], str | None, str], pd.DataFrame]


def with_siblings(forest: Forest, above: DataFrame, answer: Answer, schema: str) -> DataFrame:
    """Apply ``answer`` to the leaves of each lowest block and all their siblings on the way to the top.

    ``above`` (tree, at, above, subroot, root) has the siblings that stand above
    each tree, with ``at`` = 0.
    """
    for layer in reversed(forest.layers[1:]):
        known = layer.drop("hash").join(above, ["tree", "at"])
        lower = above.join(layer, ["tree", "at"], "left_anti")  # trees that don't reach this layer
        above = in_small_batches(known).mapInPandas(open_blocks, above.schema).union(lower)
    blocks = above.withColumn("nodes", F.lit(None).cast("binary"))
    if forest.layers:
        blocks = above.join(forest.layers[0].select("tree", "at", "nodes"), ["tree", "at"], "left")

    def apply(leaves: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        higher, nodes = list(block["above"].iloc[0]), block["nodes"].iloc[0]
        if nodes is None:
            siblings = [higher] * len(leaves)
        else:
            own = Block(min(STEPS, int(leaves["up"].iloc[0])), nodes)
            siblings = [own.siblings(at % BLOCK) + higher for at in leaves["at"].tolist()]
        return answer(leaves, siblings, block["subroot"].iloc[0], block["root"].iloc[0])

    leaves = forest.leaves.withColumn("block", F.shiftright("at", BLOCK.bit_length() - 1))
    blocks = blocks.withColumnsRenamed({"tree": "block_tree", "at": "number"})
    grouped = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("block_tree", "number"))
    return grouped.applyInPandas(apply, schema)


def verify(manifest: Manifest, id_col: str, hash_col: str = "leaf", claim_col: str = "leaf") -> DataFrame:
    """Whether the hashes in the column ``claim_col`` are those that the manifest was built over.

    Rows (id, hash, subroot, root, proof_sha256, folded_root, verified):
    ``proof_sha256`` is over a leaf's siblings, level by level up to the root,
    ``folded_root`` the root to which the claimed hash and these siblings lead.
    """
    paths = "tree string, at long, above array<string>, subroot string, root string"
    top = manifest.top.roots.select(
        "tree",
        F.lit(0).cast("long").alias("at"),
        F.array().cast("array<string>").alias("above"),
        F.lit(None).cast("string").alias("subroot"),
        F.col("hash").alias("root"),
    )

    def path_of_group(leaves: pd.DataFrame, siblings: list[list[str]], _: str | None, root: str) -> pd.DataFrame:
        return pd.DataFrame(
            {"tree": leaves["group"], "at": 0, "above": siblings, "subroot": leaves["hash"], "root": root}
        )

    def judge(leaves: pd.DataFrame, siblings: list[list[str]], subroot: str | None, root: str) -> pd.DataFrame:
        reached = [folded(leaf, own) for leaf, own in zip(leaves[claim_col], siblings, strict=True)]
        return pd.DataFrame(
            {
                id_col: leaves[id_col],
                hash_col: leaves[hash_col],
                "subroot": subroot,
                "root": root,
                "proof_sha256": [digest(own) for own in siblings],
                "folded_root": reached,
                "verified": [r == root for r in reached],
            }
        )

    groups = stored(with_siblings(manifest.top, top, path_of_group, paths), "group-paths")
    id_type = manifest.groups.leaves.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, `{hash_col}` string, subroot string, root string"
    return with_siblings(manifest.groups, groups, judge, f"{schema}, proof_sha256 string, folded_root string, verified boolean")
