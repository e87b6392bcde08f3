"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document is its set of shingles in one global order, that of their hashes.
Most documents share too few shingles with any other to be similar to one, and
drop out after a look at the first quarter of their set. The others are posted
under their rarest shingles, of which similar sets have at least one in common.
The sets posted under one shingle form a trie: a walk through it shares the
overlap counted along common beginnings and leaves a branch once the shingles
that remain cannot reach the threshold.

Only links between components are looked for, not all similar pairs. Every set
first visits two of the groups it is posted in, which links most copies; then
the groups that still hold several components are walked until no two of their
sets can be linked any more. Large groups are split into cells that meet in
pairs. Equal sets are one node from the start.

Defined cases: null or blank text has an empty set, links with nothing and is
its own component; fewer words than a shingle form one shingle; rows sharing an
id are judged each by its text; an empty table gives an empty result; columns
other than the id and the text are not looked at, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.components import smallest_reachable
from slotwatch.llm.storage import in_small_batches, read_table, stored
from slotwatch.llm.tables import hash_filter, in_filter

WORDS = 5
PERCENT = 80
#: Bits of the filter of repeated shingles: 16 for each, and at most 128 MB. A
#: fuller filter lets more sets through to the exact steps.
LEAST_FILTER_BITS, MOST_FILTER_BITS = 16, 30
#: Shingles of the sets that one cell of a group holds.
CELL = 1 << 20


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z count as lower case."""
    words = (text or "").encode().lower().split()  # bytes split at ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    size = len(words) - width + 1
    out = np.full(size, width, np.uint64)
    for k in range(width):
        out = (out ^ hashed[k : k + size]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def least_overlap(size: int) -> int:
    """Shingles that a set shares with every set similar to it."""
    return -(-size * PERCENT // 100)


def needed(size: int) -> int:
    """How many of their leading shingles two sets share, the smaller being of this size."""
    return 1 + size // 20


def leading(ordered: np.ndarray) -> np.ndarray:
    """The first shingles, about a quarter, in which similar sets share ``needed`` ones."""
    size = len(ordered)
    return ordered[: size - least_overlap(size) + needed(size)]


def node_of(hashes: np.ndarray) -> int:
    return int(np.int64(xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63))


class Trie:
    """Different, non-empty sets in one order, with common beginnings stored once.

    Each set adds a branch: what follows the beginning it shares with the set
    before it. Branches are walked level by level, those of one level together.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(tokens, np.cumsum([len(s) for s in sets])[:-1])
        self.sizes = np.array([len(s) for s in sets])
        self.tokens = int(tokens.max()) + 1
        count = len(sets)
        self.depth = np.zeros(count, np.int64)  # where a branch leaves its parent
        self.parent = np.full(count, -1)
        level = np.zeros(count, np.int64)
        path, above = np.empty(0, np.int64), []
        order = sorted(range(count), key=lambda i: self.sets[i].astype(">u4").tobytes())
        for i in order:
            own = self.sets[i]
            shared = min(len(own), len(path))
            apart = np.flatnonzero(own[:shared] != path[:shared])
            self.depth[i] = apart[0] if apart.size else shared
            while above and self.depth[above[-1]] >= self.depth[i]:
                above.pop()
            if above:
                self.parent[i] = above[-1]
                level[i] = level[above[-1]] + 1
            above.append(i)
            path = own
        self.least, self.most = self.sizes.copy(), self.sizes.copy()  # set sizes on and below a branch
        for i in reversed(order):
            if (up := self.parent[i]) >= 0:
                self.least[up] = min(self.least[up], self.least[i])
                self.most[up] = max(self.most[up], self.most[i])
        self.lengths = self.sizes - self.depth
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.branches = np.concatenate([s[d:] for s, d in zip(self.sets, self.depth, strict=True)])
        self.levels = [np.flatnonzero(level == k) for k in range(level.max() + 1)]

    def similar(self, probe: int) -> np.ndarray:
        """The sets that reach the threshold with the set numbered ``probe``, itself included."""
        size = self.sizes[probe]
        held = np.zeros(self.tokens, np.int64)
        held[self.sets[probe]] = 1
        passed = np.cumsum(held)
        met = np.zeros(len(self.branches), np.int64)  # of probe's shingles, from the root to here
        reached = np.zeros(len(self.sizes), bool)
        found = []
        for at in self.levels:
            up, depth = self.parent[at], self.depth[at]
            if up[0] >= 0:
                at, up, depth = (x[reached[up]] for x in (at, up, depth))
                fork = self.starts[up] + depth - self.depth[up] - 1
                before, left = met[fork], size - passed[self.branches[fork]]
            else:
                before, left = np.zeros(len(at), np.int64), np.full(len(at), size)
            best = np.clip(depth + left, self.least[at], self.most[at])  # the size most likely to do
            hopeful = self.enough(before + np.minimum(best - depth, left), size + best)
            at, before = at[hopeful], before[hopeful]
            if not len(at):
                break
            reached[at] = True
            lengths = self.lengths[at]
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1]) + np.repeat(self.starts[at] - ends + lengths, lengths)
            hits = np.cumsum(held[self.branches[places]])
            earlier = np.concatenate(([0], hits[ends[:-1] - 1]))
            met[places] = hits + np.repeat(before - earlier, lengths)
            found.append(at[self.enough(met[self.starts[at] + lengths - 1], size + self.sizes[at])])
        return np.concatenate(found)

    @staticmethod
    def enough(both: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 100 * both >= PERCENT * (sizes - both)


def joining_links(sets: list[np.ndarray], roots: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all components (named by ``roots``) that similar sets connect.

    A set that was compared with all others is done. Small components go first,
    so a group of copies is done after few comparisons.
    """
    trie, links = Trie(sets), []
    _, label = np.unique(roots, return_inverse=True)
    waiting = np.ones(len(sets), bool)
    while True:
        sizes = np.bincount(label[waiting], minlength=len(sets))
        if np.count_nonzero(sizes) < 2:
            return links
        sizes[sizes == 0] = len(sets) + 1
        probe = int(np.flatnonzero(waiting & (label == sizes.argmin()))[0])
        waiting[probe] = False
        for other in trie.similar(probe):
            if label[other] != label[probe]:
                links.append((probe, int(other)))
                label[label == label[other]] = label[probe]


def links_in_groups(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the components in each group and cell.

    ``members`` holds rows (group, cell, node, root).
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, nodes, roots, own = None, [], [], []

        def links() -> pd.DataFrame:
            found = joining_links(own, np.array(roots)) if len(own) > 1 else []
            return pd.DataFrame([(nodes[a], nodes[b]) for a, b in found], columns=["a", "b"], dtype="int64")

        for batch in batches:
            for *key, node, root, text in zip(*(batch[c] for c in ("group", "cell", "node", "root", "text")), strict=True):
                if key != group:
                    yield links()
                    group, nodes, roots, own = key, [], [], []
                nodes.append(node)
                roots.append(root)
                own.append(shingles(text))
        yield links()

    rows = members.join(sets.select("node", "text"), "node").select("group", "cell", "node", "root", "text")
    dealt = rows.repartition("group", "cell").sortWithinPartitions("group", "cell")
    return dealt.mapInPandas(walk, "a long, b long")


def posted(sets: DataFrame) -> DataFrame:
    """Rows (token, node, n): each set under its rarest shingles that other sets hold too.

    Similar sets share one of them: those that precede the last ``least_overlap``
    shingles of a set, when the rarest stand first.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start : start + 200]
                own = [shingles(t) for t in part["text"]]
                sizes = [len(s) for s in own]
                yield pd.DataFrame(
                    {
                        "token": np.concatenate(own).view(np.int64),
                        "node": np.repeat(part["node"].to_numpy(), sizes),
                        "n": np.repeat(sizes, sizes),
                    }
                )

    tokens = sets.select("node", "text").mapInPandas(spread, "token long, node long, n long")
    common = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    own = tokens.join(common, "token").groupBy("node", "n")
    own = own.agg(F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("own"))
    first = (F.size("own") + 1 - F.ceil(F.col("n") * PERCENT / 100)).cast("int")
    return own.where(first > 0).select(F.explode(F.slice("own", 1, first)["token"]).alias("token"), "node", "n")


def grouped(postings: DataFrame) -> DataFrame:
    """Rows (group, members, cells, lo, hi, shingles, node): sets posted under one shingle.

    The shingles under which the same sets are posted make one group.
    """
    same = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"same{k}") for k in range(2)]
    groups = postings.groupBy("token").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum("n") / CELL).alias("cells"),
        F.min("node").alias("lo"),
        F.max("node").alias("hi"),
        *same,
    )
    groups = groups.where("members > 1").groupBy("members", "cells", "lo", "hi", "same0", "same1")
    groups = groups.agg(F.min("token").alias("token"), F.count("*").alias("shingles")).drop("same0", "same1")
    return postings.join(groups, "token").withColumnRenamed("token", "group").drop("n")


def cell_of(node: str) -> Column:
    return F.pmod(F.xxhash64(node), "cells")


def first_visits(groups: DataFrame) -> DataFrame:
    """Every set in two groups: its largest, and the one with the most shingles in common.

    Two members of a split group visit all its cells.
    """
    place = F.struct("group", "cells", "lo", "hi")
    best = [F.max(F.struct(*first, place.alias("place")))["place"] for first in (["members"], ["shingles", "members"])]
    chosen = groups.groupBy("node").agg(F.array_distinct(F.array(*best)).alias("places"))
    chosen = chosen.select("node", F.explode("places").alias("place")).select("node", "place.*")
    everywhere = chosen.where("cells > 1").select("group", "cells", F.explode(F.array("lo", "hi")).alias("node"))
    everywhere = everywhere.distinct().withColumn("cell", F.explode(F.expr("sequence(0L, cells - 1)")))
    visits = chosen.select("group", cell_of("node").alias("cell"), "node")
    visits = visits.union(everywhere.select("group", "cell", "node")).distinct()
    return visits.withColumn("root", F.col("node"))


def open_visits(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """All sets of the groups that hold several components; each two cells meet."""
    placed = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = placed.groupBy("group").agg(F.min("root").alias("least"), F.max("root").alias("largest"))
    placed = placed.join(several.where("least < largest").select("group"), "group")
    meetings = F.expr(
        "if(cells = 1, array(0L), transform(filter(sequence(0L, cells - 1), c -> c <> own),"
        " c -> least(c, own) * cells + greatest(c, own)))"
    )
    placed = placed.withColumn("own", cell_of("node"))
    return placed.select("group", F.explode(meetings).alias("cell"), "node", "root")


def components(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: i (its id), h (its text's hash), n, component_id and root.

    ``root`` names the component also where ids repeat; it is null for empty sets.
    """
    spark = in_small_batches(docs).sparkSession
    rows = docs.select(F.col(id_col).alias("i"), F.col(text_col).alias("t"), F.xxhash64(text_col).alias("h"))

    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                sets = [shingles(t) for t in batch["t"].iloc[start : start + 500]]
                firsts = [leading(s) for s in sets if len(s)]
                nodes = [node_of(s) for s in sets if len(s)]
                if nodes:
                    yield pd.DataFrame(
                        {
                            "token": np.concatenate(firsts).view(np.int64),
                            "node": np.repeat(nodes, [len(f) for f in firsts]),
                        }
                    )

    tokens = rows.select("t").mapInPandas(lead, "token long, node long")
    met = tokens.groupBy("token").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
    met = stored(met.where("lo < hi").select("token"), "repeated-shingles")
    bits = min(max((16 * met.count()).bit_length(), LEAST_FILTER_BITS), MOST_FILTER_BITS)
    repeated = spark.sparkContext.broadcast(hash_filter(met, bits))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, h, text in zip(batch["i"], batch["h"], batch["t"], strict=True):
                own = shingles(text)
                if not len(own):
                    out.append((i, h, 0, None, None))
                    continue
                common = np.count_nonzero(in_filter(repeated.value, leading(own)))
                hopeful = common >= needed(least_overlap(len(own)))
                out.append((i, h, len(own), node_of(own), text if hopeful else None))
            yield pd.DataFrame(out, columns=["i", "h", "n", "node", "text"]).astype({"i": "Int64", "node": "Int64"})

    described = stored(
        rows.withColumn("i", F.col("i").cast("long")).mapInPandas(
            describe, "i long, h long, n long, node long, text string"
        ),
        "shingle-sets",
    )
    sets = stored(described.where("text is not null").select("node", "text").dropDuplicates(["node"]), "distinct-sets")
    groups = stored(grouped(stored(posted(sets), "postings")), "groups")
    links = stored(links_in_groups(first_visits(groups), sets), "similar")
    roots = smallest_reachable(links)
    more = stored(links_in_groups(open_visits(groups, roots), sets), "similar")
    if not more.isEmpty():
        roots = smallest_reachable(links.union(more))

    nodes = described.groupBy("node").agg(F.min("i").alias("first")).where("node is not null")
    nodes = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = nodes.join(least, "root").select("node", "component_id", "root")
    return described.join(named, "node", "left").select(
        "i", "h", "n", F.coalesce("component_id", "i").alias("component_id"), "root"
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles and component_id, the smallest id it is linked to."""
    return components(docs, id_col, text_col).select(
        F.col("i").alias(id_col), F.col("n").alias("n_shingles"), "component_id"
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Of each component the document with the smallest id, and of its texts one.

    Rows without an id stay. Rows with equal ids and texts are copies.
    """
    found = components(docs, id_col, text_col).where("i is not null")
    # an empty set is a component by itself
    alone = F.when(F.col("root").isNull(), F.struct("i", "h"))
    first = found.groupBy("root", alone.alias("alone")).agg(F.min(F.struct("i", "h")).alias("kept"))
    first = first.select(F.col("kept.i").alias(id_col), F.col("kept.h").alias("_text"))
    keys = [id_col, "_text"]
    kept = docs.withColumn("_text", F.xxhash64(text_col)).join(first, keys, "left_semi").dropDuplicates(keys)
    return kept.select(docs.columns).union(docs.where(F.col(id_col).isNull()))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and the component of near duplicates it is in."""
    return near_duplicates(read_table(spark, folder, "documents"))
