"""Packing tokenised documents into sequences of a fixed length.

Only the histogram of piece lengths decides how pieces combine. A configuration
is a combination of lengths that fits one sequence. The linear program that
covers the histogram with fewest configurations is solved by multiplicative
weights: lengths that lag behind gain value, and a knapsack over the values
finds the next configurations, until every length is covered. The fractions are
rounded down and what is left goes where it fits best. The plan's size depends on the sequence length alone;
pieces are then numbered by length and take their places in parallel.

Defined cases: null text is an empty document and holds just the end token;
repeated rows are packed each; a document longer than a sequence is cut so that
all pieces but the first are full; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwatch.llm.storage import in_small_batches, read_table, stored
from slotwatch.llm.tokens import encoder

END = 0
#: The cover may hold so much more than the linear program's bound.
GAP = 0.001
#: Step and force of each try; the later one suits lengths that seldom fill a sequence.
PASSES = ((0.05, 0.1), (0.02, 5.0))

Configuration = tuple[int, ...]


def best_fills(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every space the most valuable fill's value and one length in it, or 0.

    ``values[x]`` is the value of length x, and 0 for lengths that may not be used.
    """
    best = np.zeros(len(values))
    last = np.zeros(len(values), np.int64)
    own = np.where(values > 0, values, -np.inf)
    for space in range(1, len(values)):
        total = best[space - 1 :: -1] + own[1 : space + 1]
        at = int(total.argmax())
        if total[at] > 0:
            best[space], last[space] = total[at], at + 1
    return best, last


def fractional_cover(counts: dict[int, int], room: int, step: float, force: float) -> Counter[Configuration]:
    """Amounts of configurations that cover the histogram, by multiplicative weights.

    All lengths are covered side by side: the share to reach rises by ``step``
    each round, and no length passes it, so that each round's configurations
    join long pieces with the short ones they need. ``force`` is how strongly a
    length that lags behind gains value.
    """
    wanted = np.zeros(room + 1)
    wanted[list(counts)] = list(counts.values())
    there = np.flatnonzero(wanted)[::-1]
    covered = np.zeros(room + 1)
    amounts: Counter[Configuration] = Counter()

    def short_of(goal: float, lengths: np.ndarray | list[int]) -> np.ndarray:
        return covered[lengths] < (goal - 1e-9) * wanted[lengths]

    goal = 0.0
    while short_of(1.0, there).any():
        share = covered[there] / wanted[there]
        goal = min(1.0, max(goal, share.mean()) + step)
        lagging = short_of(goal, there)
        values = np.zeros(room + 1)
        values[there] = np.where(lagging, there * np.exp(force * (share.min() - share)), 0)
        last = best_fills(values)[1]
        for length in there[lagging].tolist():
            chosen, space = [length], room - length
            while last[space]:
                chosen.append(int(last[space]))
                space -= chosen[-1]
            own = Counter(chosen)
            if short_of(goal, list(own)).all():
                amount = min((goal * wanted[x] - covered[x]) / n for x, n in own.items())
                amounts[tuple(sorted(chosen, reverse=True))] += amount
                for x, n in own.items():
                    covered[x] += amount * n
    return amounts


def near_best_cover(counts: dict[int, int], room: int) -> Counter[Configuration]:
    """A cover within ``GAP`` of the linear program's bound, or else the smallest found."""
    lengths = np.zeros(room + 1)
    lengths[list(counts)] = list(counts)
    bound = sum(x * n for x, n in counts.items()) / best_fills(lengths)[0][room]
    covers = []
    for step, force in PASSES:
        covers.append(fractional_cover(counts, room, step, force))
        if covers[-1].total() <= (1 + GAP) * bound:
            break
    return min(covers, key=Counter.total)


def best_fit(counts: dict[int, int], room: int) -> Counter[Configuration]:
    """Longest first, each piece into the fullest sequence that has room, many at a time."""
    spaces: dict[int, Counter[Configuration]] = {}
    free: list[int] = []
    for length in sorted(counts, reverse=True):
        todo = counts[length]
        while todo:
            fitting = [s for s in free if s >= length]
            space = min(fitting, default=room)
            if fitting:
                chosen, times = spaces[space].popitem()
                if times > todo:
                    spaces[space][chosen] = times - todo
                if not spaces[space]:
                    free.remove(space)
            else:
                chosen, times = (), -(-todo // (room // length))
            n = min(times, todo)
            many = 1 if fitting else min(room // length, todo // n)
            todo -= n * many
            rest = space - length * many
            if rest not in free:
                heapq.heappush(free, rest)
                spaces[rest] = Counter()
            spaces[rest][chosen + (length,) * many] += n
    return sum(spaces.values(), Counter())


def plan_sequences(counts: dict[int, int], room: int) -> list[tuple[Configuration, int]]:
    """Configurations and how many sequences use each; together they hold every piece."""
    if not counts:
        return []
    left = Counter(counts)
    plan: Counter[Configuration] = Counter()
    for chosen, amount in near_best_cover(counts, room).items():
        own = Counter(chosen)
        times = min(int(amount + 1e-6), *(left[x] // n for x, n in own.items()))
        # sequences that still have room are left to best fit
        if times and room - sum(chosen) < min(counts):
            plan[chosen] = times
            left.subtract({x: n * times for x, n in own.items()})
    plan.update(best_fit(left, room))
    # where pieces are few, rounding can cost more than the cover gains
    return sorted(min(plan, best_fit(counts, room), key=Counter.total).items())


@dataclass(frozen=True)
class Places:
    """For one length: each configuration's first piece number, sequence, and offsets."""

    first: np.ndarray
    sequence: np.ndarray
    offsets: list[np.ndarray]


def lay_out(plan: list[tuple[Configuration, int]]) -> dict[int, Places]:
    found: dict[int, list[tuple[int, int, np.ndarray]]] = {}
    taken: Counter[int] = Counter()
    sequence = 0
    for chosen, times in plan:
        starts = np.cumsum((0, *chosen[:-1]))
        for length, n in Counter(chosen).items():
            own = starts[np.array(chosen) == length]
            found.setdefault(length, []).append((taken[length], sequence, own))
            taken[length] += n * times
        sequence += times
    return {
        length: Places(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), [r[2] for r in rows])
        for length, rows in found.items()
    }


def cut_documents(
    docs: DataFrame, tokenizer_path: str, room: int, id_col: str, text_col: str, keep_ids: bool
) -> DataFrame:
    """The pieces of all documents, numbered among those of their task and length."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(tokenizer_path)
        task = TaskContext.get().partitionId()
        numbers: Counter[int] = Counter()
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                own = batch.iloc[at : at + 500]
                for i, text in zip(own["i"], own["t"], strict=True):
                    ids = np.append(tokens.encode(text or ""), np.uint32(END)).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % room + 1, len(ids) + 1, room)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        data = ids[a:b].tobytes()
                        row = (i, piece, a, b - a, zlib.crc32(data), task, numbers[b - a])
                        out.append((*row, ids[a:b].astype(np.int32)) if keep_ids else row)
                        numbers[b - a] += 1
                yield pd.DataFrame(out, columns=names).astype({"i": "Int64"})

    kinds = "i long, piece int, start long, length long, ids_crc32 long, task int, number long"
    kinds += ", ids array<int>" if keep_ids else ""
    names = [x.split()[0] for x in kinds.split(", ")]
    rows = in_small_batches(docs).select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))
    return stored(rows.mapInPandas(pieces, kinds), "pieces")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    room: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """Every piece of every document with its sequence_id and its offset there.

    ``keep_ids`` adds the pieces' token ids, ready to be written as sequences.
    """
    cut = cut_documents(docs, tokenizer_path, room, id_col, text_col, keep_ids)
    by_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(lay_out(plan_sequences(counts, room)))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select(
        "length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size, at in length.groupby(length).indices.items():
            own = shared.value[size]
            n = number.to_numpy()[at]
            which = np.searchsorted(own.first, n, "right") - 1
            for k in np.unique(which):
                rows = which == k
                copy, turn = np.divmod(n[rows] - own.first[k], len(own.offsets[k]))
                out[at[rows], 0] = own.sequence[k] + copy
                out[at[rows], 1] = own.offsets[k][turn]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = cut.join(firsts, ["length", "task"]).withColumn(
        "_place", place("length", F.col("number") + F.col("before"))
    )
    return placed.select(
        F.col("i").alias(id_col),
        *["piece", "start", "length", "ids_crc32"],
        "_place.sequence_id",
        "_place.offset",
        *(["ids"] if keep_ids else []),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path, keep_ids=False)
