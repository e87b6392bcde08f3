"""Documents that contain items of a benchmark.

The benchmark is a BM25 inverted index of word pairs, which unrelated texts
seldom have in common; scores are shares of what an item scores against itself. Every passage of every document queries it with
block-max WAND, which returns all items above a threshold and passes over
those whose largest possible score stays below it. An item counts as leaked if
shared runs of words cover enough of both its question and its answer (its last
sentence). A question or answer shorter than a run has to stand whole, close to
where the other one was found.

Defined cases: null and empty texts and items match nothing; repeated items
are reported each; with an empty benchmark nothing is reported. Letter case,
white space and punctuation around words make no difference.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.storage import in_small_batches, read_table

#: Stripped from both ends of a word.
MARKS = string.punctuation + "«»„“”‘’‚…–—¿¡"
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
#: Items are indexed in pieces of so many words; passages are twice as long and
#: start every PIECE words, so that each piece lies whole in one of them.
PIECE = 64
RUN = 5
#: So many words may lie between a question and a short answer to it.
NEAR = 12
BLOCK = 64
K1, B = 1.2, 0.75
#: Items in one broadcast index; a larger benchmark is searched in several.
ITEMS_AT_ONCE = 20_000
LEAK = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def words(text: str | None) -> list[str]:
    return [w for x in (text or "").lower().split() if (w := x.strip(MARKS))]


def terms(own: list[str]) -> list[tuple[str, ...]]:
    """Pairs of neighbouring words; a lone word is a term by itself."""
    return list(zip(own, own[1:], strict=False)) if len(own) != 1 else [(own[0],)]


@dataclass(frozen=True)
class Item:
    item_id: int
    words: list[str]
    answer_at: int


@dataclass
class Index:
    """postings[term]: piece numbers, their score shares, and the largest of each block."""

    items: list[Item] = field(default_factory=list)
    owner: list[int] = field(default_factory=list)
    postings: dict[tuple[str, ...], tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)
    most: dict[tuple[str, ...], float] = field(default_factory=dict)
    #: numbers of the words in the index, the pairs of numbers, and their largest shares
    number: dict[str, int] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    shares: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def bounds(self, own: list[str]) -> np.ndarray:
        """The most that each of the text's terms can add to a score."""
        if len(own) < 2:
            return np.array([self.most.get(t, 0.0) for t in terms(own)])
        known = np.fromiter(map(self.number.get, own, repeat(-1)), np.int64, len(own))
        out = np.zeros(len(own) - 1)
        both = np.flatnonzero((known[:-1] >= 0) & (known[1:] >= 0))
        pair = known[both] * len(self.number) + known[both + 1]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        out[both] = np.where(self.pairs[at] == pair, self.shares[at], 0.0)
        return out


def build_index(rows: list[tuple[int, str | None]]) -> Index:
    index = Index()
    pieces = []
    for item_id, text in rows:
        own = words(text)
        if not own:
            continue
        sentences = [s for s in map(words, SENTENCE_END.split(text.strip())) if s]
        answer_at = len(own) - len(sentences[-1]) if len(sentences) > 1 else len(own)
        for at in range(0, len(own), PIECE):
            pieces.append(Counter(terms(own[at : at + PIECE])))
            index.owner.append(len(index.items))
        index.items.append(Item(item_id, own, answer_at))
    found = Counter(t for p in pieces for t in p)
    mean = sum(p.total() for p in pieces) / max(1, len(pieces))
    entries = defaultdict(list)
    for number, piece in enumerate(pieces):
        flat = K1 * (1 - B + B * piece.total() / mean)
        scores = {
            t: math.log(1 + (len(pieces) - found[t] + 0.5) / (found[t] + 0.5)) * n / (n + flat)
            for t, n in piece.items()
        }
        whole = sum(scores.values())
        for t, score in scores.items():
            entries[t].append((number, score / whole))
    for t, own in entries.items():
        numbers, scores = (np.array(x) for x in zip(*own, strict=True))
        index.postings[t] = numbers, scores, np.maximum.reduceat(scores, range(0, len(own), BLOCK))
        index.most[t] = float(scores.max())
    index.number = {w: k for k, w in enumerate(dict.fromkeys(w for t in index.most for w in t))}
    pairs = sorted(
        (index.number[t[0]] * len(index.number) + index.number[t[1]], share)
        for t, share in index.most.items()
        if len(t) == 2
    )
    if pairs:
        index.pairs, index.shares = (np.array(x) for x in zip(*pairs, strict=True))
    return index


def search(index: Index, query: set[tuple], threshold: float) -> list[tuple[int, float]]:
    """All pieces that score at least ``threshold``, found by block-max WAND."""
    lists = [(*index.postings[t], index.most[t]) for t in sorted(query) if t in index.postings]
    at = [0] * len(lists)
    found = []
    while True:
        order = sorted(
            (int(own[0][at[i]]), i) for i, own in enumerate(lists) if at[i] < len(own[0])
        )
        bound = 0.0
        for rank, (pivot, i) in enumerate(order):
            bound += lists[i][3]
            if bound >= threshold:
                break
        else:
            return found
        while rank + 1 < len(order) and order[rank + 1][0] == pivot:
            rank += 1
        upto = order[: rank + 1]
        in_blocks, block_end = 0.0, math.inf
        for _, i in upto:
            numbers, _, tops, _ = lists[i]
            k = int(np.searchsorted(numbers, pivot))
            if k < len(numbers):
                in_blocks += tops[k // BLOCK]
                block_end = min(block_end, numbers[min(len(numbers), (k // BLOCK + 1) * BLOCK) - 1])
        if in_blocks >= threshold:
            score = 0.0
            for _, i in upto:
                numbers, scores, _, _ = lists[i]
                at[i] = int(np.searchsorted(numbers, pivot))
                if at[i] < len(numbers) and numbers[at[i]] == pivot:
                    score += scores[at[i]]
                    at[i] += 1
            if score >= threshold:
                found.append((pivot, float(score)))
        else:
            # no piece up to the nearest block end or the next list's piece can do it
            beyond = order[rank + 1][0] if rank + 1 < len(order) else math.inf
            target = max(pivot + 1, min(block_end + 1, beyond))
            for _, i in upto:
                at[i] = int(np.searchsorted(lists[i][0], target))


def shared_runs(part: list[str], text: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Which words of the part, and which of the text, lie in runs that both have."""
    width = min(RUN, len(part))
    runs = defaultdict(list)
    for k in range(len(text) - width + 1):
        runs[tuple(text[k : k + width])].append(k)
    ours, theirs = np.zeros(len(part), bool), np.zeros(len(text), bool)
    for k in range(len(part) - width + 1):
        for at in runs.get(tuple(part[k : k + width]), ()):
            ours[k : k + width] = True
            theirs[at : at + width] = True
    return ours, theirs


def covered(item: Item, text: list[str]) -> np.ndarray:
    """Which words of the item the text shares."""
    out = shared_runs(item.words, text)[0]
    question, answer = slice(0, item.answer_at), slice(item.answer_at, len(item.words))
    for part, other in ((question, answer), (answer, question)):
        if 0 < len(item.words[part]) < RUN and item.words[other]:
            found = shared_runs(item.words[other], text)[1]
            close = np.zeros(len(text), bool)
            for at in np.flatnonzero(found):
                close[max(0, at - NEAR - RUN) : at + NEAR + RUN] = True
            beside = [w if c else None for w, c in zip(text, close & ~found, strict=True)]
            out[part] |= shared_runs(item.words[part], beside)[0]
    return out


def leaks_in(text: str | None, index: Index, threshold: float, min_overlap: float) -> list[tuple]:
    own = words(text)
    if not own:
        return []
    # no passage scores more than its terms' largest shares together
    sums = np.concatenate(([0.0], np.cumsum(index.bounds(own)), [0.0]))
    sums[-1] = sums[-2]
    starts = np.arange(0, max(1, len(own) - PIECE), PIECE)
    ends = np.minimum(starts + 2 * PIECE, len(own))
    cover: dict[int, np.ndarray] = {}
    score: dict[int, float] = {}
    for k in np.flatnonzero(sums[ends] - sums[starts] >= threshold - 1e-9):
        passage = own[starts[k] : ends[k]]
        around = own[max(0, starts[k] - NEAR - RUN) : ends[k] + NEAR + RUN]
        for piece, share in search(index, set(terms(passage)), threshold):
            i = index.owner[piece]
            more = covered(index.items[i], around)
            cover[i] = cover[i] | more if i in cover else more
            score[i] = max(score.get(i, 0.0), share)
    out = []
    for i in sorted(cover):
        item = index.items[i]
        question = float(cover[i][: item.answer_at].mean())
        answer = float(cover[i][item.answer_at :].mean()) if item.answer_at < len(item.words) else 1.0
        if min(question, answer) >= min_overlap:
            out.append((item.item_id, score[i], question, answer))
    return out


def searcher(index: Broadcast, threshold: float, min_overlap: float) -> Callable[[Column], Column]:
    @F.pandas_udf(LEAK)
    def look(texts: pd.Series) -> pd.Series:
        return pd.Series([leaks_in(t, index.value, threshold, min_overlap) for t in texts])

    return look


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    threshold: float = 0.4,
    min_overlap: float = 0.5,
) -> DataFrame:
    """Add ``leaks``: the benchmark items each document contains, with score and overlaps."""
    spark = in_small_batches(docs).sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("i"), F.col("text").alias("t"))
    slices = -(-items.count() // ITEMS_AT_ONCE)
    columns = [c for c in docs.columns if c.lower() != "leaks"]
    parts = []
    for k in range(slices):
        own = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(slices)) == k).orderBy("i", "t")
        shared = spark.sparkContext.broadcast(build_index([tuple(r) for r in own.collect()]))
        parts.append(searcher(shared, threshold, min_overlap)(F.col(text_col)))
    found = F.concat(*parts) if parts else F.array().cast(LEAK)
    return docs.select(*columns, found.alias("leaks"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in documents, a row for each document and item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
