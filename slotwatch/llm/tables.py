"""Fixed-size arrays that every task fills alike and that are merged in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PARTS = 64


def cut(arrays: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """The parts of equally long arrays that hold anything, as rows (part, data)."""
    size = len(arrays[0]) // PARTS
    for part in range(PARTS):
        own = [a[part * size : (part + 1) * size] for a in arrays]
        if any(x.any() for x in own):
            yield pd.DataFrame({"part": [part], "data": [b"".join(x.tobytes() for x in own)]})


def set_bits(bits: np.ndarray, at: np.ndarray) -> None:
    masks = np.left_shift(1, at & np.uint64(7), dtype=np.uint64).astype(np.uint8)
    np.bitwise_or.at(bits, at >> np.uint64(3), masks)


def has_bits(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def either(total: np.ndarray, more: np.ndarray) -> None:
    total |= more


def hash_filter(hashes: DataFrame, filter_bits: int) -> np.ndarray:
    """One bit for the last bits of every hash in a table of one long column."""

    def note(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.zeros(1 << filter_bits - 3, np.uint8)
        for batch in batches:
            own = batch.iloc[:, 0].to_numpy().view(np.uint64)
            set_bits(bits, own & np.uint64((1 << filter_bits) - 1))
        yield from cut([bits])

    filled = hashes.mapInPandas(note, "part int, data binary")
    return merged(filled, np.uint8, 1 << filter_bits - 3, either)


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return has_bits(bits, hashes & np.uint64(8 * len(bits) - 1))


def merged(
    filled: DataFrame, dtype: type, length: int, merge: Callable[[np.ndarray, np.ndarray], None]
) -> np.ndarray:
    """Merge all rows (part, data) part by part; only one array reaches the driver.

    ``merge(total, more)`` adds one task's part, shaped (arrays, part length), to
    the total in place. The first array is returned, ``length`` items long.
    """
    size = length // PARTS

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch["part"], batch["data"], strict=True):
                more = np.frombuffer(data, dtype).reshape(-1, size)
                if part in totals:
                    merge(totals[part], more)
                else:
                    totals[part] = more.copy()
        yield pd.DataFrame(
            {"part": list(totals), "data": [t[0].tobytes() for t in totals.values()]}
        ).astype({"part": "int32"})

    out = np.zeros(length, dtype)
    rows = filled.repartition(PARTS, "part").mapInPandas(reduce, "part int, data binary")
    for row in rows.toLocalIterator():
        out[row["part"] * size : (row["part"] + 1) * size] = np.frombuffer(row["data"], dtype)
    return out
