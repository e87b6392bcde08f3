"""The trie walk against comparing every two sets."""

import numpy as np
import pytest

from slotwatch.llm.similar import Trie, joining_links


def edited_sets(seed):
    """Different sets of numbers, most of them edited copies of four."""
    rng = np.random.default_rng(seed)
    originals = [rng.choice(400, rng.integers(1, 60), replace=False) for _ in range(4)]
    out = {}
    for _ in range(rng.integers(2, 40)):
        own = originals[rng.integers(4)]
        kept = own[rng.random(len(own)) > 0.2 * rng.random()]
        own = np.unique(np.concatenate((kept, rng.integers(0, 400, 1 + rng.integers(4))))).astype(np.uint64)
        out[own.tobytes()] = own
    return list(out.values())


def connected(count, links):
    group = list(range(count))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    return [group.index(g) for g in group]


@pytest.mark.parametrize("seed", range(40))
def test_trie_finds_what_all_pairs_find(seed):
    sets = edited_sets(seed)
    similar = [[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets]
    trie = Trie(sets)
    for i, row in enumerate(similar):
        assert sorted(trie.similar(i)) == list(np.flatnonzero(row))
    links = joining_links(sets, np.arange(len(sets)))
    assert all(similar[a][b] for a, b in links)
    assert connected(len(sets), links) == connected(len(sets), np.argwhere(similar))
