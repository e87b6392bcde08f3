"""Licence scan, whitening and manifest against plain versions, on small made-up tables."""

import hashlib
import math
import re

import numpy as np
import pytest

from slotwatch.llm.licences import NAMES, scan_licences
from slotwatch.llm.manifest import build_manifest, row_hash, verify
from slotwatch.llm.whitening import count_above, leading_eigenvectors, whiten

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def test_licence_names_are_found_wherever_they_stand(spark):
    texts = [
        None,
        "",
        "...",
        "MIT License",
        "mit\tlicense, MIT-License; the Apache License, version 2.0",
        "gnu general public gnu general public license version 3",
        "CC BY-NC 4.0 by cc by cc",
        "café mit licensed mit license é",
        "by cc license apache public general gnu",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "cc by " * 5000,
    ]
    rows = [(i % 9, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    got = scan_licences(docs).collect()
    expected = []
    for i, text, _ in rows:
        words = WORD.findall((text or "").lower())
        found = [
            (at, name.label)
            for name in NAMES
            for at in range(len(words))
            if words[at : at + len(name.phrase.split())] == name.phrase.split()
        ]
        places = [at for at, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        expected.append((i, len(words), len(found), min(places, default=None), max(places, default=None), labels))
    order = lambda r: (r[0], r[1])
    assert sorted([tuple(r)[:6] for r in got], key=order) == sorted(expected, key=order)
    by_count = {r.n_words: r for r in got if r.n_words}
    assert by_count[10].labels == "apache,apache-2.0,mit"
    assert any(r.labels == "mit" and r.n_base == 0 for r in got)
    assert all((r.score > 0) == bool(r.labels) and r.score <= 1 for r in got)


def test_without_documents_there_are_no_licences(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("values", [[9, 7, 7, 7, 1, 0], [1e-3, 5, 5.000001, 80, 2, 3], [0, 0, 0, 0, 0, 0]])
def test_eigenvectors_and_counts(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))[0]
    matrix = (turn * np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert count_above(matrix, 4.5) == sum(v > 4.5 for v in values)
    found, vectors = leading_eigenvectors(matrix, 4)
    assert np.allclose(found, sorted((v for v in values if v > 0), reverse=True)[:4], rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11)


def test_whitening_equals_a_plain_one(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((60, 5)) @ random.standard_normal((5, 5))).tolist()
    vectors += [vectors[0]] * 40
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.inf] * 5, [math.nan] * 5, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string"), most=3).collect()
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 3 * len(vectors)
    for component in (1, 2, 3):
        own = sorted((r for r in got if r.component == component), key=lambda r: r.vec_id)
        plain = (x - sums / n) @ directions[:, -component] / math.sqrt(values[-component])
        found = np.array([r.whitened for r in own])
        assert np.allclose(found, plain) or np.allclose(found, -plain)
        assert math.isclose(own[0].explained, values[-component] / values.sum())
        assert [r.deviation for r in own] == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert own[0].n == n and own[0].identity_error < 1e-9


def test_equal_vectors_have_no_components(spark):
    rows = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert whiten(rows).count() == whiten(rows.limit(0)).count() == 0


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes):
    """A tree's root, and for each leaf its siblings level by level as (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            path.append((nodes[i - i % 8 : i], nodes[i + 1 : i - i % 8 + 8]))
        at = [i // 8 for i in at]
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark):
    # groups of one leaf, of one block, and of two layers of blocks; one row stands twice
    rows = [(None, 5, "x"), ("b", 1, None), ("é", 2, "")] + [("a", i, f"text {i}") for i in range(600)] + [("a", 7, "text 7")]
    rows += [("c", i, "same") for i in range(9)]
    docs = spark.createDataFrame(rows, "lang string, doc_id long, text string")
    leaves = docs.selectExpr("*", "if(doc_id = 7, 'changed', text) as other")
    leaves = leaves.select(
        "lang", "doc_id", row_hash([leaves.doc_id, leaves.text]).alias("leaf"), row_hash([leaves.doc_id, leaves.other]).alias("copy")
    )
    got = sorted(tuple(r) for r in verify(build_manifest(leaves, "lang", "doc_id"), "doc_id", claim_col="copy").collect())

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for lang, i, text in rows:
        groups.setdefault(lang, []).append((i, sha(field(i), field(text)), sha(field(i), field("changed" if i == 7 else text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for _, leaf, _ in sorted(groups[g])]) for g in names}
    root, tops = climb([trees[g][0] for g in names])
    expected = []
    for name, top in zip(names, tops, strict=True):
        subroot, paths = trees[name]
        for (i, leaf, copy), path in zip(sorted(groups[name]), paths, strict=True):
            reached = copy
            for before, after in path + top:
                reached = sha(*before, reached, *after)
            proof = sha(*[h for before, after in path + top for h in before + after])
            expected.append((i, leaf, subroot, root, proof, reached, reached == root))
    assert got == sorted(expected)
    assert {r[0] for r in got if not r[-1]} == {7}


def test_manifest_of_nothing_and_of_one_row(spark):
    docs = spark.createDataFrame([("a", 1, "0" * 64)], "lang string, doc_id long, leaf string")
    assert verify(build_manifest(docs.limit(0), "lang", "doc_id"), "doc_id").count() == 0
    [only] = verify(build_manifest(docs, "lang", "doc_id"), "doc_id").collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified
