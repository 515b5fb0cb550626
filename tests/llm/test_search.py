"""Fingerprint groups, whitening and ranked search against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from fleetcast.llm import lexical, simhash, whitening

DOCS = "doc_id long, text string, score int"
VOCABULARY = ["".join(np.random.default_rng(i).choice(list("abcdefghij"), 3)) for i in range(150)]


def text(n: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


def lower(t: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), t)


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, null, empty, long and non-ASCII texts, a missing id, and a column that clashes with a result's."""
    out = [(i, text(40 + i, i), 1) for i in range(1, 40)]
    out += [(50 + i, text(300, 5) + f" end{i % 7}", 1) for i in range(30)]
    out += [(100, None, 1), (101, "", 1), (102, " \n\t", 1), (103, "ABC ÄÖ é5", 1), (104, "abc ÄÖ é5", 1),
            (105, text(5000, 8), 1), (None, text(300, 5), 1), (106, "--- ***", 1)]
    return out


def marks_of(rows, width):
    out = []
    for _, t, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(t or ""))
        k = min(width, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(len(words) - k + 1)] if words else []
        out.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    return out


@pytest.mark.parametrize("apart", [1, 4, 8])
def test_groups_of_fingerprints_equal_all_pairs(spark, rows, apart, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 3)
    marks = marks_of(rows, 4)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= apart and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    found = simhash.similar_fingerprints(spark.createDataFrame(rows, DOCS), 4, apart).collect()
    wanted = {(r[0], f"{m:016x}", least[g], r[0] == least[g]) for r, m, g in zip(rows, marks, group)}
    assert {tuple(r) for r in found} == wanted and len(found) == len(rows)


def test_many_close_fingerprints_are_joined_without_all_pairs(spark):
    """Every value within 2 bits of one number, each of which has hundreds of neighbours."""
    centre = 0x0123456789ABCDEF
    near = {centre} | {centre ^ 1 << i ^ 1 << j for i in range(62) for j in range(i)} | {centre ^ 1 << i for i in range(62)}
    marks = spark.createDataFrame([(m,) for m in near], "fingerprint long")
    links = [tuple(r) for r in simhash.close_pairs(marks, 4).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links) and len(links) < 40 * len(near)
    reached, front = {centre}, {centre}
    while front:
        front = {b for pair in links for a, b in (pair, pair[::-1]) if a in front} - reached
        reached |= front
    assert reached == near


def test_fingerprint_tables_do_not_pass_through_the_driver(spark, rows, capsys):
    simhash.similar_fingerprints(spark.createDataFrame(rows, DOCS)).explain()
    simhash.close_pairs(spark.createDataFrame([(1,), (3,)], "fingerprint long"), 4).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and "SortMergeJoin" in plans and "Broadcast" not in plans


def test_ranked_documents_equal_scoring_all(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical, "QUERY_BLOCK", 400)  # several blocks of queries
    items = [(1, text(30, 900)), (2, text(20, 5) + " end3 end3"), (3, None), (4, ""), (5, "éé"), (6, "É5 Ö abc ABC äö ÄÖ"), (7, text(200, 1)),
             (1, text(30, 900))] + [(i, text(9, i)) for i in range(10, 40)]
    rows = rows + [rows[3]]
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [Counter(term.findall(lower(t or ""))) for _, t, _ in rows]
    sizes = [c.total() for c in counts]
    n_docs, n_terms, holding = sum(s > 0 for s in sizes), sum(sizes), Counter(t for c in counts for t in c)
    wanted = set()
    for item, t in set(items):
        scores = []
        for (doc, _, _), c, size in zip(rows, counts, sizes):
            m = 25 + 75 * size * n_docs // n_terms
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w, n in Counter(term.findall(lower(t or ""))).items() if c[w])
            scores.append((-score, doc is None, doc))
        best = sorted((s for s in scores if s[0]), key=lambda s: (s[0], s[1], s[2] or 0))[:10]
        wanted |= {(item, i + 1, doc, -s) for i, (s, _, doc) in enumerate(best)}
    found = lexical.ranked_documents(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    found = [tuple(r) for r in found.collect()]
    assert set(found) == wanted and len(found) == len(wanted)


def test_bounds_pass_over_most_documents():
    """Documents of 50 topics: a query about one of them is compared with few others."""
    rng = np.random.default_rng(3)
    terms = np.concatenate([np.sort(rng.choice(20, 8, replace=False)) + 20 * (i % 50) for i in range(5000)])
    docs = lexical.Rows(np.arange(0, 40001, 8), terms, rng.integers(1, 100, 40000))
    ones = np.ones(1000, np.int64)
    query = lexical.Tree(lexical.Rows(np.array([0, 5]), np.arange(100, 105), np.array([9, 3, 4, 1, 1])), ones)
    search = lexical.Search(query, 1000, 10)
    search.add(lexical.Tree(docs, ones), np.column_stack((np.zeros(5000, int), np.arange(5000))))
    vector = np.zeros(1000, np.int64)
    vector[100:105] = [9, 3, 4, 1, 1]
    assert search.best[0][:, 0].tolist() == sorted(docs.times(vector).tolist(), reverse=True)[:10] and search.compared < 1000


def test_whitening_equals_a_dense_computation(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 12)) * np.array([5, 5, 3, 2, *[1] * 8]) + 7
    x[50:150] = x[0]  # copies count once
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0, 2.0]), (905, [])]
    df = spark.createDataFrame([(i, v.tolist(), 5) for i, v in enumerate(x)] + [(*r, 5) for r in odd],
                               "vec_id long, embedding array<double>, n int")
    found = whitening.whiten(df).toPandas()
    grid = np.floor(256 * x).astype(np.int64)
    different = np.unique(grid, axis=0)
    mean = different.mean(axis=0)
    values, vectors = np.linalg.eigh((different - mean).T @ (different - mean) / len(different))
    wanted = (grid - mean) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table.shape == (400, 4) and np.allclose(np.abs(table), np.abs(wanted), atol=1e-9)
    assert (found["n"] == 300).all() and found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"][:4], values[:-5:-1] / values.sum())
    assert found["deviation"][::4].tolist() == ((300 * grid - different.sum(axis=0)) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("values", [[3, 3, 3, 1], [5, 0, 0, 0], [2], [4, 1], [1, 1, 1, 1, 1, 1], [1e8, 1, 1e-4, 1e-4, 0]])
def test_eigenvectors_of_equal_and_missing_variances(values):
    turn, _ = np.linalg.qr(np.random.default_rng(len(values)).normal(size=(len(values),) * 2))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_components(matrix, 4)
    scale = max(values)
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-13 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-12 * scale
    assert np.allclose(whitening.leading_components(np.diag(np.array(values, float)), 1)[0], scale)


def test_no_rows_and_no_variance(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    none = spark.createDataFrame([], DOCS)
    assert whitening.whiten(vectors).count() == whitening.whiten(vectors.limit(0)).count() == 0
    assert simhash.similar_fingerprints(none).count() == 0
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical.ranked_documents(none, items).count() == lexical.ranked_documents(none, items.limit(0)).count() == 0
