"""Hard negatives, whitening and language identification on small invented rows, against brute force."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.hard_negatives import mine_hard_negatives
from footfall.llm.language_id import codewords, identify_languages
from footfall.llm.whitening import product_sums, whiten

VECTORS = "vec_id long, embedding array<double>, label int, part string, windows string"
#: Vectors that take no part, with the names of internal columns as further columns.
ODD = [(900, None, 1, "p", None), (901, [float("nan")] * 6, 1, "p", None), (902, [None] * 6, 2, "p", None), (903, [float("inf")] * 6, 2, "p", None)]


def negatives_by_hand(rows, anchors):
    rows = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label in rows if label is not None}
    out = {}
    for a in (i for i in rows if i in anchors):
        score = {i: sum(x * y for x, y in zip(rows[a][0], v, strict=True)) for i, (v, _) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][1] == rows[a][1]][:5]:
            fits = [i for i in order if rows[i][1] != rows[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, k): (i, score[p], score[i]) for k, i in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("part_rows,pack_rows", [(10_000, 10_000), (40, 3)])
def test_hard_negatives_equal_all_pairs(spark, part_rows, pack_rows):
    """Few distinct values make many ties; a third of all vectors are the same; one has no label."""
    r = random.Random(3)
    rows = [(i, [r.choice([-1.0, -0.5, 0.0, 0.25, 1.0]) for _ in range(6)] if i % 3 else [0.5] * 6, r.choice([0, 1, 1, 2])) for i in range(400)]
    rows.append((400, [1.0] * 6, None))
    table = spark.createDataFrame([(*x, "p", None) for x in rows] + ODD + [(*rows[7], "p", None)], VECTORS)
    found = mine_hard_negatives(table, F.col("vec_id") % 25 == 0, part_rows=part_rows, pack_rows=pack_rows).collect()
    got = {(x.anchor_id, x.positive_id, x.rank): (x.negative_id, x.positive_score, x.negative_score) for x in found}
    assert len(got) == len(found) > 100
    assert got == negatives_by_hand(rows, set(range(0, 400, 25)))


def test_nodes_below_nodes_lose_no_candidate(spark):
    """Tight groups round twelve centres make deep trees."""
    r = np.random.default_rng(1)
    centres = r.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + r.normal(size=8) * 0.02).tolist(), int(i * 7 % 3)) for i in range(3000)]
    table = spark.createDataFrame([(*x, "p", None) for x in rows], VECTORS)
    found = mine_hard_negatives(table, F.col("vec_id") % 500 == 0).collect()
    assert {(x.anchor_id, x.positive_id, x.rank): (x.negative_id, x.positive_score, x.negative_score) for x in found} == negatives_by_hand(rows, set(range(0, 3000, 500)))


def test_bit_planes_count_exact_products():
    r = np.random.default_rng(2)
    for values in (r.integers(-5, 900, (130, 7)), r.integers(-(2**61), 2**61, (70, 3)), np.full((3, 2), 7)):
        whole = values.astype(object)
        assert (product_sums(values) == whole.T @ whole).all()


def test_whitening_equals_numpy(spark):
    r = np.random.default_rng(4)
    data = r.normal(size=(300, 6)) @ r.normal(size=(6, 6))
    rows = [(i, v.tolist(), 1, "p", None) for i, v in enumerate(data)]
    rows += [rows[5], (None, rows[6][1], 1, "p", None), *ODD]
    got = whiten(spark.createDataFrame(rows, VECTORS).repartition(3), components=4).toPandas()
    x = np.floor(1024 * np.vstack([data, data[5], data[6]])).astype(np.int64) + 100_000
    away = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * len(x) and set(got.n) == {len(x)} and got.identity_error.max() < 1e-9
    for r in got[got.vec_id.notna()].itertuples():
        i, k = int(r.vec_id), -r.component
        assert int(r.deviation) == away[i]
        assert abs(r.whitened) == pytest.approx(abs((x[i] - x.mean(axis=0)) @ vectors[:, k]) / values[k] ** 0.5, abs=1e-6)
        assert r.explained == pytest.approx(values[k] / values.sum())


def test_whitening_without_variance_or_rows(spark):
    same = whiten(spark.createDataFrame([(i, [1.0, 2.0], 1, "p", None) for i in range(3)], VECTORS)).collect()
    assert len(same) == 6 and {(r.whitened, r.deviation, r.identity_error) for r in same} == {(None, 0, 0.0)}
    # The second entry is beyond 64 bits, and the last vector is shorter.
    huge = whiten(spark.createDataFrame([(1, [1.0, 1e300], 1, "p", None), (2, [2.0], 1, "p", None)], VECTORS)).collect()
    assert [r.whitened is None for r in sorted(huge, key=lambda r: (r.vec_id, r.component))] == [False, True] * 2
    assert whiten(spark.createDataFrame(ODD, VECTORS)).count() == 0


def test_codewords_tell_any_two_languages_apart():
    for n in (2, 3, 4, 6, 20, 60):
        code = codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(apart) >= (2 ** (n - 2) if n <= 6 else 7)
        assert (abs(code.sum(axis=0)) < n).all()


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = identify_languages(docs, F.col("doc_id") % 4 == 2).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.99 and 0 <= right[1] <= right[2] <= 1


def test_languages_of_odd_rows(spark):
    """Invented words of two made-up languages."""
    schema = "doc_id long, text string, lang string, part string, held_out string"
    texts = [(i, "zuzu kazu zuka " * (i % 9 + 1), "zz", "p", None) for i in range(40)] + [(i, "ölö plö öpö " * 3, "öö", "p", None) for i in range(40, 80)]
    odd = [(100, None, "zz"), (101, "", "zz"), (102, "12 + 3 = 15\n", "zz"), (103, "öööö", None), (None, "kazuka", None), (None, "kazuka", None), (104, "zuka " * 200_000, None)]
    odd.append((105, "zuka zuzu kazu ölö öpö plö", None))
    got = identify_languages(spark.createDataFrame(texts + [(*x, "p", None) for x in odd], schema), F.col("doc_id") >= 100).collect()
    by_id = {r.doc_id: r.lang_pred for r in got}
    assert len(got) == 88 and [by_id[i] for i in (0, 41, 100, 101, 102, 103, None, 104)] == ["zz", "öö", "und", "und", "und", "öö", "zz", "zz"]
    assert {r.doc_id for r in got if r.score == 0} == {100, 101, 102}
    none = identify_languages(spark.createDataFrame(texts, schema), F.lit(True)).collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0.0)}
    assert identify_languages(spark.createDataFrame([], schema), F.lit(False)).count() == 0
