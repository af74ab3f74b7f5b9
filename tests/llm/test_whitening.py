"""Whitened embeddings against the eigenvectors of the whole covariance, on made-up vectors."""

import math

import numpy as np

from bundlelake.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n long, x string"


def test_components_match_the_covariance(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((400, 20)) @ np.diag(1.5 ** np.arange(20)) * 0.05 @ np.linalg.qr(rng.standard_normal((20, 20)))[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points.astype(np.float32))]
    rows += [(1000 + i, rows[7][1]) for i in range(200)] + [(7, rows[7][1]), (None, rows[8][1])]
    odd = [(2000, None), (2001, [None] + [0.0] * 19), (2002, [float("nan")] * 20), (2003, [float("inf")] + [0.0] * 19), (2004, [1e30] * 20)]
    df = spark.createDataFrame([(*r, None, "x") for r in rows + odd + [(3000, [0.0] * 20), (3001, []), (3002, [0.5])]], SCHEMA)
    got = whiten(df).toPandas()
    rows += [(3000, [0.0] * 20), (3001, [0.0] * 20), (3002, [0.5] + [0.0] * 19)]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in rows])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - sums / n) @ vectors[:, :16] / np.sqrt(values[:16])
    got = got.sort_values(["vec_id", "component"], na_position="last", kind="stable")
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    assert got["component"].value_counts().to_dict() == {k: len(rows) for k in range(1, 17)}
    once = got[(got["vec_id"] != 7) & got["vec_id"].notna()]
    place = [i for i in order if rows[i][0] not in (7, None)]
    values_got = once["whitened"].to_numpy().reshape(-1, 16)
    sign = np.sign((values_got * want[place]).sum(0))
    assert np.allclose(values_got * sign, want[place], atol=1e-7)
    assert np.allclose(once["explained"].to_numpy()[:16], values[:16] / values.sum(), rtol=1e-9)
    assert once["deviation"].tolist()[::16] == [int(((n * x[i] - sums) ** 2).sum()) for i in place]
    assert set(got["n"]) == {n} and got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9


def test_dependent_columns_and_small_tables(spark):
    rng = np.random.default_rng(4)
    flat = rng.standard_normal((60, 3)).round(1)
    flat = np.concatenate([flat, flat, np.ones((60, 2))], 1)
    make = lambda vectors: spark.createDataFrame([(i, v, 0, "") for i, v in enumerate(vectors)], SCHEMA)
    found = whiten(make(flat.tolist())).toPandas()
    assert found["component"].max() in (3, 4, 5, 6) and found["identity_error"].max() < 1e-4
    assert whiten(make([[1.0, 2.0]] * 5)).count() == 0
    assert whiten(make([]).limit(0)).count() == 0
    assert whiten(make([None, []])).count() == 0
    two = whiten(make([[0.0], [1.0], [1.0]])).toPandas().sort_values("vec_id")
    assert np.allclose(two["whitened"].abs(), 1) and two["n"].tolist() == [2, 2, 2]


def test_sums_beyond_a_long_are_null(spark):
    df = spark.createDataFrame([(1, [2.0**38], 0, ""), (2, [-(2.0**38)], 0, ""), (3, [0.0], 0, "")], SCHEMA)
    assert {r["vec_id"]: r["deviation"] for r in whiten(df).collect()} == {1: None, 2: None, 3: 0}
