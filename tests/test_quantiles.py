"""Exact quantiles against NumPy, with brackets that need narrowing several times."""

import numpy as np
import pytest

from tillsight.operators import quantiles as Q

PS = [0.0, 0.0999, 0.1, 0.25, 0.5, 0.77, 0.9, 1.0]


@pytest.mark.parametrize("window, accuracy", [(20_000, 10_000), (50, 10_000), (20, 100)])
def test_quantiles_equal_numpy(spark, window, accuracy, monkeypatch):
    monkeypatch.setattr(Q, "MOST_ACCURACY", accuracy)
    rng = np.random.default_rng(5)
    columns = {"skewed": rng.lognormal(3, 2, 6000), "tied": rng.integers(0, 4, 6000) * 1.5, "same": np.full(6000, 7.0), "edge": np.r_[rng.uniform(0, 7, 600), np.full(4800, 7.0), rng.uniform(7, 9, 600)]}
    rows = [tuple(map(float, r)) for r in zip(*columns.values())] + [(None,) * 4] * 10
    df = spark.createDataFrame(rows, "skewed double, tied double, same double, edge double")
    got = Q.exact_quantiles(df, {c: PS for c in columns}, window)
    for c, values in columns.items():
        assert [got[c][p] for p in PS] == pytest.approx(list(np.quantile(values, PS)), rel=1e-12)
    lower = Q.lower_rank_quantiles(df, "skewed", PS, window)
    assert [lower[p] for p in PS] == list(np.quantile(columns["skewed"], PS, method="lower"))
    assert Q.exact_quantiles(df.limit(0), {"tied": [0.5]}) == {"tied": {0.5: None}}
