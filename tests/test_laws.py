"""Properties the jobs promise, checked on the smallest landed tables."""

import numpy as np
import pytest
from tillsight.plans import clustering as P


def lloyd(x, centres, iters=300):
    for _ in range(iters):
        lab = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([x[lab == j].mean(axis=0) if (lab == j).any() else centres[j] for j in range(len(centres))])
        if np.allclose(new, centres):
            break
        centres = new
    lab = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    return sum(((x[lab == j] - x[lab == j].mean(axis=0)) ** 2).sum() for j in set(lab))


def kmeanspp_best(x, k, seeds=10):
    best = np.inf
    for seed in range(seeds):
        rng = np.random.default_rng(seed)
        c = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d2 = np.min([((x - ci) ** 2).sum(axis=1) for ci in c], axis=0)
            c.append(x[rng.choice(len(x), p=d2 / d2.sum())])
        best = min(best, lloyd(x, np.array(c)))
    return best


def test_prediction_equals_training_labels(spark, sf0001):
    trained = {r["customer_id"]: (r["segment_id"], r["segment_name"]) for r in P.kmeans_segmentation(spark, sf0001).collect()}
    predicted = {r["customer_id"]: (r["segment_id"], r["segment_name"]) for r in P.predict_segment(spark, sf0001).collect()}
    assert predicted == trained
    ids = sorted({v[0] for v in trained.values()})
    assert ids == list(range(len(ids)))
