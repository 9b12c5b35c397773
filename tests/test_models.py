"""Invariants of the model operators on small inputs built here."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from gridlens.models import  explain
from gridlens.models.prepare import SEQUENCE_INPUTS

T0 = dt.datetime(2024, 1, 1)


def _tiny_tree():
    # a depth-2 tree over 3 features: node arrays as stored models provide them
    return {
        "weight": 1.0,
        "left": np.array([1, 3, 5, -1, -1, -1, -1]),
        "right": np.array([2, 4, 6, -1, -1, -1, -1]),
        "feature": np.array([0, 1, 2, -1, -1, -1, -1]),
        "threshold": np.array([0.5, 0.3, 0.7, 0, 0, 0, 0]),
        "value": np.array([0, 0, 0, 10.0, -4.0, 3.0, 8.0]),
        "cover": np.array([100.0, 60, 40, 45, 15, 10, 30]),
    }


def _expect(tree, x, known):
    """E[f(x) | x_S] by the tree's cover weights (the path-dependent expectation)."""
    def go(i):
        if tree["left"][i] < 0:
            return tree["value"][i]
        l, r = tree["left"][i], tree["right"][i]
        if tree["feature"][i] in known:
            return go(l if x[tree["feature"][i]] <= tree["threshold"][i] else r)
        return (tree["cover"][l] * go(l) + tree["cover"][r] * go(r)) / tree["cover"][i]
    return go(0)


def test_tree_attributions_equal_brute_force_shapley():
    tree = _tiny_tree()
    xs = np.array([[0.2, 0.1, 0.9], [0.9, 0.8, 0.1], [0.5, 0.3, 0.7], [0.7, 0.9, 0.95]])
    phi = explain.tree_shap(tree, xs)
    m = xs.shape[1]
    for row, x in enumerate(xs):
        for j in range(m):
            others = [k for k in range(m) if k != j]
            total = 0.0
            for size in range(m):
                for s in itertools.combinations(others, size):
                    wgt = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                    total += wgt * (_expect(tree, x, set(s) | {j}) - _expect(tree, x, set(s)))
            assert phi[row, j] == pytest.approx(total, abs=1e-9)
        assert phi[row].sum() + explain.expected_value(tree) == pytest.approx(_expect(tree, x, set(range(m))))
