"""Recommendations, topics and item ranks against planted groups and a direct solution."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from storelens.jobs import sessions


def test_item_ranks_solve_the_surfers_equation(spark, sf001):
    got = {r[0]: r[1] for r in sessions.item_rank(spark, sf001).collect()}
    moves = sessions.next_item_transitions(spark, sf001).collect()
    place = {item: k for k, item in enumerate(sorted({i for m in moves for i in m[:2]}))}
    walk = np.zeros((len(place),) * 2)
    for m in moves:
        walk[place[m[0]], place[m[1]]] = m[2]
    out = walk.sum(1, keepdims=True)
    walk = np.where(out > 0, walk / np.maximum(out, 1), 1 / len(place))
    ranks = np.linalg.solve(np.eye(len(place)) - 0.85 * walk.T, np.full(len(place), 0.15 / len(place)))
    assert got == pytest.approx({item: ranks[k] for item, k in place.items()}, rel=1e-4)
