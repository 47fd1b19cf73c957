"""Density clusters against a version that compares all points."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from homelens.operators.density import density_clusters
from homelens.plans import clusters, housing


def brute_force(rows: list[tuple], radius: float, least: int) -> dict:
    """``{key: (is_core, cluster)}`` of rows (key, label, x, y)."""
    placed = [r for r in rows if r[2] is not None and r[3] is not None and not math.isnan(r[2] + r[3])]
    xy = np.array([r[2:] for r in placed], dtype=float).reshape(-1, 2)
    apart = np.sqrt((xy[:, None, 0] - xy[None, :, 0]) ** 2 + (xy[:, None, 1] - xy[None, :, 1]) ** 2)
    core = (apart <= radius).sum(axis=1) >= least
    cluster = [None] * len(placed)
    for start in sorted(np.flatnonzero(core), key=lambda i: placed[i][1]):
        waiting = [start] if cluster[start] is None else []
        while waiting:
            i = waiting.pop()
            if cluster[i] is None:
                cluster[i] = placed[start][1]
                waiting += [j for j in np.flatnonzero(core & (apart[i] <= radius)) if cluster[j] is None]
    out = {r[0]: (False, None) for r in rows}
    for i, r in enumerate(placed):
        near = [(apart[i, j], cluster[j]) for j in np.flatnonzero(core & (apart[i] <= radius))]
        out[r[0]] = (bool(core[i]), cluster[i] if core[i] else min(near)[1] if near else None)
    return out


def found(spark, rows: list[tuple], radius: float, least: int) -> dict:
    table = spark.createDataFrame(rows, "key long, label long, x double, y double").repartition(3)
    return {r["key"]: (r["is_core"], r["cluster"]) for r in density_clusters(table, "x", "y", "label", radius, least).collect()}


def test_scattered_crowded_and_missing_points(spark):
    pick = np.random.default_rng(5)
    spots = np.concatenate([pick.random((250, 2)), 0.5 + pick.normal(scale=0.006, size=(400, 2)), np.repeat([[0.9, 0.1]], 60, axis=0),
                            [[-0.0, 0.0], [0.0, -0.0]], -pick.random((40, 2)) / 8])
    rows = [(i, int(label), *map(float, p)) for i, (label, p) in enumerate(zip(pick.permutation(len(spots)), spots))]
    rows += [(-1, -1, None, 0.5), (-2, -2, 0.5, math.nan), (-3, -3, None, None)]
    for least in (1, 5):
        expected = brute_force(rows, 0.03, least)
        assert found(spark, rows, 0.03, least) == expected
        assert len({c for _, c in expected.values()}) > 2


def test_two_crowds_that_barely_touch_or_miss(spark):
    """Both sides hold many points along facing lines; only one pair decides."""
    left = [(0.0, i / 4000) for i in range(300)]
    for shift, together in ((1e-12, False), (-1e-12, True)):
        right = [(0.1 + 1e-6, i / 4000) for i in range(300)] + [(0.1 + shift, 0.03)]
        rows = [(i, i, *p) for i, p in enumerate(left + right)]
        got = found(spark, rows, 0.1, 5)
        assert got == brute_force(rows, 0.1, 5)
        assert (len({c for _, c in got.values()}) == 1) is together


def test_a_point_between_two_clusters_joins_the_smaller_name(spark):
    left = [(i, 50 + i, x, 0.0) for i, x in enumerate([0.0] * 2 + [-0.5] * 6)]
    right = [(i, i, x, 0.0) for i, x in enumerate([2.0] * 2 + [2.5] * 6, start=8)]
    rows = [*left, *right, (16, 1, 1.0, 0.0)]  # the last has 5 neighbours, 2 on each side
    got = found(spark, rows, 1.0, 6)
    assert got == brute_force(rows, 1.0, 6)
    assert (got[0], got[8], got[16]) == ((True, 50), (True, 8), (False, 8))


def test_no_points(spark):
    assert found(spark, [], 0.1, 3) == {}
    assert found(spark, [(1, 1, None, 1.0)], 0.1, 3) == {1: (False, None)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_areas_of_dense_sales(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    homes = housing.clean_homes(spark, root).select("id", "prediction_id", "latitude", "longitude").toPandas()
    for c in ("latitude", "longitude"):
        homes[c] = (homes[c] - homes[c].min()) / (homes[c].max() - homes[c].min())
    rows = [((int(r.id), int(r.prediction_id)), int(r.id), r.latitude, r.longitude) for r in homes.itertuples()]
    got = defaultdict(list)
    for r in clusters.density_clusters(spark, root).collect():
        got[r["id"], r["prediction_id"]].append((r["is_core"], r["cluster"]))
    assert dict(got) == {key: [value] for key, value in brute_force(rows, 0.01, 5).items()}
