"""Clustering jobs over the smallest tables, against pandas summaries of the same labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from homelens.plans import clusters
from homelens.plans import presets as P
from homelens.plans.models import split_and_scale


def test_cluster_error_profile_matches_pandas(spark, small_dir):
    got = {(r["preset"], r["cluster"]): r for r in clusters.cluster_error_profile(spark, small_dir).collect()}
    train = split_and_scale(spark, small_dir).filter(F.col("split") == "train")
    labels = clusters.preset_labels(train, clusters.fit_presets(train)).toPandas()
    n_train = train.count()
    expected = labels.groupby(["preset", "cluster"])["logerror"].agg(["count", "mean", "median", "std", "min", "max"])
    assert set(got) == set(expected.index)
    for preset in labels["preset"].unique():
        assert sum(r["n"] for (p, _), r in got.items() if p == preset) == n_train
    for key, row in expected.iterrows():
        r = got[key]
        assert r["n"] == row["count"]
        for stat in ("mean", "median", "min", "max"):
            assert r[stat] == pytest.approx(row[stat])
        if row["count"] > 1:
            assert r["std"] == pytest.approx(row["std"])


def test_choose_k_takes_the_sharpest_bend(spark):
    """Made-up curves: one bends at 4, one has two equal bends, one was fitted only up to k = 3."""
    curves = {"bent": {2: 100.0, 3: 70.0, 4: 40.0, 5: 35.0, 6: 31.0}, "tied": {2: 50.0, 3: 40.0, 4: 38.0, 5: 28.0, 6: 26.0},
              "short": {2: 9.0, 3: 0.5}}
    rows = [(p, k, c, total / 2) for p, curve in curves.items() for k, total in curve.items() for c in (0, 1)]
    elbow = spark.createDataFrame(rows, "preset string, k int, cluster int, sse double")
    got = {r["preset"]: r for r in clusters.choose_k(elbow, range(2, 7)).collect()}
    assert {p: (r["k"], r["bend"]) for p, r in got.items()} == {"bent": (4, 25.0), "tied": (3, 8.0), "short": (3, 8.0)}
    assert got["short"]["totals"] == [9.0, 0.5, 0.0, 0.0, 0.0]


def test_elbow_and_its_choice(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(P, "ELBOW_K_RANGE", range(2, 6))
    elbow = clusters.kmeans_elbow(spark, odd_dir).toPandas()
    homes = clusters.scaled_for_clustering(spark, odd_dir, sorted({c for cs, _ in P.CLUSTER_PRESETS.values() for c in cs}))
    points = homes.toPandas()
    homes.unpersist()
    for (preset, k), rows in elbow.groupby(["preset", "k"]):
        x = points[[f"{c}_scaled" for c in P.CLUSTER_PRESETS[preset][0]]].to_numpy()
        centroids = np.array(rows.sort_values("cluster")["centroid"].tolist())
        nearest = ((x[:, None] - centroids) ** 2).sum(axis=2)
        assert len(rows) == k and rows["size"].sum() == len(x) and rows["size"].min() > 0
        assert rows["sse"].sum() == pytest.approx(nearest.min(axis=1).sum(), abs=1e-9)
    totals = elbow.groupby(["preset", "k"])["sse"].sum()
    chosen = clusters.choose_k(spark.createDataFrame(elbow[["preset", "k", "sse"]]), P.ELBOW_K_RANGE).collect()
    assert {r["preset"] for r in chosen} == set(P.CLUSTER_PRESETS)
    for r in chosen:
        assert r["totals"] == pytest.approx([totals[r["preset"], k] for k in P.ELBOW_K_RANGE])
        bends = np.diff(r["totals"], 2)
        assert r["k"] == 3 + int(np.argmax(bends)) and r["bend"] == pytest.approx(bends.max())


def test_homes_are_built_once_for_all_fits(spark, odd_dir, monkeypatch):
    """The ranges and the scaled columns come from one run of the cleaning job."""
    runs, built = spark.sparkContext.accumulator(0), clusters.housing.clean_homes

    @F.udf("double")
    def counted(value):
        runs.add(1)
        return value

    counted = counted.asNondeterministic()
    monkeypatch.setattr(clusters.housing, "clean_homes", lambda *a: built(*a).withColumn("latitude", counted("latitude")))
    homes = clusters.scaled_for_clustering(spark, odd_dir, clusters.LOCATION)
    rows = homes.count()
    homes.unpersist()
    assert runs.value == rows > 0


def test_homes_are_not_built_again_after_the_location_fit(spark, odd_dir):
    for job in (clusters.location_kmeans, clusters.location_cluster_assign):
        plan = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
        assert "properties_2017" not in plan and "Exchange" not in plan


def test_cluster_features_mark_the_nearest_centroid(spark, odd_dir):
    rows = clusters.cluster_features(spark, odd_dir).toPandas()
    for preset, (_, k) in P.CLUSTER_PRESETS.items():
        flags = rows[[f"{preset}_cluster_{i}" for i in range(k)]].to_numpy()
        assert (flags.sum(axis=1) == 1).all() and (flags.argmax(axis=1) == rows[f"{preset}_cluster"]).all()
    centroids = rows.groupby("location_cluster")[["centroid_latitude", "centroid_longitude"]]
    assert (centroids.nunique() == 1).all(axis=None)
    train = rows[rows["split"] == "train"].groupby("location_cluster")
    assert train["latitude_scaled"].mean().to_numpy() == pytest.approx(centroids.first()["centroid_latitude"].to_numpy(), abs=1e-9)


def test_a_split_of_some_measurements_has_the_same_rows(spark, odd_dir):
    names = ["age", "taxrate"]
    some = split_and_scale(spark, odd_dir, measurements=names)
    assert some.columns == [*P.UNSCALED_COLUMNS, *names, "split", *(f"{c}_scaled" for c in [*names, "logerror"])]
    whole = split_and_scale(spark, odd_dir).select(*some.columns)
    assert some.count() > 0 and sorted(some.collect()) == sorted(whole.collect())


def test_homes_are_shuffled_with_finished_features_only(spark, odd_dir):
    """What a feature is made of, or only tested, stays where the homes are read."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")  # only the lookups are smaller
    try:
        homes = clusters.housing.clean_homes(spark, odd_dir).select(*P.KEYS, "logerror", "taxrate")
        plan = spark._jvm.PythonSQLUtils.explainString(homes._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = [part for part in plan.split("\n\n") if "Exchange\n" in part and "Broadcast" not in part]
    assert any("taxrate#" in part for part in shuffled)
    assert not any(f"{c}#" in part for part in shuffled for c in ("taxamount", "taxvaluedollarcnt", "roomcnt", "yearbuilt"))
