"""Model jobs over the smallest tables: coefficients agree with the leaderboard's train errors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from homelens.plans import housing, models
from homelens.plans import presets as P


def test_coefficients_reproduce_train_errors(spark, small_dir):
    coefs = models.model_coefficients(spark, small_dir).collect()
    board = {(r["split"], r["model"]): r["rmse"] for r in models.model_comparison(spark, small_dir).collect()}
    design, _ = models.comparison_models(spark, small_dir)
    train = design.filter(F.col("split") == "train")
    by_model: dict = {}
    for r in coefs:
        by_model.setdefault(r["model"], []).append((r["term"], r["coefficient"]))
    assert set(by_model) == {m for _, m in board}
    for model, terms in by_model.items():
        pred = F.lit(0.0)
        for term, c in terms:
            pred = pred + (F.lit(c) if term == "intercept" else F.lit(c) * F.col(term))
        rmse = train.select(F.sqrt(F.avg((F.col("logerror") - pred) ** 2)).alias("e")).first()["e"]
        assert rmse == pytest.approx(board[("train", model)], rel=1e-9)


def test_county_split_errors_follow_from_the_split_rows(spark, small_dir):
    rows = models.split_and_scale(spark, small_dir).toPandas()
    names = [f"{c}_scaled" for c in P.MODEL_FEATURES]
    design = np.column_stack([np.ones(len(rows)), rows[names].to_numpy(dtype=float)])
    train = (rows["split"] == "train").to_numpy()
    weights = np.linalg.lstsq(design[train], rows["logerror"][train], rcond=None)[0]
    rows["linear"] = (rows["logerror"] - design @ weights) ** 2
    rows["baseline"] = (rows["logerror"] - rows["logerror"][train].mean()) ** 2
    expected = rows.groupby(["fips", "split"])
    got = models.county_split_errors(spark, small_dir).toPandas().set_index(["fips", "split"])
    assert set(got.index) == set(expected.groups)
    for key, part in expected:
        figures = [len(part), part["logerror"].mean(), part["baseline"].mean() ** 0.5, part["linear"].mean() ** 0.5]
        assert got.loc[key].tolist() == pytest.approx(figures, rel=1e-6)


def test_unsold_homes_are_scored_by_the_model_of_the_sold(spark, odd_dir):
    scored = models.score_unsold_homes(spark, odd_dir).toPandas()
    terms = dict(tuple(r) for r in models.linear_regression(spark, odd_dir).collect())
    sold = housing.clean_homes(spark, odd_dir).toPandas()
    homes = housing.unsold_homes(spark, odd_dir).toPandas().set_index("id")
    assert len(scored) == len(homes) and scored["id"].is_unique
    parcels = {r["parcelid"] for r in housing.read_predictions(spark, odd_dir).select("parcelid").collect()}
    assert parcels.isdisjoint(scored["parcelid"])
    for r in scored.head(50).itertuples(index=False):
        expected = terms["intercept"] + sum(
            terms[c] * (homes.loc[r.id, c] - sold[c].min()) / ((sold[c].max() - sold[c].min()) or 1) for c in P.MODEL_FEATURES)
        assert r.predicted_logerror == pytest.approx(expected, rel=1e-6, abs=1e-9)


def test_every_extract_row_is_clean_or_rejected_with_reasons(spark, odd_dir):
    pair = lambda rows: {(r["id"], r["prediction_id"]) for r in rows}
    rejected = housing.rejected_homes(spark, odd_dir).collect()
    extract = {(r["id"], r["prediction_id"]): r for r in housing.property_extract(spark, odd_dir).collect()}
    clean = pair(housing.clean_homes(spark, odd_dir).select(*P.KEYS).collect())
    assert pair(rejected).isdisjoint(clean) and pair(rejected) | clean == set(extract)
    assert len(rejected) == len(pair(rejected))
    for r in rejected:
        home, reasons = extract[r["id"], r["prediction_id"]], r["reasons"]
        assert reasons and len(set(reasons)) == len(reasons)
        assert ("rooms" in reasons) == (not ((home["bedroomcnt"] or 0) > 0 and (home["bathroomcnt"] or 0) > 0))
        assert ("land_use" in reasons) == (home["propertylandusetypeid"] not in P.SINGLE_UNIT_LAND_USES)
        assert ("bathroomcnt" in reasons) == (home["bathroomcnt"] is None or home["bathroomcnt"] > 7)
