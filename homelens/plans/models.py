"""Regression jobs on the clean homes: scaling, baseline, least squares and its variants,
feature selection, scoring and the model leaderboard."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homelens.functions.columns import numeric_columns
from homelens.operators import cleaning, features, regression, validation
from homelens.operators.clustering import assign, fit_kmeans, refine
from homelens.operators.quantiles import exact_quantiles
from homelens.plans import housing
from homelens.plans import presets as P
from homelens.session import cached, scratch_path
from homelens.sources.files import write_and_read

TERM_SCHEMA = "term string, coefficient double"


def scaled_homes(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Clean homes with ``columns`` min-max scaled (in place) over all rows; persisted for reuse."""
    homes = housing.clean_homes(spark, root).persist()
    return features.min_max_scale(homes, columns, suffix="")


def _moments(spark, root, cols=P.MODEL_FEATURES):
    homes = scaled_homes(spark, root, cols)
    return homes, regression.moments(homes, cols, "logerror")[()]


def _terms_frame(spark: SparkSession, rows: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(rows, TERM_SCHEMA)


def split_and_scale(spark: SparkSession, root: str, output: str | None = None,
                    measurements: Sequence[str] | None = None) -> DataFrame:
    """Modelling split of the clean homes with min-max scaled features fitted on train rows only.

    Every measurement except keys, codes and the target gets ``<col>_scaled``; ``logerror_scaled``
    uses the same train bounds. The scaled split table is written (to ``output``, or under the
    session's checkpoint folder) and read back, so later fits start from a stored table.

    A job that uses only some ``measurements`` names them. The table then has all of its rows, but no
    other measurements, which needn't be shuffled and stored.
    """
    homes = housing.clean_homes(spark, root)
    if measurements is not None:
        homes = homes.select(*P.UNSCALED_COLUMNS, *measurements)
    split = features.three_way_split(homes, P.MODELLING_SPLIT, keys=P.KEYS).persist()
    cols = numeric_columns(homes, exclude=P.UNSCALED_COLUMNS) + ["logerror"]
    train = split.filter(F.col("split") == "train")
    scaled = features.min_max_scale(split, cols, fit_on=train)
    path = output or scratch_path(spark, f"scaled_split_{uuid.uuid4().hex}")
    result = write_and_read(scaled, path)
    split.unpersist()
    return result


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """Degree-2 expansion of four scaled home features (bias, linear terms, products)."""
    homes = scaled_homes(spark, root, P.POLYNOMIAL_INPUTS)
    return features.polynomial_features(homes, P.POLYNOMIAL_INPUTS, keep=P.KEYS)


def baseline_model(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of predicting every clean home's estimate error by the mean (the population deviation)."""
    with cached(housing.clean_homes(spark, root)) as homes:
        median = exact_quantiles(homes, ["logerror"], [0.5])[0]["value"]
    return homes.agg(F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean_logerror"),
                     F.lit(median).cast("double").alias("median_logerror"),
                     F.stddev_pop("logerror").alias("rmse"))


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of estimate error on the eleven scaled home features, with intercept."""
    _, m = _moments(spark, root)
    return _terms_frame(spark, regression.least_squares(m).terms())


def polynomial_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least squares on all degree-2 terms of four scaled features, plus the in-sample RMSE."""
    homes = scaled_homes(spark, root, P.POLYNOMIAL_INPUTS)
    terms = [name for name, _ in features.polynomial_terms(P.POLYNOMIAL_INPUTS)]
    design = features.polynomial_features(homes, P.POLYNOMIAL_INPUTS, keep=["logerror"])
    m = regression.moments(design, terms, "logerror", centred=False)[()]
    fit = regression.least_squares(m)
    rmse = (regression.in_sample_sse(m, fit) / m.n) ** 0.5
    return _terms_frame(spark, fit.terms(intercept_name=None) + [("rmse", rmse)])


def lasso_regression(spark: SparkSession, root: str) -> DataFrame:
    """L1-penalised regression (penalty 1) on centred unit-norm columns of the scaled features."""
    _, m = _moments(spark, root)
    return _terms_frame(spark, regression.lasso_unit_norm(m, P.LASSO_ALPHA).terms())


def ridge_regression(spark: SparkSession, root: str) -> DataFrame:
    """Squared-penalty regression (penalty 0.1) on the scaled features."""
    _, m = _moments(spark, root)
    return _terms_frame(spark, regression.ridge(m, P.RIDGE_ALPHA).terms())


def rfe_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Recursive feature elimination down to five features; every feature's rank."""
    _, m = _moments(spark, root)
    ranks, _ = regression.recursive_elimination(m, P.RFE_KEEP)
    return spark.createDataFrame(sorted(ranks.items()), "feature string, rank int")


def top_ranked_features(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-ranked features by recursive elimination (rank, then name)."""
    return rfe_ranking(spark, root).orderBy("rank", "feature").limit(10)


def rfe_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least squares refitted on the four features that survive recursive elimination."""
    _, m = _moments(spark, root)
    _, survivors = regression.recursive_elimination(m, P.RFE_REFIT_KEEP)
    sub = m.subset(survivors)
    fit = regression.least_squares(sub)
    rmse = (regression.in_sample_sse(sub, fit) / sub.n) ** 0.5
    return _terms_frame(spark, fit.terms() + [("rmse", rmse)])


def select_k_best(spark: SparkSession, root: str) -> DataFrame:
    """Univariate F score of each scaled feature against estimate error; the best five flagged."""
    _, m = _moments(spark, root)
    scores = regression.univariate_f_scores(m)
    ranked = sorted([(n, f) for n, (f, _) in scores.items() if f is not None], key=lambda t: (-t[1], t[0]))
    chosen = {n for n, _ in ranked[:P.K_BEST]}
    rows = [(n, scores[n][0], scores[n][1], n in chosen) for n in m.names]
    return spark.createDataFrame(rows, "feature string, f_score double, p_value double, selected boolean")


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per-home predictions of the linear model and the mean baseline beside the actual error."""
    homes, m = _moments(spark, root)
    fit = regression.least_squares(m)
    return homes.select(*P.KEYS, "logerror", fit.prediction().alias("yhat_lm"),
                        F.lit(m.y_mean).alias("yhat_baseline"))


def r2_score(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of determination and RMSE of the linear model on its own rows, and the baseline's."""
    scored = score_rows(spark, root)
    err = F.col("logerror") - F.col("yhat_lm")
    base = F.col("logerror") - F.col("yhat_baseline")
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg(err * err)).alias("rmse_lm"),
                      F.sqrt(F.avg(base * base)).alias("rmse_baseline"),
                      (F.lit(1.0) - F.try_divide(F.sum(err * err), F.sum(base * base))).alias("r2"))


def county_models(spark: SparkSession, root: str) -> DataFrame:
    """A separate least-squares model per county: one grouped moment pass, one solve per county."""
    with cached(housing.clean_homes(spark, root)) as homes:
        per_county = regression.moments(homes, P.COUNTY_MODEL_FEATURES, "logerror", by=["fips"])
    rows = []
    for (fips,), m in sorted(per_county.items()):
        fit = regression.least_squares(m)
        rmse = (regression.in_sample_sse(m, fit) / m.n) ** 0.5
        rows += [(fips, term, coef, m.n, rmse) for term, coef in fit.terms()]
    return spark.createDataFrame(rows, "fips int, term string, coefficient double, n bigint, rmse double")


def county_split_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error of the mean baseline and the linear model per county and split.

    Both are fitted once, on the train rows of all counties, so the table shows where the
    estimate error is least predictable.
    """
    frame = split_and_scale(spark, root, measurements=P.MODEL_FEATURES)
    scaled = [f"{c}_scaled" for c in P.MODEL_FEATURES]
    m = regression.moments(frame.filter(F.col("split") == "train"), scaled, "logerror")[()]
    return frame.groupBy("fips", "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean_logerror"),
        regression.rmse_expr("logerror", F.lit(m.y_mean)).alias("baseline_rmse"),
        regression.rmse_expr("logerror", regression.least_squares(m).prediction()).alias("linear_rmse"))


def monthly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well earlier sales alone would have predicted each month's estimate errors.

    For every month, the mean baseline and the linear model are fitted on all earlier months. One
    pass gives each month's cross products; their running sums are the earlier months', so no
    row is read again. The linear error is missing while earlier sales don't determine the model.
    """
    names = P.MODEL_FEATURES
    with cached(housing.clean_homes(spark, root)) as homes:
        scaled = features.min_max_scale(homes, names, suffix="").withColumn("month", F.trunc("transactiondate", "month"))
        by_month = regression.cross_products(scaled, [*names, "logerror"], by=["month"])
    rows, before = [], None
    for (month,), products in sorted(by_month.items()):
        baseline = linear = None
        if before is not None:
            earlier = regression.moments_of(before, names)
            baseline = regression.rmse_of(products, names, regression.LinearFit([], np.zeros(0), earlier.y_mean))
            if regression.determined(earlier):
                linear = regression.rmse_of(products, names, regression.least_squares(earlier))
        rows.append((month, 0 if before is None else round(before[0, 0]), round(products[0, 0]), baseline, linear))
        before = products if before is None else before + products
    return spark.createDataFrame(rows, "month date, n_train bigint, n bigint, baseline_rmse double, linear_rmse double")


def _linear(products: np.ndarray, names: list[str]) -> regression.LinearFit:
    return regression.least_squares(regression.moments_of(products, names))


def _lasso(products: np.ndarray, names: list[str]) -> regression.LinearFit:
    return regression.lasso_unit_norm(regression.moments_of(products, names), P.LASSO_ALPHA)


def _ridge(products: np.ndarray, names: list[str]) -> regression.LinearFit:
    return regression.ridge(regression.moments_of(products, names), P.RIDGE_ALPHA)


def _refitted_survivors(products: np.ndarray, names: list[str]) -> regression.LinearFit:
    m = regression.moments_of(products, names)
    return regression.least_squares(m.subset(regression.recursive_elimination(m, P.RFE_REFIT_KEEP)[1]))


def _fold() -> Column:
    """All sales of a parcel share a fold, so no model is tested on a home that it has seen."""
    return F.pmod(F.col("parcelid"), F.lit(P.FOLDS)).cast("int")


def model_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Whether any regression model beats the mean on parcels that it has never seen: errors per fold."""
    models = {"baseline": validation.mean_only, "linear": _linear, "lasso": _lasso, "ridge": _ridge, "rfe": _refitted_survivors}
    with cached(housing.clean_homes(spark, root).withColumn("fold", _fold())) as homes:
        errors = validation.fold_errors(homes, P.MODEL_FEATURES, "logerror", "fold", models)
        curved = validation.fold_errors(homes, P.POLYNOMIAL_INPUTS, "logerror", "fold", {"polynomial": validation.with_bias_term},
                                        polynomial=True)
    rows = [(model, fold, found["n"], found[model]) for table in (errors, curved) for (fold,), found in table.items()
            for model in found if model != "n"]
    return spark.createDataFrame(rows, "model string, fold int, n bigint, rmse double")


def outlier_impact(spark: SparkSession, root: str) -> DataFrame:
    """What outliers cost: errors on unseen parcels once homes with extreme values are removed.

    Outliers lie above the upper fence of a feature. They are removed for one feature at a time, and for
    ``any`` of them. Each home counts toward every removal that spares it.
    """
    names = P.MODEL_FEATURES
    with cached(housing.clean_homes(spark, root).select(_fold().alias("fold"), *names, "logerror")) as homes:
        fences = cleaning.upper_fences(homes, names, P.FENCE_K)
        extreme = {c: F.lit(False) if fences[c] is None else F.col(c) > fences[c] for c in names}
        extreme = {"none": F.lit(False), **extreme, "any": reduce(or_, extreme.values())}
        sparing = F.filter(F.array(*(F.when(~out, F.lit(name)) for name, out in extreme.items())), lambda name: name.isNotNull())
        total = homes.count()
        errors = validation.fold_errors(homes.withColumn("removed", F.explode(sparing)), names, "logerror", "fold",
                                        {"baseline": validation.mean_only, "linear": _linear}, by="removed")
    rows = []
    for removed in extreme:
        folds = [found for (name, _), found in errors.items() if name == removed]
        left = sum(found["n"] for found in folds)
        overall = [None if len(folds) < 2 else float(np.sqrt(sum(f["n"] * f[model] ** 2 for f in folds) / left))
                   for model in ("baseline", "linear")]
        rows.append((removed, total - left, left, *overall))
    return spark.createDataFrame(rows, "removed string, n_removed bigint, n bigint, baseline_rmse double, linear_rmse double")


def score_unsold_homes(spark: SparkSession, root: str) -> DataFrame:
    """Predicted estimate error of every clean home without a recorded sale.

    The linear model and the scaling bounds come from the sold clean homes; values beyond those
    bounds are not clipped.
    """
    with cached(housing.clean_homes(spark, root)) as sold:
        bounds = features.fit_min_max(sold, P.MODEL_FEATURES)
        m = regression.moments(features.apply_min_max(sold, bounds, suffix=""), P.MODEL_FEATURES, "logerror")[()]
    unsold = features.apply_min_max(housing.unsold_homes(spark, root), bounds, suffix="")
    return unsold.select("id", "parcelid", "fips", regression.least_squares(m).prediction().alias("predicted_logerror"))


# Models compared on the modelling split: (name, feature set, kind).
SET1 = ["centroid_latitude", "centroid_longitude", "age_scaled"]
LEADERBOARD_SPLITS = {
    "train": ["baseline", "ols_set1", "ols_set2", "poly_set2", "lasso_set1", "ridge_set1", "ridge_set2"],
    "validate": ["baseline", "ols_set1", "ols_set2", "poly_set2"],
    "test": ["baseline", "poly_set2"],
}


def _ordered_location_clustering(clustering):
    """Renumber centroids by (latitude, longitude) so ids do not depend on the initialisation."""
    order = sorted(range(clustering.k), key=lambda i: tuple(clustering.centroids[i]))
    clustering.centroids = [clustering.centroids[i] for i in order]
    return clustering


def comparison_models(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, regression.LinearFit]]:
    """The modelling design table (every split) and the seven models fitted on its train rows.

    Location clusters (k 4, seed 13) are fitted on scaled train coordinates; set 1 is the row's
    location centroid and scaled age, set 2 the indicators of the southernmost and
    northernmost location clusters, scaled floor area and scaled county code. Every model is
    fitted from train moments. The baseline is a model with only an intercept (the train mean).
    """
    frame = split_and_scale(spark, root)
    loc_cols = ["latitude_scaled", "longitude_scaled"]
    train = frame.filter(F.col("split") == "train")
    clustering = fit_kmeans(train, loc_cols, 4, P.KMEANS_SEED)
    clustering = _ordered_location_clustering(refine(train, clustering))
    k = clustering.k
    labelled = assign(frame, clustering, "location_cluster")
    centroid_lat = F.element_at(F.array(*[F.lit(c[0]) for c in clustering.centroids]), F.col("location_cluster") + 1)
    centroid_lon = F.element_at(F.array(*[F.lit(c[1]) for c in clustering.centroids]), F.col("location_cluster") + 1)
    lo, hi = 0, k - 1
    fips_bounds = features.fit_min_max(train, ["fips"])
    design = labelled.withColumns({
        "centroid_latitude": centroid_lat, "centroid_longitude": centroid_lon,
        f"location_cluster_{lo}": (F.col("location_cluster") == lo).cast("double"),
        f"location_cluster_{hi}": (F.col("location_cluster") == hi).cast("double"),
        "fips_scaled": features.min_max_expr("fips", *fips_bounds["fips"]),
    })
    set2 = [f"location_cluster_{lo}", f"location_cluster_{hi}", "calculatedfinishedsquarefeet_scaled", "fips_scaled"]
    poly_terms = features.polynomial_terms(set2)
    poly_names = [f"poly_{name}" for name, _ in poly_terms]
    poly_exprs = {}
    for (name, factors), alias in zip(poly_terms, poly_names):
        e = F.lit(1.0)
        for f in factors:
            e = e * F.col(f)
        poly_exprs[alias] = e
    design = design.withColumns(poly_exprs).persist()
    train_design = design.filter(F.col("split") == "train")
    m1 = regression.moments(train_design, SET1, "logerror")[()]
    m2 = regression.moments(train_design, set2, "logerror")[()]
    mp = regression.moments(train_design, poly_names, "logerror", centred=False)[()]
    fits = {
        "baseline": regression.LinearFit([], np.zeros(0), m1.y_mean),
        "ols_set1": regression.least_squares(m1),
        "ols_set2": regression.least_squares(m2),
        "poly_set2": regression.least_squares(mp),
        "lasso_set1": regression.lasso_unit_norm(m1, P.LASSO_ALPHA),
        "ridge_set1": regression.ridge(m1, P.RIDGE_ALPHA),
        "ridge_set2": regression.ridge(m2, P.RIDGE_ALPHA),
    }
    return design, fits


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Fit the baseline and six regression models on train; rank them by RMSE on each split.

    All splits are scored in one aggregate; ranks average ties, rounded half to even.
    """
    design, fits = comparison_models(spark, root)
    preds = {name: fit.prediction() for name, fit in fits.items()}
    scores = design.groupBy("split").agg(*[regression.rmse_expr("logerror", e).alias(name)
                                           for name, e in preds.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("model"), F.col(n).alias("rmse")) for n in preds])
    long = scores.select("split", F.explode(pairs).alias("p")).select("split", "p.model", "p.rmse")
    wanted = F.lit(False)
    for split, models in LEADERBOARD_SPLITS.items():
        wanted = wanted | ((F.col("split") == split) & F.col("model").isin(models))
    long = long.filter(wanted)
    # Average rank for ties, rounded half to even; one small partition per split.
    w_min = Window.partitionBy("split").orderBy("rmse")
    w_tie = Window.partitionBy("split", "rmse")
    return (long.withColumn("__r", F.rank().over(w_min))
            .withColumn("__t", F.count(F.lit(1)).over(w_tie))
            .withColumn("rank", F.bround(F.col("__r") + (F.col("__t") - 1) / 2.0, 0).cast("int"))
            .select("split", "model", "rmse", "rank"))


def model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and coefficient of every term of each compared model, as fitted on train rows.

    The polynomial model has no separate intercept: its bias term carries it.
    """
    _, fits = comparison_models(spark, root)
    rows = []
    for model, fit in fits.items():
        intercept = None if model == "poly_set2" else "intercept"
        rows += [(model, term, coefficient) for term, coefficient in fit.terms(intercept)]
    return spark.createDataFrame(rows, "model string, term string, coefficient double")
