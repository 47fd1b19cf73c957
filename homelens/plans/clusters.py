"""Clustering jobs: location k-means, nearest-centroid labels, elbow sweeps, cluster features."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.operators import clustering as K
from homelens.operators import chart_data, density, features, regression
from homelens.operators.quantiles import exact_quantiles, quantile_lookup
from homelens.operators.stat_tests import t_p_value
from homelens.plans import housing
from homelens.plans import presets as P
from homelens.session import cached, scratch_path
from homelens.sources.files import write_and_read

LOCATION = ["latitude", "longitude"]
# What the clustering jobs read of a home, beside its keys.
CLUSTER_INPUTS = ["logerror", *P.MODEL_FEATURES]


def scaled_for_clustering(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Clean homes with ``<col>_scaled`` min-max columns fitted over all rows; persisted for the
    fits (the caller unpersists). The homes are built once, both for the ranges and for the scaling."""
    with cached(housing.clean_homes(spark, root).select(*P.KEYS, *CLUSTER_INPUTS)) as homes:
        scaled = features.min_max_scale(homes, columns).persist()
        scaled.count()
    return scaled


def _scaled(columns: list[str]) -> list[str]:
    return [f"{c}_scaled" for c in columns]


def fit_location(homes: DataFrame, k: int = 4) -> K.Clustering:
    clustering = K.fit_kmeans(homes, _scaled(LOCATION), k, P.KMEANS_SEED)
    return K.refine(homes, clustering)


def location_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """k-means (k 4, seed 13) on scaled latitude and longitude: each cluster's centroid, size and SSE."""
    homes = scaled_for_clustering(spark, root, LOCATION)
    try:
        summary = K.cluster_summary(homes, fit_location(homes)).select(
            "cluster", F.col("centroid")[0].alias("centroid_latitude"), F.col("centroid")[1].alias("centroid_longitude"), "size", "sse")
        rows = summary.collect()  # one for each cluster
    finally:
        homes.unpersist()
    return spark.createDataFrame(rows, summary.schema)


def location_cluster_assign(spark: SparkSession, root: str) -> DataFrame:
    """Every clean home with its nearest location centroid, that centroid, and all its distances.

    The labelled homes are stored under the session's checkpoint folder and read back, so that they
    needn't be built a second time after the fit.
    """
    cols = _scaled(LOCATION)
    homes = scaled_for_clustering(spark, root, LOCATION)
    try:
        clustering = fit_location(homes)
        centroids = clustering.centroids
        labelled = K.assign(homes, clustering, "cluster")
        lat = F.element_at(F.array(*[F.lit(c[0]) for c in centroids]), F.col("cluster") + 1)
        lon = F.element_at(F.array(*[F.lit(c[1]) for c in centroids]), F.col("cluster") + 1)
        placed = labelled.select("id", "prediction_id", *cols, F.col("cluster").cast("int"),
                                 lat.alias("centroid_latitude"), lon.alias("centroid_longitude"),
                                 K.distances(cols, centroids).alias("distances"))
        return write_and_read(placed, scratch_path(spark, f"located_homes_{uuid.uuid4().hex}"))
    finally:
        homes.unpersist()


def density_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Areas of dense sales among the clean homes, with isolated homes as noise (null ``cluster``).

    Unlike k-means this needs no number of clusters and follows areas of any shape. Distances are
    measured on scaled latitude and longitude; an area is named by the smallest id of its core homes.
    """
    with cached(housing.clean_homes(spark, root).select(*P.KEYS, *LOCATION)) as homes:
        placed = density.density_clusters(features.min_max_scale(homes, LOCATION), *_scaled(LOCATION), "id",
                                          P.DENSITY_RADIUS, P.DENSITY_LEAST)
    return placed.select(*P.KEYS, "is_core", "cluster")


ELBOW_STARTS = 3
PRESET_STARTS = 3


def sweep(homes: DataFrame, ks, starts: int = ELBOW_STARTS) -> dict[tuple[str, int], K.Clustering]:
    """Every preset at every k, each from several seeds, fitted together in one batch.

    A k above a preset's number of distinct points is left out.
    """
    specs = [K.ModelSpec((preset, k), tuple(_scaled(cols)), k, P.KMEANS_SEED)
             for preset, (cols, _) in P.CLUSTER_PRESETS.items() for k in ks]
    fits = K.best_of_starts(homes, specs, P.KEYS, starts)
    return {(preset, k): fit for (preset, k), fit in fits.items() if fit.k == k}


def kmeans_elbow(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster squared error for k = 2..19 for each clustering preset, per cluster.

    All 72 (preset, k) models, each from several seeds, are fitted in one batch; the reported
    centroids, sizes and errors come from one more shared pass over the final assignment.
    """
    cols = sorted({c for cs, _ in P.CLUSTER_PRESETS.values() for c in cs})
    homes = scaled_for_clustering(spark, root, cols)
    try:
        fits = sweep(homes, P.ELBOW_K_RANGE)
        rows = [(r["name"][0], r["name"][1], r["cluster"], r["centroid"], r["size"], r["sse"])
                for r in K.batched_summary(homes, fits, P.KEYS)]
    finally:
        homes.unpersist()
    return spark.createDataFrame(rows, "preset string, k int, cluster int, centroid array<double>, "
                                       "size bigint, sse double")


def choose_k(elbow: DataFrame, ks: range = P.ELBOW_K_RANGE) -> DataFrame:
    """For each preset, the k at which its elbow curve bends most (the smallest on a tie).

    ``elbow`` has ``preset``, ``k`` and ``sse`` of every cluster. The bend at k is how much the
    decrease of the total error slows down there. A k that was not fitted has no error left.
    """
    totals = elbow.groupBy("preset", "k").agg(F.sum("sse").alias("total"))
    by_k = totals.groupBy("preset").agg(F.map_from_entries(F.collect_list(F.struct("k", "total"))).alias("by_k"))
    curve = F.array(*(F.coalesce(F.try_element_at("by_k", F.lit(k)), F.lit(0.0)) for k in ks))
    total = {k: F.col("totals")[i] for i, k in enumerate(ks)}
    bends = F.array(*(F.struct(((total[k - 1] - total[k]) - (total[k] - total[k + 1])).alias("bend"), F.lit(-k).alias("less"))
                      for k in ks[1:-1]))
    return (by_k.select("preset", curve.alias("totals")).withColumn("best", F.array_max(bends))
            .select("preset", (-F.col("best.less")).alias("k"), "best.bend", "totals"))


def elbow_choice(spark: SparkSession, root: str) -> DataFrame:
    """The number of clusters to use for each preset, read off the bend of its elbow curve."""
    return choose_k(kmeans_elbow(spark, root))


def fit_presets(homes: DataFrame, starts: int = PRESET_STARTS,
                presets: dict[str, tuple[list[str], int]] = P.CLUSTER_PRESETS) -> dict[str, K.Clustering]:
    """Each preset fitted at its chosen k on ``homes`` (scaled columns); all presets in one batch."""
    specs = [K.ModelSpec(preset, tuple(_scaled(cols)), k, P.KMEANS_SEED)
             for preset, (cols, k) in presets.items()]
    return K.best_of_starts(homes, specs, P.KEYS, starts)


def preset_labels(homes: DataFrame, fits: dict[str, K.Clustering], columns: Sequence[str] = ("logerror",)) -> DataFrame:
    """Rows exploded to ``(preset, cluster, *columns)``: each row once per clustering."""
    labels = F.array(*[F.struct(F.lit(p).alias("preset"),
                                K.nearest_cluster(c.columns, c.centroids).alias("cluster"))
                       for p, c in fits.items()])
    return homes.select(*columns, F.explode(labels).alias("l")).select("l.preset", "l.cluster", *columns)


def cluster_features(spark: SparkSession, root: str) -> DataFrame:
    """The modelling split with four clusterings fitted on its train rows and applied to every split.

    Adds ``<preset>_cluster`` ids, the location centroid (``centroid_latitude``,
    ``centroid_longitude``, in scaled units) and one 0/1 indicator per cluster of every preset.
    """
    from homelens.plans.models import split_and_scale

    frame = split_and_scale(spark, root)
    train = frame.filter(F.col("split") == "train")
    fits = fit_presets(train)
    out = frame
    for preset, c in fits.items():
        out = out.withColumn(f"{preset}_cluster", K.nearest_cluster(c.columns, c.centroids))
    loc = fits["location"].centroids
    out = out.withColumns({
        name: F.element_at(F.array(*[F.lit(c[i]) for c in loc]).cast("array<double>"), F.col("location_cluster") + 1)
        for i, name in enumerate(["centroid_latitude", "centroid_longitude"])
    })
    dummies = {f"{preset}_cluster_{i}": (F.col(f"{preset}_cluster") == i).cast("int")
               for preset, c in fits.items() for i in range(c.k)}
    return out.withColumns(dummies)


def feature_lift(frame: DataFrame, base: list[str], sets: dict[str, list[str]], target: str) -> DataFrame:
    """What further sets of features add to a linear model, on every split of ``frame``.

    Least-squares models with intercept are fitted on the rows whose ``split`` is ``train``: on
    ``base``, on ``base`` and each of the named ``sets``, and on ``all`` of them. One matrix of cross
    products for each split holds all that the models and their errors need. Columns: ``model``,
    ``split``, ``n``, ``rmse`` and ``gain``, by how much the error lies below that of ``base``.
    """
    names = [*base, *(c for columns in sets.values() for c in columns)]
    products = {split: m for (split,), m in regression.cross_products(frame, [*names, target], by=["split"]).items()}
    rows = []
    if "train" in products:
        train = regression.moments_of(products["train"], names)
        models = {"base": base, **{name: [*base, *columns] for name, columns in sets.items()}, "all": names}
        fits = {name: regression.least_squares(train.subset(columns)) for name, columns in models.items()}
        for split, m in products.items():
            errors = {name: regression.rmse_of(m, names, fit) for name, fit in fits.items()}
            rows += [(name, split, round(m[0, 0]), error, errors["base"] - error) for name, error in errors.items()]
    return frame.sparkSession.createDataFrame(rows, "model string, split string, n bigint, rmse double, gain double")


def cluster_feature_lift(spark: SparkSession, root: str) -> DataFrame:
    """How much cluster indicators improve the linear model of estimate error on each split.

    Clusters and models are fitted on the train rows only; rows of other splits take their nearest
    centroid.
    """
    from homelens.plans.models import split_and_scale

    frame = split_and_scale(spark, root, measurements=P.MODEL_FEATURES)
    fits = fit_presets(frame.filter(F.col("split") == "train"))
    sets = {preset: [f"{preset}_cluster_{i}" for i in range(c.k)] for preset, c in fits.items()}
    labelled = frame.withColumns({f"{preset}_cluster": K.nearest_cluster(c.columns, c.centroids) for preset, c in fits.items()})
    flagged = labelled.withColumns({name: (F.col(f"{preset}_cluster") == i).cast("double")
                                    for preset, names in sets.items() for i, name in enumerate(names)})
    return feature_lift(flagged, _scaled(P.MODEL_FEATURES), sets, "logerror")


def cluster_error_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per clustering preset and cluster, on the modelling train rows: rows, mean, exact median,
    sample deviation, minimum and maximum of estimate error.

    The four presets are fitted on the train rows (as for the cluster features); every train row
    is then labelled once per preset and all groups are summarised in one grouped aggregate.
    """
    from homelens.plans.models import split_and_scale

    measured = sorted({c for cs, _ in P.CLUSTER_PRESETS.values() for c in cs})
    train = split_and_scale(spark, root, measurements=measured).filter(F.col("split") == "train")
    fits = fit_presets(train)
    labels = preset_labels(train, fits)
    stats = labels.groupBy("preset", "cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean"),
        F.stddev_samp("logerror").alias("std"), F.min("logerror").alias("min"),
        F.max("logerror").alias("max"))
    medians = quantile_lookup(exact_quantiles(labels, ["logerror"], [0.5], by=["preset", "cluster"]),
                              by=["preset", "cluster"])
    # One row per (preset, cluster): bounded by the presets' k.
    median_rows = spark.createDataFrame([(g[0], g[1], v.get(0.5)) for (g, _), v in medians.items()],
                                        "preset string, cluster int, median double")
    return (stats.join(F.broadcast(median_rows), on=["preset", "cluster"], how="left")
            .select("preset", F.col("cluster").cast("int"), "n", "mean", "median", "std", "min", "max"))


def cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """What the homes of every cluster are like, and whether their estimate error stands out.

    The final and the draft presets are fitted on all clean homes. Each cluster has one row for the
    estimate error and one for each model feature, in its own units: mean with interval and box-plot
    figures. ``p_value`` tests the cluster's mean error against that of all homes.
    """
    presets = P.CLUSTER_PRESETS | P.DRAFT_PRESETS
    columns = ["logerror", *P.MODEL_FEATURES]
    homes = scaled_for_clustering(spark, root, sorted({c for cs, _ in presets.values() for c in cs}))
    try:
        fits = fit_presets(homes, presets=presets)
        overall = homes.agg(F.avg("logerror")).first()[0]
        with cached(preset_labels(homes, fits, columns)) as labelled:
            summaries = chart_data.group_summaries(labelled, ["preset", "cluster"], columns)
            report = spark.createDataFrame(summaries.collect(), summaries.schema)  # one row for each cluster and column
    finally:
        homes.unpersist()
    testable = (F.col("column") == "logerror") & F.col("varies")
    statistic = F.when(testable, (F.col("mean") - F.lit(overall)) / (F.col("deviation") / F.sqrt("n")))
    return report.withColumn("p_value", t_p_value(statistic, F.col("n") - 1)).drop("varies", "deviation")
