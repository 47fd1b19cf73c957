"""Hypothesis-test jobs: do estimate errors differ across counties, or across clusters?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homelens.operators import stat_tests as H
from homelens.plans import housing
from homelens.plans import presets as P
from homelens.plans.clusters import fit_presets, preset_labels, scaled_for_clustering
from homelens.session import cached

ALPHA = 0.05
_TESTS = {"anova": H.anova_oneway, "levene": H.levene_median, "kruskal": H.kruskal_wallis}


def _county_test(spark: SparkSession, root: str, test: str) -> DataFrame:
    with cached(housing.clean_homes(spark, root)) as homes:
        result = _TESTS[test](homes, "fips", "logerror")
    rows = H.decision_rows(result, test, ALPHA)
    return spark.createDataFrame(rows, f"test string, {H.TEST_SCHEMA}")


def anova_by_county(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA of estimate error across the counties of the clean homes."""
    return _county_test(spark, root, "anova")


def levene_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Median-centred Levene test of equal error variance across counties."""
    return _county_test(spark, root, "levene")


def kruskal_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Kruskal-Wallis rank test of estimate error across counties."""
    return _county_test(spark, root, "kruskal")


def error_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Where the estimate error is unusually high or low: every county, city, and number of bathrooms
    and bedrooms against the mean of all clean homes."""
    return H.group_mean_tests(housing.clean_homes(spark, root), P.HOTSPOT_DIMENSIONS, "logerror")


def cluster_hypothesis_tests(spark: SparkSession, root: str) -> DataFrame:
    """For each clustering preset, ANOVA, Levene and Kruskal-Wallis tests of estimate error across
    its clusters, with the decision at 0.05. All presets are tested together: rows are labelled
    by every clustering, exploded once, and each test groups by preset."""
    cols = sorted({c for cs, _ in P.CLUSTER_PRESETS.values() for c in cs})
    homes = scaled_for_clustering(spark, root, cols)
    try:
        fits = fit_presets(homes)
        rows = []
        with cached(preset_labels(homes, fits)) as labelled:
            for name, test in _TESTS.items():
                rows += H.decision_rows(test(labelled, "cluster", "logerror", by=["preset"]), name, ALPHA)
    finally:
        homes.unpersist()
    return spark.createDataFrame(rows, f"preset string, test string, {H.TEST_SCHEMA}")
