"""Chart tables for the estimate error of the clean homes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.operators import chart_data
from homelens.plans import housing
from homelens.plans import presets as P
from homelens.session import cached


def target_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Density histogram of estimate error (Freedman-Diaconis width, at most 50 bins)."""
    with cached(housing.clean_homes(spark, root)) as homes:
        return chart_data.histogram(homes, "logerror", max_bins=50)


def target_kernel_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of estimate error at 100 grid points."""
    with cached(housing.clean_homes(spark, root)) as homes:
        return chart_data.kernel_density(homes, "logerror", points=100)


def county_boxplot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of estimate error per county."""
    with cached(housing.clean_homes(spark, root)) as homes:
        return chart_data.boxplot_stats(homes, "fips", "logerror")


def county_mean_interval(spark: SparkSession, root: str) -> DataFrame:
    """Mean estimate error per county with a 95% normal interval for the mean."""
    return chart_data.mean_interval(housing.clean_homes(spark, root), "fips", "logerror")


def location_scatter_bins(spark: SparkSession, root: str) -> DataFrame:
    """Homes binned by latitude and longitude (100 x 100 over the full ranges) per county."""
    with cached(housing.clean_homes(spark, root)) as homes:
        binned = chart_data.scatter_bins(homes, "latitude", "longitude", "logerror", "fips", bins=100)
    return binned.select("fips", F.col("__xb").alias("lat_bin"), F.col("__yb").alias("lon_bin"), "rows",
                         F.col("__mean").alias("mean_logerror"))


def county_strip_sample(spark: SparkSession, root: str) -> DataFrame:
    """Up to 1000 repeatably chosen homes per county with their estimate error, for strip plots."""
    sample = chart_data.strip_sample(housing.clean_homes(spark, root), "fips", P.KEYS, 1000)
    return sample.select("id", "prediction_id", "fips", "logerror")
