"""Profiling reports over the extract, the prepared homes and the clean homes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.functions.columns import numeric_columns, safe_divide
from homelens.operators import cleaning, features, profiling, relational
from homelens.operators.quantiles import approx_quantiles, exact_quantiles, quantile_lookup
from homelens.plans import housing
from homelens.plans import presets as P
from homelens.session import cached
from homelens.sources.tables import read_deduplicated


def extract_missing_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Count and share (0-1) of missing values in each extract column."""
    return profiling.missing_by_column(housing.property_extract(spark, root))


def extract_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Null count, and present count and percent for columns with any nulls."""
    return profiling.completeness_report(housing.property_extract(spark, root))


def extract_missing_by_row(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of how many columns each extract row misses."""
    return profiling.missing_by_row(housing.property_extract(spark, root))


def extract_table_info(spark: SparkSession, root: str) -> DataFrame:
    """Shape of the extract, with each column's type and non-null count."""
    return profiling.table_info(housing.property_extract(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each clean-home measurement."""
    with cached(housing.clean_homes(spark, root)) as homes:
        return profiling.describe(homes, numeric_columns(homes, exclude=P.ID_COLUMNS))


def approximate_describe(spark: SparkSession, root: str) -> DataFrame:
    """Exact counts and moments with sketch quartiles for every numeric extract column (large inputs)."""
    with cached(housing.property_extract(spark, root)) as extract:
        return profiling.describe(extract, numeric_columns(extract, exclude=P.ID_COLUMNS), approximate=True)


def approximate_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch percentiles of estimate error over all recorded sales (copies counted once)."""
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    preds = read_deduplicated(spark, root, "predictions_2017", "id")
    rows = approx_quantiles(preds, ["logerror"], probs, accuracy=10_000)
    return spark.createDataFrame([(r["p"], r["value"]) for r in rows], "p double, value double")


def null_count_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Prepared-home columns ordered by missing values, most first."""
    return profiling.null_count_ranking(housing.prepare_properties(spark, root))


def landuse_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per land-use code of the extract, most frequent first."""
    counted = profiling.value_counts(housing.property_extract(spark, root), "propertylandusetypeid",
                                     extra=["propertylandusedesc"])
    return counted.select("propertylandusetypeid", "propertylandusedesc", "rows", "position")


def column_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles and IQR of every numeric prepared-home column."""
    with cached(housing.prepare_properties(spark, root)) as homes:
        return profiling.column_quantiles(homes, numeric_columns(homes, exclude=P.ID_COLUMNS))


def county_group_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every clean-home measurement per county, as (fips, column_name, mean) rows."""
    homes = housing.clean_homes(spark, root)
    return profiling.group_means(homes, "fips", numeric_columns(homes, exclude=P.ID_COLUMNS))


def county_group_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median, sample deviation, min and max of rooms and coordinates per county."""
    with cached(housing.clean_homes(spark, root)) as homes:
        return profiling.group_profile(homes, "fips", ["bedroomcnt", "bathroomcnt", "latitude", "longitude"])


def feature_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of clean-home measurements (strict lower triangle)."""
    with cached(housing.clean_homes(spark, root)) as homes:
        return profiling.correlation_pairs(homes, numeric_columns(homes, exclude=P.ID_COLUMNS))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five extract rows by key."""
    return relational.first_rows(housing.property_extract(spark, root), P.KEYS, 5)


def upper_outlier_distance(spark: SparkSession, root: str) -> DataFrame:
    """How far each prepared home's total tax value lies above Q3 + 1.5 IQR."""
    with cached(housing.prepare_properties(spark, root)) as homes:
        fence = cleaning.upper_fences(homes, ["taxvaluedollarcnt"], P.FENCE_K)["taxvaluedollarcnt"]
    return homes.select("id", "prediction_id", "taxvaluedollarcnt",
                        cleaning.outlier_distance("taxvaluedollarcnt", fence).alias("outlier_distance"))


def upper_outlier_columns(spark: SparkSession, root: str) -> DataFrame:
    """An upper-outlier distance column for every numeric prepared-home column."""
    with cached(housing.prepare_properties(spark, root)) as homes:
        cols = numeric_columns(homes, exclude=P.ID_COLUMNS)
        flagged = cleaning.add_upper_outlier_columns(homes, cols, P.FENCE_K)
    return flagged.select("id", "prediction_id", *[f"{c}_outliers" for c in cols])


def impute_by_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Prepared homes with gaps filled from whole-table medians, means and rounded means."""
    with cached(housing.prepare_properties(spark, root)) as homes:
        filled = cleaning.impute_by_strategy(homes, P.WHOLE_TABLE_MEDIAN, P.WHOLE_TABLE_MEAN,
                                             P.WHOLE_TABLE_ROUNDED_MEAN)
    return filled.select("id", "prediction_id", *P.WHOLE_TABLE_MEDIAN, *P.WHOLE_TABLE_MEAN,
                         *P.WHOLE_TABLE_ROUNDED_MEAN)


def impute_after_split(spark: SparkSession, root: str) -> DataFrame:
    """Gaps filled after the exploration split: train medians and mode, each split's own means.

    The split and the derived features are applied before the outlier and completeness filters,
    so there are gaps to fill.
    """
    homes = housing.add_home_features(housing.prepare_properties(spark, root))
    with cached(features.three_way_split(homes, P.EXPLORATION_SPLIT, keys=P.KEYS)) as split:
        filled = cleaning.impute_from_train(split, "split", "train", median=P.TRAIN_MEDIAN,
                                            mode=P.TRAIN_MODE, per_split_mean=P.SPLIT_MEAN)
    return filled.select("id", "prediction_id", "split", *P.TRAIN_MEDIAN,
                         F.col("yearbuilt").cast("int").alias("yearbuilt"), *P.SPLIT_MEAN)


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each clean-home measurement with estimate error on the train rows
    of the exploration split (seed 123)."""
    homes = features.three_way_split(housing.clean_homes(spark, root), P.EXPLORATION_SPLIT, keys=P.KEYS)
    train = homes.filter(F.col("split") == "train")
    cols = [c for c in numeric_columns(homes, exclude=P.ID_COLUMNS) if c != "logerror"]
    row = train.agg(*[F.corr(F.col(c).cast("double"), F.col("logerror")).alias(f"r{i}")
                      for i, c in enumerate(cols)]).first()
    rows = [(c, row[f"r{i}"]) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "column_name string, r double")


def home_segments(spark: SparkSession, root: str) -> DataFrame:
    """Which kinds of homes the estimate gets wrong: by county, age, tax value and size, in every combination.

    Each measurement is cut at its quartiles (a value on a border belongs to the lower band). A column that
    a subtotal sums over is null.
    """
    columns = [c for _, c in P.SEGMENT_BANDS]
    with cached(housing.clean_homes(spark, root)) as homes:
        quartiles = quantile_lookup(exact_quantiles(homes, columns, [0.25, 0.5, 0.75]))
    above = {band: sum((F.col(c) > F.lit(cut)).cast("int") for cut in quartiles[(), c].values()) for band, c in P.SEGMENT_BANDS}
    banded = homes.withColumns({band: count + 1 for band, count in above.items()})
    return banded.cube("fips", *above).agg(
        F.count("*").alias("n"), F.avg("logerror").alias("mean_logerror"), F.avg(F.abs("logerror")).alias("mean_abs_error"),
        F.avg("taxrate").alias("mean_taxrate"), safe_divide(F.sum("taxamount"), F.sum("calculatedfinishedsquarefeet")).alias("tax_per_sqft"))
