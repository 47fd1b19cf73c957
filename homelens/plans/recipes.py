"""Small preparation recipes for other tabular data sets: flower measurements, passengers, shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.functions.columns import indicator
from homelens.operators import cleaning, features
from homelens.plans import presets as P
from homelens.sources.tables import read_table


def prepare_species_frame(df: DataFrame, label: str = "species_name", renamed: str = "species",
                          drop: tuple[str, ...] = ("species_id", "measurement_id")) -> DataFrame:
    """Rename the label column, drop two id columns, append one 0/1 column per sorted label value."""
    renamed_df = df.withColumnRenamed(label, renamed).drop(*drop)
    return features.one_hot_append(renamed_df, renamed)


def prepare_passengers_frame(df: DataFrame, port: str = "embark_town", port_code: str = "embarked",
                             drop: str = "deck", age: str = "age") -> DataFrame:
    """Keep rows with a port, drop the deck column, append port-code indicators, fill missing age
    with the most frequent age (the smallest on a tie)."""
    kept = cleaning.filter_not_null(df, [port]).drop(drop)
    encoded = features.one_hot_append(kept, port_code)
    fill = cleaning.mode_values(encoded, [age])
    return cleaning.fill_values(encoded, fill)


def prepare_customers_frame(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Flag female shoppers (exact text 'Female'; anything else, NULL included, is 0) and add a
    seeded three-way split (15% test, then 15% of the rest validate)."""
    flagged = df.withColumn("is_female", indicator("gender", "Female"))
    return features.three_way_split(flagged, P.CUSTOMER_SPLIT, keys=[key])


def read_customers(spark: SparkSession, root: str, key: str = "customer_id") -> DataFrame:
    """The shopper table, keyed by ``customer_id`` (kept as a column; each key read once)."""
    return read_table(spark, root, "mall_customers").dropDuplicates([key])


def prepare_customers(spark: SparkSession, root: str) -> DataFrame:
    """Shopper recipe over the shopper table: keyed read, female flag, seeded split."""
    return prepare_customers_frame(read_customers(spark, root)).select(
        "customer_id", "gender", "age", "annual_income", "spending_score",
        F.col("is_female").cast("int"), "split")
