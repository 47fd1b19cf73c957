"""The housing project's source extract and cleaning jobs.

Every job takes ``(spark, root)``: a session and the folder holding the source tables as
``<root>/<table>.parquet``. The project's constants (codes, bounds, column lists) live here
and in :mod:`homelens.plans.presets`; the operators they drive are general.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.operators import cleaning, features, relational
from homelens.plans import presets as P
from homelens.session import scratch_path
from homelens.sources.files import write_and_read
from homelens.sources.tables import read_table


def lookup_tables(spark: SparkSession, root: str) -> list[tuple[DataFrame, str]]:
    """The seven code lookups as ``(table, code column)`` pairs, in extract column order."""
    return [(read_table(spark, root, table), code) for table, code, _ in P.LOOKUPS]


def located_properties(spark: SparkSession, root: str) -> DataFrame:
    """Property records with both coordinates present (NaN doubles as NULL)."""
    return (read_table(spark, root, "properties_2017")
            .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Estimate-error records with their id named ``prediction_id``."""
    return read_table(spark, root, "predictions_2017").withColumnRenamed("id", "prediction_id")


def extract_from(props: DataFrame, latest: DataFrame, lookups: list[tuple[DataFrame, str]]) -> DataFrame:
    """Pair latest estimate-error records with property records of their parcel and decode codes.

    Copies are removed after the join, by ``(id, prediction_id)`` alone. That takes an exchange of
    the joined rows, which spreads a hot parcel's pairs and leaves adaptive execution free to
    split that parcel in the join.
    """
    paired = props.join(latest, on="parcelid", how="inner").dropDuplicates(P.KEYS)
    return relational.decode_lookups(paired, lookups).select(*P.EXTRACT_COLUMNS)


def property_extract(spark: SparkSession, root: str) -> DataFrame:
    """The project's source extract: located property records with their latest estimate error.

    * Copies (rows repeated with the same id) count once in every input; NaN doubles are NULL.
    * For each parcel, the estimate-error records of its latest sale date are kept, ties included.
    * Each such record pairs with every located property record of its parcel (an inner join).
    * The seven attribute codes are decoded through their lookups (left joins, broadcast).

    Plan: properties, the large table, are shuffled once, on ``parcelid``. The parcel list
    contributes no column and holds each parcel once, so its left join can neither add nor
    remove a row; it is left out of the plan.
    """
    latest = relational.latest_per_key(read_predictions(spark, root), "parcelid", "transactiondate")
    return extract_from(located_properties(spark, root), latest, lookup_tables(spark, root))


def prepare_homes(extract: DataFrame, coordinates_in_degrees: bool = True) -> DataFrame:
    """Single-unit homes with at least one bedroom and bathroom.

    With ``coordinates_in_degrees`` the stored millionths of a degree become degrees; the second
    preparation variant keeps them and fills a missing unit count with one instead.
    """
    homes = cleaning.filter_positive(extract, ["bedroomcnt", "bathroomcnt"])
    homes = cleaning.filter_in_list(homes, "propertylandusetypeid", P.SINGLE_UNIT_LAND_USES)
    if coordinates_in_degrees:
        return features.rescale(homes, {"latitude": 1_000_000, "longitude": 1_000_000})
    return homes.fillna({"unitcnt": 1.0})


def prepare_properties(spark: SparkSession, root: str) -> DataFrame:
    """Single-unit homes with rooms from the extract, with coordinates in degrees."""
    return prepare_homes(property_extract(spark, root))


def single_unit_focus(spark: SparkSession, root: str) -> DataFrame:
    """Second preparation variant: unit count filled with one, coordinates left in millionths."""
    homes = prepare_homes(property_extract(spark, root), coordinates_in_degrees=False)
    order = [c for c in P.EXTRACT_COLUMNS if c not in ("latitude", "longitude")] + ["latitude", "longitude"]
    return homes.select(*order)


def add_home_features(homes: DataFrame) -> DataFrame:
    """County indicators and the six derived home features (a zero divisor gives NULL)."""
    with_counties = features.indicators(homes, "fips", P.COUNTY_INDICATORS)
    return features.derive(with_counties, P.DERIVED_FEATURES)


def clean_from_prepared(prepared: DataFrame) -> DataFrame:
    """Derived features, outlier bounds and completeness applied to prepared homes, with or without sales."""
    bounded = cleaning.filter_bounds(add_home_features(prepared), P.OUTLIER_BOUNDS)
    return cleaning.complete_rows(bounded.select(*(c for c in P.CLEAN_COLUMNS if c in bounded.columns)))


def clean_homes(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table: cleaned single-unit homes, complete in every kept column.

    Every rule looks at one row alone, so homes are cleaned before they meet their sales, and copies,
    which pass or fail together, are removed last. Only homes that are kept get shuffled, with their
    finished features instead of all that these are made of.
    """
    latest = relational.latest_per_key(read_predictions(spark, root), "parcelid", "transactiondate")
    decoded = relational.decode_lookups(located_properties(spark, root), lookup_tables(spark, root))
    sold = clean_from_prepared(prepare_homes(decoded)).join(cleaning.complete_rows(latest), on="parcelid", how="inner")
    return sold.select(*P.CLEAN_COLUMNS).dropDuplicates(P.KEYS)


def rejection_reasons() -> Column:
    """Names of all cleaning rules that a row with derived features breaks; a missing value breaks its rules."""
    upper = {column: (column, op, bound) for column, op, bound in P.OUTLIER_BOUNDS if op in ("<", "<=")}
    rules = {
        "rooms": cleaning.bounds_condition([("bedroomcnt", ">", 0), ("bathroomcnt", ">", 0)]),
        "land_use": F.coalesce(F.col("propertylandusetypeid").isin(P.SINGLE_UNIT_LAND_USES), F.lit(False)),
        **{column: cleaning.bounds_condition([upper[column]]) for column in P.BOUNDED_COLUMNS},
        "incomplete": reduce(and_, (F.col(c).isNotNull() for c in P.CLEAN_COLUMNS)),
    }
    return F.filter(F.array(*(F.when(~kept, F.lit(name)) for name, kept in rules.items())), lambda name: name.isNotNull())


def rejected_homes(spark: SparkSession, root: str) -> DataFrame:
    """Every extract row that cleaning removes, with the rules it breaks, to explain losses.

    All rules are tested on every row, so the reasons of a row don't depend on the order of the
    cleaning steps. Each extract row is either here or among the clean homes.
    """
    checked = add_home_features(property_extract(spark, root)).withColumn("reasons", rejection_reasons())
    return checked.filter(F.size("reasons") > 0).select(*P.KEYS, "parcelid", "reasons")


def lost_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded sale that never reaches the extract, with all the reasons that apply.

    Sales and properties meet only through one row per parcel, so neither a parcel with very many
    sales nor one with many property records multiplies the rows.
    """
    sales = read_table(spark, root, "predictions_2017")
    latest = sales.groupBy("parcelid").agg(F.max("transactiondate").alias("latest"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    parcels = read_table(spark, root, "properties_2017").groupBy("parcelid").agg(F.max(located).alias("located"))
    rules = {
        "no_parcel": F.col("parcelid").isNull(),
        "no_date": F.col("transactiondate").isNull(),
        "superseded": F.col("transactiondate") < F.col("latest"),
        "unknown_parcel": F.col("parcelid").isNotNull() & F.col("located").isNull(),
        "no_location": ~F.col("located"),
    }
    reasons = F.filter(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())), lambda name: name.isNotNull())
    traced = sales.join(latest, on="parcelid", how="left").join(parcels, on="parcelid", how="left").withColumn("reasons", reasons)
    return traced.where(F.size("reasons") > 0).select("id", "parcelid", "transactiondate", "logerror", "reasons")


def unsold_homes(spark: SparkSession, root: str) -> DataFrame:
    """Property records that pass every cleaning rule and whose parcel has no sale on record."""
    sold = read_predictions(spark, root).select("parcelid").distinct()
    homes = prepare_homes(located_properties(spark, root)).join(sold, on="parcelid", how="left_anti")
    return clean_from_prepared(homes).dropDuplicates(["id"])


def county_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean estimate error and row count per county over the clean homes."""
    return (clean_homes(spark, root)
            .groupBy("fips")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean_logerror")))


def county_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each extract row's county name from its code ('0' for an unknown or missing code)."""
    extract = property_extract(spark, root)
    return extract.select("id", "prediction_id", "fips",
                          features.label_codes("fips", P.COUNTY_NAMES, "0").alias("county"))


def county_subset(spark: SparkSession, root: str, county: str = "LA") -> DataFrame:
    """The clean homes of one county, without the other counties' indicator columns."""
    others = [name for _, name in P.COUNTY_INDICATORS if name != county]
    return cleaning.segment_subset(clean_homes(spark, root), county, 1, drop=others)


def wrangle_properties(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The full cleaning job, step by step, ending with the seeded exploration split.

    extract -> drop unused columns -> single-unit homes with rooms -> drop sparse columns and
    then sparse rows (60% completeness) -> county indicators and derived features -> outlier
    bounds -> complete rows -> exploration split (train / validate / test, seed 123).
    Imputation after the split would change nothing here, because incomplete rows are gone.
    The split table is written (to ``output``, or under the session's checkpoint folder) and
    returned as read back from storage.
    """
    extract = property_extract(spark, root)
    trimmed = extract.drop(*[c for c in P.UNUSED_COLUMNS if c not in P.ID_COLUMNS])
    prepared = prepare_homes(trimmed)
    dense = cleaning.drop_sparse_columns(prepared, P.SPARSE_LIMIT, keep=P.CLEAN_COLUMNS)
    dense = cleaning.drop_sparse_rows(dense, P.SPARSE_LIMIT, exclude=P.ID_COLUMNS)
    dense = dense.drop("propertylandusetypeid")
    derived = add_home_features(dense)
    bounded = cleaning.filter_bounds(derived, P.OUTLIER_BOUNDS)
    kept = [c for c in P.CLEAN_COLUMNS if c in bounded.columns]
    complete = bounded.select(*kept).dropna(how="any")
    split = features.three_way_split(complete, P.EXPLORATION_SPLIT, keys=P.KEYS)
    path = output or scratch_path(spark, f"wrangled_split_{uuid.uuid4().hex}")
    return write_and_read(split, path)
