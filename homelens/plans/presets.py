"""The housing project's constants: column lists, codes, bounds, split shares and presets."""

from __future__ import annotations

from homelens.operators.features import SplitSpec

# Row key of the extract and everything derived from it: a property record paired with one
# estimate-error record (ties on the latest sale date keep several per parcel).
KEYS = ["id", "prediction_id"]

# The seven code lookups: (table, code column, description column), in extract order.
LOOKUPS = [
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
]

# Columns of the property records table, in table order.
PROPERTY_COLUMNS = [
    "id", "parcelid", "airconditioningtypeid", "architecturalstyletypeid", "basementsqft",
    "bathroomcnt", "bedroomcnt", "buildingclasstypeid", "buildingqualitytypeid", "calculatedbathnbr",
    "calculatedfinishedsquarefeet", "finishedsquarefeet12", "fips", "fullbathcnt", "garagecarcnt",
    "heatingorsystemtypeid", "latitude", "longitude", "lotsizesquarefeet", "numberofstories",
    "poolcnt", "propertycountylandusecode", "propertylandusetypeid", "propertyzoningdesc",
    "rawcensustractandblock", "regionidcity", "regionidcounty", "regionidzip", "roomcnt",
    "storytypeid", "typeconstructiontypeid", "unitcnt", "yearbuilt", "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt", "assessmentyear", "landtaxvaluedollarcnt", "taxamount",
    "taxdelinquencyflag", "censustractandblock",
]

EXTRACT_COLUMNS = (PROPERTY_COLUMNS + ["prediction_id", "logerror", "transactiondate"]
                   + [desc for _, _, desc in LOOKUPS])

# Columns the cleaning job drops by name before looking at sparsity (keys are kept).
UNUSED_COLUMNS = [
    "fullbathcnt", "parcelid", "id", "propertyzoningdesc", "propertycountylandusecode",
    "heatingorsystemtypeid", "regionidcounty", "unitcnt", "propertylandusedesc",
    "rawcensustractandblock", "finishedsquarefeet12", "calculatedbathnbr", "heatingorsystemdesc",
    "buildingqualitytypeid", "regionidzip", "assessmentyear", "censustractandblock",
]

# Land-use codes of single-unit homes.
SINGLE_UNIT_LAND_USES = [260, 261, 262, 263, 264]

# Share of values (columns) or columns (rows) that must be present to be kept.
SPARSE_LIMIT = 0.6

# County codes, their indicator column names and their display names.
COUNTY_INDICATORS = [(6037, "LA"), (6059, "Orange"), (6111, "Ventura")]
COUNTY_NAMES = [(6037, "Los Angeles"), (6059, "Orange"), (6111, "Ventura")]

# Derived features: name -> (kind, arguments). "ratio" divides, a zero divisor gives NULL.
DERIVED_FEATURES = [
    ("age", ("minus_from", 2017, "yearbuilt")),
    ("taxrate", ("ratio", "taxamount", "taxvaluedollarcnt")),
    ("acres", ("scale", "lotsizesquarefeet", 43560.0)),
    ("structure_dollar_per_sqft", ("ratio", "structuretaxvaluedollarcnt", "calculatedfinishedsquarefeet")),
    ("land_dollar_per_sqft", ("ratio", "landtaxvaluedollarcnt", "lotsizesquarefeet")),
    ("bed_bath_ratio", ("ratio", "bedroomcnt", "bathroomcnt")),
]

# Outlier bounds: (column, operator, bound). A missing value fails its bound.
OUTLIER_BOUNDS = [
    ("bathroomcnt", "<=", 7), ("bedroomcnt", "<=", 7),
    ("bathroomcnt", ">", 0), ("bedroomcnt", ">", 0),
    ("acres", "<", 10), ("calculatedfinishedsquarefeet", "<", 7000),
    ("taxrate", "<", 0.05), ("structure_dollar_per_sqft", "<", 1001),
    ("land_dollar_per_sqft", "<", 1501),
]

# Columns with an upper bound, in the order in which reports name them.
BOUNDED_COLUMNS = ["bedroomcnt", "bathroomcnt", "acres", "calculatedfinishedsquarefeet", "taxrate",
                   "structure_dollar_per_sqft", "land_dollar_per_sqft"]

# The modelling table's columns, in order.
CLEAN_COLUMNS = [
    "id", "parcelid", "prediction_id", "fips", "latitude", "longitude", "bedroomcnt", "bathroomcnt",
    "calculatedfinishedsquarefeet", "lotsizesquarefeet", "yearbuilt", "regionidcity", "roomcnt",
    "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "landtaxvaluedollarcnt", "taxamount",
    "LA", "Orange", "Ventura", "age", "taxrate", "acres", "structure_dollar_per_sqft",
    "land_dollar_per_sqft", "bed_bath_ratio", "logerror", "transactiondate",
]

# Columns never treated as measurements.
ID_COLUMNS = ["id", "parcelid", "prediction_id"]

# Seeded three-way splits: (test share, validate share of the rest, seed).
EXPLORATION_SPLIT = SplitSpec(test=0.15, validate=0.20, seed=123)
MODELLING_SPLIT = SplitSpec(test=0.20, validate=0.30, seed=123)
CUSTOMER_SPLIT = SplitSpec(test=0.15, validate=0.15, seed=123)

# Columns that are not scaled in the modelling split (keys, codes and the target).
UNSCALED_COLUMNS = ["id", "parcelid", "prediction_id", "fips", "regionidcity", "logerror"]

# The eleven home features used by the regression jobs, min-max scaled over their rows.
MODEL_FEATURES = [
    "bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "latitude", "longitude", "age",
    "taxrate", "acres", "structure_dollar_per_sqft", "land_dollar_per_sqft", "bed_bath_ratio",
]

# Parts into which parcels are dealt for cross-validation.
FOLDS = 10

# Inputs of the degree-2 expansion.
POLYNOMIAL_INPUTS = ["calculatedfinishedsquarefeet", "fips", "latitude", "longitude"]

# Per-county least-squares features (unscaled).
COUNTY_MODEL_FEATURES = [
    "age", "taxrate", "acres", "structure_dollar_per_sqft", "land_dollar_per_sqft",
    "bed_bath_ratio", "calculatedfinishedsquarefeet", "latitude", "longitude",
]

# Clustering presets: name -> (columns, chosen k).
CLUSTER_PRESETS = {
    "value": (["calculatedfinishedsquarefeet", "taxrate", "structure_dollar_per_sqft"], 5),
    "land": (["land_dollar_per_sqft", "age"], 5),
    "location": (["latitude", "longitude"], 4),
    "rooms": (["bedroomcnt", "bathroomcnt"], 4),
}
# Presets tried before the final ones were chosen.
DRAFT_PRESETS = {
    "type": (["bedroomcnt", "bathroomcnt", "age"], 5),
    "size": (["calculatedfinishedsquarefeet", "acres", "taxrate"], 4),
    "area": (["age", "calculatedfinishedsquarefeet", "structure_dollar_per_sqft"], 5),
}
KMEANS_SEED = 13
ELBOW_K_RANGE = range(2, 20)

# Areas of dense sales: how near neighbours are in scaled coordinates, and how many a core home has (itself included).
DENSITY_RADIUS = 0.01
DENSITY_LEAST = 5

# Columns whose values are tested for an unusual estimate error.
HOTSPOT_DIMENSIONS = ["fips", "regionidcity", "bathroomcnt", "bedroomcnt"]

# Imputation presets.
WHOLE_TABLE_MEDIAN = ["regionidcity", "regionidzip", "yearbuilt", "censustractandblock"]
WHOLE_TABLE_MEAN = ["lotsizesquarefeet", "finishedsquarefeet12", "calculatedbathnbr"]
WHOLE_TABLE_ROUNDED_MEAN = ["fullbathcnt", "calculatedfinishedsquarefeet", "structuretaxvaluedollarcnt",
                            "taxamount", "landtaxvaluedollarcnt", "taxvaluedollarcnt"]
TRAIN_MEDIAN = ["taxvaluedollarcnt", "structuretaxvaluedollarcnt", "taxamount", "landtaxvaluedollarcnt",
                "calculatedfinishedsquarefeet", "lotsizesquarefeet", "regionidcity", "age"]
TRAIN_MODE = ["yearbuilt"]
SPLIT_MEAN = ["acres", "structure_dollar_per_sqft", "land_dollar_per_sqft", "taxrate"]

# Upper-outlier fence multiplier.
FENCE_K = 1.5

# Regression penalties.
LASSO_ALPHA = 1.0
RIDGE_ALPHA = 0.1
RFE_KEEP = 5
RFE_REFIT_KEEP = 4
K_BEST = 5

# Columns cut at their quartiles to tell kinds of homes apart: (band, column).
SEGMENT_BANDS = [("age_band", "age"), ("value_band", "taxvaluedollarcnt"), ("size_band", "calculatedfinishedsquarefeet")]
